"""Queries on stored traffic that do not depend on zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import tracks, traffic
from airprox.plans.inputs import Inputs


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each position to a country."""
    inputs = Inputs(spark, data_dir)
    return traffic.lookup_countries(
        inputs.flights, traffic.build_world_map(inputs.borders)
    )


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the border crossings between each pair of countries."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_country_flows(
        inputs.flights, traffic.build_world_map(inputs.borders)
    )


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the half-degree cells that each account for at least 0.1% of all traffic."""
    return traffic.find_busy_cells(Inputs(spark, data_dir).flights)


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hubs and corridors as connected areas of dense traffic."""
    return traffic.find_hotspots(Inputs(spark, data_dir).flights)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize positions into flight legs, one for each period in which an aircraft was continuously tracked."""
    return tracks.flight_legs(Inputs(spark, data_dir).flights)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag physically impossible jumps, which indicate spoofed or corrupt positions."""
    return tracks.position_jumps(Inputs(spark, data_dir).flights)


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and replay, with a tolerance of 0.02 degrees."""
    return tracks.simplify_tracks(Inputs(spark, data_dir).flights)


def track_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch nearby reports into physical tracks to distinguish aircraft that share an ICAO address."""
    return tracks.stitch_tracks(Inputs(spark, data_dir).flights)
