"""Purely spatial queries that relate stored positions to zones and borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airprox import schemas
from airprox.analytics import closed_airspace, impact, risk
from airprox.functions import sphere
from airprox.operators.staging import empty_dataframe
from airprox.operators.zone_index import ZoneIndex
from airprox.plans.inputs import Inputs


def zone_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's distance to every nearby zone, using its border or falling back to its bounding box."""
    inputs = Inputs(spark, data_dir)
    return risk.compute_zone_distances(inputs.flights, inputs.zone_index())


def zone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every airborne position within two degrees of a zone's bounding box."""
    inputs = Inputs(spark, data_dir)
    return risk.find_zone_candidates(inputs.flights, inputs.zones)


def box_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's distance to nearby zones using only their bounding boxes."""
    inputs = Inputs(spark, data_dir)
    index = ZoneIndex.build(inputs.zones, empty_dataframe(spark, schemas.BORDERS))
    pairs = risk.compute_zone_distances(inputs.flights, index, within=None)
    return pairs.selectExpr(
        *risk.POSITION_KEY, "restricted_zone", "miles_from_zone AS miles_from_box"
    )


def band_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions within 138 miles of a zone that fall outside the two-degree band around its bounding box."""
    inputs = Inputs(spark, data_dir)
    index = ZoneIndex.beyond_bands(inputs.zones, inputs.borders)
    return risk.compute_zone_distances(
        inputs.flights.filter(sphere.is_valid_coordinate()), index
    )


def box_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives and false negatives of each zone's bounding box check."""
    inputs = Inputs(spark, data_dir)
    return impact.box_false_positives(inputs.flights, inputs.zones, inputs.borders)


def incursion_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's depth inside closed airspace, to distinguish marginal incursions from violations."""
    inputs = Inputs(spark, data_dir)
    return closed_airspace.compute_incursion_depths(
        inputs.flights, inputs.zones, inputs.borders
    )


def approx_nearest_closed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's distance to the nearest closed airspace, with no distance limit."""
    inputs = Inputs(spark, data_dir)
    return closed_airspace.find_nearest_closed_zone(
        inputs.flights, inputs.zones, inputs.borders
    )
