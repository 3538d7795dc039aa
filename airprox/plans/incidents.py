"""Queries on past and predicted incidents of individual aircraft in and around zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import closed_airspace, incidents, rerouting, screening
from airprox.operators.zone_index import DistanceLimits
from airprox.plans.inputs import Inputs


def zone_incursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts into incursions, one for each continuous period an aircraft spent inside a zone."""
    return incidents.find_zone_incursions(
        Inputs(spark, data_dir).risk_pairs(DistanceLimits.INSIDE)
    )


def closest_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance and time of the closest approach per aircraft, zone and day."""
    return incidents.find_closest_approaches(Inputs(spark, data_dir).risk_pairs())


def dark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft that stopped reporting inside or near a zone and later resumed."""
    inputs = Inputs(spark, data_dir)
    return incidents.find_reporting_gaps(inputs.flights, inputs.zone_index())


def unseen_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft that crossed a zone between two consecutive position reports."""
    inputs = Inputs(spark, data_dir)
    return incidents.unseen_crossings(inputs.flights, inputs.zones, inputs.borders)


def entry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast which aircraft will enter closed airspace within ten minutes on their current course."""
    inputs = Inputs(spark, data_dir)
    return closed_airspace.forecast_zone_entries(
        inputs.flights, inputs.zones, inputs.borders
    )


def flight_plan_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each flight plan for the zones it crosses, how soon it enters them and the miles flown inside."""
    inputs = Inputs(spark, data_dir)
    return screening.screen_plans(inputs["flight_plans"], inputs.zones, inputs.borders)


def reroute_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a short route around closed airspace for each aircraft that is heading into it."""
    inputs = Inputs(spark, data_dir)
    return rerouting.find_avoidance_routes(inputs.flights, inputs.zones, inputs.borders)
