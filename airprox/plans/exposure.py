"""Queries that aggregate the risk exposure of air traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import exposure, rerouting
from airprox.jobs import zone_sketches
from airprox.operators.staging import run_concurrently
from airprox.operators.zone_index import DistanceLimits
from airprox.plans.inputs import Inputs
from airprox.sources.store import Store


def risk_kpi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline KPIs for every stored batch."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_kpi_timeline(inputs.flights, inputs.zone_index())


def operator_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each operator's traffic is inside or near restricted airspace."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_operator_exposure(inputs.flights, inputs.zone_index())


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic density and risk into heatmap tiles by one-degree cell and hour."""
    inputs = Inputs(spark, data_dir)
    return exposure.build_risk_heatmap(inputs.flights, inputs.zone_index())


def zone_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft in and around each zone by day and hour, with distinct-count subtotals."""
    return exposure.build_zone_traffic_rollup(Inputs(spark, data_dir).risk_pairs())


def approx_zone_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct aircraft count inside or near each zone from stored sketches, per day and overall."""
    store = Store.scratch(spark)
    zone_sketches.store_sketches(Inputs(spark, data_dir).risk_pairs(), store)
    return zone_sketches.estimate_aircraft(store)


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate altitude and distance quantiles for each zone and status."""
    return exposure.compute_zone_quantiles(Inputs(spark, data_dir).risk_pairs())


def restricted_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching zones into contiguous blocks of restricted airspace, and count the aircraft inside each."""
    inputs = Inputs(spark, data_dir)
    blocks, pairs = run_concurrently(
        spark,
        lambda: exposure.group_zones_into_blocks(inputs.zones, inputs.borders),
        lambda: inputs.risk_pairs(DistanceLimits.INSIDE),
    )
    return exposure.compute_block_traffic(blocks, pairs)


def reroute_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra distance needed to avoid closed airspace on each route between airfields."""
    inputs = Inputs(spark, data_dir)
    return rerouting.compute_airfield_detours(
        inputs.flights, inputs.zones, inputs.borders
    )
