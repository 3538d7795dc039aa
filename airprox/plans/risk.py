"""Queries that compute risk scores for stored positions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import impact, risk, zone_runs
from airprox.functions import clock
from airprox.jobs import borders, snapshot, zones
from airprox.jobs.live_views import LiveViews
from airprox.operators.staging import run_concurrently
from airprox.plans.inputs import Inputs
from airprox.sources import layouts
from airprox.sources.store import Store
from airprox.sources.tables import latest_batch_time, read_recent_days


def risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft seen in the last two minutes with its highest-risk nearby zone, score and labels."""
    return _present_view(Inputs(spark, data_dir), risk.OutsideBorderPolicy.MEASURE)


def risk_view_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy risk view, which excludes aircraft outside a known border."""
    return _present_view(Inputs(spark, data_dir), risk.OutsideBorderPolicy.EXCLUDE)


def _present_view(inputs: Inputs, outside: risk.OutsideBorderPolicy) -> DataFrame:
    (flights, now), index = run_concurrently(
        inputs.spark,
        lambda: read_recent_days(inputs.flights_by_day, risk.RECENCY_WINDOW),
        lambda: inputs.zone_index(outside.reach),
    )
    return risk.register_risk_view(flights, index, now, outside)


def live_risk_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both risk views once, and query them initially, after appending the last batch and after a zone reload."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    is_last_batch = f"created_at = {clock.timestamp_literal(latest_batch_time(inputs.flights_by_day) or datetime.max)}"
    run_concurrently(
        spark,
        lambda: store[layouts.FLIGHTS].append(
            inputs.flights.filter(f"NOT {is_last_batch}")
        ),
        lambda: store[layouts.ZONES].replace(
            inputs.zones.selectExpr("0 AS entry_no", "*")
        ),
        lambda: borders.import_borders(inputs.borders, store),
    )
    views = LiveViews(store)

    def query_views(stage: str) -> list[DataFrame]:
        view_dfs = {
            name: views.sql(f"FROM {risk.VIEW_NAMES[policy]}")
            for name, policy in risk.POLICIES_BY_NAME.items()
        }
        as_of_expr = f"{clock.timestamp_literal(views.as_of)} AS as_of"
        label_exprs = {
            name: (f"'{stage}' AS stage", f"'{name}' AS view_form", as_of_expr)
            for name in view_dfs
        }
        return [df.selectExpr(*label_exprs[name], "*") for name, df in view_dfs.items()]

    initial_results = query_views("initial")
    store[layouts.FLIGHTS].append(inputs.flights.filter(is_last_batch))
    results_after_append = query_views("appended")
    zones.refresh_zones(inputs["zone_reports"], inputs["country_bounds"], store)
    return reduce(
        DataFrame.union,
        [*initial_results, *results_after_append, *query_views("reloaded")],
    )


def risk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airborne position against every nearby zone."""
    return Inputs(spark, data_dir).risk_pairs().select(*risk.PAIR_COLUMNS)


def position_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each position by phase, speed, altitude and direction, and flag its eligibility for the risk view."""
    return risk.classify_positions(Inputs(spark, data_dir).flights)


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot of every stored batch."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    snapshot.backfill_history(inputs.flights, inputs.zone_index(), store)
    return store[snapshot.HISTORY].read()


def risk_as_of_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time risk scores, using the zone list in effect at the time of each position."""
    inputs = Inputs(spark, data_dir)
    timeline = zone_runs.ZoneTimeline.covering(
        inputs.flights, inputs["zone_reports"], inputs["country_bounds"]
    )
    return zone_runs.compute_risk_as_of(inputs.flights, timeline, inputs.borders)


def view_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores between the legacy and current versions of the risk view."""
    inputs = Inputs(spark, data_dir)
    return impact.view_version_diff(inputs.flights, inputs.zone_index())
