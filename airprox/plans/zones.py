"""Queries that load and validate the zone list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import impact, maps
from airprox.functions import plane
from airprox.jobs import borders, zones
from airprox.plans.inputs import Inputs
from airprox.sources import layouts, zone_reports
from airprox.sources.store import Store


def zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the zone table from the latest valid research response, using trusted bounding boxes."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    zones.refresh_zones(inputs["zone_reports"], inputs["country_bounds"], store)
    return store[layouts.ZONES].read()


def zone_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the zone table using bounding boxes derived from the stored borders instead of manually defined ones."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    borders.import_borders(inputs.borders, store)
    bounds = zones.stored_bounds(store)
    zones.refresh_zones(inputs["zone_reports"], bounds, store)
    zones_df = store[layouts.ZONES].read()
    return zones_df.join(bounds, ["country", *plane.BBOX_COLUMNS]).select(
        "entry_no", "part", *zones_df.columns[1:]
    )


def zone_report_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every research response and flag the one selected for each run."""
    return zone_reports.audit_attempts(Inputs(spark, data_dir)["zone_reports"])


def zone_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported zones that each run skipped because they have no trusted bounding box."""
    inputs = Inputs(spark, data_dir)
    selected_attempts = zone_reports.chosen_attempts(
        zone_reports.parse_attempts(inputs["zone_reports"])
    )
    entries_with_bbox = zone_reports.with_trusted_box(
        zone_reports.reported_entries(selected_attempts), inputs["country_bounds"]
    )
    return zone_reports.unknown_zones(entries_with_bbox)


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each zone's severity history, which the daily reload would otherwise overwrite."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    zones.merge_history(inputs["zone_reports"], inputs["country_bounds"], store)
    return store[zones.HISTORY].read()


def zone_border_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which zones are measured against a border geometry and which fall back to their bounding box."""
    inputs = Inputs(spark, data_dir)
    return maps.zone_border_coverage(inputs.zones, inputs.borders)


def zone_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored aircraft and batches whose score the next zone reload would change."""
    inputs = Inputs(spark, data_dir)
    return impact.zone_refresh_impact(
        inputs.flights, inputs.zones, zone_refresh(spark, data_dir), inputs.borders
    )
