"""Queries for the published snapshot and the dashboard panels that read it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import panels
from airprox.functions import clock
from airprox.jobs import export
from airprox.jobs.snapshot import Dashboard, rebuild_snapshot
from airprox.operators.staging import new_scratch_dir
from airprox.plans.inputs import Inputs
from airprox.sources.store import Store
from airprox.sources.tables import latest_batch_time

# Columns included in the export listing alongside each full JSON record.
_EXPORT_COLUMN_TYPES = {
    "icao24": "string",
    "country": "string",
    "restricted_zone": "string",
    "risk_score": "int",
    "flight_count": "bigint",
}
_TO_JSON_OPTIONS = """map("ignoreNullFields", "false", "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


def _publish_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    rebuild_snapshot(inputs.flights_by_day, inputs.zone_index(), store)
    return Dashboard.open(store, inputs.zones)


def snapshot_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the latest stored batch to serve as the last known state while the stream is stopped."""
    return _publish_dashboard(spark, data_dir).snapshot


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's six headline KPIs."""
    dashboard = _publish_dashboard(spark, data_dir)
    return panels.build_headline_kpis(dashboard.snapshot, dashboard.zones)


def panel_geomap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged aircraft for the map panel."""
    return panels.build_geomap(snapshot_rebuild(spark, data_dir))


def panel_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flagged aircraft, most urgent first."""
    return panels.build_alert_feed(snapshot_rebuild(spark, data_dir))


def panel_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten zones with the most aircraft inside."""
    return panels.get_top_zones(snapshot_rebuild(spark, data_dir))


def panel_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged aircraft by flight phase: climbing, cruising or descending."""
    return panels.count_by_flight_phase(snapshot_rebuild(spark, data_dir))


def panel_zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft by zone status: inside, near or approaching."""
    return panels.count_by_zone_status(snapshot_rebuild(spark, data_dir))


def panel_zone_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the restricted zones by severity."""
    return panels.build_zone_list(Inputs(spark, data_dir).zones)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot, zones and all panels as plain tables, and read back the rows visible to external tools."""
    export_dir = new_scratch_dir(spark, "export")
    export.export_dashboard(
        _publish_dashboard(spark, data_dir),
        export_dir,
        latest_batch_time(Inputs(spark, data_dir).flights_by_day),
    )
    tables, snapshot_time = export.read_export(spark, export_dir)
    listings = (
        df.selectExpr(
            f"'{table_name}' AS table_name",
            f"CAST({clock.timestamp_literal(snapshot_time) if snapshot_time else 'NULL'} AS timestamp_ntz) AS snapshot_time",
            *(
                f"CAST({column if column in df.columns else 'NULL'} AS {data_type}) AS {column}"
                for column, data_type in _EXPORT_COLUMN_TYPES.items()
            ),
            f"to_json(struct(*), {_TO_JSON_OPTIONS}) AS record",
        )
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.union, listings)
