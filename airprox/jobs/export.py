"""Export the dashboard as plain Parquet files with fixed names, for SQL and BI tools that cannot read the store."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import panels
from airprox.jobs.snapshot import Dashboard
from airprox.operators.staging import run_concurrently
from airprox.sources.files import Folder

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"


def export_dashboard(
    dashboard: Dashboard, target: str, snapshot_time: datetime | None
) -> None:
    """Write the snapshot, zones and all panels to `<target>/<table>.parquet`, followed by a manifest.

    Each table is a single file, as row counts are bounded by the number of aircraft or zones. All tables are staged
    before the previous export is overwritten. Existing folders and other files in the target are left untouched.
    """
    snapshot = dashboard.snapshot
    zones = dashboard.zones
    spark = dashboard.snapshot.sparkSession
    tables = {
        "restricted_airspace": zones.drop("entry_no"),
        "snapshot_rebuild": snapshot,
        "dashboard_refresh": panels.build_headline_kpis(snapshot, zones),
        "panel_geomap": panels.build_geomap(snapshot),
        "panel_alert_feed": panels.build_alert_feed(snapshot),
        "panel_zone_reference": panels.build_zone_list(zones),
        "panel_top_zones": panels.get_top_zones(snapshot),
        "panel_flight_phases": panels.count_by_flight_phase(snapshot),
        "panel_zone_status": panels.count_by_zone_status(snapshot),
    }
    folder = Folder(spark, target)
    staging_dir = f"_drafts-{uuid.uuid4().hex}"
    try:
        writers = {name: df.coalesce(1).write.parquet for name, df in tables.items()}
        write_tasks = (
            partial(writer, f"{folder.path}/{staging_dir}/{name}")
            for name, writer in writers.items()
        )
        run_concurrently(spark, *write_tasks)
        for name in tables:
            (part_file,) = folder.names_in(f"{staging_dir}/{name}")
            folder.copy_file(f"{staging_dir}/{name}/{part_file}", f"{name}.parquet")
        manifest = {
            "snapshot_time": snapshot_time and snapshot_time.isoformat(),
            "tables": list(tables),
        }
        folder.create_text(f"{staging_dir}/{MANIFEST}", json.dumps(manifest))
        folder.copy_file(f"{staging_dir}/{MANIFEST}", MANIFEST)
    finally:
        folder.remove(staging_dir)
    log.info("exported %d tables as of %s", len(tables), snapshot_time)


def read_export(
    spark: SparkSession, path: str
) -> tuple[dict[str, DataFrame], datetime | None]:
    """Return the exported tables keyed by name, and their snapshot time."""
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(MANIFEST))
    tables = {
        name: spark.read.parquet(f"{folder.path}/{name}.parquet")
        for name in manifest["tables"]
    }
    return tables, manifest["snapshot_time"] and datetime.fromisoformat(
        manifest["snapshot_time"]
    )
