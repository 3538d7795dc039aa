"""Layouts of the tables shared by multiple jobs. Job-specific tables are declared alongside their job."""

from airprox import schemas
from airprox.sources.store import TableLayout

FLIGHTS = TableLayout("flights", schemas.FLIGHTS, partition_by="to_date(created_at)")

ZONES = TableLayout("restricted_airspace", f"entry_no int NOT NULL, {schemas.ZONES}")

_FEATURE_FIELDS = "file_id bigint, feature_no int, country_name string NOT NULL, source_name string, iso_a3 string"

POLYGONS = TableLayout(
    "country_polygons", f"{_FEATURE_FIELDS}, geometry_geojson string NOT NULL"
)

BORDERS = TableLayout(
    "country_borders",
    f"{_FEATURE_FIELDS}, is_alias boolean, polygon_count int, ring_count int, vertex_count int, border string NOT NULL",
)

SNAPSHOT = TableLayout(
    "flight_risk_snapshot", schemas.SNAPSHOT, partition_by="to_date(snapshot_time)"
)

CORE_LAYOUTS = (FLIGHTS, ZONES, POLYGONS, BORDERS, SNAPSHOT)
