"""Dashboard panel queries over a single published snapshot, which has one row per aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import classes

# Maps each headline KPI column to the risk score it counts.
HEADLINE_SCORES = {
    "inside_closed": 10,
    "near_closed_or_inside_high_risk": 7,
    "near_high_risk_or_inside_restricted": 5,
}

# Overrides for the default title-cased display names. Map widgets require lower-case coordinate columns.
_TITLES = {
    "altitude_ft": "Altitude ft",
    "icao24": "ICAO24",
    "flight_count": "Flights",
    "latitude": "latitude",
    "longitude": "longitude",
}


def with_titles(panel: DataFrame) -> DataFrame:
    """Rename the panel's columns to display titles, such as 'Risk Level'."""
    return panel.toDF(
        *(_TITLES.get(name, name.replace("_", " ").title()) for name in panel.columns)
    )


def build_geomap(snapshot: DataFrame) -> DataFrame:
    """Return each flagged aircraft with its position, heading and risk, highest risk first."""
    return snapshot.orderBy(F.desc("risk_score"), "icao24").selectExpr(
        "callsign AS flight",
        "restricted_zone",
        "severity",
        "risk_label AS risk_level",
        "risk_score",
        "zone_status",
        "miles_from_zone",
        "altitude AS altitude_ft",
        "heading",
        "velocity AS speed_knots",
        "flight_phase",
        "icao24",
        "latitude",
        "longitude",
    )


def build_alert_feed(snapshot: DataFrame) -> DataFrame:
    """Return flagged aircraft, most urgent first, with measurements rounded to integers."""
    return snapshot.orderBy(
        F.desc("risk_score"), "miles_from_zone", "icao24"
    ).selectExpr(
        "callsign AS flight",
        "restricted_zone",
        "severity",
        "risk_label AS risk_level",
        "zone_status",
        f"{_round_to_int('miles_from_zone')} AS miles_from_zone",
        f"{_round_to_int('altitude')} AS altitude_ft",
        f"{_round_to_int('velocity')} AS speed_knots",
        "flight_phase",
        "snapshot_time AS last_seen",
    )


def _round_to_int(expr: str) -> str:
    """Return SQL that rounds half away from zero, since a plain cast would truncate."""
    return f"try_cast(round({expr}) AS bigint)"


def build_headline_kpis(snapshot: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the six headline KPIs as a single row, even for an empty snapshot."""
    counts = snapshot.selectExpr(
        "count(*) AS total_flights",
        f"count(DISTINCT IF(zone_status = '{classes.INSIDE}', restricted_zone, NULL)) AS active_conflict_zones",
        *(
            f"count_if(risk_score = {score}) AS {name}"
            for name, score in HEADLINE_SCORES.items()
        ),
    )
    zone_count = (
        zones.agg(F.countDistinct("country")).scalar().alias("restricted_zones")
    )
    return counts.select(
        "total_flights", zone_count, "active_conflict_zones", *HEADLINE_SCORES
    )


def build_zone_list(zones: DataFrame) -> DataFrame:
    """Return all zones sorted by severity. Unknown severities sort first so they get noticed."""
    rank_expr = f"{classes.severity_rank('severity')} AS severity_rank"
    ranked = zones.selectExpr(
        "country",
        "severity",
        "reason",
        "since",
        "updated_at AS last_updated",
        rank_expr,
    )
    return ranked.orderBy("severity_rank", "country")


def get_top_zones(snapshot: DataFrame, limit: int = 10) -> DataFrame:
    """Return the zones with the most aircraft inside."""
    inside_counts = _count_flights_by(
        snapshot.filter(F.col("zone_status") == classes.INSIDE), "restricted_zone"
    )
    top_zones = inside_counts.orderBy(F.desc("flight_count"), "restricted_zone").limit(
        limit
    )
    return top_zones.selectExpr(
        "row_number() OVER (ORDER BY flight_count DESC, restricted_zone) AS place", "*"
    )


def count_by_flight_phase(snapshot: DataFrame) -> DataFrame:
    """Count flagged aircraft by flight phase (climbing, cruising or descending)."""
    return _count_flights_by(snapshot.selectExpr("flight_phase AS phase"), "phase")


def count_by_zone_status(snapshot: DataFrame) -> DataFrame:
    """Count aircraft by zone status (inside, near or approaching), largest group first."""
    return _count_flights_by(
        snapshot.selectExpr("zone_status AS status"), "status"
    ).orderBy(F.desc("flight_count"), "status")


def _count_flights_by(snapshot: DataFrame, column: str) -> DataFrame:
    return snapshot.groupBy(column).agg(F.count("*").alias("flight_count"))
