"""Per-aircraft incidents: zone incursions, closest approaches, reporting gaps, unobserved crossings and emergencies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics import risk
from airprox.analytics.tracks import CONTACT_GAP, STEP_SECONDS, fixes, steps
from airprox.functions import classes, clock
from airprox.operators.containment import BorderIndex, zone_borders
from airprox.operators.crossings import border_crossings
from airprox.operators.ordered import (
    first_row_per_key,
    aggregate_slot_spans,
    with_previous,
    with_session,
)
from airprox.operators.staging import run_concurrently
from airprox.operators.zone_index import ZoneIndex

# After a longer reporting gap the aircraft has probably landed or left coverage, so nothing is inferred.
MAX_REPORT_GAP = timedelta(minutes=20)

# The transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def find_zone_incursions(
    pairs: DataFrame, session_gap: timedelta = CONTACT_GAP
) -> DataFrame:
    """Sessionize `risk_pairs` into one row per incursion of an aircraft into a zone."""
    keys = ["icao24", "restricted_zone"]
    spans = aggregate_slot_spans(
        pairs.filter(F.col("zone_status") == classes.INSIDE),
        keys,
        "created_at",
        session_gap,
        F.countDistinct("created_at").alias("batches"),
        F.max("risk_score").alias("risk_score"),
        F.min("altitude").alias("altitude"),
    )
    sessions = with_session(spans, keys, session_gap).groupBy(
        *keys, F.col("session_start").alias("entered_at")
    )
    return sessions.agg(
        F.max("last_at").alias("last_inside_at"),
        F.sum("batches").alias("batches"),
        F.max("risk_score").alias("max_risk_score"),
        F.min("altitude").alias("min_altitude"),
    )


def find_closest_approaches(pairs: DataFrame) -> DataFrame:
    """Return the closest approach per aircraft, zone and day from `risk_pairs`."""
    daily = pairs.groupBy(
        "icao24", "restricted_zone", F.to_date("created_at").alias("flight_date")
    ).agg(
        F.expr(
            "min(struct(miles_from_zone AS min_miles, created_at AS closest_at, latitude, longitude)) AS closest"
        ),
        F.countDistinct("created_at").alias("batches"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return daily.select(
        "icao24",
        "restricted_zone",
        "flight_date",
        "closest.*",
        "batches",
        "max_risk_score",
    )


def find_reporting_gaps(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Find reporting gaps that began inside or near a zone and ended with a new report."""
    state_columns = ["restricted_zone", "zone_status", "miles_from_zone", "risk_score"]
    highest_risk = first_row_per_key(
        risk.score_positions(flights, index),
        risk.AIRCRAFT_BATCH_KEY,
        [*risk.RISK_SORT_ORDER, "restricted_zone"],
    )
    lagged = with_previous(
        highest_risk, ["icao24"], "created_at", state_columns, MAX_REPORT_GAP
    )
    gaps = lagged.filter(
        f"created_at - previous.created_at > {clock.interval_literal(CONTACT_GAP)}"
    )
    return gaps.filter(
        F.col("previous.zone_status").isin(classes.INSIDE, classes.NEAR)
    ).selectExpr(
        "icao24",
        "previous.created_at AS last_seen_at",
        "created_at AS next_seen_at",
        f"{STEP_SECONDS} AS gap_seconds",
        *(f"previous.{name}" for name in state_columns),
    )


def unseen_crossings(
    flights: DataFrame, zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Find track segments that cross a zone with neither endpoint inside it."""
    segments = steps(
        fixes(flights, for_steps_within=MAX_REPORT_GAP), MAX_REPORT_GAP
    ).selectExpr(
        "icao24",
        "previous.created_at AS from_at",
        "created_at AS to_at",
        "previous.longitude AS lon1",
        "previous.latitude AS lat1",
        "longitude AS lon2",
        "latitude AS lat2",
    )
    named_borders = zone_borders(zones, borders)
    crossings, border_index = run_concurrently(
        flights.sparkSession,
        lambda: border_crossings(
            segments.filter("abs(lon2 - lon1) < 180"), named_borders
        ),
        lambda: BorderIndex.build(named_borders),
    )
    located = border_index.locate(
        border_index.locate(crossings, "before", "lat1", "lon1"),
        "after",
        "lat2",
        "lon2",
    )
    unobserved = located.filter("NOT array_contains(concat(before, after), name)")
    return unobserved.selectExpr(
        "icao24", "from_at", "to_at", "name AS restricted_zone"
    )


def find_emergencies(records: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return extended feed records that signal an emergency, each with the nearest zone in range, if any."""
    passthrough_columns = [
        "poll_id",
        "entry_no",
        "polled_at",
        "icao24",
        "callsign",
        "squawk",
        "emergency",
    ]
    emergencies = records.filter(
        F.col("squawk").isin(*EMERGENCY_SQUAWKS) | ~F.col("emergency").isin("none", "")
    )
    pairs = index.measure(
        emergencies.select(*passthrough_columns, "latitude", "longitude"), keep_all=True
    )
    zone_expr = f"IF({risk.OutsideBorderPolicy.MEASURE.value}, struct(miles_from_zone, country AS restricted_zone, severity), NULL)"
    nearest = pairs.groupBy(*passthrough_columns).agg(
        F.expr(f"min({zone_expr}) AS zone")
    )
    return nearest.select(
        *passthrough_columns,
        "zone.restricted_zone",
        "zone.severity",
        "zone.miles_from_zone",
    )
