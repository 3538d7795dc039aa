"""Zone list history: point-in-time lookups of the effective run, and validity periods for each zone's severity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics import risk
from airprox.functions import clock
from airprox.operators.lookup import Lookup
from airprox.operators.ordered import first_row_per_key, with_previous
from airprox.operators.staging import materialize
from airprox.operators.zone_index import ZoneIndex
from airprox.sources import zone_reports


@dataclass(frozen=True)
class ZoneTimeline:
    """The zone lists in effect during a time range, versioned by run timestamp in `zones_as_of`."""

    zones: DataFrame
    days: Lookup

    @classmethod
    def between(
        cls, reports: DataFrame, bounds: DataFrame, start: datetime, end: datetime
    ) -> ZoneTimeline:
        """Build the timeline from `start` to `end`. A run stays in effect until the next run with a valid attempt."""
        start_ts = clock.timestamp_literal(start)
        end_ts = clock.timestamp_literal(end)
        attempts = materialize(
            zone_reports.chosen_attempts(
                zone_reports.parse_attempts(reports.filter(f"run_at <= {end_ts}"))
            )
        )
        initial_run = zone_reports.latest_run(attempts.filter(f"run_at <= {start_ts}"))
        attempts = attempts.filter(f"run_at > {start_ts}").union(initial_run)
        zones = materialize(
            zone_reports.zone_lists(attempts, bounds).withColumnRenamed(
                "updated_at", "zones_as_of"
            )
        )

        end_sentinel = reports.sparkSession.range(1).selectExpr(
            f"{end_ts} + {clock.MICROSECOND}"
        )
        intervals = with_previous(
            attempts.select("run_at").union(end_sentinel), [], "run_at"
        ).filter("previous IS NOT NULL")
        day_buckets = intervals.selectExpr(
            "previous.run_at AS zones_as_of",
            "run_at AS replaced_at",
            f"explode(sequence(to_date(greatest(previous.run_at, {start_ts})), to_date(run_at))) AS day",
        )
        return cls(zones, Lookup.of(day_buckets))

    @classmethod
    def covering(
        cls, positions: DataFrame, reports: DataFrame, bounds: DataFrame
    ) -> ZoneTimeline:
        start, end = positions.agg(F.min("created_at"), F.max("created_at")).first()
        return cls.between(reports, bounds, start or datetime.min, end or datetime.min)

    def with_run(self, positions: DataFrame) -> DataFrame:
        """Add `zones_as_of` using an as-of join bucketed by day. It is null before the first successful run."""
        with_day = positions.selectExpr("*", "to_date(created_at) AS day")
        joined = self.days.attach(
            with_day,
            ["day"],
            "left",
            "zones_as_of <= created_at AND created_at < replaced_at",
        )
        return joined.select(*positions.columns, "zones_as_of")


def compute_risk_as_of(
    flights: DataFrame, timeline: ZoneTimeline, borders: DataFrame
) -> DataFrame:
    """Return the highest-risk zone per aircraft and batch, using the zone list in effect at the time."""
    index = ZoneIndex.build(timeline.zones, borders)
    pairs = risk.risk_pairs(timeline.with_run(flights), index, matching=["zones_as_of"])
    highest_risk = first_row_per_key(
        pairs,
        risk.AIRCRAFT_BATCH_KEY,
        [*risk.RISK_SORT_ORDER, "restricted_zone", "severity"],
    )
    return highest_risk.select(
        *risk.AIRCRAFT_BATCH_KEY,
        "zones_as_of",
        "restricted_zone",
        "severity",
        "miles_from_zone",
        "zone_status",
        "risk_score",
    )


def extract_zone_listings(reports: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the distinct `run_at`, `country` and `severity` combinations from successful runs.

    Unknown names become a null country and severity, so a run that lists no known zone still has a row.
    """
    entries = zone_reports.reported_entries(
        zone_reports.chosen_attempts(zone_reports.parse_attempts(reports))
    )
    with_bbox = zone_reports.with_trusted_box(entries, bounds)
    return with_bbox.selectExpr(
        "run_at", "country", "IF(country IS NULL, NULL, severity) AS severity"
    ).distinct()


def compute_severity_periods(listings: DataFrame) -> DataFrame:
    """Collapse `extract_zone_listings` output into periods of consecutive runs with the same country and severity."""
    runs = materialize(
        with_previous(listings.select("run_at").distinct(), [], "run_at")
    )
    window_spec = "OVER (PARTITION BY country, severity ORDER BY run_at)"
    with_valid_from = (
        listings.filter("country IS NOT NULL")
        .join(runs, "run_at")
        .selectExpr(
            "*",
            f"IF(lag(run_at) {window_spec} = previous.run_at, NULL, run_at) AS opened_at",
        )
        .selectExpr("*", f"max(opened_at) {window_spec} AS valid_from")
    )
    periods = with_valid_from.groupBy("country", "severity", "valid_from").agg(
        F.max("run_at").alias("last_run"), F.count("*").alias("runs")
    )
    next_runs = runs.selectExpr("previous.run_at AS last_run", "run_at AS valid_to")
    return periods.join(next_runs, "last_run", "left").select(
        "country", "severity", "valid_from", "valid_to", "runs"
    )
