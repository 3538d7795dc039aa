"""Streaming risk summaries: sliding-window zone counts, escalation alerts and batch KPIs across zone reloads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics import risk
from airprox.analytics.exposure import SCORE_COUNTS
from airprox.analytics.tracks import CONTACT_GAP
from airprox.analytics.zone_runs import ZoneTimeline
from airprox.functions import classes
from airprox.operators.lookup import Lookup
from airprox.operators.ordered import first_row_per_key, with_previous
from airprox.operators.staging import materialize_with_aggregate
from airprox.operators.zone_index import ZoneIndex
from airprox.sources.files import table_fingerprint
from airprox.sources.messages import clean_positions, timely_messages
from airprox.sources.store import TableLayout, LoadId, Store
from airprox.streaming.live import CurrentZones, Memo
from airprox.streaming.runner import StreamRun
from airprox.streaming.slices import IncrementalSummary, time_slice_index

WINDOW, SLIDE = "2 minutes", "30 seconds"
WINDOW_TOLERANCE = timedelta(minutes=2)

_HIGHEST_RISK_ORDER = ["risk_score DESC", "miles_from_zone", "restricted_zone"]


def _aggregate_window_counts(partials: DataFrame) -> DataFrame:
    return (
        _aggregate_by_window_and_aircraft(partials)
        .groupBy("window_start", "restricted_zone")
        .agg(
            F.count("*").alias("aircraft"),
            F.count_if("is_inside").alias("inside_aircraft"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )


def _aggregate_by_window_and_aircraft(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("window_start", "restricted_zone", "icao24")
    return grouped.agg(
        F.max("is_inside").alias("is_inside"), F.max("risk_score").alias("risk_score")
    )


_WINDOW_KEY_FIELDS = (
    "window_start timestamp_ntz NOT NULL, restricted_zone string NOT NULL"
)

ZONE_WINDOWS = IncrementalSummary(
    TableLayout(
        "zone_window_partials",
        f"{_WINDOW_KEY_FIELDS}, icao24 string, is_inside boolean, risk_score int",
        time_slice_index("window_start"),
    ),
    TableLayout(
        "zone_windows",
        f"{_WINDOW_KEY_FIELDS}, aircraft bigint, inside_aircraft bigint, max_risk_score int",
        time_slice_index("window_start"),
    ),
    _aggregate_window_counts,
    "window_start",
)


def count_zone_windows(
    messages: DataFrame, zones: CurrentZones, store: Store, run: StreamRun
) -> None:
    """Maintain counts of aircraft in and near each zone over sliding event-time windows."""

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        windowed = risk.risk_pairs(batch, zones.index()).withColumns(
            {
                "window_start": F.window("event_time", WINDOW, SLIDE)["start"],
                "is_inside": F.col("zone_status") == classes.INSIDE,
            }
        )
        ZONE_WINDOWS.add(_aggregate_by_window_and_aircraft(windowed), store, load_id)

    run.each_batch(
        timely_messages(messages, WINDOW_TOLERANCE).select(
            *risk.STATE_COLUMNS, "event_time"
        ),
        process_batch,
    )


def _detect_escalations(partials: DataFrame) -> DataFrame:
    highest_risk = first_row_per_key(
        partials, risk.AIRCRAFT_BATCH_KEY, _HIGHEST_RISK_ORDER
    )
    lagged = with_previous(
        highest_risk, ["icao24"], "created_at", ["risk_score"], CONTACT_GAP
    )
    scores = lagged.selectExpr(
        "*", "coalesce(previous.risk_score, 0) AS previous_score"
    )
    return scores.filter(
        f"risk_score >= {classes.HIGH_SCORE} AND risk_score > previous_score"
    )


_AIRCRAFT_BATCH_FIELDS = "icao24 string NOT NULL, created_at timestamp_ntz NOT NULL"
_HIGHEST_RISK_FIELDS = "risk_score int, restricted_zone string, miles_from_zone double"

ESCALATIONS = IncrementalSummary(
    TableLayout(
        "aircraft_scores",
        f"{_AIRCRAFT_BATCH_FIELDS}, {_HIGHEST_RISK_FIELDS}",
        time_slice_index("created_at"),
    ),
    TableLayout(
        "risk_escalations",
        f"{_AIRCRAFT_BATCH_FIELDS}, previous_score int, {_HIGHEST_RISK_FIELDS}",
        time_slice_index("created_at"),
    ),
    _detect_escalations,
    "created_at",
    looks_back=CONTACT_GAP,
)


def update_escalation_alerts(
    messages: DataFrame, zones: CurrentZones, store: Store, run: StreamRun
) -> None:
    """Record an alert for each batch in which an aircraft's risk rose to high or above. Late data can retract an alert."""

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        scored = risk.score_positions(batch, zones.index())
        ESCALATIONS.add(
            first_row_per_key(scored, risk.AIRCRAFT_BATCH_KEY, _HIGHEST_RISK_ORDER),
            store,
            load_id,
        )

    run.each_batch(clean_positions(messages), process_batch)


def _aggregate_batch_kpis(partials: DataFrame) -> DataFrame:
    max_scores = partials.groupBy(*risk.AIRCRAFT_BATCH_KEY).agg(
        F.max("list").alias("list"), F.max("risk_score").alias("risk_score")
    )
    batch_kpis = max_scores.groupBy("created_at").agg(
        F.max("list").alias("list"),
        F.expr("count_if(risk_score > 0) AS flagged"),
        *map(F.expr, SCORE_COUNTS),
    )
    return batch_kpis.select("*", "list.*")


BATCH_KPIS = IncrementalSummary(
    TableLayout(
        "batch_headline_partials",
        f"{_AIRCRAFT_BATCH_FIELDS}, list struct<zones_as_of: timestamp_ntz, zones: bigint>, risk_score int",
        time_slice_index("created_at"),
    ),
    TableLayout(
        "batch_headlines",
        """created_at timestamp_ntz NOT NULL, zones_as_of timestamp_ntz, zones bigint, flagged bigint,
           score_10 bigint, score_7 bigint, score_5 bigint""",
        time_slice_index("created_at"),
    ),
    _aggregate_batch_kpis,
    "created_at",
)


def score_across_reloads(
    messages: DataFrame,
    read_reports: Callable[[], DataFrame],
    bounds: DataFrame,
    borders: DataFrame,
    store: Store,
    run: StreamRun,
) -> None:
    """Maintain per-batch KPIs using the zone list in effect at each batch's timestamp.

    Research responses are checked on every micro-batch, so a new run takes effect without a restart and a failed
    run leaves the previous list in effect. They are reparsed only if they or the batch's date range have changed.
    """
    cache = Memo()

    def build_zone_lookups(
        reports: DataFrame, start_date: date, end_date: date
    ) -> tuple[ZoneTimeline, ZoneIndex, Lookup]:
        timeline = ZoneTimeline.between(
            reports,
            bounds,
            datetime.combine(start_date, time.min),
            datetime.combine(end_date, time.max),
        )
        zone_counts = timeline.zones.groupBy("zones_as_of").agg(
            F.countDistinct("country").alias("zones")
        )
        return (
            timeline,
            ZoneIndex.build(timeline.zones, borders),
            Lookup.of(zone_counts),
        )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        positions, dates = materialize_with_aggregate(
            batch, "collect_set(to_date(created_at))"
        )
        if not dates:
            return
        reports = read_reports()
        date_range = (min(dates), max(dates))
        timeline, index, zone_counts = cache.get(
            (table_fingerprint(reports), date_range),
            lambda: build_zone_lookups(reports, *date_range),
        )
        scored = risk.score_positions(
            timeline.with_run(positions), index, matching=["zones_as_of"]
        )
        max_scores = scored.groupBy(*risk.AIRCRAFT_BATCH_KEY, "zones_as_of").agg(
            F.max("risk_score").alias("risk_score")
        )
        enriched = zone_counts.attach(max_scores, ["zones_as_of"], "left").fillna(
            {"zones": 0}
        )
        BATCH_KPIS.add(
            enriched.withColumn("list", F.struct("zones_as_of", "zones")),
            store,
            load_id,
        )

    run.each_batch(clean_positions(messages).select(*risk.STATE_COLUMNS), process_batch)
