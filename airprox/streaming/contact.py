"""Topic monitoring: ingest health metrics per 30-second slot and contact sessions per aircraft."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics.tracks import CONTACT_GAP
from airprox.functions import clock
from airprox.operators.ordered import aggregate_slot_spans, with_session
from airprox.operators.staging import materialize_with_aggregate
from airprox.sources.messages import decode_messages, timely_messages
from airprox.sources.store import TableLayout, LoadId, Store
from airprox.streaming.runner import StreamRun
from airprox.streaming.slices import IncrementalSummary, time_slice_index

LATE_SECONDS = 120

# An event time that differs from the broker timestamp by more than this is treated as stale or corrupt.
SESSION_TOLERANCE = timedelta(minutes=10)

SESSIONS = TableLayout(
    "track_sessions",
    "icao24 string NOT NULL, first_at timestamp_ntz, last_at timestamp_ntz, messages bigint, max_altitude double",
    partition_by=time_slice_index("last_at"),
)


def _aggregate_health_by_slot(partials: DataFrame) -> DataFrame:
    return partials.groupBy("slot_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("messages", "kept", "unstamped", "late")
        ),
        F.expr("sum(messages - kept) AS rejected"),
        F.countDistinct("icao24").alias("aircraft"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


_SLOT_FIELDS = "slot_start timestamp_ntz NOT NULL, messages bigint, kept bigint"
_DELAY_FIELDS = "unstamped bigint, late bigint, max_delay_seconds double"

HEALTH = IncrementalSummary(
    TableLayout(
        "ingest_health_partials",
        f"{_SLOT_FIELDS}, icao24 string, {_DELAY_FIELDS}",
        time_slice_index("slot_start"),
    ),
    TableLayout(
        "ingest_health",
        f"{_SLOT_FIELDS}, rejected bigint, aircraft bigint, {_DELAY_FIELDS}",
        time_slice_index("slot_start"),
    ),
    _aggregate_health_by_slot,
    "slot_start",
)


def monitor_ingest_health(messages: DataFrame, store: Store, run: StreamRun) -> None:
    """Maintain the topic's volume, reject and delay metrics per 30-second slot."""

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        partials = batch.groupBy("slot_start", "icao24").agg(
            F.count("*").alias("messages"),
            F.count("icao24").alias("kept"),
            F.expr("count(icao24) - count(delay) AS unstamped"),
            F.count_if(F.col("delay") > LATE_SECONDS).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
        HEALTH.add(partials, store, load_id)

    message_delays = decode_messages(messages).selectExpr(
        "created_at AS slot_start",
        "IF(reject_reason IS NULL, icao24, NULL) AS icao24",
        f"IF(reject_reason IS NULL, {clock.seconds_between('event_time', 'logged_at')}, NULL) AS delay",
    )
    run.each_batch(message_delays, process_batch)


def track_sessions(messages: DataFrame, store: Store, run: StreamRun) -> None:
    """Sessionize each aircraft's messages by event time. A late message can extend a session or merge two."""
    table = store[SESSIONS]

    def merge_sessions(batch: DataFrame, load_id: LoadId) -> None:
        aggregates = F.count("*").alias("messages"), F.max("altitude").alias(
            "max_altitude"
        )
        spans = aggregate_slot_spans(
            batch, ["icao24"], "event_time", CONTACT_GAP, *aggregates
        ).drop("slot")
        spans, earliest_slice = materialize_with_aggregate(
            spans,
            f"min({time_slice_index(f'first_at - {clock.interval_literal(CONTACT_GAP)}')})",
        )
        if earliest_slice is None:
            return
        # This batch cannot affect sessions that ended in an earlier time slice.
        affected_partitions = [
            partition
            for partition in table.partitions()
            if int(partition) >= earliest_slice
        ]
        sessionized = with_session(
            table.read(affected_partitions).unionByName(spans), ["icao24"], CONTACT_GAP
        )
        sessions = sessionized.groupBy(
            "icao24", F.col("session_start").alias("first_at")
        ).agg(
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            F.max("max_altitude").alias("max_altitude"),
        )
        table.replace_partitions(sessions, affected_partitions, load_id)

    run.each_batch(
        timely_messages(messages, SESSION_TOLERANCE).select(
            "icao24", "event_time", "altitude"
        ),
        merge_sessions,
    )
