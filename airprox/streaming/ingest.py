"""Ingest the position topic into tables of all positions, rejected messages, deduplicated positions and latest positions."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox import schemas
from airprox.functions import clock
from airprox.operators.ordered import first_row_per_key
from airprox.operators.staging import with_columns_evaluated_once
from airprox.sources import messages as decoding
from airprox.sources.store import TableLayout, LoadId, Store
from airprox.streaming.runner import StreamRun
from airprox.streaming.slices import time_slice_index

REJECT_REASONS = ("empty", "malformed", "no_latitude", "no_longitude", "no_icao24")

# Partition by arrival time so that stale or unparseable event timestamps cannot grow a partition without bound.
DISTINCT_POSITIONS = TableLayout(
    "distinct_positions",
    f"{schemas.INGESTED_POSITIONS}, logged_at timestamp_ntz NOT NULL, digest binary NOT NULL",
    partition_by=time_slice_index("logged_at"),
    merge=lambda positions: first_row_per_key(
        positions, ["digest"], ["logged_at", "message_id"]
    ),
)

_LATEST_ORDER_COLUMNS = [
    "event_time",
    "latitude",
    "longitude",
    "altitude",
    "callsign",
    "from_stream",
]
LAST_POSITIONS = TableLayout(
    "last_positions",
    """icao24 string NOT NULL, event_time timestamp_ntz NOT NULL, latitude double, longitude double, altitude double,
       callsign string, from_stream boolean""",
    merge=lambda reports: first_row_per_key(
        reports, ["icao24"], [f"{name} DESC" for name in _LATEST_ORDER_COLUMNS]
    ),
)


def ingest_positions(messages: DataFrame, path: str, run: StreamRun) -> int:
    """Append cleaned positions to a date-partitioned Parquet directory exactly once, and return the row count."""
    positions = decoding.clean_positions(messages).observe(
        "positions", F.count("*").alias("rows")
    )
    positions_with_date = positions.withColumn("date", F.to_date("created_at"))
    return run.write(
        positions_with_date.writeStream.format("parquet")
        .partitionBy("date")
        .option("path", path)
    )["rows"]


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the positions committed by `ingest_positions`, including the `date` partition column."""
    return spark.read.schema(f"{schemas.INGESTED_POSITIONS}, date date").parquet(path)


def quarantine_rejects(messages: DataFrame, path: str, run: StreamRun) -> Counter[str]:
    """Append rejected messages to a Parquet directory exactly once, and return the count per reject reason."""
    counts = (
        F.count_if(F.col("reject_reason") == reason).alias(reason)
        for reason in REJECT_REASONS
    )
    rejects = decoding.rejected_messages(messages).observe("rejects", *counts)
    return run.write(rejects.writeStream.format("parquet").option("path", path))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REJECTED_MESSAGES).parquet(path)


def deduplicate_positions(messages: DataFrame, store: Store, run: StreamRun) -> None:
    """Deduplicate positions by payload, keeping the earliest record even if messages arrive out of order.

    Each micro-batch is deduplicated and appended without reading the table. Duplicates across micro-batches are
    removed when their partitions are compacted together, and otherwise when the table is read.
    """
    table = store[DISTINCT_POSITIONS]
    valid_messages = decoding.kept_messages(messages).withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    run.each_batch(
        valid_messages.select(*table.schema.names),
        lambda batch, load_id: table.append(table.layout.merge(batch), load_id),
    )


def upsert_last_positions(
    messages: DataFrame, flights: DataFrame, store: Store, run: StreamRun
) -> None:
    """Upsert each aircraft's latest report by event time. The first run seeds the table from `flights`."""
    table = store[LAST_POSITIONS]

    def upsert(reports: DataFrame, load_id: LoadId) -> None:
        table.append(
            table.layout.merge(
                reports.filter("event_time IS NOT NULL").select(*table.schema.names)
            ),
            load_id,
        )

    seed = with_columns_evaluated_once(
        flights,
        f"{clock.from_iso('reported_at')} AS event_time",
        "false AS from_stream",
    )
    upsert(seed, LoadId("seed", 0))
    run.each_batch(
        decoding.kept_messages(messages).withColumn("from_stream", F.lit(True)), upsert
    )
