"""The aircraft register, built from incremental loads of feed polls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from airprox.sources.store import TableLayout, Store

log = logging.getLogger(__name__)

DETAIL_COLUMNS = ("registration", "aircraft_type", "description", "category")

_SIGHTING_STATS_SCHEMA = (
    "first_seen timestamp_ntz, last_seen timestamp_ntz, reports bigint"
)
_REPORT_ORDER = "polled_at, poll_id, entry_no"
_TIMESTAMPED_VALUE_TYPE = (
    "struct<polled_at: timestamp_ntz, poll_id: bigint, entry_no: int, value: string>"
)
_SIGHTING_AGG_EXPRS = (
    "min(first_seen) AS first_seen",
    "max(last_seen) AS last_seen",
    "sum(reports) AS reports",
)
_POLL_SCHEMA = "poll_id bigint NOT NULL, polled_at timestamp_ntz NOT NULL"
_WRITER_ID = "polls"


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    latest_details = (F.max(name).alias(name) for name in DETAIL_COLUMNS)
    return sightings.groupBy("icao24", "seen_as").agg(
        *latest_details, *map(F.expr, _SIGHTING_AGG_EXPRS)
    )


# One row per ICAO address and registration, so row size stays bounded when many aircraft share an address.
REGISTER = TableLayout(
    "aircraft_register",
    f"icao24 string NOT NULL, seen_as string, {', '.join(f'{name} {_TIMESTAMPED_VALUE_TYPE}' for name in DETAIL_COLUMNS)}, {_SIGHTING_STATS_SCHEMA}",
    merge=_aggregate_sightings,
)

# New polls from the latest load. They count as merged once that load ID is committed to the register.
PENDING_POLLS = TableLayout("pending_polls", _POLL_SCHEMA)
MERGED_POLLS = TableLayout(
    "merged_polls", _POLL_SCHEMA, partition_by="to_date(polled_at)"
)


def _record_merged_polls(store: Store) -> None:
    """Mark pending polls as merged if their load was committed to the register, including after an interrupted run."""
    load_id = store[MERGED_POLLS].next_load(_WRITER_ID)
    if load_id != store[REGISTER].next_load(_WRITER_ID):
        store[MERGED_POLLS].append(store[PENDING_POLLS].read(), load_id)


def read_register(store: Store) -> DataFrame:
    """Return one row per ICAO address, with the latest known value of each detail column."""
    latest_details = (F.max(name)["value"].alias(name) for name in DETAIL_COLUMNS)
    by_address = store[REGISTER].read().groupBy("icao24")
    return by_address.agg(
        *latest_details,
        *map(F.expr, _SIGHTING_AGG_EXPRS),
        F.count("seen_as").alias("registrations"),
    )
