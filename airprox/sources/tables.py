"""Readers for a data directory with one Parquet file or subdirectory per input table."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airprox import schemas
from airprox.functions import clock
from airprox.sources.files import Folder
from airprox.sources.topics import stream_parquet

SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "flight_plans": schemas.FLIGHT_PLANS,
    "position_messages": schemas.POSITION_MESSAGES,
    "feed_polls": schemas.FEED_POLLS,
    "restricted_airspace": schemas.ZONES,
    "country_borders": schemas.BORDERS,
    "zone_reports": schemas.ZONE_REPORTS,
    "country_bounds": schemas.COUNTRY_BOUNDS,
    "border_files": schemas.BORDER_FILES,
    "name_overrides": schemas.NAME_OVERRIDES,
    "region_aliases": schemas.REGION_ALIASES,
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an input table with its declared schema, as Parquet or, if the path ends in `.csv`, as CSV with a header."""
    reader = spark.read.schema(SCHEMAS[name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)


class Daily(Protocol):
    """A date-partitioned source of positions: a stored table or a `FlightFolder`."""

    def partitions(self) -> list[str]: ...

    def read(self, partitions: Iterable[str]) -> DataFrame: ...


class FlightFolder:
    """A table of positions. Subdirectories like `date=2025-01-31` are assumed to be date partitions of `created_at`.

    An unpartitioned table may contain any date, so it is treated as a single partition that is never pruned by age.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = read_table(spark, "flights", path)
        matches = (
            re.fullmatch(r"(\w+)=(\d{4}-\d\d-\d\d)", name)
            for name in Folder(spark, path).names_in("")
        )
        self._days = {match[2]: match[1] for match in matches if match}

    def partitions(self) -> list[str]:
        return sorted(self._days) or [str(date.max)]

    def read(self, partitions: Iterable[str]) -> DataFrame:
        partition_filter = (
            F.col(min(self._days.values())).isin(*map(date.fromisoformat, partitions))
            if self._days
            else "true"
        )
        return self._rows.filter(partition_filter).select(
            *StructType.fromDDL(schemas.FLIGHTS).names
        )


def latest_batch_time(flights: Daily) -> datetime | None:
    """Return the latest batch time, or None if there are no rows. The scan stops at the latest non-empty partition."""
    times = (
        flights.read([day]).agg(F.max("created_at")).first()[0]
        for day in reversed(flights.partitions())
    )
    return next(filter(None, times), None)


def read_recent_days(
    flights: Daily, lookback: timedelta, now: datetime | None = None
) -> tuple[DataFrame, datetime]:
    """Read the date partitions from `now - lookback` onward. Also return `now`, which defaults to `latest_batch_time`."""
    now = clock.to_naive_utc(now) if now else latest_batch_time(flights) or datetime.max
    return (
        flights.read(
            day for day in flights.partitions() if day >= str((now - lookback).date())
        ),
        now,
    )


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<table>.parquet` with the table's declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
