"""Queries that apply the retention policies to a copy of the stored positions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.jobs import retention, snapshot
from airprox.operators.staging import materialize
from airprox.plans.inputs import Inputs
from airprox.sources.layouts import FLIGHTS, SNAPSHOT
from airprox.sources.store import Store
from airprox.sources.tables import latest_batch_time


def _copy_to_store(flights: DataFrame) -> Store:
    store = Store.scratch(flights.sparkSession)
    store[FLIGHTS].replace(flights)
    return store


def flights_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all positions except those in the latest batch."""
    store = _copy_to_store(Inputs(spark, data_dir).flights)
    retention.purge_flights(store)
    return store[FLIGHTS].read()


def flights_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop daily partitions that have expired as of the latest batch, and count rows per partition before and after."""
    flights = Inputs(spark, data_dir).flights
    store = _copy_to_store(flights)
    expired_dates = retention.expire_flights(
        store, now=latest_batch_time(store[FLIGHTS]) or datetime.max
    )
    before_df = flights.select("created_at")
    after_df = store[FLIGHTS].read().select("created_at")
    combined_df = before_df.withColumn("remains", F.lit(False)).union(
        after_df.withColumn("remains", F.lit(True))
    )
    daily_counts = combined_df.groupBy(
        F.to_date("created_at").alias("partition_date")
    ).agg(
        F.count_if(~F.col("remains")).alias("rows_before"),
        F.count_if("remains").alias("rows_after"),
    )
    is_expired = F.col("partition_date").isin(expired_dates).alias("expired")
    return daily_counts.select(
        "partition_date", "rows_before", is_expired, "rows_after"
    )


def store_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, expire and purge positions, reclaiming storage and comparing live and stored row counts after each stage."""
    inputs = Inputs(spark, data_dir)
    store = _copy_to_store(inputs.flights)
    index = inputs.zone_index()

    def finalize_stage(stage: str) -> DataFrame:
        snapshot.rebuild_snapshot(store[FLIGHTS], index, store)
        retention.reclaim_space(store)
        table_stats = (
            store[layout]
            .read()
            .agg(
                F.count("*").alias("live_rows"), F.min("created_at").alias("oldest_at")
            )
            .withColumn(
                "space",
                retention.space_used(store, layout).select(F.struct("*")).scalar(),
            )
            .selectExpr(
                f"'{stage}' AS stage",
                f"'{table_name}' AS table_name",
                "live_rows",
                "oldest_at",
                "space.*",
            )
            for table_name, layout in {"flights": FLIGHTS, "snapshot": SNAPSHOT}.items()
        )
        return materialize(reduce(DataFrame.union, table_stats))

    stats_after_load = finalize_stage("loaded")
    retention.expire_flights(
        store, now=latest_batch_time(store[FLIGHTS]) or datetime.max
    )
    stats_after_expiry = finalize_stage("expired")
    retention.purge_flights(store)
    return stats_after_load.union(stats_after_expiry).union(finalize_stage("purged"))
