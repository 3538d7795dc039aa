"""Daily HyperLogLog sketches of the aircraft inside or near each zone, mergeable over any date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import classes
from airprox.sources.store import TableLayout, Store

# 2 ** 14 HyperLogLog registers: 8 KB at most, with a standard error of 0.8 percent.
SKETCH_BITS = 14

SKETCHES = TableLayout(
    "zone_aircraft_sketches",
    "restricted_zone string NOT NULL, flight_date date NOT NULL, pairs bigint, sketch binary",
    partition_by="flight_date",
)


def store_sketches(pairs: DataFrame, store: Store) -> None:
    """Build sketches from complete days of `risk_pairs` and overwrite those date partitions."""
    nearby_pairs = pairs.filter(F.col("zone_status").isin(classes.INSIDE, classes.NEAR))
    # Hash the address first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), SKETCH_BITS).alias("sketch")
    by_zone_and_date = nearby_pairs.groupBy(
        "restricted_zone", F.to_date("created_at").alias("flight_date")
    )
    store[SKETCHES].replace_partitions(
        by_zone_and_date.agg(F.count("*").alias("pairs"), sketch)
    )


def estimate_aircraft(
    store: Store, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate distinct aircraft per zone and day. Rows with a null `flight_date` roll up the inclusive date range."""
    partitions = [
        day
        for day in store[SKETCHES].partitions()
        if start_date <= date.fromisoformat(day) <= end_date
    ]
    keys = ["restricted_zone", "flight_date"]
    return (
        store[SKETCHES]
        .read(partitions)
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
        )
    )
