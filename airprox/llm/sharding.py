"""Hilbert curve sharding over multiple metadata columns, using only built-in Spark functions.

Rows that are close on the curve are close in every dimension. Each contiguous curve segment therefore covers a narrow
range of every column, so a reader filtering on any of them can skip most shards.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm.expressions import count_below, sorted_array_constant
from airprox.operators.staging import run_concurrently, materialize

BITS_PER_DIMENSION = 8
# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
ROW_BITS = 33


def _ranked(rows: DataFrame, *sort_cols: str) -> tuple[DataFrame, int]:
    """Return the sorted rows with a consecutive zero-based `rank`, and the row count.

    Ties are broken by input partition id, so that a heavily skewed value is spread over many tasks.
    """
    salted_df = rows.withColumn("origin", F.spark_partition_id())
    sorted_df = (
        salted_df.repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols, "origin")
        .drop("origin")
    )
    materialized_df = materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", ROW_BITS).cast("int")
    local_rank = F.col("rank").bitwiseAND((1 << ROW_BITS) - 1)
    counts = dict(materialized_df.groupBy(partition_id).count().collect())
    cumulative_counts = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    offsets = F.from_json(F.lit(json.dumps(cumulative_counts)), "array<long>")
    return (
        materialized_df.withColumn("rank", offsets[partition_id] + local_rank),
        cumulative_counts[-1],
    )


def _cell(values: DataFrame, axis: str, bits: int) -> Column:
    """Bin a column of any orderable type into `2 ** bits` buckets by exact quantiles. Nulls go to the first bucket."""
    num_buckets = 1 << bits
    ranked_df, num_rows = _ranked(
        values.select(axis).filter(F.col(axis).isNotNull()), axis
    )
    is_boundary = F.expr(
        f"rank * {num_buckets} div {num_rows or 1} < (rank + 1) * {num_buckets} div {num_rows or 1}"
    )
    boundaries_below = count_below(
        sorted_array_constant(ranked_df.filter(is_boundary).select(axis)),
        F.col(axis),
        num_buckets,
    )
    return F.floor(boundaries_below * (num_buckets / min(num_buckets, num_rows or 1)))


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates of `bits` bits with their Hilbert `curve_index`, using Skilling's transform."""
    first_axis = F.col(axes[0])
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = F.getbit(axis, F.lit(level)) == 1
            swap_mask = F.when(is_set, 0).otherwise(
                first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                F.when(is_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: F.col(axis).bitwiseXOR(swap_mask), axes[0]: new_first_axis}
            )
    bit_exprs = [
        f"shiftleft(bigint(getbit({axis}, {level})), {level * len(axes) + bit_offset})"
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    ]
    gray_code_df = df.withColumn("curve_index", F.expr(" | ".join(bit_exprs))).drop(
        *axes
    )
    decode_exprs = (
        F.expr(f"curve_index ^ shiftright(curve_index, {1 << step})")
        for step in range(len(bit_exprs).bit_length())
    )
    return reduce(
        lambda rows, expr: rows.withColumn("curve_index", expr),
        decode_exprs,
        gray_code_df,
    )


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreak_col: str = "doc_id",
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add and sort by `curve_index`, `shard` (zero-based) and `slot` (zero-based row number within the shard).

    Shards are contiguous curve segments whose row counts differ by at most one; with fewer rows than shards, some
    are empty. Rows in the same grid cell are ordered by `tiebreak_col`, nulls first, and may be split across shards,
    as may duplicate rows. All columns are shuffled once, so drop any that the shards do not need beforehand.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard, and the dimensions must take 1 to 63 bits together"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    payload = F.struct(
        *(rows[name] for name in rows.drop("curve_index", "shard", "slot").columns)
    )
    keyed_df = rows.select(payload, tiebreak_col, *dimensions).toDF(
        "carried", "tiebreak", *axes
    )
    axes_df = materialize(keyed_df.select(*axes))
    bucket_cols = run_concurrently(
        rows.sparkSession, *(partial(_cell, axes_df, axis, bits) for axis in axes)
    )
    indexed_df = with_hilbert_index(
        keyed_df.withColumns(dict(zip(axes, bucket_cols))), axes, bits
    )
    ranked_df, num_rows = _ranked(indexed_df, "curve_index", "tiebreak")
    shard_expr = f"(rank * {num_shards} div {num_rows or 1})"
    first_rank_expr = f"({shard_expr} * {num_rows} + {num_shards - 1}) div {num_shards}"
    return ranked_df.selectExpr(
        "carried.*",
        "curve_index",
        f"int({shard_expr}) AS shard",
        f"rank - {first_rank_expr} AS slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new `path`, with no extra shuffle. Each file holds consecutive slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: the `rows` count and each dimension's `min_*` and `max_*`."""
    min_max_exprs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *min_max_exprs)
