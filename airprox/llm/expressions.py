"""Expression and join helpers that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sorted_array_constant(df: DataFrame) -> Column:
    """Collect the non-null values of a single-column DataFrame of bounded size into a sorted constant array."""
    (field,) = df.schema
    values_json = df.agg(F.to_json(F.sort_array(F.collect_list(df[0])))).first()[0]
    return F.from_json(F.lit(values_json), ArrayType(field.dataType))


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count items less than `value` by binary search in a sorted array of up to `max_size` items. Null counts as 0."""
    strides = F.lit(
        [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def skew_join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, join_key: str
) -> DataFrame:
    """Join `rows` to an aggregate on `join_key` so that Spark can split skewed partitions.

    Spark skips skew join optimisation when a join reuses the aggregate's partitioning. A second key prevents reuse.
    """
    hash_key = unique_column_name(rows, "second_key")
    return (
        rows.withColumn(hash_key, F.hash(join_key))
        .join(aggregate_df.withColumn(hash_key, F.hash(join_key)), [join_key, hash_key])
        .drop(hash_key)
    )
