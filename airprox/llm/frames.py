"""DataFrame helpers shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm.arrays import text_chunk_slices
from airprox.llm.expressions import unique_column_name
from airprox.llm.memory import release_unused

MB = 1 << 20
SAMPLE_HASH_RANGE = 1 << 40


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    with_struct_df = rows.withColumn(temp_col, struct)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, passing each task's texts in chunks of bounded size.

    The UDF is marked nondeterministic only to stop Spark from evaluating it again for a filter on its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch, chunk_bytes)
        )
        release_unused()

    return F.arrow_udf(apply, return_type).asNondeterministic()(text_col)


def bounded_sample(rows: DataFrame, fraction: Column | float, limit: int) -> pa.Table:
    """Sample about `fraction` of the distinct rows, up to `limit`, selected and ordered by content hash."""
    normalised_hash = (
        F.pmod(F.xxhash64(*rows.columns), F.lit(SAMPLE_HASH_RANGE)) / SAMPLE_HASH_RANGE
    )
    return (
        rows.filter(normalised_hash < fraction)
        .distinct()
        .orderBy(normalised_hash)
        .limit(limit)
        .toArrow()
    )
