"""Order-dependent transformations that stay parallel when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.functions import clock

BLOCK_DURATION = timedelta(hours=3)


def _partition_by_clause(*keys: str) -> str:
    return f"PARTITION BY {', '.join(keys) or 'true'}"


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the given SQL sort expressions. Nulls sort lowest.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input partition.
    """
    row_number_sql = f"row_number() OVER ({_partition_by_clause(*keys)} ORDER BY {', '.join(order_by)})"
    return (
        rows.selectExpr("*", f"{row_number_sql} AS place_in_key")
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def explode_time_blocks(
    rows: DataFrame,
    time_col: str,
    lookback: timedelta,
    lookahead: timedelta = timedelta(0),
) -> DataFrame:
    """Replicate each row to its own time `block` and to every block whose `lookback` or `lookahead` covers it."""
    first_block = clock.slot_index(
        f"{time_col} - {clock.interval_literal(lookahead)}", BLOCK_DURATION
    )
    last_block = clock.slot_index(
        f"{time_col} + {clock.interval_literal(lookback)}", BLOCK_DURATION
    )
    return rows.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    overlap: timedelta,
    **window_exprs: str,
) -> DataFrame:
    """Add a column for each window expression, such as `lag`, partitioned by `keys` and ordered by `time_col`.

    Each time block is sorted independently, which spreads a hot key across tasks. Rows near a block boundary are
    replicated to the adjacent block, so each window includes at least all rows within `overlap`. Input that
    already has a `block` column from `explode_time_blocks` is not replicated again.
    """
    exploded = (
        rows
        if "block" in rows.columns
        else explode_time_blocks(rows, time_col, overlap, overlap)
    )
    block_window = f"{_partition_by_clause(*keys, 'block')} ORDER BY {time_col}"
    windowed = exploded.selectExpr(
        "*",
        *(
            f"{expr} OVER ({block_window}) AS {name}"
            for name, expr in window_exprs.items()
        ),
    )
    return windowed.filter(
        f"block = {clock.slot_index(time_col, BLOCK_DURATION)}"
    ).select(*rows.columns, *window_exprs)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    within: timedelta | None = None,
) -> DataFrame:
    """Add a `previous` struct with the `time_col` and `value_cols` of the preceding row for the same key.

    The struct is null if there is no preceding row, or none `within` the given interval. Timestamps must be
    unique per key.
    """
    lag_sql = f"lag(struct({', '.join([time_col, *value_cols])}))"
    if within is not None:
        lagged = with_window_columns(rows, keys, time_col, within, previous=lag_sql)
        is_recent = (
            f"previous.{time_col} >= {time_col} - {clock.interval_literal(within)}"
        )
        return lagged.selectExpr(
            *rows.columns, f"IF({is_recent}, previous, NULL) AS previous"
        )

    # Sort each time block independently, then link the blocks with a window over only their first and last rows.
    block_window = f"OVER ({_partition_by_clause(*keys, 'block')} ORDER BY {time_col})"
    key_window = f"OVER ({_partition_by_clause(*keys)} ORDER BY {time_col})"
    lagged = rows.selectExpr(
        "*", f"{clock.slot_index(time_col, BLOCK_DURATION)} AS block"
    ).selectExpr(
        *rows.columns,
        f"{lag_sql} {block_window} AS previous",
        f"lead({time_col}) {block_window} IS NULL AS ends_block",
    )
    boundary_rows = lagged.filter("previous IS NULL OR ends_block").selectExpr(
        "*", f"{lag_sql} {key_window} AS bridge"
    )
    block_starts = boundary_rows.filter("previous IS NULL").select(
        *rows.columns, "bridge"
    )
    return lagged.filter("previous IS NOT NULL").drop("ends_block").union(block_starts)


def aggregate_slot_spans(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate rows into one span per key and `slot` of length `gap`, with `first_at`, `last_at` and `agg_exprs`.

    Rows in the same slot always share a session, so `with_session` produces the same sessions from the spans as
    from the raw rows. Each key has at most one span per slot, regardless of its row count.
    """
    grouped = rows.groupBy(*keys, F.expr(f"{clock.slot_index(time_col, gap)} AS slot"))
    return grouped.agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *agg_exprs
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add `session_start` to [`first_at`, `last_at`] spans. Inactivity longer than `gap` starts a new session."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("first_at") - max_previous_end > F.lit(gap), F.lit(True)
    )
    flagged = spans.withColumn(
        "session_start", F.when(is_new_session, F.col("first_at"))
    )
    return flagged.withColumn("session_start", F.max("session_start").over(window))
