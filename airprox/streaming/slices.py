"""Incrementally maintain a summary table by recomputing only the time range affected by each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from airprox.functions import clock
from airprox.operators.staging import materialize_with_aggregate
from airprox.sources.store import TableLayout, LoadId, Store

SLICE_DURATION = timedelta(minutes=10)


def time_slice_index(time_col: str) -> str:
    """Return a SQL expression for the index of the time slice containing `time_col`."""
    return clock.slot_index(time_col, SLICE_DURATION)


@dataclass(frozen=True)
class IncrementalSummary:
    """A `result` table derived from a `partials` table by `summarise`. Both are partitioned by slices of `time`.

    Partials are micro-batches pre-aggregated as far as possible while remaining mergeable, for example to one row
    per group and aircraft when the result counts distinct aircraft. A result row may also depend on partials up to
    `looks_back` before its own timestamp. This lookback must not exceed one slice.
    """

    partials: TableLayout
    result: TableLayout
    summarise: Callable[[DataFrame], DataFrame]
    time: str
    looks_back: timedelta = timedelta(0)

    def add(self, partials_df: DataFrame, store: Store, load_id: LoadId) -> None:
        """Merge a micro-batch into the summary. Idempotent, so it is safe to retry after a failure at any point."""
        partials_df, time_range = materialize_with_aggregate(
            partials_df, f"array(min({self.time}), max({self.time}))::array<string>"
        )
        batch_slices = {
            int(index)
            for index in store[self.partials].append(partials_df, load_id).partitions
        }
        if not batch_slices:
            return
        (min_time, max_time), lookback = (
            f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in time_range
        ), clock.interval_literal(self.looks_back)
        affected_slices = batch_slices | {
            index + 1 for index in batch_slices if self.looks_back
        }
        input_df = store[self.partials].read(
            affected_slices | {index - 1 for index in batch_slices if self.looks_back}
        )
        summary_df = self.summarise(
            input_df.filter(
                f"{self.time} BETWEEN {min_time} - {lookback} AND {max_time} + {lookback}"
            )
        )
        range_predicate = f"{self.time} BETWEEN {min_time} AND {max_time} + {lookback}"
        unchanged_df = (
            store[self.result].read(affected_slices).filter(f"NOT ({range_predicate})")
        )
        updated_df = summary_df.filter(
            f"{range_predicate} AND {time_slice_index(self.time)} IN ({', '.join(map(str, affected_slices))})"
        )
        store[self.result].replace_partitions(
            unchanged_df.union(updated_df.select(*unchanged_df.columns)),
            also=affected_slices,
        )
