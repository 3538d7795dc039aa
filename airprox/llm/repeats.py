"""Exact substring deduplication with suffix arrays: remove every passage that occurs in an earlier document.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the smallest hash of its shorter
substrings, so identical windows have the same anchor, and adjacent windows usually do too. A fragment is the text
covered by a run of windows with one anchor. Suffixes are partitioned by anchor so each suffix array fits in a task:

1. Shuffle only the anchors to find those in multiple documents. Fragments with other anchors contain no repeats.
2. Shuffle the fragments of shared anchors into buckets. Each bucket's suffix array and LCP array identify
   the earliest document containing each window.
3. Join the spans to remove back to their documents.

Anchors that occur in very many documents are hot keys, flagged `crowded`. Their fragments are partitioned by window
instead, and each batch emits a distinct fragment only for its earliest document, so frequent passages cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm import arrays
from airprox.llm.expressions import let, unique_column_name
from airprox.llm.frames import MB
from airprox.llm.memory import with_memory_release
from airprox.llm.parcels import PACKED_RECORDS_SCHEMA, pack_records, apply_per_bucket
from airprox.llm.suffix_array import suffix_lengths, lcp_array, suffix_array
from airprox.operators.staging import materialize_with_aggregate

MIN_BYTES = 50
PORTION_BYTES = 8 * MB
CACHED_BYTES = 1 << 15
TEXT_BYTES_PER_BUCKET = 8 * MB
FRAGMENTS_PER_BUCKET = 32_768
CROWD_IN_BATCH = 16
CROWD_IN_CORPUS = 4096
NO_DOCUMENT = np.iinfo(np.int64).max

OCCURRENCE_DTYPE = np.dtype(
    [("doc", "<i8"), ("number", "<u4"), ("crowded", "?"), ("anchor", "<u4")]
)
# `version` is a checksum of the text, used to distinguish rows with the same id.
SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("version", "<u4"), ("start", "<i4"), ("end", "<i4")]
)
SHARED_WINDOWS_SCHEMA = "doc_id long, numbers array<int>, crowded array<boolean>"
MATCHED_SPANS_SCHEMA = (
    "doc_id long, found array<struct<version: long, start: int, end: int>>"
)


def _hash_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (arrays.mix64(keys.astype(np.uint64)) >> 32) % num_buckets


def _min_doc_per_group(
    group_ids: np.ndarray, num_groups: int, docs: np.ndarray
) -> np.ndarray:
    min_docs = np.full(num_groups, NO_DOCUMENT)
    np.minimum.at(min_docs, group_ids, np.ascontiguousarray(docs))
    return min_docs


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort records that have the `SPAN_DTYPE` fields and merge adjacent or overlapping spans within each text."""
    spans = spans[np.lexsort((spans["start"], spans["version"], spans["doc"]))]
    text_offsets = (
        arrays.sizes_to_group_ids(
            np.diff(arrays.find_run_offsets(spans["doc"], spans["version"]))
        )
        << 32
    )
    running_max_end = np.maximum.accumulate(text_offsets + spans["end"])
    group_starts = np.flatnonzero(
        text_offsets + spans["start"] > np.append(-1, running_max_end[:-1])
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the repeat search, for windows of `length` bytes."""

    length: int
    anchor_buckets: int

    @property
    def anchor_bytes(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def run_windows(self) -> int:
        return self.length - self.anchor_bytes + 1

    @property
    def fragment(self) -> np.dtype:
        """`SPAN_DTYPE` plus the span's bytes, each incremented and zero-padded. An empty body marks a known repeat."""
        return np.dtype(
            [
                *SPAN_DTYPE.descr,
                ("body", "u1", 8 * math.ceil((self.length + self.run_windows) / 8)),
            ]
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and anchors of windows whose anchor differs from the previous window's."""
        positions = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for block_start in range(0, len(data) - self.length + 1, CACHED_BYTES):
            block = data[block_start : block_start + CACHED_BYTES + self.length]
            words = (
                np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
                * arrays.GOLDEN_GAMMA
            )
            words ^= words >> 29
            hashes = np.zeros(len(block) - self.anchor_bytes + 1, np.uint64)
            for offset in range(0, self.anchor_bytes, 8):
                hashes += words[offset : offset + len(hashes)]
                hashes *= arrays.GOLDEN_GAMMA
            covered = 1
            while covered < self.run_windows:
                step = min(covered, self.run_windows - covered)
                hashes = np.minimum(hashes[:-step], hashes[step:])
                covered = covered + step
            changes = np.flatnonzero(
                np.append(block_start == 0, hashes[1:] != hashes[:-1])
            )
            positions.append(block_start + changes)
            anchors.append(hashes[changes])
        return np.concatenate(positions), np.concatenate(anchors)

    def _runs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the fragment count per text, and each fragment's start offset, window count and anchor, in order."""
        changes, anchors = self._anchor_changes(data)
        text_starts = bounds[:-1]
        window_limits = bounds[1:] - self.length + 1
        first_runs = np.searchsorted(changes, text_starts, "right") - 1
        run_counts = np.where(
            text_starts < window_limits,
            np.searchsorted(changes, window_limits) - first_runs,
            0,
        )
        text_idx = arrays.sizes_to_group_ids(run_counts)
        run_idx = arrays.concat_ranges(first_runs, run_counts)
        starts = np.maximum(changes[run_idx], text_starts[text_idx])
        stops = np.minimum(
            np.append(changes, len(data))[run_idx + 1], window_limits[text_idx]
        )

        # Periodic text can keep the same anchor indefinitely, so split long runs.
        split_counts = -((starts - stops) // self.run_windows)
        parent_idx = arrays.sizes_to_group_ids(split_counts)
        starts = (
            starts[parent_idx]
            + arrays.concat_ranges(0, split_counts) * self.run_windows
        )
        window_counts = np.minimum(stops[parent_idx] - starts, self.run_windows)
        return (
            np.bincount(text_idx[parent_idx], minlength=len(text_starts)),
            starts,
            window_counts,
            anchors[run_idx[parent_idx]],
        )

    def send_anchors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        fragment_counts, _, _, anchors = self._runs(
            *arrays.flatten_bytes(batch["text"])
        )
        docs = np.repeat(batch["doc_id"].to_numpy(), fragment_counts)
        distinct, group_ids = arrays.dictionary_encode(anchors)
        frequent_idx = np.flatnonzero(
            np.bincount(group_ids)[group_ids] > CROWD_IN_BATCH
        )
        frequent_idx = frequent_idx[np.argsort(group_ids[frequent_idx], kind="stable")]
        first_per_doc = frequent_idx[
            arrays.find_run_offsets(group_ids[frequent_idx], docs[frequent_idx])[:-1]
        ]
        is_hot = (
            np.bincount(group_ids[first_per_doc], minlength=len(distinct))
            > CROWD_IN_BATCH
        )[group_ids]

        # One occurrence marks the anchor as hot in its bucket. The rest need no lookup, so their keys can be salted.
        is_salted = is_hot.copy()
        is_salted[
            frequent_idx[arrays.find_run_offsets(group_ids[frequent_idx])[:-1]]
        ] = False
        occurrences = np.empty(len(docs), OCCURRENCE_DTYPE)
        occurrences["doc"], occurrences["number"], occurrences["crowded"] = (
            docs,
            arrays.concat_ranges(0, fragment_counts),
            is_hot,
        )
        occurrences["anchor"] = np.where(
            is_salted, 0, arrays.mix64(anchors).astype(np.uint32) | 1
        )
        return pack_records(
            occurrences,
            _hash_bucket(
                anchors + (docs * is_salted).astype(np.uint64), self.anchor_buckets
            ),
        )

    def answer_anchors(self, occurrences: np.ndarray) -> pa.RecordBatch:
        """Return the occurrences of anchors shared across documents. Hash collisions only cause extra work."""
        distinct, group_ids = arrays.dictionary_encode(
            np.ascontiguousarray(occurrences["anchor"])
        )
        is_later = (
            occurrences["doc"]
            > _min_doc_per_group(group_ids, len(distinct), occurrences["doc"])[
                group_ids
            ]
        )
        later_counts = np.bincount(group_ids[is_later], minlength=len(distinct))
        is_hot = later_counts > CROWD_IN_CORPUS
        is_hot[group_ids[occurrences["crowded"]]] = True
        occurrences["crowded"], occurrences["anchor"] = is_hot[group_ids], 0
        shared = occurrences[(is_hot | (later_counts > 0))[group_ids]]
        return pack_records(shared, _hash_bucket(shared["doc"], self.anchor_buckets))

    @staticmethod
    def list_shared(occurrences: np.ndarray) -> pa.RecordBatch:
        ordered = occurrences[np.argsort(occurrences["doc"])]
        bounds = arrays.find_run_offsets(ordered["doc"])
        columns = ordered["number"].astype(np.int32), ordered["crowded"]
        list_arrays = (pa.ListArray.from_arrays(bounds, values) for values in columns)
        return pa.record_batch(
            [ordered["doc"][bounds[:-1]], *list_arrays],
            ["doc_id", "numbers", "crowded"],
        )

    def send_fragments(self, batch: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
        batch = batch.filter(batch["numbers"].is_valid())
        data, bounds = arrays.flatten_bytes(batch["text"])
        fragment_counts, starts, window_counts, anchors = self._runs(data, bounds)
        text_idx = arrays.sizes_to_group_ids(
            batch["numbers"].value_lengths().to_numpy()
        )
        fragment_idx, is_hot = (
            batch[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("numbers", "crowded")
        )
        # Rows with the same id also receive each other's fragment indices. Emitting an extra fragment is harmless.
        in_range = fragment_idx < fragment_counts[text_idx]
        text_idx, is_hot, run_idx = (
            text_idx[in_range],
            is_hot[in_range],
            (arrays.sizes_to_offsets(fragment_counts)[text_idx] + fragment_idx)[
                in_range
            ],
        )
        (width,) = self.fragment["body"].shape
        bodies = np.lib.stride_tricks.sliding_window_view(
            np.append(data + 1, np.zeros(width, np.uint8)), width
        )
        masks = np.tri(width + 1, width, -1, np.uint8)

        def build_fragments(
            text: np.ndarray, starts: np.ndarray, size: np.ndarray | int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the fragments and a mask of those that also occur in an earlier document of this batch."""
            fragments = np.empty(len(text), self.fragment)
            fragments["doc"], fragments["version"] = (
                batch[name].to_numpy()[text] for name in ("doc_id", "version")
            )
            fragments["start"], fragments["end"] = (
                starts - bounds[text],
                starts - bounds[text] + size,
            )
            fragments["body"] = bodies[starts] * masks[size]
            _, group_ids, min_docs = self._distinct(fragments)
            return fragments, fragments["doc"] > min_docs[group_ids]

        full_fragments, is_repeat = build_fragments(
            text_idx, starts[run_idx], window_counts[run_idx] + self.length - 1
        )
        needs_split = is_hot & ~is_repeat
        keep_whole = ~is_hot & ~is_repeat
        split_counts = window_counts[run_idx[needs_split]]
        window_starts = arrays.concat_ranges(starts[run_idx[needs_split]], split_counts)
        windows, is_repeat_window = build_fragments(
            np.repeat(text_idx[needs_split], split_counts), window_starts, self.length
        )
        known_repeats = _merge_spans(
            np.concatenate([full_fragments[is_repeat], windows[is_repeat_window]])
        )
        known_repeats["body"], windows = 0, windows[~is_repeat_window]
        content_hashes = np.zeros(len(windows), np.uint64)
        for word in np.ascontiguousarray(windows["body"]).view(np.uint64).T:
            content_hashes = arrays.mix64(content_hashes + word)
        keys = np.concatenate(
            [
                anchors[run_idx[keep_whole]],
                content_hashes,
                known_repeats["doc"].astype(np.uint64),
            ]
        )
        return pack_records(
            np.concatenate([full_fragments[keep_whole], windows, known_repeats]),
            _hash_bucket(keys, num_buckets),
        )

    @staticmethod
    def _distinct(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct bodies, each fragment's index into them, and the smallest document id per body."""
        count, width = fragments["body"].shape
        distinct, group_ids = arrays.dictionary_encode(
            arrays.split_bytes(
                fragments["body"].flatten(), np.arange(count + 1) * width
            )
        )
        bodies = arrays.flatten_bytes(distinct)[0].reshape(-1, width)
        return (
            bodies,
            group_ids,
            _min_doc_per_group(group_ids, len(bodies), fragments["doc"]),
        )

    def find_repeats(self, fragments: np.ndarray) -> pa.RecordBatch:
        is_known_repeat = fragments["body"][:, 0] == 0
        spans = fragments[list(SPAN_DTYPE.names)].astype(SPAN_DTYPE)
        fragments = fragments[~is_known_repeat]
        bodies, group_ids, min_doc_by_body = self._distinct(fragments)
        sizes = np.count_nonzero(bodies, axis=1) + 1
        text = bodies[np.arange(bodies.shape[1]) < sizes[:, None]]

        suffixes = suffix_array(text)
        suffixes = suffixes[suffix_lengths(text)[suffixes] >= self.length]
        is_new_prefix = lcp_array(text, suffixes) < self.length
        body_idx = arrays.sizes_to_group_ids(sizes)[suffixes]
        min_doc_by_prefix = np.minimum.reduceat(
            min_doc_by_body[body_idx], np.flatnonzero(is_new_prefix)
        )
        min_doc_by_window = np.full((len(bodies), self.run_windows), NO_DOCUMENT)
        min_doc_by_window[
            body_idx, suffixes - arrays.sizes_to_offsets(sizes)[body_idx]
        ] = min_doc_by_prefix[np.cumsum(is_new_prefix) - 1]

        # All windows of a fragment overlap, so its repeated windows form a single span.
        is_repeat = min_doc_by_window[group_ids] < fragments["doc"][:, None]
        candidate_spans = spans[~is_known_repeat]
        candidate_spans["end"] = (
            candidate_spans["start"]
            + self.run_windows
            - 1
            - is_repeat[:, ::-1].argmax(axis=1)
            + self.length
        )
        candidate_spans["start"] += is_repeat.argmax(axis=1)
        spans = np.concatenate(
            [spans[is_known_repeat], candidate_spans[is_repeat.any(axis=1)]]
        )
        return pack_records(spans, _hash_bucket(spans["doc"], self.anchor_buckets))

    @staticmethod
    def list_spans(spans: np.ndarray) -> pa.RecordBatch:
        merged = _merge_spans(spans)
        bounds = arrays.find_run_offsets(merged["doc"])
        fields = [
            merged["version"].astype(np.int64),
            merged["start"].copy(),
            merged["end"].copy(),
        ]
        spans_per_doc = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(fields, SPAN_DTYPE.names[1:])
        )
        return pa.record_batch(
            [merged["doc"][bounds[:-1]], spans_per_doc], ["doc_id", "found"]
        )


def _emit_shuffle_blocks(rows: DataFrame, emit_fn) -> DataFrame:
    """Emit shuffle blocks per chunk of rows. Output depends on the chunking, so sort to keep retries deterministic."""

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            emit_fn(batch[row_slice])
            for batch in batches
            for row_slice in arrays.text_chunk_slices(batch["text"], PORTION_BYTES)
        )

    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        with_memory_release(emit_chunks), PACKED_RECORDS_SCHEMA
    )


def _with_spans(docs: DataFrame, name: str, min_bytes: int) -> DataFrame:
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    doc_id = F.col("doc_id").cast("long")
    temp_col = unique_column_name(docs, "joined")
    texts_df = docs.select(doc_id, "text").dropna()
    min_buckets = docs.sparkSession.sparkContext.defaultParallelism
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    search = _RepeatSearch(
        min_bytes, max(min_buckets, math.ceil(corpus_bytes / TEXT_BYTES_PER_BUCKET))
    )

    occurrences_df = apply_per_bucket(
        _emit_shuffle_blocks(texts_df, search.send_anchors),
        OCCURRENCE_DTYPE,
        search.answer_anchors,
    )
    shared_df, num_fragments = materialize_with_aggregate(
        apply_per_bucket(
            occurrences_df, OCCURRENCE_DTYPE, search.list_shared, SHARED_WINDOWS_SCHEMA
        ),
        "sum(size(numbers))",
    )
    num_buckets = max(
        min_buckets, math.ceil((num_fragments or 0) / FRAGMENTS_PER_BUCKET)
    )

    # Both joins read the same rows and columns of the documents, so Spark reuses a single shuffle exchange.
    lookup_df = shared_df.select(
        "doc_id", F.struct("numbers", "crowded").alias(temp_col)
    )
    candidates_df = docs.join(lookup_df, "doc_id", "left").select(
        doc_id,
        "text",
        f"{temp_col}.*",
        F.crc32("text").alias("version"),
        F.struct(
            *(F.col(f"`{col_name}`") for col_name in docs.drop("text").columns)
        ).alias("unread"),
    )
    fragments_df = _emit_shuffle_blocks(
        candidates_df, lambda batch: search.send_fragments(batch, num_buckets)
    )
    spans_df = apply_per_bucket(
        apply_per_bucket(fragments_df, search.fragment, search.find_repeats),
        SPAN_DTYPE,
        search.list_spans,
        MATCHED_SPANS_SCHEMA,
    )

    row_spans = let(
        F.crc32("text"),
        lambda version: F.filter(temp_col, lambda span: span.version == version),
    )
    repeats = F.transform(
        row_spans,
        lambda span: F.struct(span.start.alias("start"), span.end.alias("end")),
    )
    joined_df = docs.join(
        spans_df.withColumnRenamed("found", temp_col), "doc_id", "left"
    )
    return joined_df.withColumn(name, F.coalesce(repeats, F.array())).drop(temp_col)


def with_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add `repeats`: the maximal UTF-8 byte spans (`start`, exclusive `end`) duplicated from earlier documents.

    A byte is in a span if it lies in a substring of `min_bytes` that also occurs in a text with a smaller `doc_id`.
    Repeats within one text, or between rows with the same id, are ignored. Null texts have no repeats, and rows
    with a null id are excluded from the comparison.
    """
    return _with_spans(docs, "repeats", min_bytes)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes outside the sorted spans, which may split a character. Null text is treated as empty."""

    def concat_gaps(data: Column, spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        stops = F.array_append(spans["start"], F.octet_length(data))
        gaps = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(gaps, "").cast("binary")

    return let(
        F.coalesce(text, F.lit("")).cast("binary"),
        lambda data: let(spans, lambda row_spans: concat_gaps(data, row_spans)),
    )


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    """Expand a byte span to the enclosing UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * step)
        return F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
        )[0]

    return F.struct(
        find_boundary(span.start, -1).alias("start"),
        find_boundary(span.end, 1).alias("end"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every character that overlaps a repeated span from `text`. No rows are dropped."""
    text = F.col("text")
    repeats_col = unique_column_name(docs, "repeats")
    spans = let(
        text.cast("binary"),
        lambda data: F.transform(
            repeats_col, lambda span: _align_to_char_boundaries(data, span)
        ),
    )
    deduplicated_text = F.when(
        F.size(repeats_col) > 0, bytes_outside_spans(text, spans).cast("string")
    ).otherwise(text)
    return (
        _with_spans(docs, repeats_col, min_bytes)
        .withColumn("text", deduplicated_text)
        .drop(repeats_col)
    )
