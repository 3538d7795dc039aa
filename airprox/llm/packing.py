"""Pack documents into training sequences using online sum-of-squares bin packing.

A document is split only if it exceeds the sequence length. Each piece is assigned, in arrival order, to the fill level
that minimizes the sum of squared counts of open sequences per level. This keeps a sequence open at almost every level,
so most later pieces can fill one exactly. Partitions of bounded size are packed independently.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.llm.byte_bpe import ByteBpe
from airprox.llm.expressions import unique_column_name
from airprox.llm.frames import MB, apply_text_udf, with_struct_fields
from airprox.llm.token_ids import TOKEN_ID_DTYPE
from airprox.llm.words import Chunks

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_PARTITION = 16_384
TEXT_BYTES_PER_PARTITION = 64 * MB
PORTION_BYTES = 8 * MB


def tokenize(docs: DataFrame, tokenizer_path: str | Path, eos_id: int) -> DataFrame:
    """Add a binary `ids` column with the token ids of the full `text`, then `eos_id`. Null text is treated as empty.

    Each distinct word in a batch is encoded once, which gives the same ids as encoding the texts directly.
    """
    tokenizer = ByteBpe.load(tokenizer_path)
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = Chunks.of(texts)
            yield from chunks.joined(tokenizer.encode(chunks.distinct))

    return docs.withColumn(
        "ids",
        F.concat(
            apply_text_udf(encode, "text", "binary", PORTION_BYTES), F.lit(eos_bytes)
        ),
    )


def split_into_pieces(
    tokenized_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each document into pieces of `capacity` tokens, plus one for any remainder.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and the piece's `ids`.
    """
    stride = capacity * TOKEN_ID_DTYPE.itemsize
    slices_expr = f"transform(sequence(0, octet_length(ids) - 1, {stride}), at -> substring(ids, at + 1, {stride}))"
    pieces_df = tokenized_df.filter("octet_length(ids) > 0").selectExpr(
        "doc_id",
        f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} AS doc_tokens",
        f"posexplode({slices_expr}) AS (number, piece)",
    )
    return pieces_df.selectExpr(
        "doc_id",
        f"number * {capacity}L AS start",
        f"octet_length(piece) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "doc_tokens",
        "piece AS ids",
    )


def estimate_num_partitions(
    docs: DataFrame,
    lane_documents: int = DOCUMENTS_PER_PARTITION,
    lane_bytes: int = TEXT_BYTES_PER_PARTITION,
) -> int:
    """Estimate the partition count for at most about `lane_documents` rows and `lane_bytes` of text per partition.

    Returns at least 1. Each partition ends with a few hundred open sequences, so larger partitions reduce padding
    at the cost of larger tasks.
    """
    num_docs, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(
        1,
        math.ceil(num_docs / lane_documents),
        math.ceil((text_bytes or 0) / lane_bytes),
    )


class PartitionPacker:
    """Online bin packer for one partition. `open_at[level]` counts the open sequences at that fill level."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.open_at = np.zeros(capacity + 1, np.int64)
        self._waiting = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and offset. Ties go to the fullest sequence."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {self.capacity}"
            )
        # Change in the sum of squares from adding the piece at each level. Empty and full sequences are not counted.
        source_counts = self.open_at[: self.capacity - length + 1]
        cost_deltas = 2 * (self.open_at[length:] - source_counts + 1)
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        level = len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())
        if level:
            sequence_idx = self._waiting[level].pop()
            self.open_at[level] -= 1
        else:
            sequence_idx, self.opened = self.opened, self.opened + 1
        if level + length < self.capacity:
            self._waiting[level + length].append(sequence_idx)
            self.open_at[level + length] += 1
        return sequence_idx, level


def place(
    pieces_df: DataFrame, num_partitions: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` within that sequence. Sequence ids are unique but not consecutive.

    A row hash determines the partition and sort order, so task retries produce the same packing. Duplicate rows and
    rows with a null id are packed like any other; the hash is salted with the input partition id so that duplicates
    do not skew one partition. Each partition runs as one task, regardless of the session's shuffle partition count.
    Pieces are streamed, and only the open sequences are held in memory.
    """

    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_partition_id = packer = None
        for partition_ids, lengths in batches:
            sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
            for row, (partition_id, length) in enumerate(
                zip(partition_ids.to_pylist(), lengths.to_pylist())
            ):
                if partition_id != current_partition_id:
                    current_partition_id = partition_id
                    packer = PartitionPacker(capacity)
                sequence_idx, offsets[row] = packer.place(length)
                sequence_ids[row] = sequence_idx * num_partitions + partition_id
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    sort_col = unique_column_name(pieces_df, "turn")
    partition_col = unique_column_name(pieces_df, "lane")
    keyed_df = pieces_df.withColumn(sort_col, F.xxhash64("*"))
    keyed_df = keyed_df.withColumn(
        partition_col,
        F.pmod(
            F.xxhash64(sort_col, F.spark_partition_id()), F.lit(num_partitions)
        ).cast("int"),
    )
    sorted_df = keyed_df.repartitionById(
        num_partitions, partition_col
    ).sortWithinPartitions(partition_col, sort_col)
    # The result depends on row order, which Spark preserves only if the UDF is marked nondeterministic.
    pack_udf = F.arrow_udf(pack, "sequence_id long, offset long").asNondeterministic()
    return with_struct_fields(sorted_df, pack_udf(partition_col, "length")).drop(
        sort_col, partition_col
    )


def build_sequences(
    assigned_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id`: `ids` padded to `capacity`, `n_tokens` before padding and piece `offsets`."""
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
