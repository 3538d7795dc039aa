"""SentencePiece encoding, backed by a lookup table of distinct chunks, and decoding.

If no piece crosses a word boundary, a text's token ids are the concatenated ids of its marker-prefixed words (chunks).
Spark therefore counts the corpus's distinct chunks, encodes each once, and joins the ids back by position.
The join is map-side, because shuffling one row per word would move ten times the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airprox.llm.arrays import text_chunk_slices
from airprox.llm.frames import MB, apply_text_udf, with_struct_fields
from airprox.llm.memory import with_memory_release
from airprox.llm.token_ids import TOKEN_ID_DTYPE, pack_ids, unpack_ids
from airprox.llm.words import WORD_MARK, Chunks
from airprox.operators.staging import materialize

PORTION_BYTES = 8 * MB
MAX_BROADCAST_BYTES = 24 * MB
ENTRY_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class PieceModel:
    proto: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a `.model` file. Raise `ValueError` if the model cannot encode text word by word."""
        model = cls(Path(path).read_bytes())
        processor = model.processor()
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if (
            any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces)
            or processor.normalize("a") != f"{WORD_MARK}a"
        ):
            raise ValueError(
                f"{path} must mark the start of every word and have no piece that spans two words"
            )
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)


def _split_prefixed_chunks(texts: pa.Array) -> Chunks:
    """Split texts into space-prefixed chunks. The space before the first word represents the model's dummy prefix."""
    return Chunks.of(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )


def _encode_chunks(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    unprefixed = (
        pc.binary_replace_slice(chunks, 0, 1, "")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return pack_ids(processor.encode(unprefixed, num_threads=1) if unprefixed else [])


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_chunk_slices(batch["text"], 2 * PORTION_BYTES):
            chunks = _split_prefixed_chunks(batch["text"][row_slice])
            yield pa.record_batch(
                {"chunk": chunks.distinct, "uses": np.bincount(chunks.at)}
            )


def build_chunk_table(
    docs: DataFrame, model: PieceModel, min_uses: int = 3
) -> DataFrame:
    """Build a lookup table (`chunk`, `uses`, `ids`) of chunks that occur at least `min_uses` times in the corpus."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (_encode_chunks(processor, chunks) for chunks in batches)

    counts_df = docs.select("text").mapInArrow(
        with_memory_release(_count_chunks), "chunk string, uses long"
    )
    frequent_df = (
        counts_df.groupBy("chunk")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= min_uses)
    )
    return materialize(
        frequent_df.withColumn(
            "ids", apply_text_udf(encode_batches, "chunk", "binary", MB)
        )
    )


def _collect_top_chunks(chunk_table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent chunk table entries, up to a total size of `max_bytes`."""
    freq_bucket = F.floor(4 * F.log2("uses"))
    size_bytes = F.sum(
        F.octet_length("chunk") + F.octet_length("ids") + ENTRY_OVERHEAD_BYTES
    )
    bucket_sizes = sorted(
        chunk_table.groupBy(freq_bucket).agg(size_bytes).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([size for _, size in bucket_sizes])
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        chunk_table.filter(freq_bucket.isin(selected_buckets))
        .select("chunk", "ids")
        .toArrow()
    )


def _make_encoder(
    chunk_table: DataFrame, max_broadcast_bytes: int
) -> Callable[[SentencePieceProcessor, pa.Array], Iterator[pa.Array]]:
    """Broadcast the most frequent chunks and return an executor-side function that encodes texts to packed ids."""
    entries = _collect_top_chunks(chunk_table, max_broadcast_bytes)
    broadcast_lookup = chunk_table.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in entries.columns]
    )

    def encode_texts(
        processor: SentencePieceProcessor, texts: pa.Array
    ) -> Iterator[pa.Array]:
        chunks, (cached_chunks, cached_ids) = (
            _split_prefixed_chunks(texts),
            broadcast_lookup.value,
        )
        positions = pc.index_in(cached_chunks, chunks.distinct).fill_null(-1).to_numpy()
        lookup_idx = np.full(len(chunks.distinct), -1)
        lookup_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(lookup_idx < 0)
        lookup_idx[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [
                cached_ids.cast(pa.binary()),
                _encode_chunks(processor, chunks.distinct.take(cache_misses)),
            ]
        )
        bos, eos = pack_ids(
            [
                [token_id] if token_id >= 0 else []
                for token_id in (processor.bos_id(), processor.eos_id())
            ]
        )
        for text_ids in chunks.joined(ids.take(lookup_idx)):
            yield pc.binary_join_element_wise(bos, text_ids, eos, b"")

    return encode_texts


def _decode_ids(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    return pa.array(
        [
            processor.decode(unpack_ids(packed)) if packed else ""
            for packed in ids.to_pylist()
        ],
        pa.string(),
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", F.expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}")
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    chunk_table: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add packed token `ids`, wrapped in BOS and EOS, and their count `n_tokens`. Null text is treated as empty.

    The most frequent `chunk_table` entries are broadcast, up to `max_broadcast_bytes`. Any other chunk is encoded
    once per batch it appears in, so the ids match SentencePiece's regardless of which chunks the table contains.
    """
    encode_texts = _make_encoder(chunk_table, max_broadcast_bytes)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (ids for texts in batches for ids in encode_texts(processor, texts))

    return _with_token_count(
        docs.withColumn(
            "ids", apply_text_udf(encode_batches, "text", "binary", PORTION_BYTES)
        )
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the packed `ids` into a `decoded` text column. Null ids decode to an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (_decode_ids(processor, ids) for ids in batches)

    return encoded_df.withColumn(
        "decoded", apply_text_udf(decode_batches, "ids", "string", MB)
    )


def round_trip(
    docs: DataFrame,
    model: PieceModel,
    chunk_table: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Encode and decode in one Python worker per task. Chaining `encode` and `decode` would use two."""
    encode_texts = _make_encoder(chunk_table, max_broadcast_bytes)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for texts in batches:
            for ids in encode_texts(processor, texts):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_ids(processor, ids)], ["ids", "decoded"]
                )

    return _with_token_count(
        with_struct_fields(
            docs,
            apply_text_udf(
                encode_and_decode, "text", "ids binary, decoded string", PORTION_BYTES
            ),
        )
    )
