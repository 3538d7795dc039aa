"""Near-duplicate detection with BagMinHash, based on the weighted Jaccard similarity of word shingles.

Exact duplicates collapse into one node. Nodes whose sketches match on a band share an LSH bucket, and are linked if
their exact similarity reaches the threshold. Buckets are searched in two passes, neither of which lists all pairs:

1. Compare each member with the bucket's first document. This links a large group of near duplicates in linear time.
2. Compare each member outside the bucket's largest duplicate class with all other members. This covers every pair in
   the bucket that is not already known to be in the same class.

Each pass partitions its comparisons into tiles, each a pair of bounded-size blocks. A text is shuffled only to the
tiles in which its sketch has a candidate match.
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
from airprox.llm.bagminhash import Bags, compute_sketches
from airprox.llm.classes import with_duplicate_class
from airprox.llm.expressions import skew_join_aggregate, unique_column_name
from airprox.llm.frames import MB, apply_text_udf
from airprox.llm.memory import with_memory_release
from airprox.operators.graphs import connected_components, local_connected_components
from airprox.operators.lookup import Lookup
from airprox.operators.staging import materialize

# A document counts as one unit plus one per UNIT_BYTES of text, which bounds a block in both rows and bytes.
UNIT_BYTES = 8192
TILE_MEMBER_COLUMNS = ("block", "node", "class", "first_id", "content", "sketch")
TILE_MEMBER_SCHEMA = """
    tile long, band int, low int, high int,
    block int, node long, class long, first_id long, content binary, sketch binary"""
PAIRS_PER_BATCH = 1 << 13
PORTION_BYTES = MB // 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no band with probability `(1 - threshold ** band_size) ** bands`. It is about as
    likely to be missed because its sketch agreement is more than five standard deviations below the mean. With the
    defaults, the combined false negative rate is five per million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_units: int = 256

    def sketch(self, texts: pa.Array) -> pa.Array:
        sketch_size = self.bands * self.band_size
        distinct_texts, indices = arrays.dictionary_encode(texts)
        sketches = compute_sketches(
            Bags.of_shingles(distinct_texts, self.shingle_words), sketch_size
        )[indices]
        return arrays.split_bytes(
            sketches.ravel(), np.arange(len(texts) + 1) * sketch_size
        ).cast(pa.binary())

    def _plausible_pairs(self, tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield cross-class pairs of tile members with similar sketches whose first matching band is the tile's."""
        members = tiles["seats"].flatten()
        counts = tiles["seats"].value_lengths().to_numpy()
        tile_ids = arrays.sizes_to_group_ids(counts)
        stops = np.cumsum(counts)
        band, low, high = (
            tiles[name].to_numpy()[tile_ids] for name in ("band", "low", "high")
        )
        block = members.field("block").to_numpy()
        classes = members.field("class").to_numpy()
        sketch_size = self.bands * self.band_size
        sketches = arrays.flatten_bytes(members.field("sketch"))[0].reshape(
            -1, sketch_size
        )
        min_matches = sketch_size * self.threshold - 5 * math.sqrt(
            sketch_size * self.threshold * (1 - self.threshold)
        )

        # Members are sorted by block. Pair each low-block member with the high-block members that follow it.
        high_starts = stops - np.bincount(
            tile_ids[block == high], minlength=len(counts)
        )
        pair_starts = np.maximum(np.arange(len(members)) + 1, high_starts[tile_ids])
        pair_counts = np.where(block == low, stops[tile_ids] - pair_starts, 0)
        for chunk in arrays.chunk_slices(pair_counts, PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    chunk.start + arrays.sizes_to_group_ids(pair_counts[chunk]),
                    arrays.concat_ranges(pair_starts[chunk], pair_counts[chunk]),
                ]
            )
            pairs = pairs[:, classes[pairs[0]] != classes[pairs[1]]]
            matches = sketches.take(pairs[0], axis=0) == sketches.take(pairs[1], axis=0)
            candidates = np.flatnonzero(
                np.bitwise_count(np.packbits(matches, axis=1)).sum(
                    axis=1, dtype=np.int32
                )
                >= min_matches
            )
            first_band = (
                matches[candidates]
                .reshape(-1, self.bands, self.band_size)
                .all(axis=2)
                .argmax(axis=1)
            )
            yield pairs[:, candidates[first_band == band[pairs[0, candidates]]]]

    def needed_seats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            members = tiles["seats"].flatten()
            tile_ids = arrays.sizes_to_group_ids(
                tiles["seats"].value_lengths().to_numpy()
            )
            is_candidate = np.zeros(len(members), bool)
            for pairs in self._plausible_pairs(tiles):
                is_candidate[pairs] = True
            tile_keys = tiles.drop_columns("seats").take(tile_ids[is_candidate])
            yield pa.record_batch(
                tile_keys.columns + members.filter(is_candidate).flatten(),
                [*tile_keys.schema.names, *TILE_MEMBER_COLUMNS],
            )

    def verified_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by exact similarity and yield the edges of a spanning forest of the matches."""
        for batch in batches:
            _, text_offsets = arrays.flatten_bytes(
                batch["seats"].flatten().field("text")
            )
            tile_bytes = np.diff(
                text_offsets[
                    arrays.sizes_to_offsets(batch["seats"].value_lengths().to_numpy())
                ]
            )
            for chunk in arrays.chunk_slices(tile_bytes, PORTION_BYTES):
                members = batch[chunk]["seats"].flatten()
                pairs = np.hstack(list(self._plausible_pairs(batch[chunk])))
                bags = Bags.of_shingles(members.field("text"), self.shingle_words)
                roots = local_connected_components(
                    len(members), *pairs[:, bags.similarities(*pairs) >= self.threshold]
                )
                node_ids = members.field("node")
                non_roots = np.flatnonzero(roots != np.arange(len(members)))
                yield pa.record_batch(
                    {
                        "one": node_ids.take(roots[non_roots]),
                        "other": node_ids.take(non_roots),
                    }
                )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _content_hash() -> Column:
    return F.substring(F.unhex(F.sha2(_text_or_empty(), 256)), 1, 16)


def _group_into_tiles(tile_members_df: DataFrame, *fields: str) -> DataFrame:
    sorted_members = F.sort_array(F.collect_set(F.struct(*fields)))
    return tile_members_df.groupBy("tile", "band", "low", "high").agg(
        sorted_members.alias("seats")
    )


def _find_duplicate_links(
    members_df: DataFrame,
    nodes_df: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find duplicate edges by comparing each member flagged by `probes` with all other members of its bucket.

    Probe members are hashed into the bucket's first `probe_blocks` blocks, and the rest into the next `rest_blocks`.
    """
    block_expr = "int(IF(probes, pmod(xxhash64(node), probe_blocks), probe_blocks + pmod(xxhash64(node), rest_blocks)))"
    paired_block_expr = (
        "explode(sequence(0, int(probe_blocks + IF(probes, rest_blocks, 0)) - 1))"
    )
    tile_members_df = members_df.join(nodes_df.drop("units"), "node").selectExpr(
        "*", f"{block_expr} AS block", f"{paired_block_expr} AS met"
    )
    tile_members_df = tile_members_df.selectExpr(
        "*",
        "least(block, met) AS low",
        "greatest(block, met) AS high",
        "bucket AS tile",
    )
    candidates = Lookup.of(
        _group_into_tiles(tile_members_df, *TILE_MEMBER_COLUMNS).mapInArrow(
            with_memory_release(config.needed_seats), TILE_MEMBER_SCHEMA
        )
    )

    # Fetch only the first copy of each text. Coalesce the join key so that null ids match too.
    null_safe_keys = {"first_id": F.coalesce("first_id", F.lit(0))}
    candidate_lookup = Lookup(
        candidates.rows.withColumns(null_safe_keys), candidates.size_bytes
    )
    joined_df = candidate_lookup.attach(
        texts_df.withColumns(null_safe_keys), ["first_id", "content"]
    )
    tiles_df = _group_into_tiles(joined_df, "block", "node", "class", "sketch", "text")
    return tiles_df.mapInArrow(
        with_memory_release(config.verified_links), "one long, other long"
    )


def _classify_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its `content` hash, `first_id`, `class_id` and `leads` flag.

    `leads` marks the representative of each duplicate class.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), _text_or_empty(), _content_hash()
    ).toDF("first_id", "text", "content")
    sketch = apply_text_udf(
        lambda batches: map(config.sketch, batches), "text", "binary", PORTION_BYTES
    )
    sketches_df = texts_df.withColumns(
        {"sketch": sketch, "units": F.expr(f"octet_length(text) div {UNIT_BYTES} + 1")}
    )
    distinct_df = sketches_df.groupBy("content", "sketch", "units").agg(
        F.min("first_id").alias("first_id")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    band_size = config.band_size
    band_exprs = (
        f"{band}, substring(sketch, {band * band_size + 1}, {band_size})"
        for band in range(config.bands)
    )
    bucket_keys = ", ".join(f"xxhash64({band_expr})" for band_expr in band_exprs)
    banded_df = nodes_df.selectExpr(
        "node",
        "first_id",
        "units",
        f"posexplode(array({bucket_keys})) AS (band, bucket)",
    )

    def count_blocks(units: Column) -> Column:
        return F.ceil(units / config.block_units)

    buckets_df = banded_df.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min_by("node", F.coalesce("first_id", F.lit(0))).alias("leader"),
        count_blocks(F.sum("units")).alias("rest_blocks"),
    )
    members_df = materialize(
        skew_join_aggregate(
            banded_df.drop("first_id"),
            buckets_df.filter("members > 1").drop("members"),
            "bucket",
        )
    )
    first_pass_df = members_df.selectExpr(
        "*", "node AS class", "node = leader AS probes", "1 AS probe_blocks"
    )
    initial_components_df = connected_components(
        _find_duplicate_links(first_pass_df, nodes_df, texts_df, config)
    )

    classified_df = members_df.join(initial_components_df, "node", "left").selectExpr(
        "bucket", "band", "node", "units", "coalesce(component, node) AS class"
    )
    class_sizes_df = classified_df.groupBy("bucket", "class").agg(
        F.sum("units").alias("units")
    )
    bucket_stats_df = class_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("units", "class"))["class"].alias("largest"),
        count_blocks(F.sum("units") - F.max("units")).alias("probe_blocks"),
        count_blocks(F.max("units")).alias("rest_blocks"),
    )
    second_pass_df = skew_join_aggregate(
        classified_df, bucket_stats_df.filter("probe_blocks > 0"), "bucket"
    )
    second_pass_df = second_pass_df.selectExpr("*", "class != largest AS probes")
    components_df = connected_components(
        _find_duplicate_links(second_pass_df, nodes_df, texts_df, config).union(
            initial_components_df
        )
    )
    return with_duplicate_class(
        nodes_df.select("node", "content", "first_id"), components_df
    )


def duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the minimum id in its connected component) and `kept` flag.

    Null text is treated as empty, and all texts with no words form one class. Rows that share an id are classified
    by their own text, and exact copies of a kept row are all marked as kept. `class_id` is null if every id in the
    class is null.
    """
    classified_df = docs.select("doc_id", _content_hash().alias("content")).join(
        _classify_nodes(docs, config), "content"
    )
    return classified_df.selectExpr(
        "doc_id", "class_id", "leads AND doc_id <=> first_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per class in `duplicate_classes`, keeping the lowest id and all columns."""

    def build_row_key(content_hash: Column, id_col: str) -> Column:
        return F.concat_ws(":", F.hex(content_hash), F.col(id_col).cast("long"))

    key_col = unique_column_name(docs, "key")
    representatives_df = _classify_nodes(docs, config).filter("leads")
    representatives_df = representatives_df.select(
        build_row_key(F.col("content"), "first_id").alias(key_col)
    )
    deduplicated_df = docs.withColumn(
        key_col, build_row_key(_content_hash(), "doc_id")
    ).dropDuplicates([key_col])
    return deduplicated_df.join(representatives_df, key_col, "left_semi").drop(key_col)
