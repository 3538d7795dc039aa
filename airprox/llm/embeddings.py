"""Find near-duplicate embeddings at an exact cosine similarity threshold using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one node. The top level of the tree is a bounded set of pivots, and each node
is assigned to the cell of its nearest pivot. Cells are partitioned into blocks of bounded size, and each block's
subtree is built once. Two blocks are compared in a task unless their cell radii rule out any match. Dense clusters
are counted without enumerating their pairs.

Pruning effectiveness depends on the data. No exact method can prune uniformly distributed high-dimensional vectors,
so the cost is then quadratic in the number of vectors, at the speed of matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.llm.arrays import (
    iter_group_indices,
    sizes_to_group_ids,
    chunk_slices,
    concat_ranges,
)
from airprox.llm.classes import with_duplicate_class
from airprox.llm.cover_tree import (
    PAIRS_PER_BATCH,
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_node_pairs,
)
from airprox.llm.frames import bounded_sample
from airprox.operators.graphs import connected_components, local_connected_components
from airprox.operators.staging import materialize, materialize_with_aggregate

MIN_COSINE = 0.9
BLOCK_VECTORS = 4096
PANEL_BLOCKS = 8
MAX_PIVOTS = 1024
SAMPLED_PER_PIVOT = 8
IS_VALID_VECTOR = "forall(content, x -> coalesce(abs(x) < double('inf'), false)) AND exists(content, x -> x != 0)"

TreePairVisitor = Callable[[CoverTree, CoverTree], Iterator[pa.RecordBatch]]


def _normalise_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised vectors."""
    for dimensions, indices in iter_group_indices(vectors.value_lengths().to_numpy()):
        points = vectors.take(indices).flatten().to_numpy().reshape(-1, dimensions)
        points = np.ldexp(
            points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1]
        )
        yield indices, points / np.linalg.norm(points, axis=1, keepdims=True)


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` points by farthest-point sampling."""
    selected = []
    max_cosine = np.full(len(points), -np.inf)
    for _ in range(min(count, len(points))):
        selected.append(points[max_cosine.argmin()])
        max_cosine = np.maximum(max_cosine, points @ selected[-1])
    return np.array(selected)


def _build_block_trees(
    nodes_df: DataFrame, num_nodes: int, min_cosine: float, block_vectors: int
) -> tuple[DataFrame, int]:
    """Return each `block` with its `tree` and candidate block ranges (`firsts` to `lasts`), plus the block count."""
    num_pivots = min(MAX_PIVOTS, math.ceil(1.25 * num_nodes / block_vectors))
    sample = bounded_sample(
        nodes_df.select("content"),
        2 * SAMPLED_PER_PIVOT * num_pivots / num_nodes,
        SAMPLED_PER_PIVOT * num_pivots,
    )
    pivots_by_dim = {
        points.shape[1]: _sample_farthest_points(points, num_pivots)
        for _, points in _normalise_vectors(sample[0].combine_chunks())
    }

    def get_pivots(dimensions: int) -> np.ndarray:
        return pivots_by_dim.get(dimensions, np.eye(1, dimensions))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, points in _normalise_vectors(batch["content"]):
                cosines = points @ get_pivots(points.shape[1]).T
                assigned_batch = batch.take(indices).append_column(
                    "pivot", pa.array(cosines.argmax(axis=1))
                )
                yield assigned_batch.append_column(
                    "distance", pa.array(chord_distance(cosines.max(axis=1)))
                )

    schema = (
        "node long, copies long, content array<double>, pivot long, distance double"
    )
    assigned_df = nodes_df.select("node", "copies", "content").mapInArrow(
        assign_cells, schema
    )
    assigned_df = assigned_df.withColumn("dimensions", F.size("content"))
    cells = (
        assigned_df.groupBy("dimensions", "pivot")
        .agg(F.max("distance"), F.ceil(F.count("*") / block_vectors))
        .toArrow()
    )
    dimensions, pivot, radius, block_counts = (
        column.to_numpy() for column in cells.columns
    )
    last_blocks = np.cumsum(block_counts) - 1
    first_blocks = last_blocks - block_counts + 1

    def build_tree(block_table: pa.Table) -> pa.Table:
        cell = block_table["cell"][0].as_py()
        ((_, points),) = _normalise_vectors(block_table["content"].combine_chunks())
        tree = CoverTree.build(
            points, np.stack([block_table["node"], block_table["copies"]], axis=1)
        )
        same_dim_cells = np.flatnonzero(dimensions == dimensions[cell])
        centres = get_pivots(dimensions[cell])
        min_distances = (
            chord_distance(centres[pivot[same_dim_cells]] @ centres[pivot[cell]])
            - radius[same_dim_cells]
            - radius[cell]
        )
        candidate_cells = same_dim_cells[
            min_distances <= chord_distance(min_cosine) + TOLERANCE
        ]
        candidate_ranges = {
            "firsts": [first_blocks[candidate_cells]],
            "lasts": [last_blocks[candidate_cells]],
        }
        return pa.table(
            {
                "block": block_table["block"][:1],
                "tree": [tree.to_bytes()],
                **candidate_ranges,
            }
        )

    layout = cells.select(["dimensions", "pivot"]).to_pydict()
    layout |= {
        "cell": np.arange(len(cells)),
        "first": first_blocks,
        "blocks": block_counts,
    }
    blocked_df = assigned_df.join(
        F.broadcast(nodes_df.sparkSession.createDataFrame(pa.table(layout))),
        ["dimensions", "pivot"],
    )
    blocked_df = blocked_df.selectExpr(
        "node",
        "copies",
        "content",
        "cell",
        "first + pmod(xxhash64(node), blocks) AS block",
    )
    schema = "block long, tree binary, firsts array<long>, lasts array<long>"
    return blocked_df.groupBy("block").applyInArrow(build_tree, schema), int(
        block_counts.sum()
    )


def _traverse_tree_pairs(
    trees_df: DataFrame, num_blocks: int, visitor: TreePairVisitor, schema: str
) -> DataFrame:
    """Apply `visitor` once to each candidate pair of trees. A self-pair passes the same tree as both arguments.

    Consecutive blocks are grouped into panels and each task processes a pair of panels, so a tree is shuffled once
    per panel instead of once per candidate block.
    """
    target_panels = 2 * math.sqrt(trees_df.sparkSession.sparkContext.defaultParallelism)
    panel_blocks = min(PANEL_BLOCKS, math.ceil(max(num_blocks, 1) / target_panels))

    def visit_panels(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["block"],
        )
        trees_by_block = {
            row["block"]: CoverTree.from_bytes(row.pop("tree")) for row in rows
        }
        low, high = (panel.as_py() for panel in key)
        for row, other_block in product(rows, trees_by_block):
            in_panel_pair = row["block"] <= other_block and (
                row["block"] // panel_blocks,
                other_block // panel_blocks,
            ) == (low, high)
            if in_panel_pair and any(
                first <= other_block <= last
                for first, last in zip(row["firsts"], row["lasts"])
            ):
                yield from visitor(
                    trees_by_block[row["block"]], trees_by_block[other_block]
                )

    panels_expr = f"zip_with(firsts, lasts, (first, last) -> sequence(first div {panel_blocks}, last div {panel_blocks}))"
    exploded_df = trees_df.selectExpr(
        "*",
        f"block div {panel_blocks} AS own",
        f"explode(array_distinct(flatten({panels_expr}))) AS met",
    )
    pairs_df = exploded_df.selectExpr(
        *trees_df.columns, "least(own, met) AS low", "greatest(own, met) AS high"
    )
    return pairs_df.groupBy("low", "high").applyInArrow(visit_panels, schema)


def _accumulate_ranges(
    start: np.ndarray, stop: np.ndarray, weights: np.ndarray | None, size: int
) -> np.ndarray:
    """Sum the weights of the ranges covering each of `size` positions, or count the ranges if `weights` is None."""
    return np.cumsum(
        np.bincount(start, weights, size + 1) - np.bincount(stop, weights, size + 1)
    )[:-1].astype(np.int64)


def _summarise_links(
    ours: CoverTree, theirs: CoverTree, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked `node` with its count of matching rows in the other tree and its local component `root`."""
    offset = 0 if ours is theirs else len(ours.labels)
    node_ids, copies = (
        ours.labels if ours is theirs else np.concatenate([ours.labels, theirs.labels])
    ).T
    row_offsets = np.append(0, np.cumsum(copies))
    indices = np.arange(len(node_ids))
    link_counts = np.zeros(len(node_ids), np.int64)
    root = indices
    for left_nodes, right_nodes in find_close_node_pairs(ours, theirs, min_cosine):
        start = np.stack([ours.start[left_nodes], theirs.start[right_nodes] + offset])
        stop = np.stack([ours.stop[left_nodes], theirs.stop[right_nodes] + offset])
        match_counts = (row_offsets[stop] - row_offsets[start])[::-1]
        link_counts += _accumulate_ranges(
            start.ravel(), stop.ravel(), match_counts.ravel(), len(node_ids)
        )
        linked_to_next = np.flatnonzero(
            _accumulate_ranges(start.ravel(), stop.ravel() - 1, None, len(node_ids))
        )
        root = local_connected_components(
            len(node_ids),
            *np.hstack([start, [linked_to_next, linked_to_next + 1], [indices, root]]),
        )
    if ours is theirs:
        link_counts = link_counts // 2 - copies
    is_linked = link_counts > 0
    yield pa.record_batch(
        {
            "node": node_ids[is_linked],
            "reached": link_counts[is_linked],
            "root": node_ids[root[is_linked]],
        }
    )


def _enumerate_pairs(
    ours: CoverTree, theirs: CoverTree, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for left_nodes, right_nodes in find_close_node_pairs(ours, theirs, min_cosine):
        left_sizes = ours.stop[left_nodes] - ours.start[left_nodes]
        left_indices = concat_ranges(ours.start[left_nodes], left_sizes)
        right_nodes = np.repeat(right_nodes, left_sizes)
        right_sizes = theirs.stop[right_nodes] - theirs.start[right_nodes]
        for chunk in chunk_slices(
            right_sizes, PAIRS_PER_BATCH // ours.points.shape[1] + 1
        ):
            pairs = np.stack(
                [
                    left_indices[chunk][sizes_to_group_ids(right_sizes[chunk])],
                    concat_ranges(theirs.start[right_nodes[chunk]], right_sizes[chunk]),
                ]
            )
            left, right = pairs[:, pairs[0] < pairs[1]] if ours is theirs else pairs
            cosine = np.einsum("ij,ij->i", ours.points[left], theirs.points[right])
            yield pa.record_batch(
                {
                    "one": ours.labels[left, 0],
                    "other": theirs.labels[right, 0],
                    "cosine": cosine,
                }
            )


def _rows(embeddings_df: DataFrame) -> DataFrame:
    return embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS content"
    )


def _build_nodes(rows: DataFrame) -> tuple[DataFrame, int]:
    distinct_df = (
        rows.filter(IS_VALID_VECTOR)
        .groupBy("content")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    nodes_df, num_nodes = materialize_with_aggregate(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    return nodes_df, num_nodes or 1


def find_duplicate_classes(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each (`vec_id`, `embedding`) row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. The component id is the
    minimum id in the connected component, and the row with that id is kept. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked, nor are vectors of different dimensions. Rows with duplicate
    or null ids are counted like any other. A component with only null ids has a null component id.
    """
    vectors_df = _rows(embeddings_df)
    nodes_df, num_nodes = _build_nodes(vectors_df)
    trees_df, num_blocks = _build_block_trees(
        nodes_df, num_nodes, min_cosine, block_vectors
    )
    visitor = partial(_summarise_links, min_cosine=min_cosine)
    links_df = materialize(
        _traverse_tree_pairs(
            trees_df, num_blocks, visitor, "node long, reached long, root long"
        )
    )
    classified_df = with_duplicate_class(
        nodes_df,
        connected_components(links_df.selectExpr("node AS one", "root AS other")),
    )
    link_counts_df = classified_df.join(
        links_df.groupBy("node").agg(F.sum("reached").alias("reached")), "node", "left"
    )
    return vectors_df.join(link_counts_df, "content", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(reached, 0) AS n_links",
        "coalesce(class_id, vec_id) AS component_id",
        "coalesce(class_id, vec_id) <=> vec_id AS kept",
    )


def find_similar_pairs(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return all similar pairs of distinct vectors as `vec_id`, `other_id` (the larger id) and `cosine`.

    Each distinct vector is identified by its minimum id. A cluster of n vectors produces about n * n / 2 pairs,
    which `find_duplicate_classes` avoids enumerating.
    """
    nodes_df, num_nodes = _build_nodes(_rows(embeddings_df))
    trees_df, num_blocks = _build_block_trees(
        nodes_df, num_nodes, min_cosine, block_vectors
    )
    visitor = partial(_enumerate_pairs, min_cosine=min_cosine)
    pairs_df = _traverse_tree_pairs(
        trees_df, num_blocks, visitor, "one long, other long, cosine double"
    )
    for join_key in ("one", "other"):
        pairs_df = pairs_df.join(
            nodes_df.selectExpr(f"node AS {join_key}", f"first_id AS {join_key}_id"),
            join_key,
        )
    return pairs_df.selectExpr(
        "least(one_id, other_id) AS vec_id",
        "greatest(one_id, other_id) AS other_id",
        "cosine",
    )
