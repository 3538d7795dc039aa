"""Root resolution and connected components for graphs of any depth.

Both algorithms first solve bounded partitions of the graph locally, then process the much smaller graph of
cross-partition edges. Every iteration is materialized to truncate lineage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.operators.staging import materialize, materialize_with_aggregate

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable over the undirected `one`-`other` edges."""
    node_type = dict(edges.dtypes)["one"]
    normalized, num_edges = materialize_with_aggregate(
        edges.selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
    )
    num_tasks = math.ceil((num_edges or 1) / links_per_task)
    partitioned = (
        normalized.repartitionByRange(num_tasks, "one", "other")
        if num_tasks > 1
        else normalized.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(_contract_edges, f"node {node_type}, centre {node_type}")
    )
    if num_tasks == 1:
        return local_roots.toDF("node", "component")
    min_roots = local_roots.groupBy("node").agg(F.min("centre").alias("component"))

    # A node that appears in several partitions connects their local roots.
    root_edges = (
        local_roots.join(min_roots, "node")
        .filter("centre != component")
        .selectExpr("centre AS one", "component AS other")
    )
    merged = connected_components(root_edges.distinct(), links_per_task).toDF(
        "component", "merged"
    )
    return min_roots.join(merged, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        src, dst = (
            np.asarray(pc.index_in(endpoints, nodes)) for endpoints in edges.columns
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes.take(local_connected_components(len(nodes), src, dst)),
            }
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, computed locally within a task."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def resolve_roots(
    nodes: DataFrame, locality_cols: Sequence[str], links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Replace each row's `label` with that of its root ancestor, and add the number of `hops` to that root.

    `node` must be unique, and `parent` must be a node or null. Rows with the same `locality_cols` are co-located,
    which only affects performance: the fewer edges cross between groups, the fewer rows remain to be joined.
    Range partitioning lets a very large group span consecutive partitions.
    """
    schema = nodes.withColumn("hops", F.lit(0)).schema.toNullable()
    locality_key = F.expr(f"xxhash64({', '.join(locality_cols)})")
    partitioned = (
        materialize(nodes)
        .repartitionByRange(locality_key, "label")
        .sortWithinPartitions(locality_key, "label")
    )
    compress_paths = partial(_compress_paths, rows=links_per_task)
    compressed, num_unresolved = materialize_with_aggregate(
        partitioned.mapInArrow(compress_paths, schema), "count(parent)"
    )
    if num_unresolved:
        ancestors = compressed.join(
            compressed.selectExpr("parent AS node").distinct(), "node", "left_semi"
        )
        ancestors, num_unresolved = materialize_with_aggregate(
            ancestors.select("node", "parent", "label", "hops"), "count(parent)"
        )
        while num_unresolved:
            ancestors, num_unresolved = materialize_with_aggregate(
                _jump_pointers(ancestors, ancestors), "count(parent)"
            )
        compressed = _jump_pointers(compressed, ancestors)
    return compressed.drop("parent")


def _jump_pointers(rows: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: each unresolved row inherits its parent's `parent` and `label`, summing `hops`."""
    parent_state = ancestors.selectExpr(
        "node AS parent", "struct(parent, label, hops) AS ahead"
    )
    updated = rows.join(parent_state, "parent").withColumns(
        {
            "parent": F.col("ahead.parent"),
            "label": F.col("ahead.label"),
            "hops": F.expr("hops + 1 + ahead.hops"),
        }
    )
    return rows.filter("parent IS NULL").unionByName(updated.drop("ahead"))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compress_paths(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Give each row the parent and label of its highest ancestor within a coalesced batch of about `rows` rows.

    Spark's own Arrow batches are too small for this: nearly all edges of a large group would cross batch boundaries.
    """
    for batch in _coalesce_batches(batches, rows):
        parent_idx = np.asarray(
            pc.index_in(batch["parent"], batch["node"]).fill_null(-1)
        )
        roots, hops = np.where(parent_idx < 0, np.arange(len(batch)), parent_idx), (
            parent_idx >= 0
        ).astype(np.int32)
        while (roots[roots] != roots).any():
            roots, hops = roots[roots], hops + hops[roots]
        columns = dict(zip(batch.schema.names, batch.columns))
        inherited = {name: batch[name].take(roots) for name in ("parent", "label")}
        yield pa.record_batch({**columns, **inherited, "hops": hops})
