"""Assign distinct items to duplicate classes based on their connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.llm.expressions import skew_join_aggregate


def with_duplicate_class(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add `class_id` and `leads` to each `node`, a distinct item whose exact duplicates have minimum id `first_id`.

    The class id is the minimum id in the node's component. `leads` flags the class representative: the node with that
    id, with ties broken by the lowest `content` hash. A node without a component forms a singleton class.
    """
    sort_key = F.struct(F.isnull("first_id"), "first_id", F.xxhash64("content"), "node")
    representatives_df = (
        nodes_df.join(components_df, "node")
        .groupBy("component")
        .agg(F.min(sort_key).alias("head"))
    )
    joined_df = nodes_df.join(
        skew_join_aggregate(components_df, representatives_df, "component"),
        "node",
        "left",
    )
    return joined_df.selectExpr(
        *nodes_df.columns,
        "coalesce(head.first_id, first_id) AS class_id",
        "coalesce(head.node = node, true) AS leads",
    )
