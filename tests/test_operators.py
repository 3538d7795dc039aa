"""Tests for the distributed operators, including code paths that only large inputs trigger."""

import json
import random
from unittest import mock

import pytest

from airprox.analytics.risk import compute_zone_distances
from airprox.operators import graphs, staging
from airprox.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from airprox.operators.zone_index import DistanceLimits, ZoneIndex
from airprox.sources.documents import with_json_array, with_json_object
from tests.awkward_world import make_tables
from tests.support import LOW_SKEW_THRESHOLD_CONF, settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}


def get_query_plan(rows, capsys):
    rows.explain()
    return capsys.readouterr().out


def test_risk_scoring_avoids_shuffles_and_python_udfs(awkward, capsys):
    plan = get_query_plan(awkward.run("risk_pairs"), capsys)
    assert not any(
        keyword in plan
        for keyword in ("partitioning(", "Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert "GreaterThan(altitude" in plan and "reported_at" not in plan


def test_lookup_is_broadcast_only_within_size_limit(spark, capsys):
    lookup = Lookup.of(
        spark.range(100).selectExpr("id", "array_repeat(repeat('x', 100), 10) AS texts")
    )
    assert 100_000 < lookup.size_bytes < 150_000
    assert "Broadcast" in get_query_plan(
        lookup.attach(spark.range(1000), ["id"]), capsys
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert "Broadcast" not in get_query_plan(
            lookup.attach(spark.range(1000), ["id"]), capsys
        )


def test_connected_components_handles_long_randomly_ordered_chains(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:599]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (nodes[-1], nodes[-1])
    ]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "one int, other int"), links_per_task=50
    ).collect()
    assert dict(actual) == {
        node: min(chain) for chain in [*chains, nodes[-1:]] for node in chain
    }


def test_resolve_roots_handles_chain_spanning_partitions(spark):
    nodes_df = spark.range(300).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "string(id) AS label"
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = graphs.resolve_roots(nodes_df, ["node % 7"]).collect()
    assert sorted(actual) == [(node, "0", node) for node in range(300)]


def test_lookup_above_broadcast_limit_uses_skew_join_without_salting(spark):
    lookup = Lookup.of(spark.range(100).selectExpr("id AS key", "id AS value"))
    facts_df = spark.range(60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, id % 100, 7) AS key", "xxhash64(id) AS load"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0", **LOW_SKEW_THRESHOLD_CONF}):
        joined_df = lookup.attach(
            lookup.attach(facts_df, ["key"], "left").drop("value"),
            ["key"],
            "left_anti",
            "value > 7",
        )
        assert len(joined_df.collect()) == facts_df.filter("key <= 7").count()
    plan = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("skew=true") == 2 and "Generate" not in plan


def test_smaller_distance_limits_index_fewer_arcs(awkward):
    arc_bytes = {
        limits: awkward.inputs.zone_index(limits).edges.arcs.size_bytes
        for limits in (DistanceLimits.FULL, DistanceLimits.INSIDE)
    }
    assert arc_bytes[DistanceLimits.INSIDE] < arc_bytes[DistanceLimits.FULL]
    bordered_zones_df = awkward.inputs.zones.filter("country = 'Elbow'")
    assert (
        ZoneIndex.build(
            bordered_zones_df, awkward.inputs.borders, DistanceLimits.BOXES_ONLY
        ).edges.arcs.size_bytes
        == 0
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(spark)
    spark.conf.get.return_value = "hdfs:///shared/"
    assert staging.get_checkpoint_dir(spark) == "hdfs:///shared"


def test_json_parsing_strictly_follows_standard(spark):
    # Fuzz synthetic JSON documents with random edits.
    rng, texts = random.Random(4), []
    for _ in range(6000):
        chars = list(
            rng.choice(
                [
                    '{"a": 1.5, "b": [{"c": "x\\n"}, null], "d": {"a": true}}',
                    '[{"a": 1}, "b", [2e3]]',
                ]
            )
        )
        for _ in range(rng.randint(0, 3)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randint(0, 2)] = [
                rng.choice([*"{}[],:\"'\\ \t0-.e", "NaN", "//", ""])
            ]
        texts.append("".join(chars))

    def get_json_type(text):
        try:
            return type(json.loads(text, parse_constant=int))
        except ValueError:
            return None

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = with_json_array(
        with_json_object(df, "text", "a double, b array<variant>", "object"),
        "text",
        "list",
    )
    actual = parsed_df.selectExpr(
        "text", "object IS NOT NULL", "list IS NOT NULL"
    ).collect()
    assert [
        row
        for row in actual
        if row[1:] != (get_json_type(row.text) is dict, get_json_type(row.text) is list)
    ] == []
