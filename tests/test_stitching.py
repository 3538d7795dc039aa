"""Tests for track stitching in dense traffic and across search region boundaries."""

import random
from unittest import mock
from airprox.operators.graphs import resolve_roots
from tests.rows import at, make_flight
from tests.support import InputDataset, assert_same_rows, settings
from tests.test_operators import SMALL_ARROW_BATCH_CONF


def generate_edge_case_reports():
    """Generate synthetic reports near the North Pole, the antimeridian and (0, 0), with ties and duplicates."""
    rng = random.Random(5)

    def make_report(lat, lon):
        return make_flight("000000", lat, lon, rng.randrange(-120, 120) / 2)

    return [
        *(
            make_report(90 - rng.uniform(0, 0.4), rng.uniform(-180, 180))
            for _ in range(200)
        ),
        *(
            make_report(
                rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(179.7, 180)
            )
            for _ in range(200)
        ),
        *(
            make_report(rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2))
            for _ in range(400)
        ),
        *(make_report(0, rng.choice([-0.01, 0, 0.01])) for _ in range(200)),
        *(make_flight("tie", 0, rng.choice([-0.01, 0.01]), i / 8) for i in range(480)),
        make_flight("tie", 0, 0, 53),
    ]


def test_dense_traffic_does_not_inflate_checkpointed_row_count(spark, tmp_path):
    rng = random.Random(3)
    dense_reports = [
        make_flight(
            "000000", 50 + rng.uniform(0, 0.1), 8 + rng.uniform(0, 0.1), 30 * batch
        )
        for batch in range(8)
        for _ in range(250)
    ]
    dataset = InputDataset.of(spark, tmp_path, flights=dense_reports)
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    with mock.patch.object(dataframe_cls, "checkpoint", record_checkpoint), settings(
        spark, SMALL_ARROW_BATCH_CONF
    ):
        actual = dataset.run("track_stitching").collect()
    assert_same_rows(actual, dataset.expected("track_stitching"))
    # Each report may be checkpointed three times: as a point, as a link and with its track origin.
    assert sum(df.count() for df in checkpointed_dfs) <= 3 * len(dense_reports)


def test_resolve_roots_handles_chain_exceeding_links_per_task(spark):
    nodes_df = spark.range(300).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "string(id) AS label"
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = resolve_roots(nodes_df, ["node % 7"], links_per_task=32).collect()
    assert sorted(actual) == [(node, "0", node) for node in range(300)]
