import re
from collections import Counter
from itertools import pairwise

import pytest

from airprox.llm import queries, sharding
from tests.llm.corpus import get_physical_plan, with_conflicting_columns


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{i}" for i in range(dimensions)]
    axis_exprs = [
        f"shiftright(id, {bits * i}) % {1 << bits} AS {axis}"
        for i, axis in enumerate(axes)
    ]
    cells = (
        spark.range(1 << bits * dimensions)
        .selectExpr(*axis_exprs)
        .selectExpr("*", f"array({', '.join(axes)}) AS cell")
    )
    curve = sorted(
        sharding.with_hilbert_index(cells, axes, bits)
        .select("curve_index", "cell")
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(curve)
    )


def assert_balanced_contiguous_shards(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "format_string('site-%02d', id % 64) AS source",
        "date_add('2024-01-01', int(id div 64)) AS day",
    )
    sharded_df = sharding.assign_shards(df, ["source", "day"], 16)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_contiguous_shards(stored_df.collect(), 16)
    ranges = sharding.shard_ranges(stored_df, ["source", "day"])
    assert ranges.where("'site-20' BETWEEN min_source AND max_source").count() == 4
    assert ranges.where("DATE '2024-02-10' BETWEEN min_day AND max_day").count() == 4


@pytest.mark.parametrize("count", [0, 3, 500])
def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark, count):
    df = spark.range(count).selectExpr(
        "nullif(id % 5, 0) AS doc_id",
        "IF(id % 3 = 0, NULL, 'hot') AS source",
        "int(NULL) AS size",
    )
    sharded_rows = sharding.assign_shards(
        with_conflicting_columns(df), ["source", "size"], 7
    ).collect()
    expected = Counter((*row[:2], "mine") for row in df.collect())
    assert (
        Counter((row.doc_id, row.source, row.rank) for row in sharded_rows) == expected
    )
    assert_balanced_contiguous_shards(sharded_rows, 7)


def test_sample_shards_are_complete_and_balanced(spark, sample, sample_documents):
    rows = queries.assign_hilbert_shards(spark, sample.folder).collect()
    assert {row.doc_id: row.size for row in rows} == {
        row["doc_id"]: len(row["text"].encode()) + 16 for row in sample_documents
    }
    assert_balanced_contiguous_shards(rows, 40)
