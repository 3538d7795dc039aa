"""Tests for the table store: atomic commits, idempotent loads and safe file cleanup."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from airprox.sources.store import TableLayout, LoadId, Store
from tests.support import SimulatedCrash, crash_before_commit

NUMBERS_LAYOUT = TableLayout("numbers", "id bigint NOT NULL", partition_by="id div 10")


def ids(rows):
    return sorted(row.id for row in rows.collect())


def test_missing_table_reads_as_empty_with_schema(store):
    assert not store[NUMBERS_LAYOUT].exists()
    assert store[NUMBERS_LAYOUT].read().dtypes == [("id", "bigint")]
    store[NUMBERS_LAYOUT].create()
    assert store[NUMBERS_LAYOUT].exists() and ids(store[NUMBERS_LAYOUT].read()) == []


def test_reads_have_snapshot_isolation(spark, store):
    store[NUMBERS_LAYOUT].replace(spark.range(2))
    snapshot_df = store[NUMBERS_LAYOUT].read()
    store[NUMBERS_LAYOUT].replace(spark.range(5, 6))
    assert (ids(snapshot_df), ids(store[NUMBERS_LAYOUT].read())) == ([0, 1], [5])


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, store):
    store[NUMBERS_LAYOUT].replace(spark.range(2))
    with pytest.raises(Exception, match="numbers.id must not be null"):
        store[NUMBERS_LAYOUT].replace(spark.range(9).selectExpr("nullif(id, 8) AS id"))
    with crash_before_commit(NUMBERS_LAYOUT), pytest.raises(SimulatedCrash):
        store[NUMBERS_LAYOUT].replace(spark.range(9))
    assert ids(store[NUMBERS_LAYOUT].read()) == [0, 1]


def test_replayed_load_is_idempotent_and_returns_same_result(spark, store):
    write_result = store[NUMBERS_LAYOUT].append(spark.range(9, 11), LoadId("stream", 4))
    reopened_table = Store(spark, store.root)[NUMBERS_LAYOUT]
    assert (
        reopened_table.append(spark.range(9, 11), LoadId("stream", 4))
        == write_result
        == (2, ["0", "1"])
    )
    reopened_table.append(spark.range(1), LoadId("another stream", 0))
    assert ids(reopened_table.read()) == [0, 9, 10]


def test_replace_partitions_preserves_other_partitions(spark, store):
    store[NUMBERS_LAYOUT].replace(spark.range(0, 40, 10))
    store[NUMBERS_LAYOUT].replace_partitions(spark.range(11, 12), also=[2])
    assert ids(store[NUMBERS_LAYOUT].read()) == [0, 11, 30]
    assert ids(store[NUMBERS_LAYOUT].read([1, 7])) == [11]


def test_cleanup_preserves_files_from_other_writers(spark, store):
    store[NUMBERS_LAYOUT].replace(spark.range(1))
    (other_writer_path,) = Path(store.root, "numbers/data").iterdir()
    table = Store(spark, store.root, grace=timedelta(0))[NUMBERS_LAYOUT]
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert table.reclaim() == 0
    assert table.unused_files() == [
        str(other_writer_path),
        f"{store.root}/numbers/versions/000000000001.json",
    ]
    assert ids(table.read()) == [0, 1, 2, 3]


def test_appends_are_merged_on_read_and_periodically_compacted(spark, store):
    table = store[
        TableLayout(
            "distinct", "id bigint", "id div 10", merge=lambda rows: rows.distinct()
        )
    ]
    with mock.patch("airprox.sources.store.LOOSE_FOLDERS", 3):
        for batch_id in range(8):
            assert (
                table.append(
                    spark.range(batch_id, batch_id + 2).coalesce(1),
                    LoadId("stream", batch_id),
                ).rows
                == 2
            )
            assert len(table.read().inputFiles()) <= 4
    assert ids(table.read()) == list(range(9))
