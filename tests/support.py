"""Test helpers for building input datasets and comparing Spark results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airprox.operators.lookup import BROADCAST_LIMIT_SETTING
from airprox.plans import brute_force
from airprox.plans.catalog import QUERIES
from airprox.plans.inputs import Inputs
from airprox.sources.files import Folder
from airprox.sources.store import TableLayout
from airprox.sources.tables import SCHEMAS

# Spark configs that make small test tables use the same query plans as large tables.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


class InputDataset:
    """A directory of input tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.inputs = Inputs(spark, str(folder))
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    @classmethod
    def of(
        cls, spark: SparkSession, folder: Path, **tables: list[dict]
    ) -> InputDataset:
        """Create a dataset from the given rows. Omitted tables are empty and omitted columns are null."""
        for name in SCHEMAS:
            write_table(tables.get(name, []), name, folder / f"{name}.parquet")
        return cls(spark, folder)

    def run(self, query_name: str) -> DataFrame:
        return QUERIES[query_name](self.spark, self.folder)

    def sql(self, query: str) -> duckdb.DuckDBPyRelation:
        return self._duckdb.sql(brute_force.expand_includes(query))

    def register(self, name: str, rows: DataFrame) -> None:
        """Register a DataFrame as a DuckDB view so that `sql` can query it."""
        self._duckdb.register(name, rows.toArrow())

    def expected(self, query_name: str) -> list[tuple]:
        return self.sql(brute_force.load_sql(query_name)).fetchall()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(layout: TableLayout):
    """Return a context manager that makes a job raise SimulatedCrash just before it commits to the table."""
    original_create_text = Folder.create_text

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{layout.name}"):
            raise SimulatedCrash(layout.name)
        original_create_text(folder, name, text)

    return mock.patch.object(Folder, "create_text", create_text_or_crash)


def make_arrow_table(rows: list[dict], table_name: str) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_table(rows: list[dict], table_name: str, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), path)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, table_name), StructType.fromDDL(SCHEMAS[table_name])
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates. Floats use a tolerance, as operation order affects rounding."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _rows_match(row, expected_row)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 7) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
