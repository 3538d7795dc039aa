"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a reader could see a partial table and a crash could lose
all of it. Instead, each change is written to a new directory and committed with a small version file listing
the directories that make up the table. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airprox.operators.staging import empty_dataframe, new_scratch_dir
from airprox.sources.files import Folder

_UNPARTITIONED = ""

# Compaction threshold: appends may leave this many extra directories (beyond one per partition) before fragmented partitions are rewritten.
LOOSE_FOLDERS = 64


@dataclass(frozen=True)
class TableLayout:
    """A table definition. `partition_by` is a SQL expression over its columns, such as `to_date(created_at)`.

    Upserts are merge-on-read: new rows are appended, and `merge` deduplicates them by key on read and during compaction.
    """

    name: str
    schema: str
    partition_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None


class LoadId(NamedTuple):
    """Idempotency key for a write. Load numbers increase monotonically per writer."""

    writer: str
    number: int


class WriteResult(NamedTuple):
    """The row count and partitions of a write. Replaying a writer's last load returns the same result."""

    rows: int
    partitions: list[str]


@dataclass
class _TableVersion:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_loads: dict[str, tuple[int, WriteResult]] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"versions/{self.number:012d}.json"

    def needs(self) -> set[str]:
        """Return the paths of this version's file and every write directory it references."""
        return {
            self.file,
            *(
                _get_write_dir(name)
                for names in self.folders.values()
                for name in names
            ),
        }


def _get_write_dir(path: str) -> str:
    return "/".join(path.split("/")[:2])


class Table:
    """A versioned Parquet table.

    Directories written by this instance are deleted once they have been unreferenced for the `grace` period,
    which gives active readers time to finish. Nothing else is deleted: see `unused_files`.
    The callbacks in `watchers` are invoked after each commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, grace: timedelta
    ):
        self.spark, self.layout = spark, layout
        self.watchers: list[Callable[[], None]] = []
        self._root = Folder(spark, path)
        self._grace = grace
        self._own_files_last_used: dict[str, float] = {}

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.layout.schema)

    def version(self) -> int:
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def partitions(self) -> list[str]:
        return sorted(self._current().folders)

    def next_load(self, writer: str) -> LoadId:
        """Return the writer's next load ID. Numbering starts at 0."""
        return LoadId(writer, self._current().last_loads.get(writer, (-1,))[0] + 1)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        folders = self._current().folders
        selected_partitions = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        paths = [
            f"{self._root.path}/{name}"
            for partition in sorted(selected_partitions)
            for name in folders[partition]
        ]
        rows = (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.layout.schema)
        )
        return self.layout.merge(rows) if self.layout.merge else rows

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_TableVersion(), {}, {})

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> WriteResult:
        extra_dir_counts = {
            partition: len(names) - 1
            for partition, names in self._current().folders.items()
            if len(names) > 1
        }
        if sum(extra_dir_counts.values()) >= LOOSE_FOLDERS:
            self.replace_partitions(self.read(extra_dir_counts), also=extra_dir_counts)
        return self._change(rows, load_id, stays=lambda partition, written: True)

    def replace(self, rows: DataFrame, load_id: LoadId | None = None) -> WriteResult:
        return self._change(rows, load_id, stays=lambda partition, written: False)

    def replace_partitions(
        self,
        rows: DataFrame,
        also: Iterable[object] = (),
        load_id: LoadId | None = None,
    ) -> WriteResult:
        """Overwrite the partitions present in `rows`, plus those in `also` even if they receive no rows."""
        cleared_partitions = set(map(str, also))
        return self._change(
            rows,
            load_id,
            stays=lambda partition, written: partition
            not in cleared_partitions.union(written),
        )

    def drop_partitions(self, partitions: Iterable[str]) -> None:
        """Drop the given partitions, leaving the others unchanged."""
        base, dropped = self._current(), set(partitions)
        if dropped & base.folders.keys():
            self._publish(
                base,
                {
                    key: names
                    for key, names in base.folders.items()
                    if key not in dropped
                },
                {},
            )

    def unused_files(self) -> list[str]:
        """List old version files and unreferenced data for an operator or a storage lifecycle rule to remove.

        An in-progress write also appears unreferenced, so stop the table's writer first.
        """
        return [f"{self._root.path}/{name}" for name in self._unused()]

    def reclaim(self) -> int:
        """Delete the unreferenced files written by this instance without waiting for readers, and return their count."""
        owned_paths = [
            name
            for name in self._unused()
            if _get_write_dir(name) in self._own_files_last_used
        ]
        for name in owned_paths:
            self._root.remove(name)
        return len(owned_paths)

    def _unused(self) -> list[str]:
        current = self._current()
        referenced_paths = current.needs().union(*current.folders.values())
        stored_paths = [
            f"{parent}/{name}"
            for parent in ("data", "versions")
            for name in self._root.names_in(parent)
        ]
        partitioned_dirs = current.needs() - {
            current.file,
            *current.folders.get(_UNPARTITIONED, ()),
        }
        stored_paths += [
            f"{write_dir}/{name}"
            for write_dir in sorted(partitioned_dirs)
            for name in self._root.names_in(write_dir)
        ]
        return [name for name in stored_paths if name not in referenced_paths]

    def _current(self) -> _TableVersion:
        names = self._root.names_in("versions")
        return (
            _TableVersion(**json.loads(self._root.read_text(f"versions/{names[-1]}")))
            if names
            else _TableVersion()
        )

    def _change(
        self,
        rows: DataFrame,
        load_id: LoadId | None,
        stays: Callable[[str, Iterable[str]], bool],
    ) -> WriteResult:
        base = self._current()
        if load_id and load_id.writer in base.last_loads:
            last_number, result = base.last_loads[load_id.writer]
            if load_id.number <= last_number:
                return (
                    WriteResult(*result)
                    if load_id.number == last_number
                    else WriteResult(0, [])
                )
        row_count, new_folders = self._write(rows)
        folders = {
            partition: names
            for partition, names in base.folders.items()
            if stays(partition, new_folders)
        }
        for partition, name in new_folders.items():
            folders[partition] = [*folders.get(partition, []), name]
        result = WriteResult(row_count, sorted(new_folders))
        self._publish(
            base, folders, {load_id.writer: (load_id.number, result)} if load_id else {}
        )
        return result

    def _write(self, rows: DataFrame) -> tuple[int, dict[str, str]]:
        columns = []
        for column in self.schema:
            cast_expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
            not_null_expr = f"coalesce({cast_expr}, raise_error('{self.layout.name}.{column.name} must not be null'))"
            columns.append(
                f"{cast_expr if column.nullable else not_null_expr} AS {column.name}"
            )
        observation = Observation()
        write_dir = f"data/{uuid.uuid4().hex}"
        validated = rows.selectExpr(*columns).observe(
            observation, F.expr("count(*) AS rows")
        )
        if partition_expr := self.layout.partition_by:
            validated.selectExpr("*", f"{partition_expr} AS part").write.partitionBy(
                "part"
            ).parquet(f"{self._root.path}/{write_dir}")
        else:
            validated.write.parquet(f"{self._root.path}/{write_dir}")
        self._own_files_last_used[write_dir] = time.monotonic()
        return observation.get.get("rows", 0), self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.layout.partition_by:
            return {_UNPARTITIONED: write_dir}
        return {
            name.removeprefix("part="): f"{write_dir}/{name}"
            for name in self._root.names_in(write_dir)
        }

    def _publish(
        self,
        base: _TableVersion,
        folders: dict[str, list[str]],
        loads: dict[str, tuple[int, WriteResult]],
    ) -> None:
        version = _TableVersion(base.number + 1, folders, base.last_loads | loads)
        self._root.create_text(version.file, json.dumps(vars(version)))
        now = self._own_files_last_used[version.file] = time.monotonic()
        for name in self._own_files_last_used.keys() & base.needs():
            self._own_files_last_used[name] = now
        for name in self._own_files_last_used.keys() - version.needs():
            if now - self._own_files_last_used[name] >= self._grace.total_seconds():
                self._root.remove(name)
                del self._own_files_last_used[name]
        for callback in self.watchers:
            callback()


class Store:
    """A directory of tables, each in a subdirectory named after its layout."""

    def __init__(
        self, spark: SparkSession, root: str, grace: timedelta = timedelta(minutes=10)
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._grace = grace
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, "store"))

    def __getitem__(self, layout: TableLayout) -> Table:
        if layout.name not in self._tables:
            self._tables[layout.name] = self._open(layout)
        return self._tables[layout.name]

    def tables(self) -> list[Table]:
        """List all tables in the store. A table not opened with its layout can list its files but cannot read rows."""
        root = Folder(self.spark, self.root)
        names = (
            name for name in root.names_in("") if root.names_in(f"{name}/versions")
        )
        return [
            self._tables.get(name) or self._open(TableLayout(name, ""))
            for name in names
        ]

    def _open(self, layout: TableLayout) -> Table:
        return Table(self.spark, f"{self.root}/{layout.name}", layout, self._grace)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this store."""
        return f"{self.root}/checkpoints/{job}"
