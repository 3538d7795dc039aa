"""File operations for table storage on any file system that Spark supports."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_BUFFER_BYTES = 1 << 16


class Folder:
    """A base path on a Hadoop-compatible file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._at(name))

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and size, used to detect that the file at this path has changed."""
        status = self._system.getFileStatus(self._at(""))
        return status.getModificationTime(), status.getLen()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted, non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self._system.exists(self._at(name)):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        target = self._at(name)
        temp_path = self._path_class(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def copy_file(self, source: str, target: str) -> None:
        """Copy a file, overwriting `target` if it exists. Fails if `target` is a directory."""
        streams = self._system.open(self._at(source)), self._system.create(
            self._at(target), True
        )
        self._hadoop.io.IOUtils.copyBytes(*streams, _BUFFER_BYTES, True)

    def remove(self, name: str) -> None:
        self._system.delete(self._at(name), True)


def table_fingerprint(rows: DataFrame) -> tuple:
    """Fingerprint a small table's query plan and file metadata to detect changes without reading any rows."""
    file_stats = {
        path: Folder(rows.sparkSession, unquote(path)).stamp()
        for path in rows.inputFiles()
    }
    return rows.semanticHash(), file_stats
