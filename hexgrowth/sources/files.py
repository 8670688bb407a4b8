"""Minimal file utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by any path or URI that Spark's readers and writers accept."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the location as a fully qualified URI."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self.path(name)))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self.path(f".{name}.{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self.path(name))
        ):
            raise FileExistsError(self.path(name))

    def is_folder(self) -> bool:
        """Return True for an existing directory, and False for a missing path, single file or glob pattern."""
        return self._fs.isDirectory(self._root)

    def size(self) -> int:
        """Return the total size in bytes of the location, which may also be a single file or a glob pattern."""
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in self._matches()
        )

    def modified_at(self) -> int:
        """Return when files were last added to or removed from the location, in epoch milliseconds."""
        return max(
            (status.getModificationTime() for status in self._matches()), default=0
        )

    def _matches(self) -> list:
        return list(self._fs.globStatus(self._root) or [])


class ScratchFolder(Folder):
    """A uniquely named temporary directory. It holds no unrelated data, so it is the only folder type safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/hexgrowth-{purpose}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._fs.delete(self._root, True)
