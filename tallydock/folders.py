"""File system helpers for any storage that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def has_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._hadoop_path(self / name))

    def names_in(self, name: str) -> list[str]:
        """List a subdirectory's entries in sorted order, skipping hidden ones as Spark does."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(self / name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Write a new JSON file atomically. Raises FileExistsError if the file already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"another writer has already published {self / name}")


class ScratchFolder(Folder):
    """A randomly named temporary directory under ``parent``. This is the only ``Folder`` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def discard_at_exit(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))
        self._fs.deleteOnExit(self._hadoop_path(self.path))
