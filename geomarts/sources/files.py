"""Marker file utilities for any Hadoop-compatible file system (HDFS, object store, local disk)."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> Iterator[str]:
        """Iterate over the folder's entry names; empty if the folder does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return (entry.getPath().getName() for entry in entries)

    def has_data(self) -> bool:
        """Return whether the folder contains any non-hidden entries that Spark would read."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")


class ManagedFolder(SharedPath):
    """A uniquely named folder created by this process. The library deletes only these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
