"""Folder listings and small marker files on any Hadoop-compatible file system."""

import json
from contextlib import closing, suppress

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._handle)

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._handle).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI for other libraries, with mount points resolved. The path must exist."""
        return self._system.resolvePath(self._handle).toUri().toASCIIString()

    def folders_with(self, pattern: str) -> set[str]:
        """Return the parent folder names of all paths that match a glob pattern relative to this path."""
        matches = self._system.globStatus((self / pattern)._handle) or []
        return {match.getPath().getParent().getName() for match in matches}

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_marker(self) -> dict | None:
        """Return the value last written by `write_marker`, or None."""
        for file in (self, self._spare()):
            with suppress(json.JSONDecodeError):
                return json.loads(file._read())
        return None

    def write_marker(self, content: dict | None) -> None:
        """Write a small JSON marker. A backup is written first so that one of the two copies is always intact."""
        for file in (self._spare(), self):
            with closing(self._system.create(file._handle, True)) as stream:
                stream.write(json.dumps(content).encode())

    def remove(self) -> None:
        """Recursively delete a working folder. Use only on folders that the caller has just created."""
        self._system.delete(self._handle, True)

    def _spare(self) -> "Location":
        return Location(self.spark, f"{self.path}.spare")

    def _read(self) -> bytes:
        if not self.exists():
            return b""
        with closing(self._system.open(self._handle)) as stream:
            return stream.readAllBytes()
