"""Distributed listing and reading of all files under a folder, with change detection for streaming.

Spark's built-in file sources skip empty files and names starting with '.' or '_', such as those from a ".NET" search.
This module uses Arrow's file systems instead: local, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_SCHEMA = "file string, size_bytes bigint"
BATCH_BYTES = 8 * 1024 * 1024

# An ingest date partition, or any folder four levels deep, is listed recursively by a single task.
_PARTITION_PREFIX = re.compile(r"(?:.*/)?ingest_date=[^/]*/|(?:[^/]*/){4}", re.DOTALL)
_FILE_STRUCT = pa.struct({"file": pa.string(), "size_bytes": pa.int64()})


class ObjectStore:
    """Accesses files under a URI by relative path. Folder paths end with a slash, except the root, which is ''."""

    def __init__(self, uri: str):
        self.system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        self.root = root.rstrip("/") + "/"

    def folders(self, folder: str = "") -> Iterator[str]:
        """Yield folders whose listings cover every file exactly once, without listing inside ingest date partitions."""
        yield folder
        if not _PARTITION_PREFIX.fullmatch(folder):
            for entry in self._entries(folder):
                if entry.type == fs.FileType.Directory:
                    yield from self.folders(f"{folder}{entry.base_name}/")

    def listing(self, folder: str) -> pa.RecordBatch:
        """Return the sorted file paths and their sizes for a folder yielded by `folders`."""
        files = sorted(
            (entry.path[len(self.root) :], entry.size)
            for entry in self._entries(folder)
            if entry.is_file
        )
        return pa.RecordBatch.from_struct_array(pa.array(files, _FILE_STRUCT))

    def list_files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List the files in each input `folder`. Used with `mapInArrow`."""
        return (
            self.listing(folder)
            for batch in batches
            for folder in batch["folder"].to_pylist()
        )

    def read_files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each input `file` with its `content`, in batches of about `BATCH_BYTES`. Used with `mapInArrow`."""
        names, contents, buffered_bytes = [], [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with self.system.open_input_file(self.root + name) as file:
                names.append(name)
                contents.append(file.read())
            if (
                buffered_bytes := buffered_bytes + len(name) + len(contents[-1])
            ) >= BATCH_BYTES:
                yield pa.record_batch({"file": names, "content": contents})
                names, contents, buffered_bytes = [], [], 0
        if names:
            yield pa.record_batch({"file": names, "content": contents})

    def _entries(self, folder: str) -> list[fs.FileInfo]:
        return self.system.get_file_info(
            fs.FileSelector(
                self.root + folder, recursive=bool(_PARTITION_PREFIX.fullmatch(folder))
            )
        )


class FileNotificationSource(DataSource):
    """A streaming source that re-lists a folder whenever it changes, emitting every file at least once."""

    @classmethod
    def name(cls) -> str:
        return "hiremart_file_notices"

    def schema(self) -> str:
        return FILES_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ChangedFolderReader(ObjectStore(self.options["uri"]))


class _ChangedFolderReader(DataSourceStreamReader):
    """Tracks a listing digest per folder, so offsets grow with the number of dates and files can be of any age."""

    def __init__(self, store: ObjectStore):
        self.store = store

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        folders = sorted(self.store.folders())
        with ThreadPoolExecutor() as pool:
            return dict(zip(folders, pool.map(self._digest, folders)))

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(folder)
            for folder, digest in end.items()
            if start.get(folder) != digest
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield self.store.listing(partition.value)

    def _digest(self, folder: str) -> str:
        return hashlib.sha256(
            repr(self.store.listing(folder).to_pydict()).encode()
        ).hexdigest()
