"""Parquet-backed tables that support overwrite, append and merge."""

import secrets
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from hiremart.functions.columns import quote_identifier
from hiremart.operators.bounded import collect_bounded
from hiremart.operators.columns import empty_frame
from hiremart.operators.joins import split_by_keys, without_keys
from hiremart.operators.spreading import is_small, repartition_if_small
from hiremart.session import default_settings
from hiremart.sources.files import Location

UNDATED = "undated"
MAX_PARTITIONS = 100_000

# A keyed merge compacts files below this size, so that repeated merges don't accumulate small files.
SMALL_FILE_BYTES = 128 * 1024

# Sorting a Parquet split of the default 128 MB often spills to disk.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

_COPY_SETTINGS = {
    **_SCAN_SETTINGS,
    # A copy task reads files from only a few partitions. Keeping a writer open for each avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Every merge rewrites the copied rows, and zstd compresses text far better than the default Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
}

_SINGLE_PARTITION_VALUE = "all"
_LAST_BATCH_COLUMN = "last_batch"
_OUTPUT_BASENAME_KEY = "mapreduce.output.basename"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Takes the existing rows of some partitions and the updates, and returns the full new contents of those partitions.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class PartialCommitError(Exception):
    """The file system failed while Spark was committing a partition overwrite, and Spark discarded the new rows."""


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append under a random application attempt ID.

    Hadoop's committer commits all task output that it finds under the job's attempt ID, and Spark always uses 0.
    Leftover output from a killed job would otherwise be committed by the next append, creating duplicates.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


@dataclass(frozen=True)
class Partitioning:
    """Hive-style `<name>=<value>` partitioning, where the value is a date or number derived from the row.

    Set `few` if each write touches only a few partitions. Every task then writes to each of them, avoiding a shuffle.
    """

    name: str
    value: Column
    few: bool = False

    def label(self) -> Column:
        """Return the row's partition value as it appears in the directory name."""
        return coalesce(self.value.cast("string"), lit(UNDATED))

    def labels_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `rows`."""
        labels = collect_bounded(
            rows.select(self.label()).distinct(),
            MAX_PARTITIONS,
            f"values of {self.name}",
        )
        return sorted(label for (label,) in labels)

    def labels_in(self, root: Location) -> list[str]:
        """List the partition values that exist under `root`."""
        prefix = f"{self.name}="
        return [
            name.removeprefix(prefix)
            for name in root.names()
            if name.startswith(prefix)
        ]

    def folder(self, root: Location, label: str) -> str:
        """Return the path of one partition."""
        return f"{root.path}/{self.name}={label}"

    def folders(self, root: Location, labels: Sequence[str]) -> list[str]:
        """Return the paths of the given partitions that exist. Reading these directly avoids listing other files."""
        return [
            self.folder(root, label)
            for label in sorted(set(self.labels_in(root)) & set(labels))
        ]

    def cluster(self, rows: DataFrame, few: bool = False) -> DataFrame:
        """Add the partition column and, unless `few` is set, cluster by it. Large partitions span several tasks."""
        labelled = rows.withColumn(self.name, self.label())
        if few or self.few:
            return labelled
        # Even a small input needs one file per partition, so spread the write across all cores.
        return (
            repartition_if_small(labelled, self.name)
            if is_small(labelled)
            else labelled.hint("rebalance", self.name)
        )


class Table:
    """A single-writer Parquet table. An unpartitioned table is stored in the single partition `part=all`.

    Existing rows change only through Spark's dynamic partition overwrite, which writes the new rows once, to a
    staging directory, and swaps partitions after all tasks succeed. A failed write leaves the table unchanged.

    The metadata file `_table.json` is written once the data is complete. It records the writer's progress, any
    pending overwrite, and the schema, so that files from before and after a column was added read as one table.
    Until that file exists, `schema` is used instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning or Partitioning(
            "part", lit(_SINGLE_PARTITION_VALUE), few=True
        )
        self._is_whole = partitioning is None
        self._declared_schema = schema
        self._root = Location(spark, path)
        self._marker = self._root / "_table.json"

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return self._marker.read_marker() is not None

    def partitions(self) -> list[str]:
        """List the table's partition values in sorted order. Some partitions may be empty."""
        return self.partitioning.labels_in(self._root)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that `rows` belong to."""
        return (
            [_SINGLE_PARTITION_VALUE]
            if self._is_whole
            else self.partitioning.labels_of(rows)
        )

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata recorded by writers. Replacing the table clears it."""
        return (self._marker.read_marker() or {}).get("notes", {})

    def note(self, name: str, value: Any) -> None:
        """Store a small JSON value in the table's metadata. The table must already exist."""
        state = self._marker.read_marker()
        self._marker.write_marker(state | {"notes": state["notes"] | {name: value}})

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        state = self._marker.read_marker()
        if state is None and self._declared_schema is None:
            raise FileNotFoundError(f"The table {self.path} hasn't been built yet.")
        if state is None:
            return empty_frame(self.spark, self._declared_schema)
        self._require_whole(state)
        schema = StructType.fromJson(state["schema"])
        paths = (
            [self.path]
            if partitions is None
            else self.partitioning.folders(self._root, partitions)
        )
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table with `rows`."""
        with suppress(PartialCommitError):
            self.recover()
        # Without a shuffle, smaller input splits would produce more output files.
        with default_settings(
            self.spark, {} if self.partitioning.few else _SCAN_SETTINGS
        ):
            if self.exists():
                self._overwrite(rows, self.partitions(), {_LAST_BATCH_COLUMN: batch})
                return
            self._writer(rows).mode("overwrite").save(
                self.path, partitionOverwriteMode="static"
            )
        self._marker.write_marker(
            {"schema": rows.schema.jsonValue(), "notes": {_LAST_BATCH_COLUMN: batch}}
        )

    def create_if_missing(self, rows: DataFrame) -> bool:
        """Create the table from `rows` if it doesn't exist, and return whether it was created."""
        self.recover()
        if is_missing := not self.exists():
            self.replace(rows)
        return is_missing

    def append(self, rows: DataFrame, few: bool = False) -> None:
        """Append rows, casting to the table's types and adding any new columns. For `few`, see `Partitioning`."""
        self.recover()
        state = self._marker.read_marker() or {
            "schema": StructType().jsonValue(),
            "notes": {},
        }
        table_schema = StructType.fromJson(state["schema"]).toNullable()
        if new_fields := [
            field for field in rows.schema if field.name not in table_schema.names
        ]:
            self._marker.write_marker(
                state | {"schema": StructType([*table_schema, *new_fields]).jsonValue()}
            )
        fields_to_cast = [
            field
            for field in table_schema
            if field.name in rows.columns and field not in rows.schema.toNullable()
        ]
        conformed = rows.withColumns(
            {
                field.name: col(quote_identifier(field.name)).cast(field.dataType)
                for field in fields_to_cast
            }
        )
        with_isolated_append(self._writer(conformed, few)).save(self.path)

    def unknown(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys aren't in the table.

        Equal keys must map to the same partition, because only the partitions of `rows` are read.
        """
        self.recover()
        return (
            without_keys(rows, self.read(self.partitions_of(rows)), keys)
            if self.exists()
            else rows
        )

    def append_unknown(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys aren't in the table, so that reruns are idempotent."""
        self.append(self.unknown(rows, keys))

    def merge(
        self,
        updates: DataFrame,
        merge_fn: MergeFunction,
        batch: int | None = None,
        partitions: Sequence[str] | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Overwrite only the partitions affected by `updates` with `merge_fn(existing rows, updates)`.

        An interrupted merge either has no effect or is completed by the next writer. A `batch` ID at or below the
        last committed one is skipped. If `merge_fn` moves rows between partitions, list all affected `partitions`.

        Pass `keys` if `merge_fn` neither needs nor changes existing rows that match no update on those keys. Most
        such rows are then copied to new files without a shuffle, with nulls in any new columns.
        """
        self.recover()
        if not self.exists():
            self.replace(
                merge_fn(
                    self.read() if self._declared_schema else updates.limit(0), updates
                ),
                batch,
            )
            return
        notes = self.notes()
        if (
            None not in (batch, notes.get(_LAST_BATCH_COLUMN))
            and batch <= notes[_LAST_BATCH_COLUMN]
        ):
            return
        affected_partitions = (
            self.partitions_of(updates) if partitions is None else list(partitions)
        )
        if not affected_partitions and partitions is None:
            return
        existing = self.read(affected_partitions)
        notes = notes if batch is None else notes | {_LAST_BATCH_COLUMN: batch}
        if not keys or is_small(existing):
            self._overwrite(merge_fn(existing, updates), affected_partitions, notes)
            return
        in_small_file = (
            existing.metadataColumn("_metadata")["file_size"] < SMALL_FILE_BYTES
        )
        candidates, copied = split_by_keys(
            existing.filter(~in_small_file), updates, keys
        )
        merged = merge_fn(
            candidates.unionByName(existing.filter(in_small_file)), updates
        )
        with default_settings(self.spark, _COPY_SETTINGS):
            self._overwrite(merged, affected_partitions, notes, copied)

    def compact(self, partitions: Sequence[str] | None = None) -> None:
        """Compact the files accumulated by appends in the given partitions, or in all partitions by default."""

        def rebalance(existing: DataFrame, _: DataFrame) -> DataFrame:
            return existing.hint("rebalance") if self.partitioning.few else existing

        self.recover()
        self.merge(self.read(partitions), rebalance)

    def recover(self) -> None:
        """Commit an interrupted overwrite if all its rows were written, and discard it otherwise."""
        state = self._marker.read_marker() or {}
        if (change := state.pop("change", None)) is None:
            return
        self._require_whole(state)
        file_glob = f"*/{change['files']}*"
        for staging_dir in self._root.folders_with(".spark-staging-*/_SUCCESS"):
            if staged_paths := [
                f"{self._root.path}/{staging_dir}/{part}"
                for part in (self._root / staging_dir).folders_with(file_glob)
            ]:
                reader = self.spark.read.schema(
                    StructType.fromJson(change["state"]["schema"])
                )
                self._switch_in(
                    reader.parquet(*staged_paths, recursiveFileLookup=True), change
                )
        if self._root.folders_with(file_glob):
            self._finish(change)
        else:
            self._marker.write_marker(state)

    def _overwrite(
        self,
        rows: DataFrame,
        partitions: list[str],
        notes: dict[str, Any],
        copied: DataFrame | None = None,
    ) -> None:
        state = self._marker.read_marker()
        partitions_before = self.partitions()
        change = {
            "files": f"part-{uuid.uuid4().hex}",
            "partitions": sorted(set(partitions) & set(partitions_before)),
            "state": {"schema": rows.schema.jsonValue(), "notes": notes},
        }
        self._marker.write_marker(state | {"change": change})
        try:
            self._switch_in(rows, change, copied)
        except (Py4JJavaError, PySparkException):
            if self.partitions() != partitions_before or self._root.folders_with(
                f"*/{change['files']}*"
            ):
                self._marker.write_marker(state | {"change": change, "is_torn": True})
            raise
        self._finish(change)

    def _switch_in(
        self, rows: DataFrame, change: dict, copied: DataFrame | None = None
    ) -> None:
        """Run a dynamic partition overwrite. The change's file name prefix lets recovery determine its progress."""
        writer = (
            self._writer(rows, copied=copied)
            .option(_OUTPUT_BASENAME_KEY, change["files"])
            .option(_SUCCESS_MARKER_KEY, True)
        )
        writer.mode("overwrite").save(self.path, partitionOverwriteMode="dynamic")

    def _finish(self, change: dict) -> None:
        """Truncate target partitions that got no rows, as dynamic overwrite skips them, then commit the metadata."""
        target_dirs = {
            f"{self.partitioning.name}={label}" for label in change["partitions"]
        }
        written_dirs = (
            self._root.folders_with(f"{{{','.join(target_dirs)}}}/{change['files']}*")
            if target_dirs
            else set()
        )
        for name in target_dirs - written_dirs:
            empty_df = empty_frame(
                self.spark, StructType.fromJson(change["state"]["schema"])
            )
            empty_df.write.option(_OUTPUT_BASENAME_KEY, change["files"]).parquet(
                f"{self._root.path}/{name}", mode="overwrite"
            )
        self._marker.write_marker(change["state"])

    def _require_whole(self, state: dict) -> None:
        if state.get("is_torn"):
            raise PartialCommitError(
                f"The table {self.path} is half overwritten, and has to be built again."
            )

    def _writer(
        self, rows: DataFrame, few: bool = False, copied: DataFrame | None = None
    ) -> DataFrameWriter:
        """Build a partitioned writer. `copied` rows skip the shuffle, as the table's files are already partitioned."""
        clustered = self.partitioning.cluster(rows, few)
        if copied is not None:
            clustered = clustered.unionByName(
                self.partitioning.cluster(copied, few=True), allowMissingColumns=True
            )
        return clustered.write.format("parquet").partitionBy(self.partitioning.name)
