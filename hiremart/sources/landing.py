"""Landing folder layouts: one object per file, or many objects bundled into each file."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    substr,
)
from pyspark.sql.streaming import DataStreamReader

from hiremart.functions.columns import array_literal
from hiremart.functions.documents import JSON_OPTIONS
from hiremart.operators.bounded import collect_bounded
from hiremart.operators.columns import empty_frame
from hiremart.sources.files import Location
from hiremart.sources.inputs import file_stream
from hiremart.sources.object_store import (
    FILES_SCHEMA,
    FileNotificationSource,
    ObjectStore,
)
from hiremart.sources.tables import Partitioning, with_isolated_append

BUNDLE_SCHEMA = "object_key string, run_id bigint, content string"
MAX_NEW_BUNDLES = 2_000_000

# Target input size per task. Each file counts as its own size plus `FILE_OPEN_COST_BYTES`.
BYTES_PER_TASK = 128 * 1024 * 1024
FILE_OPEN_COST_BYTES = 64 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_date_partitioning(key_col: str) -> Partitioning:
    """Partition by the ingest date in the object key, so that a key lookup scans a single partition."""
    ingest_date = regexp_extract(key_col, r"ingest_date=(\d{4}-\d{2}-\d{2})/", 1)
    return Partitioning("ingest_date", nullif(ingest_date, lit("")))


class LandingFolder(ABC):
    """Base class for landing folders. Listing is separate from reading so that loads can skip known files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = Location(spark, path)

    @abstractmethod
    def files(self) -> DataFrame:
        """List the relative path (`file`) and `size_bytes` of each file."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream the rows of `files` as files arrive, with at-least-once delivery."""

    @abstractmethod
    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read the `object_key` and `content` of each object in `files`, or in all files by default."""

    def keys(self, files: DataFrame) -> DataFrame:
        """Return the `object_key` of each object in `files`."""
        return self.read(files).select("object_key")


class BundleFolder(LandingFolder):
    """A landing folder of objects bundled into JSON Lines files, partitioned by ingest date.

    One file per response would create billions of small files. Instead, each line holds one object's `object_key`,
    its `run_id`, and its text as `content`.
    """

    @property
    def days(self) -> Partitioning:
        """The partitioning by ingest date."""
        return ingest_date_partitioning("object_key")

    def files(self) -> DataFrame:
        return (
            self._listed(self.spark.read)
            if self._root.exists()
            else empty_frame(self.spark, FILES_SCHEMA)
        )

    def stream(self) -> DataFrame:
        return self._listed(file_stream(self.spark))

    def read(self, files: DataFrame | None = None) -> DataFrame:
        if files is None:
            return self.read_days(self.days.labels_in(self._root))
        names = collect_bounded(
            files.select("file"), MAX_NEW_BUNDLES, "bundles in one load"
        )
        return self._objects([f"{self._root.path}/{name}" for (name,) in names])

    def read_days(self, ingest_dates: Sequence[str]) -> DataFrame:
        """Read the objects in the given ingest date partitions."""
        return self._objects(self.days.folders(self._root, ingest_dates))

    def append(self, objects: DataFrame) -> None:
        """Append the objects as new bundle files."""
        with_isolated_append(
            self.days.cluster(objects).write.partitionBy(self.days.name)
        ).json(self.path)

    def _listed(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        root = self._root.qualified()
        files = reader.load(
            root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        return files.select(
            substr("path", lit(len(root) + 2)).alias("file"),
            col("length").alias("size_bytes"),
        )

    def _objects(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, BUNDLE_SCHEMA)
        reader = self.spark.read.options(
            **JSON_OPTIONS, mode="FAILFAST", recursiveFileLookup=True
        )
        return reader.json(paths, BUNDLE_SCHEMA)


class ObjectFolder(LandingFolder):
    """A landing folder with one file per object, written by an external fetcher and keyed by relative path.

    Includes every file whose name ends with `suffix`, even empty files and those that Spark treats as hidden.
    """

    def __init__(self, spark: SparkSession, path: str, suffix: str = ""):
        super().__init__(spark, path)
        self._counts = col("file").endswith(suffix)
        self._cores = spark.sparkContext.defaultParallelism

    def files(self) -> DataFrame:
        store = ObjectStore(self._root.uri())
        folders = list(store.folders())
        indices = self.spark.range(
            len(folders), numPartitions=min(len(folders), self._cores)
        )
        folders_df = indices.select(
            array_literal(folders, "string")[col("id").cast("int")].alias("folder")
        )
        return folders_df.mapInArrow(store.list_files, FILES_SCHEMA).filter(
            self._counts
        )

    def stream(self) -> DataFrame:
        self.spark.dataSource.register(FileNotificationSource)
        return self.spark.readStream.load(
            format=FileNotificationSource.name(), uri=self._root.uri()
        ).filter(self._counts)

    def read(self, files: DataFrame | None = None) -> DataFrame:
        files = self.files() if files is None else files
        cost_bytes = (
            files.select(F.sum(col("size_bytes") + FILE_OPEN_COST_BYTES)).first()[0]
            or 0
        )
        partitioned = files.select("file").repartition(
            max(self._cores, math.ceil(cost_bytes / BYTES_PER_TASK)), "file"
        )
        contents = partitioned.mapInArrow(
            ObjectStore(self._root.uri()).read_files, "file string, content binary"
        )
        text = make_valid_utf8(col("content").cast("string"))
        return contents.select(col("file").alias("object_key"), text.alias("content"))

    def keys(self, files: DataFrame) -> DataFrame:
        return files.select(col("file").alias("object_key"))


LAYOUTS = {"objects": ObjectFolder, "bundles": BundleFolder}
