"""Track whether each file listed in a run manifest was loaded, was late or is still missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer
from pyspark.sql.streaming import StreamingQuery

from hiremart.operators.joins import join_null_safe
from hiremart.operators.unions import union_all
from hiremart.plans.manifests import file_status, first_loads, reported_files
from hiremart.plans.warehouse import Warehouse
from hiremart.scratch import cached
from hiremart.sources.landing import ingest_date_partitioning
from hiremart.sources.tables import Table
from hiremart.streaming.runner import start

_EXPECTED_FILE_COLUMNS = ("run_id", "filename", "finished_at")


def file_statuses_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `start_file_statuses_stream`."""
    schema = "run_id bigint, filename string, finished_at timestamp, loaded_at timestamp_ntz, status string"
    return warehouse.table(
        "live/file_statuses", ingest_date_partitioning("filename"), schema
    )


def start_file_statuses_stream(
    warehouse: Warehouse,
    manifests: DataFrame,
    loads: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins manifests to loads on file name, regardless of arrival order or delay.

    A stream-stream outer join could report a file as missing only after evicting it from state. Instead, both sides
    are stored in tables partitioned by the date in the file name, and each batch rejoins the partitions it affects.
    """
    statuses_table = file_statuses_table(warehouse)
    loads_table = warehouse.table(
        "live/first_loads", ingest_date_partitioning("filename")
    )
    expected = reported_files(manifests).select(
        "run_id", "finished_at", explode_outer("filenames").alias("filename")
    )
    events = union_all(
        [
            expected.filter(col("filename").isNotNull()),
            loads.select("filename", "load_timestamp"),
        ]
    )

    def recompute_statuses(existing: DataFrame, new_events: DataFrame) -> DataFrame:
        expected_files = (
            union_all([existing, new_events.filter(col("run_id").isNotNull())])
            .select(*_EXPECTED_FILE_COLUMNS)
            .distinct()
        )
        files = join_null_safe(
            expected_files,
            loads_table.read(loads_table.partitions_of(new_events)),
            ["filename"],
            "left",
        )
        return files.select(
            *_EXPECTED_FILE_COLUMNS,
            col("load_timestamp").alias("loaded_at"),
            file_status().alias("status")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as new_events:
            new_loads = new_events.filter(col("run_id").isNull()).select(
                "filename", "load_timestamp"
            )
            loads_table.merge(
                new_loads,
                lambda existing, updates: first_loads(existing.unionByName(updates)),
            )
            statuses_table.merge(new_events, recompute_statuses)

    return start(events, process_batch, warehouse.checkpoint("file_statuses"), every)
