"""Shared settings and helpers for streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from hiremart.session import default_settings

STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a restarted availableNow query on a Python source would stop after the replayed batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    The last batch can be replayed after a restart, so `process_batch` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    with default_settings(stream.sparkSession, STREAM_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def aggregate_by_key(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return running aggregates for each key in a batch, with `is_new` marking keys first seen in that batch.

    A batch looks up only its own keys in the state store. Duplicates are pre-aggregated before the shuffle, whereas
    `dropDuplicates` would send them all to one task. A key is new if all its rows have the same batch timestamp.
    """
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    return with_batch_time.groupBy(*keys).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"), *aggregates
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives."""
    return aggregate_by_key(stream, stream.columns).filter("is_new").drop("is_new")
