"""Spark session helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single run generates several hundred classes, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

REPEATED_NAMES_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    REPEATED_NAMES_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    # Parsing and tagging cost far more per byte than shuffling, so allow small partitions for more parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has column statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `spark-submit` can set the master and override any of `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName("hiremart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, DEFAULT_SETTINGS)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys by default in sessions not created by `build_session`. Jobs call this first."""
    apply_missing_settings(spark, {REPEATED_NAMES_SETTING: "true"})


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    applied_keys = apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Wait for all actions to finish, then return their results in order or raise the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any `settings` not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
