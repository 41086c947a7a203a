"""Reconcile ingest run manifests with the files loaded into the raw table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    explode_outer,
    sort_array,
    transform,
    when,
)

from hiremart.functions.documents import array_at, string_at, with_parsed_json
from hiremart.functions.times import add_duration, to_utc_ntz
from hiremart.operators.joins import join_null_safe, without_keys

# Maximum time allowed for a file to be loaded after its run finishes.
LOAD_TIMEOUT = timedelta(seconds=600)


def reported_files(manifests: DataFrame) -> DataFrame:
    """Return each run with the distinct `filenames` in its response, or null if no file list can be parsed."""
    parsed_df = with_parsed_json(
        with_parsed_json(manifests, "envelope", "reply"),
        "body",
        string_at("envelope", "$.body"),
    )
    filenames = transform(array_at("body", "$.objects"), lambda name: string_at(name))
    return parsed_df.select(
        "run_id",
        "finished_at",
        array_distinct(array_compact(filenames)).alias("filenames"),
    )


def first_loads(loads_df: DataFrame) -> DataFrame:
    """Return the earliest `load_timestamp` for each `filename`."""
    return loads_df.groupBy("filename").agg(
        F.min("load_timestamp").alias("load_timestamp")
    )


def find_missing_files(expected_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the expected rows whose `filename` isn't in the raw table. An empty result means the load is complete."""
    return without_keys(expected_df, raw_df, ["filename"])


def file_status(timeout: timedelta = LOAD_TIMEOUT) -> Column:
    """Classify a file as 'missing', 'late' or 'on_time' from its first `load_timestamp` and its run's `finished_at`."""
    loaded_at = col("load_timestamp")
    deadline = to_utc_ntz(add_duration("finished_at", timeout))
    return (
        when(loaded_at.isNull(), "missing")
        .when(loaded_at > deadline, "late")
        .otherwise("on_time")
    )


def run_statuses(
    manifests: DataFrame, raw_df: DataFrame, timeout: timedelta = LOAD_TIMEOUT
) -> DataFrame:
    """Return each run's status ('failed', 'incomplete', 'timed_out' or 'complete'), file counts and missing files."""
    expected_df = reported_files(manifests).select(
        "run_id",
        "finished_at",
        col("filenames").isNotNull().alias("readable"),
        explode_outer("filenames").alias("filename"),
    )
    file_loads_df = join_null_safe(
        expected_df, first_loads(raw_df), ["filename"], "left"
    )
    missing_filename = when(col("load_timestamp").isNull(), col("filename"))
    # Collecting a run's missing files is safe: the list is bounded by the single response that reported them.
    run_stats_df = file_loads_df.groupBy("run_id", "readable").agg(
        count("filename").alias("expected_files"),
        count("load_timestamp").alias("loaded_files"),
        sort_array(collect_list(missing_filename)).alias("missing_files"),
        bool_or(file_status(timeout) == "late").alias("any_late"),
    )
    is_readable = col("readable")
    status = (
        when(~is_readable, "failed")
        .when(col("loaded_files") < col("expected_files"), "incomplete")
        .when(col("any_late"), "timed_out")
        .otherwise("complete")
    )
    metric_names = ("expected_files", "loaded_files", "missing_files")
    metric_cols = [when(is_readable, col(name)).alias(name) for name in metric_names]
    return run_stats_df.select("run_id", status.alias("status"), *metric_cols)
