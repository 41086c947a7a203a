"""Tests for merges into large tables, which must preserve unaffected rows without shuffling them."""

import random
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hiremart.jobs import history as jobs
from hiremart.jobs.sql import build_statement
from hiremart.operators import joins
from hiremart.plans import upkeep
from hiremart.plans.history import posting_history
from hiremart.session import default_settings
from hiremart.sources import tables
from hiremart.sources.inputs import read_input
from tests.datasets import make_input_df, write_tables
from tests.support import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    make_df,
    run_sql,
    stopping_at,
)

ROW_COUNT = 4000
BATCHES = (1, 2, 3)


def make_sighting(job_number, **overrides):
    """Build a sighting of the given job, on one of two dates depending on the parity of its number."""
    scraped_at = datetime(2026, 1, 1 + job_number % 2, tzinfo=UTC)
    return {
        "job_uid": str(job_number),
        "source_ingest_timestamp": scraped_at,
        **overrides,
    }


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def size(files):
    return sum(file.stat().st_size for file in files if file.exists())


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Treat every file-backed DataFrame as large and disable automatic broadcast joins."""
    monkeypatch.setattr(tables, "is_small", lambda df: not df.inputFiles())
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def large_input(spark):
    """Inflate the planner's file size estimates by a factor of one million."""
    with default_settings(
        spark, {"spark.sql.sources.fileCompressionFactor": "1000000"}
    ):
        yield


@pytest.fixture
def wide_data(spark, warehouse, tmp_path, as_if_large):
    """Build the history table and return its input directory, with batches that each update one row and insert one."""
    # The synthetic descriptions use random digits to resist compression.
    rng = random.Random(0)
    existing = [
        make_sighting(n, job_description=rng.randbytes(500).hex(), salary_range="kept")
        for n in range(ROW_COUNT)
    ]
    restated = [
        make_sighting(n, batch_no=batch, job_latitude=1.5)
        for batch in BATCHES
        for n in (batch, -batch)
    ]
    data_dir = write_tables(
        tmp_path, {"job_sightings": existing, "restated_sightings": restated}
    )
    jobs.posting_history(spark, data_dir, warehouse.root)
    return data_dir


def test_merge_limits_shuffle_size_and_file_count(spark, warehouse, wide_data):
    files_before = list_shuffle_files(spark)
    merged_df = jobs.merge_restated_sightings(spark, wide_data, warehouse.root)
    assert (
        size(list_shuffle_files(spark) - files_before)
        < size(list_data_files(warehouse.history.path)) / 10
    )
    assert len(list_data_files(warehouse.history.path)) <= 2 * len(
        warehouse.history.partitions()
    )
    existing = [(str(n), "kept", n if n in BATCHES else None) for n in range(ROW_COUNT)]
    inserted = [(str(-batch), None, batch) for batch in BATCHES]
    assert_rows_equal(
        merged_df.select("job_uid", "salary_range", "last_batch_no"),
        existing + inserted,
    )


def test_schema_evolution_avoids_shuffling_history(spark, warehouse, wide_data):
    files_before = list_shuffle_files(spark)
    report_df = jobs.evolve_history_schema(spark, wide_data, warehouse.root)
    assert (
        size(list_shuffle_files(spark) - files_before)
        < size(list_data_files(warehouse.history.path)) / 10
    )
    assert_tables_equal(
        report_df, run_sql(build_statement("evolve_history_schema"), wide_data)
    )
    latitude_counts_df = warehouse.history.read().groupBy("job_latitude").count()
    assert_rows_equal(
        latitude_counts_df, [(None, ROW_COUNT - len(BATCHES)), (1.5, 2 * len(BATCHES))]
    )


def test_initial_deduplication_shuffles_only_duplicate_keys(
    spark, warehouse, tmp_path, large_input
):
    # The synthetic descriptions use random digits so that shuffle compression can't shrink them.
    rng = random.Random(0)
    sightings = [
        make_sighting(n % ROW_COUNT, job_description=rng.randbytes(500).hex())
        for n in range(ROW_COUNT + 100)
    ]
    restated = [make_sighting(0, batch_no=1, job_latitude=1.5)]
    data_dir = write_tables(
        tmp_path, {"job_sightings": sightings, "restated_sightings": restated}
    )
    with mock.patch.object(
        tables.Table, "replace", autospec=True, side_effect=tables.Table.replace
    ) as replace_spy:
        report_df = jobs.evolve_history_schema(spark, data_dir, warehouse.root)
    assert_tables_equal(
        report_df, run_sql(build_statement("evolve_history_schema"), data_dir)
    )
    # Spark retains shuffle files only while their plan is still referenced.
    _, deduplicated_df = replace_spy.call_args.args
    files_before = list_shuffle_files(spark)
    assert len(deduplicated_df.collect()) == ROW_COUNT
    assert (
        0
        < size(list_shuffle_files(spark) - files_before)
        < sum(len(row["job_description"]) for row in sightings) / 10
    )


@pytest.mark.parametrize("words", [1, 2**20], ids=["crowded filter", "roomy filter"])
def test_deduplication_with_rescan_matches_reference_sql(
    spark, warehouse, awkward_data, large_input, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    history_df = jobs.posting_history(spark, awkward_data, warehouse.root)
    assert_tables_equal(
        history_df, run_sql(build_statement("posting_history"), awkward_data)
    )


def test_repartitioned_write_scans_input_in_small_tasks(spark, warehouse, tmp_path):
    spark.range(4, numPartitions=4).write.parquet(str(tmp_path / "input"))
    table = warehouse.table("tasks", tables.Partitioning("parity", col("id") % 2))
    large_file_settings = {
        "spark.sql.files.openCostInBytes": "32m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with default_settings(spark, large_file_settings):
        table.replace(
            spark.read.parquet(str(tmp_path / "input")).withColumn(
                "task", spark_partition_id()
            )
        )
    assert_rows_equal(table.read().select("task"), [(0,), (1,), (2,), (3,)])


def test_rewrite_reduces_table_size(spark, warehouse, wide_data):
    initial_size = size(list_data_files(warehouse.history.path))
    jobs.evolve_history_schema(spark, wide_data, warehouse.root)
    assert size(list_data_files(warehouse.history.path)) < 0.7 * initial_size


def test_copy_on_write_merge_resumes_after_interruption(
    spark, warehouse, awkward_data, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    with stopping_at(tables.Table, "_finish", call=2):
        jobs.merge_restated_sightings(spark, awkward_data, warehouse.root)
    merged_df = jobs.merge_restated_sightings(spark, awkward_data, warehouse.root)
    assert_tables_equal(
        merged_df, run_sql(build_statement("merge_restated_sightings"), awkward_data)
    )


def test_copy_on_write_backfill_matches_full_rebuild(
    spark, warehouse, awkward_data, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    jobs.backfill_late_sightings(spark, awkward_data, warehouse.root)
    assert_tables_equal(
        warehouse.history.read(),
        posting_history(read_input(spark, awkward_data, "job_sightings")),
    )


def test_restatements_can_target_only_new_partitions(spark, warehouse):
    warehouse.history.replace(
        posting_history(make_input_df(spark, "job_sightings", [make_sighting(0)]))
    )
    restated_df = make_input_df(
        spark, "restated_sightings", [make_sighting(1, batch_no=1)]
    )
    merged_df = upkeep.apply_restatements(warehouse.history, restated_df)
    assert_rows_equal(
        merged_df.select("job_uid", "last_batch_no"), [("0", None), ("1", 1)]
    )


@pytest.mark.parametrize("words", [1, 2**20], ids=["crowded filter", "roomy filter"])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [
        (number, name) for number in (None, *range(100)) for name in (None, "a")
    ] * 2
    df = make_df(spark, rows, "n int, name string")
    keys_df = make_df(spark, rows[:30] * 2, "n int, name string")
    candidates, unmatched = map(
        as_tuples, joins.split_by_keys(df, keys_df, ["n", "name"])
    )
    assert_rows_equal(df, candidates + unmatched)
    assert unmatched and set(unmatched).isdisjoint(rows[:30])


@pytest.mark.parametrize(
    ("own", "given"),
    [("1", "1L"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_split_by_keys_respects_type_coercion_and_collation(spark, own, given):
    candidates_df, unmatched_df = joins.split_by_keys(
        spark.sql(f"SELECT {own} AS k"), spark.sql(f"SELECT {given} AS k"), ["k"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (1, 0)
