"""Tests for history table updates: parity with a full rebuild, idempotency and minimal partition rewrites."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from hiremart.jobs import history as jobs
from hiremart.jobs.sql import build_statement
from hiremart.plans import upkeep
from hiremart.plans.history import posting_history
from hiremart.plans.staging import stage_jobs
from hiremart.sources.files import Location
from hiremart.sources.inputs import read_input
from hiremart.sources.tables import Table
from tests.datasets import make_input_df, write_tables
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    run_sql,
    stopping_at,
)

JANUARY = datetime(2026, 1, 1, tzinfo=UTC)


def make_sightings_df(spark, *rows):
    """Build a job_sightings DataFrame from (job UID, day of January or None, publisher) tuples."""
    return make_input_df(
        spark,
        "job_sightings",
        [
            {
                "job_uid": uid,
                "source_ingest_timestamp": day and JANUARY.replace(day=day),
                "job_publisher": publisher,
            }
            for uid, day, publisher in rows
        ],
    )


@pytest.fixture
def history(spark, warehouse):
    warehouse.history.replace(
        posting_history(
            make_sightings_df(spark, ("a", 1, "M"), ("b", 5, "M"), ("c", None, "M"))
        )
    )
    return warehouse.history


def test_refresh_loads_only_rows_newer_than_watermark(spark, history):
    incoming_df = make_sightings_df(
        spark,
        ("late", 4, "M"),
        ("equal", 5, "M"),
        ("undated", None, "M"),
        ("new", 6, "M"),
    )
    files_before = list_data_files(history.path)
    written_df = upkeep.refresh_incremental(
        history, incoming_df.withColumn("work_mode", lit("hybrid"))
    )
    assert_rows_equal(written_df.select("job_uid"), [("new",)])
    assert files_before < list_data_files(history.path)
    assert upkeep.refresh_incremental(history, incoming_df).isEmpty()
    work_modes_df = history.read().select("job_uid", "work_mode")
    assert_rows_equal(
        work_modes_df, [("a", None), ("b", None), ("c", None), ("new", "hybrid")]
    )


def test_refresh_upserts_rows_within_lookback(spark, history):
    upkeep.refresh_incremental(
        history,
        make_sightings_df(spark, ("a", 1, "A"), ("b", 5, "A"), ("late", 4, "A")),
        timedelta(days=3),
    )
    assert_rows_equal(
        history.read().select("job_uid", "job_publisher"),
        [("a", "M"), ("b", "A"), ("c", "M"), ("late", "A")],
    )


def test_refresh_without_watermark_loads_all_rows(spark, warehouse):
    upkeep.refresh_incremental(
        warehouse.history, make_sightings_df(spark, ("a", None, "Z"))
    )
    upkeep.refresh_incremental(
        warehouse.history, make_sightings_df(spark, ("a", None, "A"), ("b", 1, "A"))
    )
    assert_rows_equal(
        warehouse.history.read().select("job_uid", "job_publisher"),
        [("a", "A"), ("b", "A")],
    )


def test_backfill_leaves_other_partitions_untouched(spark, history):
    files_before = list_data_files(history.path)
    summary_df = upkeep.backfill(
        history, make_sightings_df(spark, ("a", 1, "Z"), ("a", 1, "A"), ("d", 1, "A"))
    )
    assert_rows_equal(summary_df.drop("scrape_date"), [(3, 1, 2)])
    assert {
        file.parent.name for file in files_before ^ list_data_files(history.path)
    } == {"scrape_date=2026-01-01"}
    assert_rows_equal(
        history.read(["2026-01-01"]).select("job_uid", "job_publisher"),
        [("a", "Z"), ("d", "A")],
    )


def test_new_keys_duplicates_and_lower_ranked_rows_do_not_rewrite_files(spark, history):
    files_before = list_data_files(history.path)
    upkeep.absorb_sightings(
        history,
        make_sightings_df(
            spark, ("a", 1, "M"), ("b", 5, "A"), ("c", None, "M"), ("d", 1, "A")
        ),
    )
    (added_file,) = files_before ^ list_data_files(history.path)
    assert_rows_equal(spark.read.parquet(str(added_file)).select("job_uid"), [("d",)])


def test_upserting_sightings_supports_new_columns(spark, history):
    upkeep.absorb_sightings(
        history,
        make_sightings_df(spark, ("a", 1, "Z"), ("d", 2, "A")).withColumn(
            "mode", lit("hybrid")
        ),
    )
    assert_rows_equal(
        history.read().select("job_uid", "mode"),
        [("a", "hybrid"), ("b", None), ("c", None), ("d", "hybrid")],
    )


def test_reloaded_file_does_not_overwrite_restatement(spark, history):
    upkeep.apply_restatements(
        history, make_sightings_df(spark, ("a", 1, "A")).withColumn("batch_no", lit(1))
    )
    upkeep.absorb_sightings(history, make_sightings_df(spark, ("a", 1, "M")))
    assert_rows_equal(
        history.read(["2026-01-01"]).select("job_publisher", "last_batch_no"),
        [("A", 1)],
    )


def test_backfill_rerun_after_interruption_matches_full_rebuild(
    spark, warehouse, awkward_data
):
    with stopping_at(Location, "write_marker", call=3):
        jobs.backfill_late_sightings(spark, awkward_data, warehouse.root)
    jobs.backfill_late_sightings(spark, awkward_data, warehouse.root)
    assert_tables_equal(
        warehouse.history.read(),
        posting_history(read_input(spark, awkward_data, "job_sightings")),
    )


def test_restatements_resume_after_interruption_and_are_idempotent(
    spark, warehouse, awkward_data
):
    expected = run_sql(build_statement("merge_restated_sightings"), awkward_data)
    with stopping_at(Table, "merge", call=2):
        jobs.merge_restated_sightings(spark, awkward_data, warehouse.root)
    assert_tables_equal(
        jobs.merge_restated_sightings(spark, awkward_data, warehouse.root), expected
    )
    files_before = list_data_files(warehouse.history.path)
    assert_tables_equal(
        jobs.merge_restated_sightings(spark, awkward_data, warehouse.root), expected
    )
    assert list_data_files(warehouse.history.path) == files_before


def test_schema_evolution_after_merge_matches_direct_evolution(
    spark, warehouse, awkward_data
):
    jobs.merge_restated_sightings(spark, awkward_data, warehouse.root)
    report_df = jobs.evolve_history_schema(spark, awkward_data, warehouse.root)
    assert_tables_equal(
        report_df, run_sql(build_statement("evolve_history_schema"), awkward_data)
    )
    assert warehouse.history.read().filter("job_latitude IS NOT NULL").count() > 0


def test_late_rows_from_older_batch_apply_without_overwriting_newer_batch(
    spark, history
):
    for batch_no, rows in [
        (1, [("a", 1, "one")]),
        (2, [("b", 5, "two")]),
        (1, [("b", 5, "late"), ("d", 5, "late")]),
    ]:
        merged_df = upkeep.apply_restatements(
            history,
            make_sightings_df(spark, *rows).withColumn("batch_no", lit(batch_no)),
        )
    expected = [("a", "one", 1), ("b", "two", 2), ("c", "M", None), ("d", "late", 1)]
    assert_rows_equal(
        merged_df.select("job_uid", "job_publisher", "last_batch_no"), expected
    )


def test_refresh_appends_and_recovers_from_partial_append(spark, history):
    incoming_df = make_sightings_df(spark, ("same day", 5, "M"), ("newest", 7, "M"))
    incoming_df = incoming_df.withColumn(
        "source_ingest_timestamp", expr("source_ingest_timestamp + INTERVAL 1 HOUR")
    )
    files_before = list_data_files(history.path)
    with stopping_at(Table, "append", after=True):
        upkeep.refresh_incremental(history, incoming_df)
    assert files_before < list_data_files(history.path)
    (uncommitted_file,) = (
        list_data_files(f"{history.path}/scrape_date=2026-01-05") - files_before
    )
    uncommitted_file.unlink()
    upkeep.refresh_incremental(history, incoming_df)
    assert_rows_equal(
        history.read().select("job_uid"),
        [("a",), ("b",), ("c",), ("same day",), ("newest",)],
    )


def test_reprocessing_fills_new_fields_from_deduplicated_job_and_preserves_other_columns(
    spark, warehouse, tmp_path
):
    raw_jobs = [
        {
            "job_uid": "a",
            "job_publisher": "A",
            "job_latitude": 1,
            "job_work_mode": "loses",
        },
        {
            "job_uid": "a",
            "job_publisher": "Z",
            "job_latitude": "2",
            "job_longitude": 3.5,
            "job_benefits": [],
        },
        {"job_uid": "b", "job_benefits": ["x", "y"]},
        {"job_uid": "b", "job_benefits": ["x"]},
        {"job_uid": "b"},
        {
            "job_uid": "c",
            "job_latitude": 10**400,
            "job_work_mode": 5,
            "job_benefits": ["x", None],
        },
    ]
    data_dir = write_tables(
        tmp_path,
        {"raw_jobs": [{"filename": "f", "raw_data": json.dumps({"data": raw_jobs})}]},
    )
    for _ in range(2):
        reprocessed_df = jobs.reprocess_raw_fields(spark, data_dir, warehouse.root)
    expected = [
        ("a", None, 3.5, None, ()),
        ("b", None, None, None, ("x",)),
        ("c", None, None, None, None),
    ]
    assert_rows_equal(
        reprocessed_df.select("job_uid", *reprocessed_df.columns[-4:]), expected
    )
    rebuilt_df = posting_history(stage_jobs(read_input(spark, data_dir, "raw_jobs")))
    assert_tables_equal(
        warehouse.history.read().select(*rebuilt_df.columns), rebuilt_df
    )
