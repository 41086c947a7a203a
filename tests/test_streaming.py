"""Tests that streaming results match batch results regardless of input order, batching, duplicates and restarts."""

import os
import random
import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hiremart.jobs import discover_jobs
from hiremart.jobs.sql import build_statement
from hiremart.plans.history import posting_history
from hiremart.plans.ingest import load_files
from hiremart.plans.staging import stage_jobs
from hiremart.plans.warehouse import Warehouse
from hiremart.sources.inputs import read_input
from hiremart.sources.landing import ObjectFolder
from hiremart.sources.tables import Table
from hiremart.streaming import files
from tests import datasets
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    simulate_executor_loss,
    made_unreadable,
    run_sql,
    stopping_at,
)

STREAMED_TABLES = ("job_sightings", "run_manifests", "raw_jobs")


def split_into_overlapping_batches(rows, num_batches=3):
    """Shuffle the rows and split them into slightly overlapping batches."""
    shuffled = random.Random(8).sample(rows, len(rows))
    return [
        shuffled[batch_id::num_batches] + shuffled[:2]
        for batch_id in range(num_batches)
    ]


@pytest.mark.parametrize(
    ("name", "merges"),
    [
        ("stream_daily_role_counts", 1),
        ("stream_posting_spells", 1),
        ("stream_skill_demand", 1),
        ("stream_skill_demand", 2),
        ("stream_load_confirmation", 1),
    ],
)
def test_live_table_is_up_to_date_after_each_batch(
    spark, warehouse, tmp_path, name, merges
):
    tables = datasets.generate_edge_case_tables()
    job = discover_jobs()[name]
    data_dir = tmp_path / "data"
    for table in STREAMED_TABLES:
        (data_dir / f"{table}.parquet").mkdir(parents=True)
    for table in ("skill_lookup", "skill_exclusions"):
        pq.write_table(
            datasets.make_arrow_table(table, tables[table]),
            data_dir / f"{table}.parquet",
        )
    for batch_id in range(3):
        for table in STREAMED_TABLES:
            rows = split_into_overlapping_batches(tables[table])[batch_id]
            pq.write_table(
                datasets.make_arrow_table(table, rows),
                data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            )
        if batch_id == 1:
            with stopping_at(Table, "merge", merges, after=True):
                job(spark, str(data_dir), warehouse.root)
        assert_tables_equal(
            job(spark, str(data_dir), warehouse.root),
            run_sql(build_statement(name), data_dir),
        )


@pytest.mark.parametrize(
    "name", ["stream_daily_role_counts", "stream_posting_spells", "stream_skill_demand"]
)
def test_batch_is_recomputed_after_executor_loss(
    spark, awkward_data, monkeypatch, name
):
    original_merge = Table.merge

    def merge_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_merge(*args, **kwargs)

    monkeypatch.setattr(Table, "merge", merge_after_executor_loss)
    assert_tables_equal(
        discover_jobs()[name](spark, awkward_data),
        run_sql(build_statement(name), awkward_data),
    )


@pytest.mark.parametrize(
    ("name", "table", "month", "unread", "rewritten"),
    [
        ("stream_skill_demand", "posting_skills", 6, "batch=0", {"batch=1"}),
        (
            "stream_posting_spells",
            "posting_spells",
            6,
            "end_month=2026-0[1-4]-01",
            {"end_month=2026-06-01"},
        ),
        (
            "stream_posting_spells",
            "posting_spells",
            3,
            "end_month=2026-01-01",
            {"end_month=2026-03-01"},
        ),
    ],
    ids=["skills", "spells", "late spells"],
)
def test_single_row_batch_skips_unaffected_partitions(
    spark, warehouse, tmp_path, name, table, month, unread, rewritten
):
    def run_batch(batch_id, months, job_ids, day):
        sightings = [
            (f"{month}-{job_id}", datetime(2026, month, day, tzinfo=UTC))
            for month in months
            for job_id in job_ids
        ]
        rows = [
            {"job_uid": uid, "source_ingest_timestamp": ts, "job_description": "Pyrrel"}
            for uid, ts in sightings
        ]
        rows[0]["job_description"] += " and TQL" * batch_id
        pq.write_table(
            datasets.make_arrow_table("job_sightings", rows),
            data_dir / f"job_sightings.parquet/{batch_id}.parquet",
        )
        return discover_jobs()[name](spark, str(data_dir), warehouse.root)

    data_dir = tmp_path / "data"
    table_dir = Path(warehouse.root, "live", table)
    (data_dir / "job_sightings.parquet").mkdir(parents=True)
    for rule_table in ("skill_lookup", "skill_exclusions"):
        pq.write_table(
            datasets.make_arrow_table(
                rule_table, datasets.generate_edge_case_tables()[rule_table]
            ),
            data_dir / f"{rule_table}.parquet",
        )
    run_batch(0, range(1, 7), range(2000), day=10)
    files_before = list_data_files(table_dir)
    with made_unreadable(table_dir.glob(f"{unread}/part-*")):
        result = run_batch(1, [month], [0], day=11)
    assert {
        file.parent.name for file in files_before ^ list_data_files(table_dir)
    } == rewritten
    assert_tables_equal(result, run_sql(build_statement(name), data_dir))


@pytest.fixture(scope="module")
def bulk_loaded(spark, awkward_data):
    warehouse = Warehouse(spark)
    load_files(warehouse, read_input(spark, awkward_data, "landed_files"))
    return warehouse


def stream_in_batches(spark, warehouse, start_stream, interrupt_after):
    for batch_id, landed_files in enumerate(
        split_into_overlapping_batches(
            datasets.generate_edge_case_tables()["landed_files"]
        )
    ):
        warehouse.landing.append(
            datasets.make_input_df(spark, "landed_files", landed_files).drop(
                "arrived_at"
            )
        )
        if batch_id == 1:
            with stopping_at(files, interrupt_after, after=True):
                start_stream(warehouse, warehouse.landing).awaitTermination()
        start_stream(warehouse, warehouse.landing).awaitTermination()


def test_streamed_raw_table_matches_bulk_load(spark, warehouse, bulk_loaded):
    stream_in_batches(spark, warehouse, files.auto_ingest, "load_folder")
    assert_tables_equal(
        warehouse.raw.read().drop("load_timestamp"),
        bulk_loaded.raw.read().drop("load_timestamp"),
    )
    assert_tables_equal(
        warehouse.unreadable_files.read(), bulk_loaded.unreadable_files.read()
    )


def test_streamed_history_matches_full_rebuild(spark, warehouse, bulk_loaded):
    stream_in_batches(spark, warehouse, files.keep_history, "absorb_sightings")
    assert_tables_equal(
        warehouse.history.read(), posting_history(stage_jobs(bulk_loaded.raw.read()))
    )
    assert_tables_equal(
        warehouse.unreadable_files.read(), bulk_loaded.unreadable_files.read()
    )


def test_running_stream_ingests_old_files_and_skips_bulk_loaded_files(
    spark, warehouse, tmp_path
):
    folder = ObjectFolder(spark, str(tmp_path / "in"))

    def land_file(name, days_old=0):
        (tmp_path / name).write_text('{\n"data": []\n}')
        os.utime(tmp_path / name, (time.time() - days_old * 86_400,) * 2)
        (tmp_path / name).rename(Path(folder.path, "ingest_date=2026-01-01", name))

    Path(folder.path, "ingest_date=2026-01-01").mkdir(parents=True)
    land_file("a + 100%.json")
    load_files(warehouse, folder.read())
    query = files.auto_ingest(warehouse, folder, every="1 second")
    try:
        query.processAllAvailable()
        land_file("b.json", days_old=30)
        query.processAllAvailable()
    finally:
        query.stop()
    expected_filenames = [
        ("ingest_date=2026-01-01/a + 100%.json",),
        ("ingest_date=2026-01-01/b.json",),
    ]
    assert_rows_equal(warehouse.raw.read().select("filename"), expected_filenames)
