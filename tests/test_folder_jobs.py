"""Tests for jobs that read folders with one file per object, using synthetic files and hand-computed results."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from hiremart import cli
from hiremart.jobs import folders, marts
from hiremart.jobs.sql import build_statement
from hiremart.plans import build, mart_upkeep
from hiremart.plans.skills import SkillRules
from hiremart.plans.warehouse import MARTS, Warehouse
from hiremart.sources.inputs import SCHEMAS
from hiremart.streaming import files
from tests.datasets import make_input_df
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    make_df,
    made_unreadable,
    run_sql,
    stopping_at,
)

DAY_PREFIX = "raw/jobs/ingest_date=2026-04-01"
FIELDS = (
    "job_uid",
    "job_publisher",
    "job_title",
    "job_city",
    "job_is_remote",
    "job_description",
)


def make_json_document(day, *jobs):
    metadata = {"source_ingest_timestamp": f"2026-04-{day:02}T00:00:00Z"}
    return json.dumps(
        {
            "data": [dict(zip(FIELDS, job, strict=True)) for job in jobs],
            "metadata": metadata,
        }
    )


FILES = {
    "ok_1.json": make_json_document(
        5, ("a", "M", "Data Engineer", "Vospos", True, "Pyrrel and TQL")
    ),
    ".net_developer_1.json": make_json_document(
        6, ("b", "M", "Data Engineer", "Munmul", False, "TQL")
    ),
    "_bi_engineer_1.json": f"[{make_json_document(7, ('c', 'M', 'BI Engineer', 'Munmul', None, 'Tea'))}, {{}}]",
    "empty.json": "",
}


def write_landing_files(root, contents):
    (root / DAY_PREFIX).mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (root / DAY_PREFIX / name).write_text(content)
    return str(root)


def april(day):
    return datetime(2026, 4, day, tzinfo=UTC)


@pytest.fixture
def landing(tmp_path):
    return write_landing_files(tmp_path / "landing", FILES)


def assert_marts_equal_a_rebuild(warehouse, rules):
    rebuilt = Warehouse(warehouse.spark)
    rebuilt.history.replace(warehouse.history.read())
    build.build_models(rebuilt, None, rules, MARTS)
    for name in MARTS:
        assert_tables_equal(warehouse.mart(name).read(), rebuilt.mart(name).read())


def test_bulk_load_reads_hidden_files_and_quarantines_empty_file(
    spark, warehouse, landing
):
    loaded_df = folders.load_landed_files(spark, landing, warehouse.root).select(
        "job_count", "is_new"
    )
    assert_rows_equal(loaded_df, [(1, True)] * 3 + [(None, True)])
    assert_rows_equal(
        warehouse.unreadable_files.read(), [(f"{DAY_PREFIX}/empty.json", "")]
    )
    write_landing_files(Path(landing), {"empty.json": make_json_document(8)})
    assert_rows_equal(
        folders.load_landed_files(spark, landing, warehouse.root)
        .filter("is_new")
        .select("job_count"),
        [(0,)],
    )


def test_streams_read_hidden_files_and_quarantine_empty_file(spark, warehouse, landing):
    file_stats = [(1, 1, april(5)), (1, 1, april(6)), (2, 1, april(7))]
    expected = [
        (f"{DAY_PREFIX}/{name}", *stats) for name, stats in zip(FILES, file_stats)
    ]
    assert_rows_equal(
        folders.stream_into_raw_table(spark, landing, warehouse.root), expected
    )
    assert_rows_equal(
        folders.stream_into_history(spark, landing, warehouse.root).select("job_uid"),
        [("a",), ("b",), ("c",)],
    )
    assert_rows_equal(
        warehouse.unreadable_files.read(), [(f"{DAY_PREFIX}/empty.json", "")]
    )


def test_incremental_load_skips_already_loaded_bundles(spark, warehouse):
    def append_and_load(name):
        warehouse.landing.append(
            make_df(
                spark,
                [(f"{DAY_PREFIX}/{name}", "{}")],
                "object_key string, content string",
            )
        )
        return folders.load_landed_files(
            spark, warehouse.landing.path, warehouse.root, layout="bundles"
        )

    append_and_load("first")
    with made_unreadable(list_data_files(warehouse.landing.path)):
        assert_rows_equal(
            append_and_load("second").select("filename", "is_new"),
            [(f"{DAY_PREFIX}/first", False), (f"{DAY_PREFIX}/second", True)],
        )


def test_late_arriving_file_upserts_row_and_updates_skills_and_location(
    spark, warehouse, landing
):
    taxonomy_df = make_df(
        spark,
        [("Tools", name, name, "standard") for name in ("Pyrrel", "TQL")],
        SCHEMAS["skill_lookup"],
    )
    rules = SkillRules(taxonomy_df, make_df(spark, [], SCHEMAS["skill_exclusions"]))
    initial_df = folders.stream_into_marts(spark, landing, rules, warehouse.root)
    assert_rows_equal(
        initial_df.select("job_city", "skills"),
        [("VOSPOS", 2), ("MUNMUL", 1), ("MUNMUL", 0)],
    )
    write_landing_files(
        Path(landing),
        {
            "winner.json": make_json_document(
                5, ("a", "Z", "Data Engineer", "Harn", True, "Coffee")
            )
        },
    )
    with stopping_at(files, "absorb_sightings", after=True):
        folders.stream_into_marts(spark, landing, rules, warehouse.root)
    write_landing_files(
        Path(landing),
        {
            "earlier.json": make_json_document(
                2, ("a", "M", "Data Engineer", "Munmul", True, "TQL")
            )
        },
    )
    overview_df = folders.stream_into_marts(
        spark, landing, rules, warehouse.root
    ).filter("day(last_seen_date) = 5")
    assert_rows_equal(
        overview_df.select(
            "scraped_at", "first_seen_date", "is_active", "job_city", "skills"
        ),
        [
            (april(2), date(2026, 4, 2), False, "MUNMUL", 1),
            (april(5), date(2026, 4, 2), True, "HARN", 1),
        ],
    )
    assert warehouse.raw.read().count() == 6
    assert_marts_equal_a_rebuild(warehouse, rules)


def test_mart_refresh_recovers_from_crash_and_is_idempotent(
    spark, warehouse, sample_data
):
    with stopping_at(mart_upkeep, "_add_unseen", after=True):
        marts.refresh_marts(spark, sample_data, warehouse.root)
    expected = run_sql(build_statement("refresh_marts"), sample_data)
    assert_tables_equal(
        marts.refresh_marts(spark, sample_data, warehouse.root), expected
    )
    files_before = list_data_files(warehouse.root)
    assert (
        marts.refresh_marts(spark, sample_data, warehouse.root)
        .filter("is_new")
        .isEmpty()
    )
    assert list_data_files(warehouse.root) == files_before


def test_rebuilds_warehouse_from_source_files(
    spark, warehouse, landing, tmp_path_factory
):
    csv_dir = tmp_path_factory.mktemp("rules")
    (csv_dir / "skill_lookup.csv").write_text(
        "head\nTools,Pyrrel,pyrrel,standard\nTools,TQL,tql,standard\nshort\n"
    )
    (csv_dir / "skill_exclusions.csv").write_text("head\nTQL,TQL\n")
    assert (
        cli.main(["rebuild", landing, str(csv_dir), warehouse.root])
        == cli.EXIT_CHECKS_FAILED
    )
    assert_rows_equal(
        folders.rebuild_warehouse(spark, landing, str(csv_dir), warehouse.root),
        [
            ("Data Engineer", "Pyrrel", 2, 1, 50.0, 1, 50.0),
            ("Data Engineer", "TQL", 2, 1, 50.0, 1, 50.0),
            ("BI Engineer", None, 1, 0, 0.0, 0, 0.0),
        ],
    )
    assert_rows_equal(
        warehouse.report("skill_demand_by_role").read(),
        [("Pyrrel", 50, 0, 0), ("TQL", 50, 0, 0)],
    )
    assert_rows_equal(
        warehouse.set_aside("rule_records").read(), [("skill_lookup.csv", "short")]
    )
    assert warehouse.raw.read().count() == 4
    assert cli.main(["audit", landing, warehouse.root]) == cli.EXIT_CHECKS_FAILED


def test_audit_reports_load_status_per_file(spark, tmp_path):
    contents = {
        "once": " {} ",
        "_twice": "{}",
        ".half": "[1, {}]",
        "never": "{}",
        "none": "[]",
        "no": "",
    }
    landing = write_landing_files(tmp_path, contents)
    loaded_filenames = ["once", "_twice", "_twice", ".half", "gone", "no"]
    raw_df = make_input_df(
        spark,
        "raw_jobs",
        [{"filename": f"{DAY_PREFIX}/{name}"} for name in loaded_filenames],
    )
    expected = [
        ("once", 4, 1, 1, "complete"),
        ("_twice", 2, 1, 2, "too_many_rows"),
        (".half", 7, 2, 1, "too_few_rows"),
        ("never", 2, 1, 0, "not_loaded"),
        ("none", 2, 0, 0, "complete"),
        ("no", 0, None, 1, "unreadable"),
        ("gone", None, None, 1, "no_file"),
    ]
    assert_rows_equal(
        folders.audit_folder(spark, landing, raw_df),
        [(f"{DAY_PREFIX}/{name}", *rest) for name, *rest in expected],
    )


def test_coverage_report_includes_only_matching_tables(spark):
    spark.sql("CREATE SCHEMA deliveries")
    tables = {
        "seen_old": make_df(
            spark,
            [("M", "a lot"), ("M", None)],
            "job_publisher string, salary_range string",
        ),
        "seen_new": make_df(
            spark, [(None, 1.5)], "job_publisher string, job_latitude double"
        ),
        "seen_copy": make_df(spark, [("X",)], "job_publisher string"),
    }
    for name, df in tables.items():
        df.write.saveAsTable(f"deliveries.{name}")
    coverage_df = folders.report_table_coverage(
        spark, "deliveries", "SEEN%", exclude="%copy"
    )
    assert_rows_equal(
        coverage_df, [("seen_old", "M", 2, 1, 0), ("seen_new", None, 1, 0, 1)]
    )
