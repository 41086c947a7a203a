"""End-to-end build and pipeline tests on a small synthetic job market with hand-computed expected results."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import length

from hiremart import cli
from hiremart.jobs import discover_jobs, checks, marts, reports
from hiremart.jobs.sql import build_statement
from hiremart.plans import build
from hiremart.plans.checks import warehouse_checks
from hiremart.plans.history import posting_history
from hiremart.plans.postings import read_rules
from hiremart.plans.staging import stage_jobs
from hiremart.plans.warehouse import Warehouse
from hiremart.quality.report import QualityError, quality_report
from hiremart.session import default_settings
from hiremart.sources.inputs import read_input
from hiremart.sources.landing import BundleFolder
from tests import datasets
from tests.support import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    get_physical_plan,
    run_sql,
    stopping_at,
)

FIELDS = (
    "job_uid",
    "employer_name",
    "job_publisher",
    "job_title",
    "job_city",
    "job_is_remote",
    "job_description",
)
SCRAPES = {
    1: [
        ("u1", "Acme", "Alpha", "Data Engineer", "Vospos", False, "V++ only"),
        ("u1", "Acme", "Zeta", "Data Engineer", "Vospos", False, "Pyrrel and TQL"),
        (
            "u2",
            "acme ",
            None,
            "Analytics Engineer / Data Engineer",
            None,
            True,
            "NoTQL, Q&A",
        ),
        (
            "u2",
            "acme ",
            "Zeta",
            "Analytics Engineer / Data Engineer",
            None,
            True,
            "Pyrrel",
        ),
        ("u3", "Globex", "Alpha", "Senior BI Engineer", "vospos", None, "Q&A"),
    ],
    3: [
        ("u1", "Acme", "Alpha", "Data Engineer", "Vospos", True, "TQL Harbor"),
        ("u4", "Globex", "Alpha", "Data & AI Engineer", "Munmul", False, None),
        ("u5", "Globex", "Alpha", "Platform Engineer", "Munmul", False, "V++"),
    ],
}
TAXONOMY = [
    ("Tools", name, name.lower(), "standard")
    for name in ("Pyrrel", "TQL", "TQL Harbor", "V++")
]
DAY_1, DAY_3 = date(2026, 1, 1), date(2026, 1, 3)
POSTINGS = [
    (2, DAY_1, DAY_3, 3),
    (1, DAY_1, DAY_1, 1),
    (1, DAY_1, DAY_1, 0),
    (1, DAY_3, DAY_3, 0),
    (1, DAY_3, DAY_3, 1),
]


def write_market_tables(folder, days=(1, 3)):
    responses = [
        {
            "request_id": day,
            "run_id": day,
            "search_query": "data jobs",
            "attempt": 1,
            "fetched_at": datetime(2026, 1, day, tzinfo=UTC),
            "http_status": 200,
            "body": json.dumps(
                {
                    "data": [
                        dict(zip(FIELDS, job, strict=True), job_id="j")
                        for job in SCRAPES[day]
                    ]
                }
            ),
        }
        for day in days
    ]
    tables = {
        "api_responses": responses,
        "skill_lookup": datasets.rows_to_dicts(
            "skill_lookup", [*TAXONOMY, ("Tools", "Q", "Q", "contextual")]
        ),
        "skill_exclusions": datasets.rows_to_dicts("skill_exclusions", [("Q", "Q&A")]),
    }
    return datasets.write_tables(folder, tables)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_market_tables(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    assert cli.main(["run", data_dir, warehouse.root, "--rules", data_dir]) == 0
    return warehouse


def test_marts_are_queryable_as_sql_views(spark, built):
    built.register_views()
    active_counts_df = spark.sql("""
        SELECT employer_name, job_city, count_if(is_active), count(*)
        FROM snapshot_fact JOIN dim_employer USING (employer_sk) JOIN dim_location USING (location_sk) GROUP BY ALL
    """)
    assert_rows_equal(
        active_counts_df,
        [
            ("ACME", "VOSPOS", 1, 2),
            ("ACME", "UNKNOWN", 1, 1),
            ("GLOBEX", "VOSPOS", 1, 1),
            ("GLOBEX", "MUNMUL", 2, 2),
        ],
    )


def test_role_reports_match_expected_results(spark, built):
    assert as_tuples(reports.postings_by_role(spark, built.root))[0] == (
        "Data Engineer",
        2,
    )
    expected_remote = [
        ("Analytics Engineer", 1, 1, 100.0),
        ("Data Engineer", 2, 1, 50.0),
        ("BI Engineer", 1, 0, 0.0),
    ]
    assert (
        as_tuples(reports.remote_postings_by_role(spark, built.root)) == expected_remote
    )
    expected_demand = [
        ("Pyrrel", 50, 0, 0),
        ("TQL", 50, 0, 0),
        ("TQL Harbor", 50, 0, 0),
        ("Q", 0, 100, 0),
    ]
    assert as_tuples(reports.skill_demand_by_role(spark, built.root)) == expected_demand


def test_corrupt_mart_fails_checks_and_can_be_rebuilt_in_isolation(
    spark, built, data_dir
):
    assert built.quality_report.read().filter("failures = 0").count() == 37
    built.mart("dim_employer").replace(
        spark.sql("SELECT 'x' AS employer_sk, 'X' AS employer_name")
    )
    assert (
        cli.main(["check", built.root, "--rules", data_dir]) == cli.EXIT_CHECKS_FAILED
    )
    errors_df = built.quality_report.read().filter("should_error")
    assert_rows_equal(
        errors_df, [("relationships:snapshot_fact:employer_sk", 6, True, True)]
    )
    files_before = list_data_files(built.root)
    assert (
        cli.main(["build", built.root, "--rules", data_dir, "--models", "dim_employer"])
        == 0
    )
    assert {
        file.parents[1].name for file in files_before ^ list_data_files(built.root)
    } == {"dim_employer"}
    assert_rows_equal(
        built.mart("dim_employer").read().select("employer_name"),
        [("ACME",), ("GLOBEX",)],
    )


def test_single_table_job_uses_warehouse_history(spark, built, data_dir):
    expected = built.mart("skill_bridge").read().toArrow()
    assert expected.num_rows == 5
    assert_tables_equal(marts.skill_bridge(spark, data_dir, built.root), expected)


def test_rejects_fact_table_with_missing_rows(built):
    with pytest.raises(QualityError, match="lost or multiplied"):
        build.require_complete_fact(
            built.history.read(), built.mart("snapshot_fact").read().filter("is_active")
        )


def test_mart_build_fails_without_history_table(spark, warehouse, built, data_dir):
    warehouse.mart("snapshot_fact").replace(built.mart("snapshot_fact").read())
    with pytest.raises(FileNotFoundError, match="no history"):
        marts.build_star_schema(spark, data_dir, warehouse.root, ["snapshot_fact"])
    assert warehouse.mart("snapshot_fact").read().count() == 6


def test_checks_scan_fact_table_at_most_twice(spark, built, data_dir):
    suite = warehouse_checks(
        built, built.incomplete_sightings.read(), read_rules(spark, data_dir).taxonomy
    )
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(quality_report(suite))
    assert (
        plan.count("marts/snapshot_fact") <= 2 and plan.count("marts/skill_bridge") == 1
    )
    assert plan.count("Exchange") <= 10


def test_rejects_unknown_models(spark, built, data_dir):
    with pytest.raises(ValueError, match="dim_company"):
        build.build_models(
            built,
            stage_jobs(built.raw.read()),
            read_rules(spark, data_dir),
            ["dim_company"],
        )


def test_pipeline_recovers_from_crash_after_each_step(spark, warehouse, data_dir):
    for target, step in [
        (BundleFolder, "append"),
        (build, "load_files"),
        (build, "update_history"),
    ]:
        with stopping_at(target, step, after=True):
            marts.run_ingest_to_marts(spark, data_dir, warehouse.root)
    assert_rows_equal(
        marts.run_ingest_to_marts(spark, data_dir, warehouse.root).drop(
            "job_posting_sk"
        ),
        POSTINGS,
    )
    assert (
        warehouse.landing.read().count()
        == warehouse.raw.read().count()
        == warehouse.landed_keys.read().count()
        == 2
    )


def test_pipeline_ingests_late_arriving_scrape(spark, warehouse, data_dir, tmp_path):
    marts.run_ingest_to_marts(
        spark, write_market_tables(tmp_path, days=[3]), warehouse.root
    )
    files_before = list_data_files(warehouse.history.path)
    with stopping_at(build, "absorb_sightings", after=True):
        marts.run_ingest_to_marts(spark, data_dir, warehouse.root)
    assert_rows_equal(
        marts.run_ingest_to_marts(spark, data_dir, warehouse.root).drop(
            "job_posting_sk"
        ),
        POSTINGS,
    )
    assert files_before < list_data_files(warehouse.history.path)


@pytest.mark.parametrize("command", ["load", "watch"])
def test_cli_loads_landing_folder(built, warehouse, command):
    assert (
        cli.main([command, built.landing.path, warehouse.root, "--layout", "bundles"])
        == 0
    )
    assert_tables_equal(
        warehouse.raw.read().drop("load_timestamp"),
        built.raw.read().drop("load_timestamp"),
    )


def test_cli_updates_with_rules_from_csv_files(spark, built, warehouse, tmp_path):
    with pytest.raises(SystemExit, match="no skill_lookup.csv"):
        cli.main(["rules", str(tmp_path), warehouse.root])
    (tmp_path / "skill_lookup.csv").write_text(
        "category,name,phrase,type\nTools,Harbor,harbor,standard\n"
    )
    assert cli.main(["rules", str(tmp_path), warehouse.root]) == 0
    with pytest.raises(SystemExit, match="no raw table"):
        cli.main(["build", warehouse.root])
    warehouse.raw.replace(built.raw.read())
    assert cli.main(["update", warehouse.root]) == 0
    assert_rows_equal(
        reports.skill_demand_by_role(spark, warehouse.root), [("Harbor", 50, 0, 0)]
    )


def test_cli_lists_and_runs_jobs(spark, built, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert (
        cli.main(
            ["job", "postings_by_role", built.root, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_warehouse_reports_match_reference_sql_on_source_data(
    spark, warehouse, awkward_data
):
    with pytest.raises(QualityError, match="uid_collisions"):
        checks.warehouse_quality_report(
            spark, awkward_data, warehouse.root, strict=True
        )
    assert warehouse.quality_report.read().count() == 37
    for name in (
        "skill_demand_trend",
        "latest_posting_state",
        "employer_hiring_summary",
    ):
        assert_tables_equal(
            discover_jobs()[name](spark, warehouse.root),
            run_sql(build_statement(name), awkward_data),
        )


def test_checks_after_incremental_updates_match_full_recompute(
    spark, warehouse, sample_data
):
    raw_df = read_input(spark, sample_data, "raw_jobs")
    rules = read_rules(spark, sample_data)
    in_first_batch = length("filename") % 2 == 0
    warehouse.raw.append(raw_df.filter(in_first_batch))
    build.update_history(warehouse)
    warehouse.raw.append(raw_df.filter(~in_first_batch))
    build.update(warehouse, rules)
    assert warehouse.incomplete_sightings.read().count() > 0
    full_report_df = quality_report(
        warehouse_checks(warehouse, stage_jobs(raw_df), rules.taxonomy)
    )
    assert_tables_equal(warehouse.quality_report.read(), full_report_df)
    assert_tables_equal(warehouse.history.read(), posting_history(stage_jobs(raw_df)))


def test_retagging_replaces_the_skill_tables(spark, warehouse, awkward_data):
    marts.retag_after_rule_change(spark, awkward_data, warehouse.root)
    posting_skills_df = (
        warehouse.mart("skill_bridge")
        .read()
        .join(warehouse.mart("dim_skills").read(), "skill_sk")
    )
    assert_tables_equal(
        posting_skills_df.select("job_posting_sk", "skill_name"),
        run_sql(build_statement("next_posting_skills"), awkward_data),
    )
