"""Jobs for landing folders, rule files and catalog tables. Pass a `warehouse_dir` to resume from the previous run.

`layout` is 'objects' for a landing folder with one file per object, or 'bundles' for one written by this library.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiremart.plans import build
from hiremart.plans.ingest import load_folder, load_rules
from hiremart.plans.postings import StoredPostings
from hiremart.plans.raw import describe_documents, describe_files, load_time
from hiremart.plans.skills import SkillRules
from hiremart.plans.staging import stage_jobs
from hiremart.plans.warehouse import Warehouse
from hiremart.reports import feed, inventory, roles, skills
from hiremart.scratch import materialize
from hiremart.session import allow_duplicate_json_keys, run_concurrently
from hiremart.sources.catalog import union_by_pattern
from hiremart.sources.csv_files import read_csv_files
from hiremart.sources.landing import LAYOUTS, LandingFolder
from hiremart.streaming.files import auto_ingest, keep_history, start_marts_stream


def load_landed_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    layout: str = "objects",
) -> DataFrame:
    """Load new files into the raw table and summarize every raw document, flagging those loaded by this run."""
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_at = datetime.now(UTC)
    load_folder(
        warehouse, _open_landing_folder(spark, landing_dir, layout), loaded_at=loaded_at
    )
    documents = describe_documents(warehouse.raw.read())
    return documents.withColumn(
        "is_new", col("load_timestamp") == load_time(loaded_at)
    ).drop("load_timestamp")


def stream_into_raw_table(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    layout: str = "objects",
) -> DataFrame:
    """Stream the available files into the raw table and return document and job counts per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    auto_ingest(
        warehouse, _open_landing_folder(spark, landing_dir, layout)
    ).awaitTermination()
    return describe_files(warehouse.raw.read())


def stream_into_history(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    layout: str = "objects",
) -> DataFrame:
    """Stream the available files, including all late arrivals, into the history table and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    keep_history(
        warehouse, _open_landing_folder(spark, landing_dir, layout)
    ).awaitTermination()
    return warehouse.history.read()


def stream_into_marts(
    spark: SparkSession,
    landing_dir: str,
    rules: SkillRules,
    warehouse_dir: str | None = None,
    layout: str = "objects",
) -> DataFrame:
    """Stream the available files through every layer and return the fact rows joined to their dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_marts_stream(
        warehouse, _open_landing_folder(spark, landing_dir, layout), rules
    ).awaitTermination()
    return inventory.fact_overview(warehouse)


def rebuild_warehouse(
    spark: SparkSession,
    landing_dir: str,
    rules_dir: str,
    warehouse_dir: str | None = None,
    layout: str = "objects",
) -> DataFrame:
    """Build the warehouse from only landed files and CSV rule files, validate it and publish its reports.

    Unreadable files, rejected records and failed checks are recorded without failing the run. Returns one row per
    tracked role and skill, with the role's posting counts and remote share. Roles with no skills get a null skill.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    folder = _open_landing_folder(spark, landing_dir, layout)
    loads = [
        partial(load_rules, warehouse, read_csv_files(spark, rules_dir)),
        partial(load_folder, warehouse, folder),
    ]
    rules, _ = run_concurrently(spark, loads)
    sightings = stage_jobs(warehouse.raw.read())
    build.build_models(warehouse, sightings, rules)
    run_checks = partial(build.check_warehouse, warehouse, sightings, rules.taxonomy)
    run_concurrently(spark, [run_checks, partial(publish_reports, warehouse)])
    remote, shares = (
        warehouse.report(name).read()
        for name in ("remote_postings_by_role", "skill_share_by_role")
    )
    demand_columns = ["jobs_pr_skill", "skill_percentage"]
    overview = remote.join(shares, "job_role", "left").fillna(0, demand_columns)
    return overview.select(
        "job_role",
        "skill_name",
        "total_postings",
        "remote_postings",
        "remote_percentage",
        *demand_columns
    )


def publish_reports(warehouse: Warehouse) -> None:
    """Write the reports on postings, remote share and skill demand from the stored marts."""
    fact = warehouse.mart("snapshot_fact").read()
    reports = {
        "postings_by_role": roles.postings_by_role(fact),
        "remote_postings_by_role": roles.remote_postings(
            fact.withColumnRenamed("remote_flag", "is_remote")
        ),
        "skill_share_by_role": skills.skill_share(StoredPostings(warehouse).traits()),
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.report(name).replace, df) for name, df in reports.items()],
    )
    shares = warehouse.report("skill_share_by_role").read()
    warehouse.report("skill_demand_by_role").replace(
        skills.skill_demand_by_role(shares)
    )


def audit_folder(spark: SparkSession, landing_dir: str, raw: DataFrame) -> DataFrame:
    """Reconcile a landing folder in the 'objects' layout with a raw table, file by file, without modifying either."""
    folder = _open_landing_folder(spark, landing_dir, "objects")
    files = materialize(folder.files())
    return feed.landing_audit(files, folder.read(files), raw)


def report_table_coverage(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> DataFrame:
    """Report publisher coverage for each sightings table whose schema and name match the LIKE patterns."""
    sightings = union_by_pattern(
        spark, schema_pattern, table_pattern, exclude, source_column="source_table"
    )
    return feed.publisher_coverage(sightings, "source_table")


def _open_landing_folder(
    spark: SparkSession, landing_dir: str, layout: str
) -> LandingFolder:
    allow_duplicate_json_keys(spark)
    return LAYOUTS[layout](spark, landing_dir)
