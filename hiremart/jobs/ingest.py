"""Jobs that ingest API responses, raw documents and rule files, or report on ingestion."""

from pyspark.sql import DataFrame, SparkSession

from hiremart.operators.unions import union_relations
from hiremart.plans import ingest, manifests, responses, staging
from hiremart.plans.warehouse import Warehouse
from hiremart.reports import feed
from hiremart.session import allow_duplicate_json_keys
from hiremart.sources.inputs import read_documents, read_input


def land_api_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land valid search responses as repaired JSON with ingest metadata and summarize the affected date partitions."""
    warehouse = Warehouse(spark, warehouse_dir)
    landed_dates = ingest.land_responses(
        warehouse, read_documents(spark, data_dir, "api_responses")
    )
    return responses.describe_landed(warehouse.landing.read_days(landed_dates))


def repair_response_text(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair broken surrogate pairs in the response bodies, store the result and report the effect on each job."""
    table = Warehouse(spark, warehouse_dir).table("raw/repaired_responses")
    table.replace(
        responses.repaired_documents(read_documents(spark, data_dir, "api_responses"))
    )
    return responses.repaired_jobs(table.read())


def confirm_run_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the files in each ingest run's manifest were loaded into the raw table on time."""
    allow_duplicate_json_keys(spark)
    return manifests.run_statuses(
        read_input(spark, data_dir, "run_manifests"),
        read_input(spark, data_dir, "raw_jobs"),
    )


def load_rule_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the skill taxonomy and exclusions from their CSV files and return the loaded records."""
    rules = ingest.load_rules(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "rule_files")
    )
    rules_by_file = {
        "skill_lookup.csv": rules.taxonomy,
        "skill_exclusions.csv": rules.exclusions,
    }
    return union_relations(rules_by_file, source_column="file_name")


def stage_raw_jobs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the raw documents' jobs as the staging view and quarantine parse and conversion failures."""
    raw = read_documents(spark, data_dir, "raw_jobs")
    Warehouse(spark, warehouse_dir).set_aside("values").replace(
        staging.find_conversion_failures(raw)
    )
    staged = staging.stage_jobs(raw, strict)
    staged.createOrReplaceTempView(staging.STAGING_VIEW)
    return staged


def ingest_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's request quota usage and whether all its searches succeeded."""
    return feed.run_outcomes(read_documents(spark, data_dir, "api_responses"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types of raw jobs to detect schema drift in the source."""
    return feed.schema_drift(read_documents(spark, data_dir, "raw_jobs"))


def staging_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail type conversion in staging, to identify which are worth supporting."""
    return feed.conversion_failure_summary(read_documents(spark, data_dir, "raw_jobs"))


def high_water_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows that a daily high-water mark refresh misses, to size its lookback window."""
    return feed.high_water_mark_losses(read_input(spark, data_dir, "job_sightings"))
