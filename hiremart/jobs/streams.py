"""Jobs that stream all available input into a table and return it. Pass a `warehouse_dir` to resume across runs."""

from pyspark.sql import DataFrame, SparkSession

from hiremart.plans.postings import read_rules
from hiremart.plans.warehouse import Warehouse
from hiremart.session import allow_duplicate_json_keys
from hiremart.sources.inputs import stream_input
from hiremart.streaming.load_confirmation import (
    file_statuses_table,
    start_file_statuses_stream,
)
from hiremart.streaming.role_counts import start_role_counts_stream, role_counts_table
from hiremart.streaming.skill_demand import (
    start_skill_demand_stream,
    skill_demand_table,
)
from hiremart.streaming.spells import start_spells_stream, spells_table


def stream_daily_role_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily counts of distinct and remote postings per role."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_role_counts_stream(
        warehouse, stream_input(spark, data_dir, "job_sightings")
    ).awaitTermination()
    return role_counts_table(warehouse).read()


def stream_posting_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally sessionize sightings into spells (continuous listing periods) to identify relisted postings."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_spells_stream(
        warehouse, stream_input(spark, data_dir, "job_sightings")
    ).awaitTermination()
    return spells_table(warehouse).read()


def stream_skill_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the posting count per skill."""
    warehouse = Warehouse(spark, warehouse_dir)
    sightings = stream_input(spark, data_dir, "job_sightings")
    start_skill_demand_stream(
        warehouse, sightings, read_rules(spark, data_dir)
    ).awaitTermination()
    return skill_demand_table(warehouse).read()


def stream_load_confirmation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the load status of each file listed in a manifest as manifests and loads arrive."""
    allow_duplicate_json_keys(spark)
    warehouse = Warehouse(spark, warehouse_dir)
    manifests = stream_input(spark, data_dir, "run_manifests")
    loads = stream_input(spark, data_dir, "raw_jobs")
    start_file_statuses_stream(warehouse, manifests, loads).awaitTermination()
    return file_statuses_table(warehouse).read().drop("finished_at")
