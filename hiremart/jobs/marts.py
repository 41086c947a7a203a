"""Jobs that build the full star schema or individual tables in it.

Individual tables are rebuilt from the target warehouse's history, falling back to `data_dir` if it has none.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hiremart.functions.text import has_text
from hiremart.operators.joins import join_null_safe
from hiremart.plans import build, ingest, mart_upkeep, marts, skills
from hiremart.plans.history import GRAIN, POSTING_KEY, as_scrapes, deduplicate_scrapes
from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.plans.postings import Postings, read_postings, read_rules
from hiremart.plans.staging import stage_jobs
from hiremart.plans.warehouse import Warehouse
from hiremart.reports import inventory
from hiremart.scratch import materialize
from hiremart.session import run_concurrently
from hiremart.sources.inputs import read_documents, read_input


def run_ingest_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build validated marts from API responses and summarize each posting. `raw_jobs` seeds a new warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.raw.create_if_missing(read_input(spark, data_dir, "raw_jobs"))
    build.run(
        warehouse,
        read_documents(spark, data_dir, "api_responses"),
        read_rules(spark, data_dir),
    )
    return inventory.posting_summary(
        warehouse.mart("snapshot_fact").read(), warehouse.mart("skill_bridge").read()
    )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    models: Sequence[str] = build.MODELS,
) -> DataFrame:
    """Build every layer from the raw documents, or rerun the selected `models`, and return row counts per table."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged = stage_jobs(read_documents(spark, data_dir, "raw_jobs"))
    build.build_models(warehouse, staged, read_rules(spark, data_dir), models)
    return inventory.table_sizes(warehouse, staged)


def refresh_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the history and marts and return the fact rows joined to their dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    rules = read_rules(spark, data_dir)
    build.build_missing(warehouse, read_input(spark, data_dir, "job_sightings"), rules)
    new_rows = mart_upkeep.refresh_marts(
        warehouse, stage_jobs(read_documents(spark, data_dir, "raw_jobs")), rules
    )
    join_keys = [*mart_upkeep.SNAPSHOT_KEY, "employer_sk"]
    flags = (
        marts.base_snapshot_fact(new_rows)
        .select(*join_keys, lit(True).alias("is_new"))
        .distinct()
    )
    return join_null_safe(
        inventory.fact_overview(warehouse), flags, join_keys, "left"
    ).fillna({"is_new": False})


def dim_employer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the employer dimension."""
    scrapes = _load_postings(spark, data_dir, warehouse_dir).scrapes()
    return _publish(warehouse_dir, "dim_employer", marts.dim_employer(scrapes))


def dim_location(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the location dimension."""
    history = _load_postings(spark, data_dir, warehouse_dir).history(*LOCATION_COLUMNS)
    return _publish(warehouse_dir, "dim_location", marts.dim_location(history))


def dim_skills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the skill dimension."""
    return _publish(
        warehouse_dir,
        "dim_skills",
        marts.dim_skills(read_input(spark, data_dir, "skill_lookup")),
    )


def skill_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the bridge table between postings and the skills mentioned in their descriptions."""
    descriptions = skills.distinct_descriptions(
        _load_postings(spark, data_dir, warehouse_dir).history("job_description")
    )
    return _publish(
        warehouse_dir,
        "skill_bridge",
        marts.skill_bridge(read_rules(spark, data_dir).tag(descriptions)),
    )


def snapshot_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table and validate that it contains each history row exactly once."""
    postings = _load_postings(spark, data_dir, warehouse_dir)
    fact = _publish(
        warehouse_dir,
        "snapshot_fact",
        marts.snapshot_fact(postings.history(), postings.scrapes()),
    )
    build.require_complete_fact(postings.scrapes().select(*GRAIN).distinct(), fact)
    return fact


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys for the raw documents' postings in dimensions built from earlier sightings."""
    existing = read_postings(spark, data_dir)
    employers = marts.dim_employer(existing.scrapes())
    locations = marts.dim_location(existing.history(*LOCATION_COLUMNS))
    incoming = deduplicate_scrapes(
        as_scrapes(stage_jobs(read_documents(spark, data_dir, "raw_jobs"))),
        [*GRAIN, *LOCATION_COLUMNS],
    )
    return marts.with_dimension_keys(incoming, employers, locations).drop(
        *LOCATION_COLUMNS
    )


def skill_bridge_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag postings using every taxonomy phrase, ignoring case, match types and exclusions."""
    history = read_postings(spark, data_dir).history("job_description")
    return skills.tag_case_insensitive(
        history, read_input(spark, data_dir, "skill_lookup")
    )


def combine_skill_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each skill's exclusions into one regular expression."""
    return skills.combine_exclusions(read_input(spark, data_dir, "skill_exclusions"))


def retag_after_rule_change(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the new rule files, rebuild the skill dimension and bridge table, and return the added and removed tags."""
    warehouse = Warehouse(spark, warehouse_dir)
    new_rules = ingest.load_rules(warehouse, read_input(spark, data_dir, "rule_files"))
    history = _load_postings(spark, data_dir, warehouse_dir).history("job_description")
    tags = materialize(
        skills.compare_rule_versions(history, read_rules(spark, data_dir), new_rules)
    )
    rebuilt_marts = {
        "dim_skills": marts.dim_skills(new_rules.taxonomy),
        "skill_bridge": marts.skill_bridge(tags.filter("in_new")),
    }
    run_concurrently(
        spark,
        [
            partial(warehouse.mart(name).replace, df)
            for name, df in rebuilt_marts.items()
        ],
    )
    changed_tags = tags.filter(
        (col("in_old") != col("in_new")) & has_text("skill_name")
    )
    change_type = when(col("in_new"), "added").otherwise("removed")
    return changed_tags.select(POSTING_KEY, "skill_name", change_type.alias("change"))


def _load_postings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Postings:
    has_history = (
        warehouse_dir is not None and Warehouse(spark, warehouse_dir).history.exists()
    )
    return read_postings(spark, warehouse_dir if has_history else data_dir)


def _publish(warehouse_dir: str | None, name: str, rows: DataFrame) -> DataFrame:
    table = Warehouse(rows.sparkSession, warehouse_dir).mart(name)
    table.replace(rows)
    return table.read()
