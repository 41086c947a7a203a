"""Running counts of the postings that require each skill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hiremart.functions.text import has_text
from hiremart.operators.unions import union_all
from hiremart.plans.history import POSTING_NATURAL_KEY
from hiremart.plans.skills import SkillRules
from hiremart.plans.warehouse import Warehouse
from hiremart.scratch import cached
from hiremart.sources.tables import Partitioning, Table
from hiremart.streaming.runner import aggregate_by_key, start

_POSTING_SKILL_KEY = (*POSTING_NATURAL_KEY, "skill_name")


def posting_skills_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct posting-skill pairs, partitioned by the batch in which each first appeared."""
    schema = (
        "job_uid string, employer_name string, skill_name string, first_batch bigint"
    )
    return warehouse.table(
        "live/posting_skills",
        Partitioning("batch", col("first_batch"), few=True),
        schema,
    )


def skill_demand_table(warehouse: Warehouse) -> Table:
    """Return the table of posting counts and first-seen and last-seen timestamps per skill."""
    schema = "skill_name string, postings bigint, first_seen_at timestamp, last_seen_at timestamp"
    return warehouse.table("live/skill_demand", schema=schema)


def start_skill_demand_stream(
    warehouse: Warehouse,
    sightings: DataFrame,
    rules: SkillRules,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that tags sightings with skills, stores new posting-skill pairs and updates the totals.

    The state store identifies new pairs, so stored pairs are never read back.
    """
    pairs_table = posting_skills_table(warehouse)
    demand_table = skill_demand_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as pairs:
            new_pairs = pairs.filter("is_new").select(
                *_POSTING_SKILL_KEY, lit(batch_id).cast("long").alias("first_batch")
            )
            pairs_table.merge(
                new_pairs, lambda _, updates: updates, partitions=[str(batch_id)]
            )
            demand_table.merge(
                pairs.withColumn("postings", col("is_new").cast("long")),
                _merge_totals,
                batch_id,
            )

    descriptions = sightings.select(
        *POSTING_NATURAL_KEY,
        "job_description",
        col("source_ingest_timestamp").alias("scraped_at")
    )
    pairs = aggregate_by_key(
        rules.tag(descriptions).filter(has_text("skill_name")),
        _POSTING_SKILL_KEY,
        *_first_last_seen_aggregates("scraped_at", "scraped_at")
    )
    return start(pairs, process_batch, warehouse.checkpoint("skill_demand"), every)


def _first_last_seen_aggregates(
    first_col: str = "first_seen_at", last_col: str = "last_seen_at"
) -> list[Column]:
    return [
        F.min(first_col).alias("first_seen_at"),
        F.max(last_col).alias("last_seen_at"),
    ]


def _merge_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        union_all([stored, changes])
        .groupBy("skill_name")
        .agg(F.sum("postings").alias("postings"), *_first_last_seen_aggregates())
    )
