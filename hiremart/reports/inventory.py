"""Reports that summarize the contents of a built warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from hiremart.operators.joins import join_null_safe
from hiremart.operators.unions import union_all
from hiremart.plans.history import POSTING_KEY
from hiremart.plans.marts import LIFETIME_COLUMNS
from hiremart.plans.staging import STAGING_VIEW
from hiremart.plans.warehouse import MARTS, Warehouse


def table_sizes(warehouse: Warehouse, staging_df: DataFrame) -> DataFrame:
    """Return each model's layer, row count and, if it has a posting key, distinct posting count."""

    def summarize_table(name: str, layer: str, df: DataFrame) -> DataFrame:
        posting_aggs = (
            [count_distinct(POSTING_KEY).alias("postings")]
            if POSTING_KEY in df.columns
            else []
        )
        labels = [lit(name).alias("table_name"), lit(layer).alias("layer")]
        return df.select(*labels, count("*").alias("row_count"), *posting_aggs)

    return union_all(
        [
            summarize_table(STAGING_VIEW, "staging", staging_df),
            summarize_table(
                "posting_history", "intermediate", warehouse.history.read()
            ),
            *(
                summarize_table(name, "marts", warehouse.mart(name).read())
                for name in MARTS
            ),
        ]
    )


def posting_summary(fact_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Return each posting's snapshot count, first and last seen dates, and skill count."""
    snapshot_stats = fact_df.groupBy(POSTING_KEY).agg(
        count("*").alias("snapshots"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
    )
    skill_counts = bridge_df.groupBy(POSTING_KEY).agg(count("*").alias("skills"))
    return snapshot_stats.join(skill_counts, POSTING_KEY, "left").fillna(0, ["skills"])


def fact_overview(warehouse: Warehouse) -> DataFrame:
    """Return the stored fact rows enriched with employer name, city and the posting's skill count (`skills`).

    If multiple labels share a dimension key, the minimum label is used.
    """
    fact_df = warehouse.mart("snapshot_fact").read()
    overview = fact_df.select(
        POSTING_KEY,
        "scraped_at",
        "employer_sk",
        "location_sk",
        "job_publisher",
        *LIFETIME_COLUMNS
    )
    for mart, join_key, agg_expr in (
        ("dim_employer", "employer_sk", F.min("employer_name").alias("employer_name")),
        ("dim_location", "location_sk", F.min("job_city").alias("job_city")),
        ("skill_bridge", POSTING_KEY, count("*").alias("skills")),
    ):
        overview = join_null_safe(
            overview,
            warehouse.mart(mart).read().groupBy(join_key).agg(agg_expr),
            [join_key],
            "left",
        )
    return overview.fillna(0, ["skills"])
