"""Posting metrics by role. A posting whose title changed is counted once in each role it has had."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    trunc,
    when,
    xxhash64,
)

from hiremart.functions.arithmetic import percentage
from hiremart.functions.keys import normalize_label
from hiremart.functions.times import utc_date
from hiremart.plans.history import POSTING_NATURAL_KEY, POSTING_KEY
from hiremart.plans.roles import filter_tracked_roles, with_role
from hiremart.reports.trends import change_since

# 2**14 registers give the HyperLogLog sketch a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def title_roles(history: DataFrame) -> DataFrame:
    """Return the role and posting count for each title, to help find titles that match no role phrase."""
    titles = history.groupBy("job_title").agg(
        count_distinct(POSTING_KEY).alias("postings")
    )
    return with_role(titles).select("job_title", "job_role", "postings")


def postings_by_role(history: DataFrame) -> DataFrame:
    """Count the distinct postings ever seen in each tracked role, sorted by count descending."""
    counts = (
        filter_tracked_roles(history)
        .groupBy("job_role")
        .agg(count_distinct(POSTING_KEY).alias("total_postings"))
    )
    return counts.orderBy(desc("total_postings"), "job_role")


def remote_postings(history: DataFrame) -> DataFrame:
    """Return the count and percentage of postings that were ever remote per tracked role, highest share first."""
    counts = _remote_counts(filter_tracked_roles(history), "job_role")
    share = percentage("remote_postings", "total_postings").cast("double")
    return counts.withColumn("remote_percentage", share).orderBy(
        desc("remote_percentage"), "job_role"
    )


def remote_share_trend(history: DataFrame) -> DataFrame:
    """Return the weekly remote share per tracked role and its week-over-week change. Weeks start on Monday."""
    timestamped = filter_tracked_roles(history).filter(col("scraped_at").isNotNull())
    weekly = timestamped.withColumn("week_start", trunc(utc_date("scraped_at"), "week"))
    share = percentage("remote_postings", "total_postings")
    return _remote_counts(weekly, "job_role", "week_start").withColumns(
        {
            "remote_percentage": share.cast("double"),
            "change_points": change_since(
                share, "job_role", "week_start", date_sub("week_start", 7)
            ),
        }
    )


def location_role_summary(history: DataFrame) -> DataFrame:
    """Return exact posting and employer counts per tracked role at city, state and country level."""
    location_cols = ["job_country", "job_state", "job_city"]
    labels = [
        normalize_label(name).alias(name) for name in (*location_cols, "employer_name")
    ]
    postings = (
        filter_tracked_roles(history)
        .select("job_role", POSTING_KEY, *labels)
        .distinct()
    )
    grouping_sets = [[*location_cols[:depth], "job_role"] for depth in (1, 2, 3)]
    counts = postings.groupingSets(grouping_sets, *location_cols, "job_role").agg(
        count_distinct(POSTING_KEY).alias("postings"),
        count_distinct("employer_name").alias("employers"),
    )
    level = (
        when(col("job_state").isNull(), "country")
        .when(col("job_city").isNull(), "state")
        .otherwise("city")
    )
    return counts.select(level.alias("level"), "*")


def rolling_postings(sightings: DataFrame, days: int = 28) -> DataFrame:
    """Return daily `sightings` per role and the approximate distinct posting count over the trailing `days`.

    Each day is pre-aggregated into an HLL sketch, so overlapping windows replicate sketches instead of raw rows.
    """
    timestamped = with_role(sightings).filter(
        col("source_ingest_timestamp").isNotNull()
    )
    # xxhash64 skips nulls, so the null flag prevents (null, x) from colliding with (x, null).
    posting_hash = xxhash64(col("job_uid").isNull(), *POSTING_NATURAL_KEY)
    daily = timestamped.groupBy(
        "job_role", utc_date("source_ingest_timestamp").alias("day")
    ).agg(
        count("*").alias("sightings"),
        hll_sketch_agg(posting_hash, SKETCH_BITS).alias("sketch"),
    )
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    windows = exploded.groupBy(
        "job_role", date_add("day", "age").alias("scrape_date")
    ).agg(
        F.sum(when(col("age") == 0, col("sightings"))).alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(f"postings_{days}d"),
    )
    return windows.filter(col("sightings").isNotNull())


def _remote_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    postings = df.groupBy(*group_cols, POSTING_KEY).agg(
        bool_or("is_remote").alias("is_remote")
    )
    return postings.groupBy(*group_cols).agg(
        count("*").alias("total_postings"),
        count_if("is_remote").alias("remote_postings"),
    )
