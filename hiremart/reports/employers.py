"""Employer reports: hiring activity, heavy hitters and name aliases."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    spark_partition_id,
    when,
)

from hiremart.functions.keys import UNKNOWN, normalize_label, surrogate_key
from hiremart.functions.times import utc_date
from hiremart.operators.components import connected_components
from hiremart.operators.dimensions import dimension_key
from hiremart.operators.joins import with_group_aggregates
from hiremart.plans.history import POSTING_KEY
from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.plans.roles import OTHER_ROLE, classify_role

SKETCH_MERGE_BUCKETS = 256


def hiring_summary(history: DataFrame) -> DataFrame:
    """Summarize hiring for each member of the employer dimension.

    Includes total, tracked and remote posting counts, the location count, and the first and last seen dates.
    """
    employer = normalize_label("employer_name").alias("employer_name")
    # Pre-aggregate the scrapes, since multiple distinct counts expand their input rows.
    posting_locations = history.groupBy(employer, POSTING_KEY, *LOCATION_COLUMNS).agg(
        bool_or(classify_role() != OTHER_ROLE).alias("is_tracked"),
        bool_or("is_remote").alias("is_remote"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )
    posting_key = col(POSTING_KEY)
    summary = posting_locations.groupBy("employer_name").agg(
        count_distinct(posting_key).alias("postings"),
        count_distinct(when(col("is_tracked"), posting_key)).alias("tracked_postings"),
        count_distinct(when(col("is_remote"), posting_key)).alias("remote_postings"),
        count_distinct(dimension_key(LOCATION_COLUMNS)).alias("locations"),
        utc_date(F.min("first_seen")).alias("first_seen_date"),
        utc_date(F.max("last_seen")).alias("last_seen_date"),
    )
    return summary.select(surrogate_key("employer_name").alias("employer_sk"), "*")


def heavy_hitter_employers(
    sightings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all employers with at least `min_share` of the sightings, and none below `min_share - tolerance`.

    Builds frequent-item sketches in one pass, with an error of less than half the tolerance. The sketches are
    merged in two stages so that no single task receives a sketch from every other task.
    """
    threshold = min_share - tolerance / 2
    # The count error of a sketch that tracks m items is at most 3.5 / m of the row count.
    max_items_tracked = lit(math.ceil(3.5 / (tolerance / 2)))
    partial_sketches = sightings.groupBy(
        spark_partition_id() % SKETCH_MERGE_BUCKETS
    ).agg(
        call_function(
            "approx_top_k_accumulate",
            normalize_label("employer_name"),
            max_items_tracked,
        ).alias("sketch"),
        count("*").alias("sightings"),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    global_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("sightings").alias("total_sightings"),
    )
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(1 / (min_share - tolerance)))
    )
    estimates = global_sketch.select(
        inline(top_k).alias("employer_name", "estimated_sightings"), "total_sightings"
    )
    return estimates.filter(
        col("estimated_sightings") >= threshold * col("total_sightings")
    )


def alias_groups(sightings: DataFrame) -> DataFrame:
    """Group employer names linked by shared job ids into connected components.

    Returns each name with its `group_name` (the minimum name in the component) and `group_size`.
    """
    employer = col("employer_name")
    normalized_df = sightings.select(
        "job_uid", normalize_label(employer).alias("employer_name")
    ).filter(~employer.isin(UNKNOWN, ""))
    job_employers = normalized_df.filter(col("job_uid").isNotNull()).distinct()
    # Linking each name to the minimum name for its job id gives the same components as linking every pair.
    edges = with_group_aggregates(
        job_employers,
        ["job_uid"],
        {"smallest": (F.min, employer)},
        spread_by=["employer_name"],
    )
    components = connected_components(edges.select(employer, "smallest")).toDF(
        "employer_name", "root"
    )
    members = (
        normalized_df.select(employer)
        .distinct()
        .join(components, "employer_name", "left")
    )
    groups_df = members.select(employer, coalesce("root", employer).alias("group_name"))
    return with_group_aggregates(
        groups_df,
        ["group_name"],
        {"group_size": (F.sum, lit(1))},
        spread_by=["employer_name"],
    )
