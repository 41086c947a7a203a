"""Reports on how long postings stay listed and how they change over time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    floor,
    sha2,
    struct,
    to_json,
    year,
)

from hiremart.functions.arithmetic import or_zero
from hiremart.functions.keys import UNKNOWN, normalize_label
from hiremart.functions.text import has_text
from hiremart.functions.times import utc_date
from hiremart.operators.joins import with_group_aggregates
from hiremart.operators.medians import exact_summary
from hiremart.operators.series import date_spine, generate_series
from hiremart.operators.windows import SlicedWindow, collapse_runs
from hiremart.plans.history import POSTING_NATURAL_KEY, POSTING_KEY
from hiremart.plans.roles import OTHER_ROLE, classify_role
from hiremart.quality.sequences import mutually_exclusive_ranges
from hiremart.scratch import materialize

VERSIONED_COLUMNS = ("job_title", "min_salary", "max_salary", "is_remote")
JOB_OPENING_KEY = ("employer_name", "job_title", "job_city")


def lifetimes(scrapes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return `first_day`, `last_day` and any extra `aggregates` for each posting that has a scrape timestamp."""
    postings = scrapes.groupBy(POSTING_KEY).agg(
        utc_date(F.min("scraped_at")).alias("first_day"),
        utc_date(F.max("scraped_at")).alias("last_day"),
        *aggregates,
    )
    return postings.filter(col("first_day").isNotNull())


def open_postings_by_day(scrapes: DataFrame) -> DataFrame:
    """Count open, new and last-seen postings for every calendar day.

    The open count is a running sum of start and end events, so each posting needs two rows regardless of duration.
    """
    events = lifetimes(scrapes).unpivot(
        [], ["first_day", "last_day"], "event", "date_day"
    )
    daily_counts = materialize(
        events.groupBy("date_day").agg(
            count_if(col("event") == "first_day").alias("new_postings"),
            count_if(col("event") == "last_day").alias("last_seen_postings"),
        )
    )
    min_date, max_date = daily_counts.select(
        F.min("date_day"), F.max("date_day")
    ).first()
    if min_date is not None:
        calendar = date_spine(
            daily_counts.sparkSession, "day", min_date, max_date + timedelta(days=1)
        )
        daily_counts = calendar.join(daily_counts, "date_day", "left").fillna(0)
    net_change = col("new_postings") - col("last_seen_postings")
    cumulative_df = SlicedWindow([], ["date_day"], year("date_day")).preceding(
        daily_counts, "carried", F.sum, net_change
    )
    open_count = or_zero("carried") + col("new_postings")
    return cumulative_df.select(
        "date_day",
        open_count.alias("open_postings"),
        "new_postings",
        "last_seen_postings",
    )


def retention_curve(scrapes: DataFrame) -> DataFrame:
    """Count the postings that `ended` at and `reached` each duration in days, inclusive of the first and last day."""
    duration = (
        (datediff("last_day", "first_day") + 1).cast("long").alias("generated_number")
    )
    duration_counts = materialize(
        lifetimes(scrapes).groupBy(duration).agg(count("*").alias("ended"))
    )
    max_duration = duration_counts.select(F.max("generated_number")).first()[0]
    if max_duration is not None:
        duration_counts = (
            generate_series(duration_counts.sparkSession, max_duration)
            .join(duration_counts, "generated_number", "left")
            .fillna(0)
        )
    duration_desc = -col("generated_number")
    window = SlicedWindow([], [duration_desc], floor(duration_desc / 365))
    cumulative_df = window.running_sum(
        duration_counts, "reached", "ended", total="postings"
    )
    return cumulative_df.withColumn(
        "reached_share", col("reached") / col("postings")
    ).drop("postings")


def role_active_duration(history: DataFrame) -> DataFrame:
    """Return the mean, exact median and maximum days between a posting's first and last scrape, per tracked role."""
    postings = lifetimes(history, collect_set(classify_role()).alias("roles"))
    durations = postings.select(
        explode(array_remove("roles", OTHER_ROLE)).alias("job_role"),
        datediff("last_day", "first_day").alias("days"),
    )
    summary = exact_summary(durations, ["job_role"], "days")
    return summary.toDF("job_role", "postings", "avg_days", "median_days", "max_days")


def change_history(history: DataFrame) -> DataFrame:
    """Return one row per posting version: a period in which its title, salary and remote flag were unchanged."""
    timestamped_df = history.filter(col("scraped_at").isNotNull())
    return collapse_runs(
        timestamped_df, POSTING_NATURAL_KEY, "scraped_at", VERSIONED_COLUMNS
    ).withColumnRenamed("row_count", "scrapes")


def overlapping_postings(scrapes: DataFrame, latest_postings: DataFrame) -> DataFrame:
    """Return postings that overlap the next one with the same employer, title and city, or have no scrape timestamp."""
    ranges = _with_first_seen(latest_postings, scrapes, "lower_bound").select(
        POSTING_KEY,
        *JOB_OPENING_KEY,
        "lower_bound",
        col("scraped_at").alias("upper_bound"),
    )
    return mutually_exclusive_ranges(
        materialize(ranges),
        "lower_bound",
        "upper_bound",
        partition_by=JOB_OPENING_KEY,
        zero_length_range_allowed=True,
        tie_breaks=[POSTING_KEY],
    )


def reposts(scrapes: DataFrame, latest_postings: DataFrame) -> DataFrame:
    """Return postings that duplicate an earlier posting under a new job id, which inflates posting counts.

    Employer, title, city and description must all match. Each repost references the earliest matching posting.
    """
    employer = normalize_label("employer_name")
    description = col("job_description")
    candidates = latest_postings.filter(
        col("job_uid").isNotNull() & ~employer.isin(UNKNOWN, "") & has_text(description)
    )
    content_hash = sha2(
        to_json(array(*map(normalize_label, JOB_OPENING_KEY), description)), 256
    )
    hashed_df = candidates.select(
        POSTING_KEY, *POSTING_NATURAL_KEY, content_hash.alias("advert")
    )
    first_seen_df = _with_first_seen(hashed_df, scrapes, "first_seen_at")
    original_agg = {
        "original": (F.min, struct("first_seen_at", POSTING_KEY, "job_uid"))
    }
    matched_df = with_group_aggregates(
        first_seen_df.filter(col("first_seen_at").isNotNull()),
        ["advert"],
        original_agg,
        [POSTING_KEY],
    )
    return matched_df.filter(col("job_uid") != col("original.job_uid")).select(
        POSTING_KEY,
        *POSTING_NATURAL_KEY,
        "first_seen_at",
        col("original")[POSTING_KEY].alias("original_posting_sk"),
        col("original.first_seen_at").alias("original_first_seen_at"),
    )


def _with_first_seen(
    postings: DataFrame, scrapes: DataFrame, output_column: str
) -> DataFrame:
    return postings.join(
        scrapes.groupBy(POSTING_KEY).agg(F.min("scraped_at").alias(output_column)),
        POSTING_KEY,
    )
