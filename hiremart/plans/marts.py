"""Star schema models: three dimensions, the skill bridge table and the snapshot fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from hiremart.functions.keys import surrogate_key
from hiremart.functions.text import has_text
from hiremart.functions.times import utc_date
from hiremart.operators.dimensions import (
    build_dimension,
    dimension_key,
    lookup_dimension,
)
from hiremart.operators.joins import join_null_safe
from hiremart.plans.history import POSTING_KEY

EMPLOYER_COLUMNS = ("employer_name",)
LOCATION_COLUMNS = ("job_city", "job_state", "job_country")
LIFETIME_COLUMNS = ("first_seen_date", "last_seen_date", "is_active")


def dim_employer(history: DataFrame) -> DataFrame:
    """Build the employer dimension, with one row per normalised employer name."""
    return build_dimension(history, EMPLOYER_COLUMNS, "employer_sk")


def dim_location(history: DataFrame) -> DataFrame:
    """Build the location dimension, with one row per normalised city, state and country."""
    return build_dimension(history, LOCATION_COLUMNS, "location_sk")


def dim_skills(taxonomy: DataFrame) -> DataFrame:
    """Build the skill dimension, with one row per non-blank skill name and category.

    A skill listed in two categories produces a duplicate key, which a data quality check reports.
    """
    skills = (
        taxonomy.filter(has_text("skill_name"))
        .select("skill_name", "skill_category")
        .distinct()
    )
    return skills.select(surrogate_key("skill_name").alias("skill_sk"), "*")


def skill_bridge(tags: DataFrame) -> DataFrame:
    """Build the bridge table, with one row per posting and skill mentioned in any of its scrapes."""
    posting_skills = tags.select(POSTING_KEY, "skill_name").distinct()
    return posting_skills.select(
        POSTING_KEY, surrogate_key("skill_name").alias("skill_sk")
    )


def with_lifetime(
    df: DataFrame, key: str, time_col: str, timestamps: DataFrame | None = None
) -> DataFrame:
    """Add `LIFETIME_COLUMNS`, computed per key.

    `timestamps` is an optional, cheaper source of the same keys and timestamps as `df`.
    `is_active` flags each key's latest row regardless of age; it doesn't mean the key appeared in the latest scrape.
    The right side of the join has one row per key, and adaptive query execution handles skewed keys.
    """
    grouped = (df if timestamps is None else timestamps).groupBy(key)
    joined = join_null_safe(
        df,
        grouped.agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last")),
        [key],
        "left",
    )
    return joined.select(
        *df.columns,
        utc_date("_first").alias("first_seen_date"),
        utc_date("_last").alias("last_seen_date"),
        (col(time_col) == col("_last")).eqNullSafe(True).alias("is_active"),
    )


def snapshot_fact(history: DataFrame, scrapes: DataFrame | None = None) -> DataFrame:
    """Build the snapshot fact table, with one row per history row.

    Pass the `scrapes` the history was built from to avoid computing its deduplication twice.
    """
    return with_lifetime(
        base_snapshot_fact(history), POSTING_KEY, "scraped_at", scrapes
    )


def base_snapshot_fact(history: DataFrame) -> DataFrame:
    """Build the snapshot fact table without `LIFETIME_COLUMNS`.

    The dimensions are built from the same rows, so their keys are computed by hashing and need no join.
    """
    return history.select(
        surrogate_key(POSTING_KEY, unix_micros("scraped_at")).alias(
            "fct_job_postings_sk"
        ),
        POSTING_KEY,
        "scraped_at",
        dimension_key(EMPLOYER_COLUMNS).alias("employer_sk"),
        dimension_key(LOCATION_COLUMNS).alias("location_sk"),
        "job_title",
        "employment_type",
        col("is_remote").alias("remote_flag"),
        "min_salary",
        "max_salary",
        "salary_range",
        "salary_period",
        "job_posted_at",
        "job_apply_link",
        "job_publisher",
    )


def with_dimension_keys(
    history: DataFrame, employers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Look up surrogate keys in employer and location dimensions that were built without these rows."""
    with_employer = lookup_dimension(
        history, employers, EMPLOYER_COLUMNS, "employer_sk", "employer_found"
    )
    return lookup_dimension(
        with_employer, locations, LOCATION_COLUMNS, "location_sk", "location_found"
    )
