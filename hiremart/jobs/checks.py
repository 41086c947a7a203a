"""Data quality checks for the feed and the warehouse. Unless noted otherwise, a check passes if it returns no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, when

from hiremart.functions.times import to_utc_ntz, utc_date
from hiremart.operators.unions import union_relations
from hiremart.operators.windows import hour_slices
from hiremart.plans import build, marts, upkeep
from hiremart.plans.checks import REQUIRED_COLUMNS, incomplete_sightings
from hiremart.plans.history import POSTING_NATURAL_KEY, POSTING_KEY
from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.plans.postings import read_postings, read_rules
from hiremart.plans.warehouse import Warehouse
from hiremart.quality import comparisons, keys, profiles, rules, sequences
from hiremart.quality.report import QualityError
from hiremart.reports import activity
from hiremart.sources.inputs import read_input

# Data quality expectations for the feed.
ACCEPTED_VALUES = {
    "salary_period": ("YEAR", "MONTH", "WEEK", "HOUR"),
    "employment_type": ("Full-time", "Part-time", "Contractor", "Internship"),
}
BANNED_VALUES = {
    "employer_name": ("Unknown", "Confidential"),
    "job_city": ("Unknown", "Anywhere"),
}
TEXT_COLUMNS = (
    "job_title",
    "employer_name",
    "job_description",
    "job_city",
    "job_apply_link",
)
NON_CONSTANT_COLUMNS = (
    "min_salary",
    "max_salary",
    "salary_period",
    "employment_type",
    "is_remote",
)
FILL_RATE_BOUNDS = {
    "min_salary": (0.4, 0.9),
    "job_city": (0.8, 1),
    "job_description": (0.95, 1),
}
MAX_SALARY = 1_000_000

_SCRAPED_AT = "source_ingest_timestamp"


def warehouse_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the warehouse from the sightings and return its quality report; it passes if no row has `should_error`.

    Failures are logged. With `strict`, they also raise a `QualityError` after the full report is written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    skill_rules = read_rules(spark, data_dir)
    sightings = _read_sightings(spark, data_dir)
    build.build_models(warehouse, sightings, skill_rules)
    failures = build.check_warehouse(warehouse, sightings, skill_rules.taxonomy)
    if strict and failures:
        raise QualityError(f"Data checks failed: {', '.join(failures)}")
    return warehouse.quality_report.read()


def uid_collision_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rate of job ids shared by multiple employers and whether it exceeds the threshold."""
    collision_stats = keys.key_collision_rate(
        read_postings(spark, data_dir).scrapes(), "job_uid", "employer_name"
    )
    return collision_stats.toDF(
        "job_uids", "colliding_uids", "multiple_employer_rate", "exceeds_limit"
    )


def check_posting_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings with multiple titles or locations, where job id and employer may not identify a single job."""
    return keys.functional_dependency(
        _read_sightings(spark, data_dir),
        POSTING_NATURAL_KEY,
        ["job_title", *LOCATION_COLUMNS],
    )


def check_required_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the full rows of sightings that are missing an id, title or employer, and list them."""
    quarantine_table = Warehouse(spark, warehouse_dir).set_aside("sightings")
    quarantine_table.replace(incomplete_sightings(_read_sightings(spark, data_dir)))
    return quarantine_table.read().select(
        "file_name", *REQUIRED_COLUMNS["job_sightings"], "null_columns"
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job ids shared by multiple postings, and postings duplicated within a scrape."""
    duplicates = {
        "unique_grain": keys.unique_combination(
            _read_sightings(spark, data_dir), [*POSTING_NATURAL_KEY, _SCRAPED_AT]
        ),
        "unique_uid": keys.unique(
            read_postings(spark, data_dir).latest("job_uid"), "job_uid"
        ),
    }
    return union_relations(duplicates, source_column="check_name")


def check_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown salary periods and employment types, and placeholder values for employers and cities."""
    value_rules = {
        (column, "accepted"): rules.accepted_values(column, values)
        for column, values in ACCEPTED_VALUES.items()
    }
    value_rules |= {
        (column, "banned"): rules.not_accepted_values(column, values)
        for column, values in BANNED_VALUES.items()
    }
    return rules.failing_values(_read_sightings(spark, data_dir), value_rules)


def check_ranges_and_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid salaries, and postings dated later than their scrape timestamp."""
    validation_rules = {
        "min_positive": rules.accepted_range(
            "min_salary", min_value=0, inclusive=False
        ),
        "max_in_range": rules.accepted_range("max_salary", 1, MAX_SALARY),
        "min_not_above_max": rules.expression_is_true("min_salary <= max_salary"),
        "posted_before_scrape": rules.accepted_range(
            "job_posted_at", max_value=to_utc_ntz(_SCRAPED_AT)
        ),
    }
    violations = rules.explode_violations(
        _read_sightings(spark, data_dir), validation_rules, "rule"
    )
    return violations.select(
        "rule",
        "file_name",
        "job_id",
        "min_salary",
        "max_salary",
        "job_posted_at",
        _SCRAPED_AT,
    )


def check_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty or blank strings, which a null check would miss."""
    not_blank_rules = {
        column: rules.not_empty_string(column) for column in TEXT_COLUMNS
    }
    violations = rules.explode_violations(
        _read_sightings(spark, data_dir), not_blank_rules, "column_name"
    )
    value = coalesce(
        *(when(col("column_name") == column, col(column)) for column in TEXT_COLUMNS)
    )
    return violations.select(
        "file_name", "job_id", "column_name", (value != "").alias("needs_trim")
    )


def check_orphan_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restatements with no matching sighting, and restated salaries for jobs with no salary in any sighting."""
    relationship = (
        read_input(spark, data_dir, "restated_sightings"),
        "job_uid",
        _read_sightings(spark, data_dir),
        "job_uid",
    )
    has_salary = rules.not_null("min_salary")
    orphans = {
        "all": keys.relationships(*relationship),
        "salaried": keys.relationships_where(*relationship, has_salary, has_salary),
    }
    return union_relations(orphans, source_column="check_name").select(
        "check_name", "job_uid", "file_name", "batch_no"
    )


def check_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that match the location dimension only after trimming."""
    locations = (
        read_postings(spark, data_dir)
        .history(*LOCATION_COLUMNS)
        .select(*LOCATION_COLUMNS)
        .distinct()
    )
    return keys.dimension_coverage(
        locations, marts.dim_location(locations), LOCATION_COLUMNS, trim=False
    )


def check_null_or_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are all null or constant for a publisher."""
    return profiles.dead_columns(
        _read_sightings(spark, data_dir), NON_CONSTANT_COLUMNS, by=["job_publisher"]
    )


def check_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column fill rates outside the expected bounds, by publisher and month."""
    sightings = _read_sightings(spark, data_dir).withColumn(
        "scrape_month", trunc(utc_date(_SCRAPED_AT), "month")
    )
    return profiles.fill_rates(
        sightings, FILL_RATE_BOUNDS, by=["job_publisher", "scrape_month"]
    )


def check_search_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale searches that returned no results in the 24 hours up to the latest scrape."""
    searches = (
        _read_sightings(spark, data_dir)
        .groupBy("search_query")
        .agg(F.max(_SCRAPED_AT).alias("newest"))
    )
    latest_scraped_at = searches.select(F.max("newest")).scalar()
    stale_df = profiles.recency(
        searches, "newest", "hour", 24, by=["search_query"], now=latest_scraped_at
    )
    return stale_df.withColumn(
        "stale_by_date",
        coalesce(utc_date("most_recent") < utc_date("threshold"), lit(True)),
    )


def check_scrape_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrapes that aren't dated exactly one day after the previous scrape of the same search."""
    scrapes = (
        _read_sightings(spark, data_dir).select("search_query", _SCRAPED_AT).distinct()
    )
    return sequences.sequential_values(
        scrapes.withColumn("scrape_date", utc_date(_SCRAPED_AT)),
        "scrape_date",
        datepart="day",
        by=["search_query"],
        tie_breaks=[_SCRAPED_AT],
        slice_by=hour_slices(_SCRAPED_AT),
    )


def check_request_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the request id sequence, which indicate missing responses."""
    requests = read_input(spark, data_dir, "api_responses").select("request_id")
    gaps = sequences.sequential_values(requests, "request_id")
    return gaps.withColumn(
        "missing_ids", col("request_id") - col("previous_request_id") - 1
    )


def check_overlapping_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that were still listed when the same opening was posted again."""
    postings = read_postings(spark, data_dir)
    return activity.overlapping_postings(
        postings.scrapes(), postings.latest(*activity.JOB_OPENING_KEY)
    )


def check_history_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles, salaries and remote flags that the restatements would remove from or add to a posting."""
    current_history = read_postings(spark, data_dir).history(
        *activity.VERSIONED_COLUMNS
    )
    restated_history = upkeep.preview_restatements(
        current_history, read_input(spark, data_dir, "restated_sightings")
    )
    return comparisons.equality(
        current_history, restated_history, [POSTING_KEY, *activity.VERSIONED_COLUMNS]
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches whose history and sighting counts differ, and files with at least as many restatements as rows."""
    sightings = _read_sightings(spark, data_dir)
    restatements = read_input(spark, data_dir, "restated_sightings")
    history = read_postings(spark, data_dir).history("search_term")
    group_by = ["group_value"]
    search_dfs = (
        history.select("search_term").toDF(*group_by),
        sightings.select("search_query").toDF(*group_by),
    )
    file_dfs = (
        restatements.select("file_name").toDF(*group_by),
        sightings.select("file_name").toDF(*group_by),
    )
    differences = {
        "equal_rowcount": comparisons.equal_rowcount(*search_dfs, group_by),
        "fewer_rows_than": comparisons.fewer_rows_than(*file_dfs, group_by),
    }
    return union_relations(differences, source_column="check_name")


def check_employer_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers that have fewer history rows than sightings."""
    history = read_postings(spark, data_dir).scrapes().drop(POSTING_KEY).distinct()
    sightings = _read_sightings(spark, data_dir)
    return comparisons.cardinality_equality(
        sightings, "employer_name", history, "employer_name", ("staged", "history")
    )


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "job_sightings")
