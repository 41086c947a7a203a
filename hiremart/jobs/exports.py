"""Jobs that clean, reshape, union or enrich the sightings for downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from hiremart.functions.arithmetic import safe_add, safe_divide, safe_subtract
from hiremart.functions.geo import UNITS_PER_MILE, is_valid_point
from hiremart.functions.urls import url_host, url_parameter, url_path
from hiremart.operators.columns import nullcheck_table, star
from hiremart.operators.nearest import nearest_site
from hiremart.operators.ranking import top_values
from hiremart.operators.reshape import pivot_columns, unpivot
from hiremart.operators.unions import union_relations
from hiremart.plans.history import GRAIN, POSTING_KEY
from hiremart.plans.postings import read_postings
from hiremart.sources.inputs import read_input

EMPLOYMENT_TYPES = (
    "Full-time",
    "Part-time",
    "Contractor",
    "Internship",
    "Full-time and Part-time",
)
ATTRIBUTES = (
    "job_title",
    "job_publisher",
    "min_salary",
    "max_salary",
    "salary_period",
    "employment_type",
    "is_remote",
)


def export_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sightings with versioned column names, excluding large and internal columns."""
    return star(
        read_input(spark, data_dir, "job_sightings"),
        exclude=["file_name", "load_timestamp", "job_description", "job_apply_link"],
        prefix="stg_",
        suffix="_v1",
        rename={"job_uid": "posting_uid", "source_ingest_timestamp": "scraped_at"},
    )


def empty_strings_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sightings with nulls in place of empty strings."""
    return nullcheck_table(read_input(spark, data_dir, "job_sightings"))


def pivot_employment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per employer: sightings by employment type, distinct full-time jobs and maximum contractor salary."""
    pivot_column = "employment_type"
    sighting_counts = pivot_columns(
        pivot_column, EMPLOYMENT_TYPES, prefix="n_", slug=True
    )
    job_counts = pivot_columns(
        pivot_column,
        ["full%"],
        aggregate=count_distinct,
        compare=lambda column, pattern: column.ilike(pattern),
        then_value=col("job_uid"),
        else_value=None,
        prefix="jobs_like_",
        slug=True,
    )
    max_salaries = pivot_columns(
        pivot_column,
        ["Contractor"],
        F.max,
        then_value=col("max_salary"),
        else_value=None,
        prefix="max_salary_",
        slug=True,
    )
    return (
        read_input(spark, data_dir, "job_sightings")
        .groupBy("employer_name")
        .agg(*sighting_counts, *job_counts, *max_salaries)
    )


def unpivot_posting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the posting history's attributes into name-value rows."""
    return unpivot(
        read_postings(spark, data_dir).history(*ATTRIBUTES),
        exclude=GRAIN,
        remove=[POSTING_KEY],
    )


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 25 most frequent employers, titles, cities and publishers of full-time jobs."""
    full_time_df = read_input(spark, data_dir, "job_sightings").filter(
        col("employment_type") == "Full-time"
    )
    return top_values(
        full_time_df, ["employer_name", "job_title", "job_city", "job_publisher"], 25
    )


def union_sighting_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sightings and restatements that have a `job_uid`, aligning their schemas."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("job_sightings", "restated_sightings")
    }
    return union_relations(
        tables, column_override={"batch_no": "string"}, where="job_uid IS NOT NULL"
    )


def salary_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, spread and ratio of each sighting's salary bounds, handling nulls and division by zero."""
    return read_input(spark, data_dir, "job_sightings").select(
        "file_name",
        "job_id",
        "min_salary",
        "max_salary",
        safe_add("min_salary", "max_salary").alias("salary_sum"),
        safe_subtract("max_salary", "min_salary").alias("salary_spread"),
        safe_divide("max_salary", "min_salary").alias("salary_ratio"),
    )


def nearest_hub_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest hiring hub for each job with valid coordinates."""
    jobs = read_input(spark, data_dir, "restated_sightings").select(
        "job_uid", "job_latitude", "job_longitude"
    )
    points = jobs.toDF("job_uid", "latitude", "longitude").distinct()
    hubs = read_input(spark, data_dir, "metro_hubs").withColumnRenamed(
        "hub_id", "site_id"
    )
    has_valid_coords = is_valid_point("latitude", "longitude")
    nearest_hubs = nearest_site(
        points.filter(has_valid_coords), hubs.filter(has_valid_coords)
    ).toDF(*jobs.columns, "hub_id", "distance_mi")
    return nearest_hubs.withColumn(
        "distance_km", col("distance_mi") * UNITS_PER_MILE["km"]
    )


def parse_apply_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct application link into host, path and tracking parameters."""
    link = col("job_apply_link")
    grouped_links = (
        read_input(spark, data_dir, "job_sightings")
        .filter(link.isNotNull())
        .groupBy(link)
    )
    return grouped_links.agg(count("*").alias("sightings")).withColumns(
        {
            "url_host": url_host(link),
            "url_path": url_path(link),
            "utm_source": url_parameter(link, "utm_source"),
            "id_parameter": url_parameter(link, "id"),
        }
    )
