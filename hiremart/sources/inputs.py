"""Readers for input tables, stored as Parquet files or folders named `<table>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hiremart.operators.spreading import SCANNED_BYTES_PER_CORE, repartition_if_small
from hiremart.session import allow_duplicate_json_keys

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# `restated_sightings` is omitted because its schema drifts between deliveries.
SCHEMAS = {
    "job_sightings": """
        file_name string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, search_query string,
        job_id string, job_uid string, job_title string, job_publisher string, employer_name string,
        job_description string, job_city string, job_state string, job_country string,
        min_salary decimal(38,0), max_salary decimal(38,0), salary_range string, salary_period string,
        job_posted_at timestamp_ntz, employment_type string, is_remote boolean, job_apply_link string
    """,
    "raw_jobs": "filename string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, raw_data string",
    "landed_files": "object_key string, arrived_at timestamp, content string",
    "api_responses": """
        request_id bigint, run_id bigint, search_query string, attempt int, fetched_at timestamp,
        http_status int, body string
    """,
    "run_manifests": "run_id bigint, finished_at timestamp, reply string",
    "skill_lookup": "skill_category string, skill_name string, match_text string, match_type string",
    "skill_exclusions": "skill_name string, exclusion_regex string",
    "rule_files": "file_name string, content string",
    "metro_hubs": "hub_id bigint, hub_name string, latitude double, longitude double",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of JSON documents, allowing duplicate keys and repartitioning small inputs to use all cores."""
    allow_duplicate_json_keys(spark)
    return repartition_if_small(
        read_input(spark, data_dir, table), bytes_per_core=SCANNED_BYTES_PER_CORE
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table as a stream of its existing and newly added files."""
    # A streaming source can't target a single file directly, but a glob matches either a file or a folder.
    return (
        file_stream(spark)
        .schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size based on cluster cores and accepts files of any age."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
