"""Validate search API responses and prepare them for the landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    desc,
    explode,
    format_string,
    get,
    lit,
    lower,
    map_keys,
    nullif,
    posexplode,
    replace,
    sort_array,
    struct,
    substring_index,
    to_json,
    translate,
    when,
)

from hiremart.functions.documents import (
    array_at,
    fields_at,
    json_length_without_keys,
    starts_with_json_object,
    repair_surrogates,
    string_at,
    parse_valid_json_rows,
    with_parsed_json,
    set_json_member,
)
from hiremart.functions.times import format_instant, to_utc_ntz
from hiremart.operators.ranking import deduplicate
from hiremart.plans.raw import JOBS_PATH, job_count, extract_ingest_timestamp

# Maximum number of attempts before a search is treated as failed.
MAX_ATTEMPTS = 3

# Source identifiers written to each landed document's ingest metadata.
SOURCE = "listing-feed"
API_NAME = "job-search"


def is_success() -> Column:
    """Return whether the request received HTTP 200 within `MAX_ATTEMPTS`."""
    return (col("http_status") == 200) & (col("attempt") <= MAX_ATTEMPTS)


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add a `rejection` reason, which is null for successful responses whose body is a JSON object."""
    status = col("http_status")
    rejection_reason = (
        when(is_success(), when(col("document").isNull(), "unreadable"))
        .when(status.isNull(), "no_connection")
        .when(status != 200, "http_error")
        .otherwise("too_many_attempts")
    )
    parsed = with_parsed_json(
        responses, "document", when(starts_with_json_object("body"), col("body"))
    )
    return parsed.select(*responses.columns, rejection_reason.alias("rejection"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return rejected responses with all original columns and their `rejection` reason."""
    # Filtering on the column itself would parse each body twice.
    return with_rejection_reason(responses).withColumn(
        "rejection", explode(array_compact(array("rejection")))
    )


def object_key() -> Column:
    """Build a response's landing object key from its search query and UTC fetch time, truncated to seconds."""
    fetched_at_utc = to_utc_ntz("fetched_at").cast("string")
    slug = replace(lower("search_query"), lit(" "), lit("_"))
    suffix = translate(substring_index(fetched_at_utc, ".", 1), " -:", "_")
    return format_string(
        "raw/jobs/ingest_date=%s/%s_%s.json",
        substring_index(fetched_at_utc, " ", 1),
        slug,
        suffix,
    )


def set_ingest_metadata(
    body: Column, fetched_at: Column, source: str = SOURCE, api_name: str = API_NAME
) -> Column:
    """Add or fully replace a JSON object's `metadata` with ingest metadata, leaving all other text unchanged."""
    metadata = struct(
        format_instant(fetched_at).alias("source_ingest_timestamp"),
        lit(source).alias("source"),
        lit(api_name).alias("api_name"),
    )
    return set_json_member(body, "metadata", to_json(metadata))


def build_landing_objects(
    responses: DataFrame,
    rejected: DataFrame,
    source: str = SOURCE,
    api_name: str = API_NAME,
) -> DataFrame:
    """Build landing objects (`object_key`, `run_id`, `content`) from the responses not in `rejected`.

    Keeps the latest response per object key, adds ingest metadata and repairs unpaired surrogates.
    Response bodies are not parsed again.
    """
    accepted = responses.filter(is_success()).join(
        rejected.select("request_id"), "request_id", "left_anti"
    )
    keyed = accepted.withColumn("object_key", object_key())
    latest_responses = deduplicate(
        keyed, ["object_key"], [desc("fetched_at"), desc("request_id")]
    )
    body_with_metadata = set_ingest_metadata(
        col("body"), col("fetched_at"), source, api_name
    )
    return latest_responses.select(
        "object_key", "run_id", repair_surrogates(body_with_metadata).alias("content")
    )


def describe_landed(objects: DataFrame) -> DataFrame:
    """Return the run ID, ingest timestamp, top-level keys and job count for each landed object."""
    return with_parsed_json(objects, "document", "content").select(
        "object_key",
        "run_id",
        extract_ingest_timestamp("document").alias("source_ingest_timestamp"),
        array_join(sort_array(map_keys(fields_at("document"))), ",").alias(
            "top_level_keys"
        ),
        job_count("document").alias("job_count"),
    )


def repaired_documents(responses: DataFrame) -> DataFrame:
    """Return the response bodies that are JSON objects, with unpaired surrogates repaired.

    `damaged_body` holds the original body if the repair changed it, and is null otherwise.
    """
    parsed = parse_valid_json_rows(
        responses.filter(starts_with_json_object("body")), "document", "body"
    )
    repaired = parsed.select(
        "request_id", repair_surrogates("body").alias("repaired"), "body"
    )
    return repaired.select(
        "request_id",
        col("repaired").alias("body"),
        nullif("body", "repaired").alias("damaged_body"),
    )


def repaired_jobs(documents: DataFrame) -> DataFrame:
    """Explode `repaired_documents` into jobs with their title, description and number of `replacements`.

    Replacements are counted across all of a job's string values. Counting U+FFFD directly would include any
    already present in the source. Instead, the original is repaired again with two replacement characters per
    unpaired surrogate, so the length difference between the two versions equals the number of replacements.
    """
    parsed = with_parsed_json(
        with_parsed_json(documents, "once", "body"),
        "twice",
        repair_surrogates("damaged_body", marks=2),
    )
    jobs = parsed.withColumn("twins", array_at("twice", JOBS_PATH)).select(
        "request_id",
        "twins",
        posexplode(array_at("once", JOBS_PATH)).alias("position", "job"),
    )
    length_diff = json_length_without_keys(
        get("twins", "position")
    ) - json_length_without_keys("job")
    return jobs.select(
        "request_id",
        "position",
        string_at("job", "$.job_title").alias("job_title"),
        string_at("job", "$.job_description").alias("job_description"),
        when(col("twins").isNull(), 0).otherwise(length_diff).alias("replacements"),
    )
