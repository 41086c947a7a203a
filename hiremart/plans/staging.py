"""Staging layer: flatten raw documents into one typed row (a sighting) per job."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    forall,
    inline,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
)

from hiremart.functions.documents import (
    array_at,
    json_type,
    string_at,
    text_at,
    value_at,
    with_parsed_json,
)
from hiremart.functions.times import parse_timestamp_ntz
from hiremart.plans.raw import JOBS_PATH, SEARCH_PATH
from hiremart.quality.report import require_no_violations

STAGING_VIEW = "stage_raw_jobs"
SALARY_TYPE = "decimal(38,0)"

_PLAIN_DECIMAL = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"


def _parse_salary(job: Column, path: str) -> Column:
    """Parse a number or plain decimal string, rounding half away from zero. Only JSON numbers may have an exponent."""
    text = text_at(job, path)
    is_numeric = text.rlike(_PLAIN_DECIMAL) | (
        schema_of_variant(value_at(job, path)) == "DOUBLE"
    )
    return when(is_numeric, text.try_cast(SALARY_TYPE))


def _parse_timestamp_ntz(job: Column, path: str) -> Column:
    return parse_timestamp_ntz(text_at(job, path))


def _parse_boolean(job: Column, path: str) -> Column:
    text = text_at(job, path)
    return when(text.isin("true", "false"), text == "true")


def _parse_finite_number(job: Column, path: str) -> Column:
    number = text_at(job, path).try_cast("double")
    return when(
        (json_type(value_at(job, path)) == "number") & (F.abs(number) < float("inf")),
        number,
    )


def _parse_string_array(job: Column, path: str) -> Column:
    items = transform(array_at(job, path), lambda item: string_at(item))
    return when(forall(items, lambda item: item.isNotNull()), items)


class JobField(NamedTuple):
    """Mapping from a source JSON field to a staging column, with the function that parses it."""

    column: str
    source: str
    read: Callable[[Column, str], Column] = text_at

    def value(self) -> Column:
        """The typed value in the variant column `job`; null if it is missing or can't be converted."""
        return self.read(col("job"), f"$.{self.source}")


# Fields that are always staged, listed as staging column name followed by search API field name.
JOB_FIELDS = (
    JobField("job_id", "job_id"),
    JobField("job_uid", "job_uid"),
    JobField("job_title", "job_title"),
    JobField("job_publisher", "job_publisher"),
    JobField("employer_name", "employer_name"),
    JobField("job_description", "job_description"),
    JobField("job_city", "job_city"),
    JobField("job_state", "job_state"),
    JobField("job_country", "job_country"),
    JobField("min_salary", "job_min_salary", _parse_salary),
    JobField("max_salary", "job_max_salary", _parse_salary),
    JobField("salary_range", "job_salary_string"),
    JobField("salary_period", "job_salary_period"),
    JobField("job_posted_at", "job_posted_at_datetime_utc", _parse_timestamp_ntz),
    JobField("employment_type", "job_employment_type"),
    JobField("is_remote", "job_is_remote", _parse_boolean),
    JobField("job_apply_link", "job_apply_link"),
)

# Additional API fields that are staged only on request.
OPTIONAL_FIELDS = (
    JobField("job_latitude", "job_latitude", _parse_finite_number),
    JobField("job_longitude", "job_longitude", _parse_finite_number),
    JobField("job_work_mode", "job_work_mode", string_at),
    JobField("job_benefits", "job_benefits", _parse_string_array),
)

# The `column_name` that `find_conversion_failures` reports when an entire document can't be parsed.
WHOLE_DOCUMENT = "raw_data"

_CONTEXT_COLUMNS = (
    "file_name",
    "source_ingest_timestamp",
    "load_timestamp",
    "search_query",
)


def flatten_payload(raw_df: DataFrame, path: str = JOBS_PATH) -> DataFrame:
    """Explode the array at `path` into the variant column `job`, keeping the file name, timestamps and search query."""
    documents = with_parsed_json(raw_df, "document", "raw_data").withColumns(
        {"file_name": col("filename"), "search_query": text_at("document", SEARCH_PATH)}
    )
    return documents.select(
        *_CONTEXT_COLUMNS, explode(array_at("document", path)).alias("job")
    )


def stage_jobs(
    raw_df: DataFrame, strict: bool = False, more_fields: Sequence[JobField] = ()
) -> DataFrame:
    """Extract typed sightings from the raw table, parsing each document once and without a shuffle.

    Values that fail conversion become null and their rows are kept. Documents that can't be parsed produce no
    rows. With `strict`, either case raises a `QualityError`.
    """
    if strict:
        require_no_violations(
            find_conversion_failures(raw_df),
            "A document can't be read, or a job field can't be converted",
        )
    fields = [*JOB_FIELDS, *more_fields]
    return flatten_payload(raw_df).select(
        *_CONTEXT_COLUMNS, *(field.value().alias(field.column) for field in fields)
    )


def find_conversion_failures(raw_df: DataFrame) -> DataFrame:
    """Return the `file_name`, `job_id`, `column_name` and original `value` of each failed staging conversion.

    A document that can't be parsed is reported as `WHOLE_DOCUMENT` with a null value, since its text is
    already in the raw table.
    """
    failures = [
        when(
            col("is_unreadable"),
            _conversion_failure(WHOLE_DOCUMENT, lit(None).cast("string")),
        )
    ]
    for field in JOB_FIELDS:
        if field.read is not text_at:
            text = text_at("job", f"$.{field.source}")
            failures.append(
                when(
                    text.isNotNull() & field.value().isNull(),
                    _conversion_failure(field.column, text),
                )
            )
    jobs = with_parsed_json(raw_df, "document", "raw_data").withColumn(
        "is_unreadable", col("document").isNull()
    )
    jobs = jobs.select(
        "filename",
        "is_unreadable",
        explode_outer(array_at("document", JOBS_PATH)).alias("job"),
    )
    id_columns = col("filename").alias("file_name"), text_at("job", "$.job_id").alias(
        "job_id"
    )
    return jobs.select(*id_columns, inline(array(*failures))).filter(
        col("column_name").isNotNull()
    )


def _conversion_failure(column_name: str, raw_value: Column) -> Column:
    return struct(lit(column_name).alias("column_name"), raw_value.alias("value"))
