"""Raw layer: complete JSON documents, stored exactly as they were landed."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from hiremart.functions.arithmetic import or_zero
from hiremart.functions.columns import ColumnOrName
from hiremart.functions.documents import (
    array_at,
    starts_with_json_object,
    split_raw_json,
    string_at,
    text_at,
    with_parsed_json,
)
from hiremart.functions.times import parse_instant

# JSON paths to a document's jobs array, search query and scrape timestamp.
JOBS_PATH = "$.data"
SEARCH_PATH = "$.parameters.query"
INGEST_TIMESTAMP_PATH = "$.metadata.source_ingest_timestamp"


def extract_ingest_timestamp(document: ColumnOrName) -> Column:
    """Return the document's scrape timestamp, or null if it is missing or can't be parsed."""
    return parse_instant(text_at(document, INGEST_TIMESTAMP_PATH))


def job_count(document: ColumnOrName) -> Column:
    """Return the number of jobs in the document, or null if it has no jobs array."""
    return array_size(array_at(document, JOBS_PATH))


def load_time(loaded_at: datetime) -> Column:
    """Convert `loaded_at` to a UTC `timestamp_ntz` literal, as stored in the raw table."""
    return lit(loaded_at.astimezone(UTC).isoformat()).cast("timestamp_ntz")


def split_files(files: DataFrame) -> DataFrame:
    """Split each file into `documents`, preserving the original JSON text.

    A JSON object yields one document and an array yields one per element. For any other content,
    `documents` is null and the text is kept in `unreadable_content`.
    """

    def build_document(value: Column, text: Column) -> Column:
        return struct(
            extract_ingest_timestamp(value).alias("source_ingest_timestamp"),
            text.alias("raw_data"),
        )

    value, content = col("value"), col("content")
    elements = zip_with(array_at(value), split_raw_json(content), build_document)
    documents = when(
        value.isNotNull() & starts_with_json_object(content),
        array(build_document(value, content)),
    )
    parsed_files = with_parsed_json(files, "value", content).withColumn(
        "documents", documents.otherwise(elements)
    )
    unreadable_content = when(col("documents").isNull(), content)
    return parsed_files.select(
        "filename", "documents", unreadable_content.alias("unreadable_content")
    )


def to_raw_rows(parsed_files: DataFrame, loaded_at: datetime) -> DataFrame:
    """Explode the output of `split_files` into raw table rows, one per document."""
    documents = parsed_files.select("filename", inline("documents"))
    return documents.select(
        "filename",
        "source_ingest_timestamp",
        load_time(loaded_at).alias("load_timestamp"),
        "raw_data",
    )


def describe_documents(raw_df: DataFrame) -> DataFrame:
    """Summarise each raw document with its file name, timestamps, `search_query` and `job_count`."""
    return with_parsed_json(raw_df, "document", "raw_data").select(
        "filename",
        "source_ingest_timestamp",
        string_at("document", SEARCH_PATH).alias("search_query"),
        job_count("document").alias("job_count"),
        "load_timestamp",
    )


def describe_files(raw_df: DataFrame) -> DataFrame:
    """Return the document count, job count and earliest scrape timestamp for each loaded file."""
    return (
        describe_documents(raw_df)
        .groupBy("filename")
        .agg(
            count("*").alias("documents"),
            F.sum(or_zero("job_count")).alias("jobs"),
            F.min("source_ingest_timestamp").alias("source_ingest_timestamp"),
        )
    )
