"""Feed health reports: request outcomes, payload quality, late-arriving data and search yield."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
    year,
)

from hiremart.functions.documents import (
    array_at,
    fields_at,
    json_type,
    starts_with_json_object,
    with_parsed_json,
)
from hiremart.functions.times import add_duration
from hiremart.operators.joins import join_null_safe
from hiremart.operators.unions import union_all
from hiremart.operators.windows import SlicedWindow
from hiremart.plans.history import GRAIN, POSTING_KEY
from hiremart.plans.responses import with_rejection_reason
from hiremart.plans.staging import (
    JOB_FIELDS,
    WHOLE_DOCUMENT,
    flatten_payload,
    find_conversion_failures,
)


def run_outcomes(responses: DataFrame) -> DataFrame:
    """Return request and retry counts per ingest run, and whether every search received a valid response."""
    searches = (
        with_rejection_reason(responses)
        .groupBy("run_id", "search_query")
        .agg(
            count("*").alias("requests"),
            count_if(col("attempt") > 1).alias("retries"),
            bool_or(col("rejection").isNull()).alias("is_answered"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
    )
    return searches.groupBy("run_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("retries").alias("retries"),
        count("*").alias("searches"),
        count_if("is_answered").alias("answered"),
        bool_and("is_answered").alias("succeeded"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def schema_drift(raw_df: DataFrame) -> DataFrame:
    """Return the count and first and last seen times per job field and JSON type, and whether the field is staged."""
    fields = flatten_payload(raw_df).select(
        "source_ingest_timestamp",
        explode(fields_at("job")).alias("field_name", "value"),
    )
    return fields.groupBy("field_name", json_type("value").alias("json_type")).agg(
        count("*").alias("occurrences"),
        F.min("source_ingest_timestamp").alias("first_seen_at"),
        F.max("source_ingest_timestamp").alias("last_seen_at"),
        col("field_name")
        .isin([field.source for field in JOB_FIELDS])
        .alias("is_staged"),
    )


def conversion_failure_summary(raw_df: DataFrame) -> DataFrame:
    """Return each value that staging converts to null, with the number of affected jobs and files."""
    failures_by_value = (
        find_conversion_failures(raw_df)
        .filter(col("column_name") != WHOLE_DOCUMENT)
        .groupBy("column_name", "value")
    )
    return failures_by_value.agg(
        count("*").alias("jobs"), count_distinct("file_name").alias("files")
    )


def high_water_mark_losses(
    sightings: DataFrame, lookback: timedelta = timedelta(days=3)
) -> DataFrame:
    """Count the rows that one incremental run per load date would permanently skip, with and without a lookback."""
    load_date = col("load_timestamp").cast("date").alias("load_date")
    scraped_at = col("source_ingest_timestamp")
    rows_per_file = sightings.groupBy(load_date, "file_name", scraped_at).agg(
        count("*").alias("rows")
    )
    daily_max_df = sightings.groupBy(load_date).agg(F.max(scraped_at).alias("newest"))
    watermarks = SlicedWindow([], ["load_date"], year("load_date")).preceding(
        daily_max_df, "mark", F.max, "newest"
    )

    def is_skipped(watermark: Column) -> Column:
        return watermark.isNotNull() & (scraped_at.isNull() | (scraped_at <= watermark))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    # Safe to broadcast: there is one watermark per calendar day, regardless of table size.
    return (
        rows_per_file.join(broadcast(watermarks), "load_date")
        .groupBy("load_date", "mark")
        .agg(
            F.sum("rows").alias("loaded_rows"),
            count_rows_where(is_skipped(col("mark"))).alias("skipped_rows"),
            count_distinct(when(is_skipped(col("mark")), col("file_name"))).alias(
                "skipped_files"
            ),
            count_rows_where(is_skipped(add_duration("mark", -lookback))).alias(
                "skipped_with_lookback"
            ),
        )
    )


def search_yield(history: DataFrame) -> DataFrame:
    """Count scrapes and postings per search term, along with the postings it found exclusively or found first."""
    search_results = history.filter(col("search_term").isNotNull())
    totals = search_results.groupBy("search_term").agg(
        count_distinct("scraped_at").alias("scrapes"),
        count_distinct(POSTING_KEY).alias("postings"),
    )
    first_scrape = F.min(
        struct(col("scraped_at").isNull(), "scraped_at", "search_term")
    )
    attribution_df = search_results.groupBy(POSTING_KEY).agg(
        first_scrape["search_term"].alias("finder"),
        (F.min("search_term") == F.max("search_term")).alias("is_exclusive"),
    )
    attribution_counts = attribution_df.groupBy(col("finder").alias("search_term")).agg(
        count_if("is_exclusive").alias("exclusive_postings"),
        count("*").alias("first_finds"),
    )
    return totals.join(attribution_counts, "search_term", "left").fillna(0)


def publisher_choice_losses(
    scrapes: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count `history_rows`, rows that had duplicates (`contested`) and `lost_<column>` values per retained publisher.

    A value is lost when it is null in the retained row but non-null in a duplicate from the same scrape.
    """
    listing_counts = scrapes.groupBy(*GRAIN).agg(
        count("*").alias("listings"),
        *(count(column).alias(f"offers_{column}") for column in columns),
    )
    loss_conditions = {
        f"lost_{column}": col(column).isNull() & (col(f"offers_{column}") > 0)
        for column in columns
    }
    retained_df = join_null_safe(
        history, listing_counts.filter(col("listings") > 1), GRAIN, "left"
    )
    return retained_df.groupBy("job_publisher").agg(
        count("*").alias("history_rows"),
        count("listings").alias("contested"),
        *(
            count_if(condition).alias(name)
            for name, condition in loss_conditions.items()
        ),
    )


def publisher_coverage(union_df: DataFrame, source_column: str) -> DataFrame:
    """Count unioned sightings per source table and publisher: in total, with a salary range and with a latitude."""
    missing_columns = {
        name: lit(None)
        for name in ("salary_range", "job_latitude")
        if name not in union_df.columns
    }
    return (
        union_df.withColumns(missing_columns)
        .groupBy(source_column, "job_publisher")
        .agg(
            count("*").alias("row_count"),
            count("salary_range").alias("with_salary_range"),
            count("job_latitude").alias("with_latitude"),
        )
    )


def landing_audit(files: DataFrame, objects: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile each file's document count with its raw row count to check that it was loaded exactly once.

    Covers files in either the landing folder, which must have one file per object, or the raw table. The three
    inputs are reduced to counts and unioned, which avoids shuffling file contents and skew on file names.
    """
    value = col("value")
    document_count = when(
        value.isNotNull() & starts_with_json_object("content"), 1
    ).otherwise(array_size(array_at(value)))
    dfs = [
        files.withColumnRenamed("file", "object_key"),
        with_parsed_json(objects, "value", "content").select(
            "object_key", document_count.cast("long").alias("file_documents")
        ),
        raw_df.select(col("filename").alias("object_key"), lit(1).alias("raw_rows")),
    ]
    counts = (
        union_all(dfs)
        .groupBy("object_key")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("file_documents").alias("file_documents"),
            count("raw_rows").alias("raw_rows"),
        )
    )
    expected_count = col("file_documents")
    loaded_count = col("raw_rows")
    status = (
        when(col("size_bytes").isNull(), "no_file")
        .when(expected_count.isNull(), "unreadable")
        .when(loaded_count == expected_count, "complete")
        .when(loaded_count == 0, "not_loaded")
        .when(loaded_count < expected_count, "too_few_rows")
        .otherwise("too_many_rows")
    )
    return counts.withColumn("status", status)
