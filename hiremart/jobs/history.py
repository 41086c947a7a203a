"""Jobs that build or incrementally update the scrape history.

The update jobs modify the warehouse's history table, first creating it from their input if it doesn't exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hiremart.operators.joins import join_null_safe
from hiremart.plans import history, upkeep
from hiremart.plans.history import GRAIN, HISTORY_COLUMNS, POSTING_KEY
from hiremart.plans.postings import read_postings
from hiremart.plans.staging import OPTIONAL_FIELDS, stage_jobs
from hiremart.plans.warehouse import Warehouse
from hiremart.quality.profiles import column_changes
from hiremart.reports import feed
from hiremart.sources.inputs import read_documents, read_input
from hiremart.sources.tables import Table

_SUMMARY_COLUMNS = (
    POSTING_KEY,
    *GRAIN,
    "job_id",
    "job_title",
    "job_publisher",
    "min_salary",
    "max_salary",
)
_SPARSE_COLUMNS = ("job_city", "min_salary", "is_remote")


def posting_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the history table: one row per job, employer and scrape time."""
    table = Warehouse(spark, warehouse_dir).history
    table.replace(
        history.posting_history(
            read_input(spark, data_dir, "job_sightings"), rescan=True
        )
    )
    return table.read()


def latest_posting_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each posting."""
    return read_postings(spark, data_dir).latest()


def refresh_posting_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load raw documents scraped after the history's high-water mark and flag the rows written by this run."""
    table = _build_history_table(
        warehouse_dir, read_input(spark, data_dir, "job_sightings")
    )
    new_rows = upkeep.refresh_incremental(
        table, stage_jobs(read_documents(spark, data_dir, "raw_jobs"))
    )
    flagged = join_null_safe(
        table.read(), new_rows.select(*GRAIN, lit(True).alias("is_new")), GRAIN, "left"
    )
    return flagged.select(
        *_SUMMARY_COLUMNS, "search_term", col("is_new").isNotNull().alias("is_new")
    )


def merge_restated_sightings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge batches of restated sightings into the history and return each row with the batch that last wrote it."""
    table = _build_history_table(
        warehouse_dir, read_input(spark, data_dir, "job_sightings")
    )
    merged = upkeep.apply_restatements(
        table, read_input(spark, data_dir, "restated_sightings")
    )
    return merged.select(
        *_SUMMARY_COLUMNS, "salary_range", "is_remote", upkeep.LAST_BATCH_COLUMN
    )


def evolve_history_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge restated sightings with schema evolution and report the changes per column."""
    table = _build_history_table(
        warehouse_dir, read_input(spark, data_dir, "job_sightings")
    )
    restated = read_input(spark, data_dir, "restated_sightings")
    evolved = upkeep.apply_restatements(table, restated, add_columns=True).drop(
        upkeep.LAST_BATCH_COLUMN
    )
    return column_changes(
        evolved, before=HISTORY_COLUMNS, delivered=history.as_scrapes(restated).columns
    )


def backfill_late_sightings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill late-arriving sightings into a history built without them and count the changes per date."""
    sightings = read_input(spark, data_dir, "job_sightings")
    table = _build_history_table(warehouse_dir, sightings.filter(~history.is_late()))
    return upkeep.backfill(table, sightings.filter(history.is_late()))


def reprocess_raw_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reprocess the raw documents to backfill coordinates, work mode and benefits for all history rows."""
    raw = read_documents(spark, data_dir, "raw_jobs")
    columns = [field.column for field in OPTIONAL_FIELDS]
    table = _build_history_table(warehouse_dir, stage_jobs(raw), rescan=False)
    upkeep.fill_columns(table, stage_jobs(raw, more_fields=OPTIONAL_FIELDS), columns)
    return table.read().select(POSTING_KEY, *GRAIN, "job_id", "job_publisher", *columns)


def surrogate_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy posting keys to current ones and report ambiguous keys on either side."""
    return history.key_migration(read_input(spark, data_dir, "job_sightings"))


def publisher_choice_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often deduplicating to one publisher per scrape drops a city, salary or remote flag."""
    scrapes = history.as_scrapes(read_input(spark, data_dir, "job_sightings"))
    deduplicated = history.deduplicate_scrapes(
        scrapes, [*GRAIN, "job_publisher", *_SPARSE_COLUMNS]
    )
    return feed.publisher_choice_losses(scrapes, deduplicated, _SPARSE_COLUMNS)


def _build_history_table(
    warehouse_dir: str | None, sightings: DataFrame, rescan: bool = True
) -> Table:
    table = Warehouse(sightings.sparkSession, warehouse_dir).history
    table.create_if_missing(history.posting_history(sightings, rescan))
    return table
