"""Sessionize scrapes into spells: the intervals during which a posting is continuously listed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from hiremart.functions.columns import ColumnOrName
from hiremart.functions.times import period_number, add_duration, utc_date
from hiremart.operators.joins import join_null_safe, semi_join, without_keys
from hiremart.operators.unions import union_all
from hiremart.plans.history import POSTING_NATURAL_KEY
from hiremart.plans.warehouse import Warehouse
from hiremart.scratch import materialize, temporary_folder
from hiremart.sources.tables import Partitioning, Table
from hiremart.streaming.runner import aggregate_by_key, start

MAX_GAP = timedelta(days=14)


def spells_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `start_spells_stream`. Partitioning by end month avoids rewriting old spells."""
    schema = """
        job_uid string, employer_name string, spell_start timestamp, spell_end timestamp,
        scrapes bigint, is_relisting boolean
    """
    return warehouse.table(
        "live/posting_spells",
        Partitioning("end_month", _truncate_to_month("spell_end")),
        schema,
    )


def start_spells_stream(
    warehouse: Warehouse, sightings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges new scrape times into each posting's spells.

    A late scrape can extend a spell or merge two. The state store tracks which times are new and when each posting
    was first seen, so a batch reads only the months it could affect and rewrites only those in which a spell changes.
    """
    table = spells_table(warehouse)
    scraped_at = col("scraped_at")
    scrapes = sightings.select(
        *POSTING_NATURAL_KEY, col("source_ingest_timestamp").alias("seen_at")
    ).dropna(subset="seen_at")
    # The extra key with a null `scraped_at` holds the posting-level aggregate.
    entries = scrapes.withColumn("scraped_at", explode(array("seen_at", lit(None))))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(warehouse.spark, "spells") as temp_dir:
            batch_df = materialize(batch_df, temp_dir)
            first_seen = batch_df.filter(scraped_at.isNull()).select(
                *POSTING_NATURAL_KEY, "first_seen_at"
            )
            intervals = _aggregate_intervals(
                batch_df.filter(scraped_at.isNotNull() & col("is_new"))
            )
            table.merge(
                materialize(_compute_changes(table, intervals, first_seen), temp_dir),
                _apply_changes,
                batch_id,
            )

    aggregated = aggregate_by_key(
        entries,
        [*POSTING_NATURAL_KEY, "scraped_at"],
        F.min("seen_at").alias("first_seen_at"),
    )
    return start(
        aggregated, process_batch, warehouse.checkpoint("posting_spells"), every
    )


def _compute_changes(
    table: Table, intervals: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Return the spells to insert (`gain` = 1) and the existing spells to delete (`gain` = -1)."""
    # Spells that ended more than `MAX_GAP` before the earliest new scrape cannot change.
    cutoff_month = intervals.select(
        _truncate_to_month(add_duration(F.min("spell_start"), -MAX_GAP)).cast("string")
    ).first()[0]
    table.recover()
    candidates = table.read(
        [
            month
            for month in table.partitions()
            if cutoff_month and month >= cutoff_month
        ]
    )
    before = semi_join(candidates, intervals, POSTING_NATURAL_KEY)
    spells = join_null_safe(
        _merge_intervals(union_all([before, intervals])),
        first_seen,
        POSTING_NATURAL_KEY,
    )
    after = spells.withColumn("is_relisting", col("spell_start") > col("first_seen_at"))
    deltas = union_all(
        [before.withColumn("gain", lit(-1)), after.withColumn("gain", lit(1))]
    )
    return (
        deltas.groupBy(*before.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter(col("gain") != 0)
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = without_keys(
        stored, changes.filter(col("gain") < 0), [*POSTING_NATURAL_KEY, "spell_start"]
    )
    return unchanged.unionByName(changes.filter(col("gain") > 0).drop("gain"))


def _aggregate_intervals(scrapes: DataFrame) -> DataFrame:
    """Pre-aggregate each posting's scrapes into one interval per time bucket of length `MAX_GAP`.

    Scrapes in the same bucket always belong to the same spell. This keeps window partitions small, however often
    a posting was scraped.
    """
    buckets = scrapes.groupBy(
        *POSTING_NATURAL_KEY, period_number("scraped_at", MAX_GAP).alias("period")
    )
    return buckets.agg(
        F.min("scraped_at").alias("spell_start"),
        F.max("scraped_at").alias("spell_end"),
        count("*").alias("scrapes"),
    ).drop("period")


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each posting's intervals that overlap or are at most `MAX_GAP` apart."""
    posting_window = Window.partitionBy(*POSTING_NATURAL_KEY).orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        posting_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = intervals.withColumn(
        "after_gap", col("spell_start") > add_duration(max_previous_end, MAX_GAP)
    )
    with_spell_ids = with_gap_flags.withColumn(
        "gaps_before", count_if("after_gap").over(posting_window)
    )
    spells = with_spell_ids.groupBy(*POSTING_NATURAL_KEY, "gaps_before").agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("scrapes").alias("scrapes"),
    )
    return spells.drop("gaps_before")


def _truncate_to_month(timestamp: ColumnOrName) -> Column:
    return trunc(utc_date(timestamp), "month")
