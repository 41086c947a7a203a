"""History table maintenance. Each operation is idempotent and rewrites only the affected scrape date partitions."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    struct,
    xxhash64,
)

from hiremart.functions.times import utc_date
from hiremart.operators.bounded import collect_bounded
from hiremart.operators.incremental import (
    filter_after_mark,
    append_new_columns,
    high_water_mark,
    merge_upsert,
    replace_groups,
)
from hiremart.operators.joins import join_null_safe, semi_join, without_keys
from hiremart.operators.unions import union_all
from hiremart.plans.history import (
    GRAIN,
    HISTORY_COLUMNS,
    as_scrapes,
    deduplicate_scrapes,
    posting_history,
)
from hiremart.scratch import cached, materialize, temporary_folder
from hiremart.sources.tables import UNDATED, Table

LAST_BATCH_COLUMN = "last_batch_no"
MAX_BATCHES = 100_000

_PENDING_APPEND_MARK = "appending_after"
_APPLIED_BATCHES = "corrections"


def absorb_sightings(history: Table, sightings: DataFrame) -> None:
    """Merge new or late-arriving sightings into the history, giving the same result as a full rebuild.

    Most incoming rows either have a new key and are appended, or duplicate an existing row and are dropped.
    A partition is rewritten only if an incoming row supersedes one of its rows. Rows written by a restatement
    are never overwritten.
    """
    if history.create_if_missing(posting_history(sightings)):
        return
    with temporary_folder(history.spark, "arrivals") as temp_dir:
        incoming = materialize(posting_history(sightings), temp_dir)
        stored_keys = history.read(history.partitions_of(incoming)).select(*GRAIN)
        matched = materialize(
            join_null_safe(incoming, stored_keys, GRAIN, "left_semi"), temp_dir
        )
        if partitions := history.partitions_of(matched):
            stored = materialize(
                semi_join(history.read(partitions), matched, GRAIN), temp_dir
            )
            history.merge(
                _resolve_changed_rows(stored, matched),
                partial(replace_groups, keys=GRAIN),
                keys=GRAIN,
            )
        history.append(without_keys(incoming, matched, GRAIN))


def get_high_water_mark(table: Table) -> int | None:
    """Return the `scraped_at` high-water mark, reading partitions newest first until one has a value.

    Assumes that the latest partition contains the latest scrape.
    """
    dated_partitions = [
        partition for partition in table.partitions() if partition != UNDATED
    ]
    watermarks = (
        high_water_mark(table.read([partition]), "scraped_at")
        for partition in reversed(dated_partitions)
    )
    return next((watermark for watermark in watermarks if watermark is not None), None)


def scraped_after(history: Table, watermark: int | None) -> DataFrame:
    """Read rows scraped after `watermark`, pruning earlier partitions. Read all rows if it is None."""
    if watermark is None:
        return history.read()
    start_date = (date(1970, 1, 1) + timedelta(microseconds=watermark)).isoformat()
    return filter_after_mark(
        history.read([day for day in history.partitions() if day >= start_date]),
        "scraped_at",
        watermark,
    )


def refresh_incremental(
    history: Table, sightings: DataFrame, lookback: timedelta = timedelta()
) -> DataFrame:
    """Load sightings scraped after the high-water mark minus `lookback`, and return the deduplicated rows.

    Older input is skipped without being read, so late-arriving files are missed too. Rows after the high-water
    mark can't match an existing key, so without a lookback they are simply appended. An interrupted append may
    have published newer rows before older ones, so the next refresh merges from the same high-water mark.
    """
    history.recover()
    pending_watermark = history.notes().get(_PENDING_APPEND_MARK)
    watermark = (
        get_high_water_mark(history) if pending_watermark is None else pending_watermark
    )
    new_rows = posting_history(
        filter_after_mark(sightings, "source_ingest_timestamp", watermark, lookback)
    )
    if watermark is None or lookback or pending_watermark is not None:
        written_rows = materialize(new_rows)
        history.merge(written_rows, _upsert, keys=GRAIN)
    else:
        history.note(_PENDING_APPEND_MARK, watermark)
        history.append(new_rows)
        written_rows = scraped_after(history, watermark)
    history.note(_PENDING_APPEND_MARK, None)
    return written_rows


def apply_restatements(
    history: Table, restatements: DataFrame, add_columns: bool = False
) -> DataFrame:
    """Upsert corrected sightings in `batch_no` order and return the updated table.

    Columns outside the history schema are dropped, unless `add_columns` enables schema evolution. A checksum of
    each batch's rows and columns is stored in the table metadata, and a batch is reapplied only if its checksum
    changes. Each row records the `last_batch_no` that wrote it and is never overwritten by an earlier batch.
    """
    scrapes = as_scrapes(restatements)
    columns = [
        name
        for name in scrapes.columns
        if name != "batch_no" and (add_columns or name in HISTORY_COLUMNS)
    ]
    row_hash = xxhash64(lit(",".join(columns)), struct(*columns).cast("string")).cast(
        "decimal(28,0)"
    )
    batches = collect_bounded(
        scrapes.groupBy("batch_no").agg(F.sum(row_hash).cast("string")),
        MAX_BATCHES,
        "batches",
    )
    history.recover()
    applied_batches = history.notes().get(_APPLIED_BATCHES, {})
    for batch_no, checksum in sorted(batches):
        if applied_batches.get(str(batch_no)) == checksum:
            continue
        has_later_batch = any(
            int(applied_batch_no) > batch_no for applied_batch_no in applied_batches
        )
        deduped = deduplicate_scrapes(
            scrapes.filter(col("batch_no") == batch_no), columns
        )
        upsert_fn = (
            partial(_upsert_unless_superseded, batch=batch_no)
            if has_later_batch
            else _upsert
        )
        with cached(deduped.withColumn(LAST_BATCH_COLUMN, lit(batch_no))) as updates:
            history.merge(updates, upsert_fn, keys=GRAIN)
        applied_batches[str(batch_no)] = checksum
        history.note(_APPLIED_BATCHES, applied_batches)
    incoming = scrapes.select(*columns, col("batch_no").alias(LAST_BATCH_COLUMN))
    if set(incoming.columns) - set(history.read([]).columns):
        history.append(append_new_columns(history.read([]), incoming))
    return history.read()


def fill_columns(history: Table, sightings: DataFrame, columns: Sequence[str]) -> None:
    """Backfill new or existing `columns` from the deduplicated sightings, leaving other columns unchanged.

    When sightings tie on all history columns, the smallest values are used, nulls last. Rows without a matching
    sighting keep their values. Only the keys and new values are joined, but every partition is rewritten once.
    """

    def update_columns(stored: DataFrame, updates: DataFrame) -> DataFrame:
        values_by_key = updates.select(*GRAIN, struct(*columns).alias("_values"))
        joined = join_null_safe(
            append_new_columns(stored, updates), values_by_key, GRAIN, "left"
        )
        merged_values = coalesce("_values", struct(*columns))
        return joined.withColumns({name: merged_values[name] for name in columns}).drop(
            "_values"
        )

    history.recover()
    deduped = deduplicate_scrapes(
        as_scrapes(sightings),
        [*GRAIN, *columns],
        tie_breaks=list(map(asc_nulls_last, columns)),
    )
    history.merge(deduped, update_columns, partitions=history.partitions())


def preview_restatements(history: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the result `apply_restatements` would produce for the columns in `history`, without writing it."""
    scrapes = as_scrapes(restatements)
    columns = [name for name in history.columns if name in scrapes.columns]
    return _upsert(
        history, deduplicate_scrapes(scrapes, columns, precedence=[desc("batch_no")])
    )


def backfill(history: Table, late_sightings: DataFrame) -> DataFrame:
    """Merge late-arriving sightings and return `late_rows`, `rows_before` and `rows_after` per affected date."""

    def to_counts(df: DataFrame, metric: str) -> DataFrame:
        return df.select(
            utc_date("scraped_at").alias("scrape_date"),
            lit(1).cast("long").alias(metric),
        )

    def sum_by_date(*dfs: DataFrame) -> DataFrame:
        unioned = union_all(dfs).fillna(0)
        return unioned.groupBy("scrape_date").agg(
            *(F.sum(name).alias(name) for name in unioned.columns[1:])
        )

    history.recover()
    scrapes = as_scrapes(late_sightings)
    partitions = history.partitions_of(scrapes)
    before = materialize(
        sum_by_date(
            to_counts(scrapes, "late_rows"),
            to_counts(history.read(partitions), "rows_before"),
        )
    )
    absorb_sightings(history, late_sightings)
    return sum_by_date(before, to_counts(history.read(partitions), "rows_after"))


def _upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return merge_upsert(stored, updates, GRAIN)


def _upsert_unless_superseded(
    stored: DataFrame, updates: DataFrame, batch: int
) -> DataFrame:
    return _upsert(
        stored,
        without_keys(updates, stored.filter(col(LAST_BATCH_COLUMN) > batch), GRAIN),
    )


def _resolve_changed_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    stored = append_new_columns(stored, incoming)
    restated_first = (
        [desc_nulls_last(LAST_BATCH_COLUMN)]
        if LAST_BATCH_COLUMN in stored.columns
        else []
    )
    return deduplicate_scrapes(
        union_all([stored, incoming]), precedence=restated_first
    ).subtract(stored)
