"""The scrape history: one row per job, employer and scrape time.

A posting's natural key is its job ID and employer name, because the feed reuses IDs across employers. Several
publishers may list a posting in the same scrape; those rows are deduplicated to a single history row.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    struct,
    to_json,
)

from hiremart.functions.keys import LEGACY_NULL_TOKEN, surrogate_key
from hiremart.functions.times import add_duration, to_utc_ntz
from hiremart.operators.joins import split_by_keys
from hiremart.operators.ranking import deduplicate
from hiremart.operators.spreading import is_small
from hiremart.plans.staging import SALARY_TYPE

POSTING_KEY = "job_posting_sk"
POSTING_NATURAL_KEY = ("job_uid", "employer_name")
GRAIN = (*POSTING_NATURAL_KEY, "scraped_at")

HISTORY_TYPES = {
    "job_posting_sk": "string",
    "job_uid": "string",
    "job_id": "string",
    "employer_name": "string",
    "job_title": "string",
    "job_publisher": "string",
    "job_city": "string",
    "job_state": "string",
    "job_country": "string",
    "job_description": "string",
    "min_salary": SALARY_TYPE,
    "max_salary": SALARY_TYPE,
    "salary_range": "string",
    "salary_period": "string",
    "job_posted_at": "timestamp_ntz",
    "employment_type": "string",
    "is_remote": "boolean",
    "job_apply_link": "string",
    "scraped_at": "timestamp",
    "search_term": "string",
}
HISTORY_COLUMNS = tuple(HISTORY_TYPES)
HISTORY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in HISTORY_TYPES.items()
)

# Columns that break ties between duplicate rows in a scrape, in priority order.
_TIE_BREAK_COLUMNS = (
    "job_publisher",
    *(c for c in HISTORY_COLUMNS if c not in (POSTING_KEY, *GRAIN, "job_publisher")),
)

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def as_scrapes(sightings: DataFrame) -> DataFrame:
    """Map sightings to the history schema and add the surrogate key, without deduplicating. Extra columns come last."""
    renamed_df = sightings.drop("file_name", "load_timestamp").withColumnsRenamed(
        {"source_ingest_timestamp": "scraped_at", "search_query": "search_term"}
    )
    salary_cols = {
        name: col(name).cast(SALARY_TYPE)
        for name in ("min_salary", "max_salary")
        if name in renamed_df.columns
    }
    keyed_df = renamed_df.withColumns(
        {POSTING_KEY: surrogate_key(*POSTING_NATURAL_KEY), **salary_cols}
    )
    return keyed_df.select(
        *(name for name in HISTORY_COLUMNS if name in keyed_df.columns),
        *_extra_columns(keyed_df.columns),
    )


def deduplicate_scrapes(
    scrapes: DataFrame,
    columns: Sequence[str] | None = None,
    precedence: Sequence[Column] = (),
    tie_breaks: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate scrapes to the history grain, optionally selecting only `columns`.

    Rows are ranked by `precedence`, then publisher (descending, nulls first), then the remaining columns in schema
    order (ascending). The result is independent of row order, repeated rows, and whether deduplication is done in
    batches. `tie_breaks` optionally sets the ordering for columns outside the history schema.
    """
    columns = columns or scrapes.columns
    deduplicated_df = deduplicate(
        scrapes,
        GRAIN,
        [*precedence, *_deduplication_order(scrapes, columns, tie_breaks)],
    )
    # Recomputing the surrogate key is cheaper than shuffling it.
    return deduplicated_df.withColumn(
        POSTING_KEY, surrogate_key(*POSTING_NATURAL_KEY)
    ).select(*columns)


def posting_history(sightings: DataFrame, rescan: bool = False) -> DataFrame:
    """Build the full posting history from the given sightings.

    With `rescan`, large inputs are first scanned for duplicate keys, so rows with unique keys skip the sort and
    shuffle. This costs two extra scans, so it suits materialized sightings but not ones that still need parsing.
    """
    scrapes = as_scrapes(sightings)
    if not rescan or is_small(sightings):
        return deduplicate_scrapes(scrapes)
    duplicate_keys_df = scrapes.groupBy(*GRAIN).count().filter(col("count") > 1)
    duplicates_df, unique_df = split_by_keys(scrapes, duplicate_keys_df, GRAIN)
    return deduplicate_scrapes(duplicates_df).unionByName(unique_df)


def latest_state(scrapes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each posting's latest history row, finding the last scrape and deduplicating it in a single pass."""
    columns = columns or scrapes.columns
    newest_first = [
        desc_nulls_last("scraped_at"),
        *map(asc_nulls_last, POSTING_NATURAL_KEY),
    ]
    return deduplicate(
        scrapes, [POSTING_KEY], [*newest_first, *_deduplication_order(scrapes, columns)]
    ).select(*columns)


def is_late(threshold: timedelta = LATE_ARRIVAL_THRESHOLD) -> Column:
    """Flag sightings loaded more than `threshold` after being scraped. False if the scrape time is null."""
    return (
        col("load_timestamp")
        > to_utc_ntz(add_duration("source_ingest_timestamp", threshold))
    ).eqNullSafe(True)


def key_migration(sightings: DataFrame) -> DataFrame:
    """Map each job/employer pair to its current and legacy surrogate keys, and count the pairs sharing each key."""
    natural_keys_df = sightings.select(*POSTING_NATURAL_KEY).distinct()
    keyed_df = natural_keys_df.withColumns(
        {
            POSTING_KEY: surrogate_key(*POSTING_NATURAL_KEY),
            "legacy_sk": surrogate_key(
                *POSTING_NATURAL_KEY, null_token=LEGACY_NULL_TOKEN
            ),
        }
    )
    # Keys collide only when pairs concatenate to the same dash-delimited string, so window partitions stay small.
    count_col_to_key = {
        "pairs_per_key": POSTING_KEY,
        "pairs_per_legacy_key": "legacy_sk",
    }
    return keyed_df.withColumns(
        {
            name: count("*").over(Window.partitionBy(key))
            for name, key in count_col_to_key.items()
        }
    )


def _extra_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in HISTORY_COLUMNS]


def _deduplication_order(
    scrapes: DataFrame, output_cols: Sequence[str], tie_breaks: Sequence[Column] = ()
) -> list[Column]:
    """Return the deduplication sort order, omitting trailing tie-breakers that can't affect `output_cols`.

    Rows tied through the last selected tie-breaker have identical output values. This enables column pruning: a
    report on titles never reads, sorts or shuffles descriptions.
    """
    extra_cols = _extra_columns(output_cols)
    tie_break_cols = [name for name in _TIE_BREAK_COLUMNS if name in scrapes.columns]
    if not extra_cols:
        tie_break_cols = tie_break_cols[
            : 1
            + max(
                (
                    index
                    for index, name in enumerate(tie_break_cols)
                    if name in output_cols
                ),
                default=0,
            )
        ]
    order_by = [
        desc_nulls_first(name) if name == "job_publisher" else asc_nulls_last(name)
        for name in tie_break_cols
    ]
    if extra_cols:
        # Extra columns may have non-orderable types, so prefer non-null values and then compare as JSON strings.
        order_by += tie_breaks or [
            *(col(name).isNull() for name in extra_cols),
            to_json(struct(*extra_cols)),
        ]
    return order_by
