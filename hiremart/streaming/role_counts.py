"""Daily counts of distinct postings and remote postings per role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hiremart.functions.times import utc_date
from hiremart.plans.history import POSTING_NATURAL_KEY
from hiremart.plans.roles import classify_role
from hiremart.plans.warehouse import Warehouse
from hiremart.scratch import cached
from hiremart.sources.tables import Table
from hiremart.streaming.runner import deduplicate_stream, start

_GROUP_KEYS = ("scrape_date", "job_role")
_MEASURES = ("postings", "remote_postings")


def role_counts_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `start_role_counts_stream`."""
    schema = (
        "scrape_date date, job_role string, postings bigint, remote_postings bigint"
    )
    return warehouse.table("live/daily_role_counts", schema=schema)


def start_role_counts_stream(
    warehouse: Warehouse, sightings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts distinct postings per day and role, both in total and those seen as remote."""
    table = role_counts_table(warehouse)
    applicable_measures = array_compact(
        array(lit("postings"), when(col("is_remote"), "remote_postings"))
    )
    entries = sightings.filter(col("source_ingest_timestamp").isNotNull()).select(
        utc_date("source_ingest_timestamp").alias("scrape_date"),
        classify_role().alias("job_role"),
        *POSTING_NATURAL_KEY,
        explode(applicable_measures).alias("measure"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = [count_if(col("measure") == name).alias(name) for name in _MEASURES]
        with cached(batch_df.groupBy(*_GROUP_KEYS).agg(*counts)) as increments:
            # The state store advances only if the batch is consumed, so count it even if it was already merged.
            if increments.count():
                table.merge(increments, _merge_counts, batch_id)

    return start(
        deduplicate_stream(entries),
        process_batch,
        warehouse.checkpoint("daily_role_counts"),
        every,
    )


def _merge_counts(stored: DataFrame, gains: DataFrame) -> DataFrame:
    return (
        stored.unionByName(gains)
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
