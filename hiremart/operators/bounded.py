"""Size checks for collecting or broadcasting DataFrames that are expected to be small."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def collect_if_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`. Fetches at most `limit + 1` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ValueError rather than truncating if it has more than `limit` rows."""
    rows = collect_if_within_limit(df, limit)
    if rows is None:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the DataFrame is small enough to broadcast, based on its size as JSON."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes
