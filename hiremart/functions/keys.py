"""Surrogate key generation, and normalization of the labels used in keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, trim, upper

from hiremart.functions.columns import ColumnOrName, as_column

# Used to serialize key values before hashing. Keys in existing warehouses depend on these exact strings.
KEY_SEPARATOR = "-"
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
LEGACY_NULL_TOKEN = ""

UNKNOWN = "UNKNOWN"


def surrogate_key(*columns: ColumnOrName, null_token: str = NULL_TOKEN) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and joined with dashes. The result is never null.

    Dashes inside values aren't escaped, so ('a-b', 'c') and ('a', 'b-c') collide. Pass timestamps as
    `unix_micros`, because their string representation depends on the session time zone.
    """
    if not columns:
        raise ValueError("A surrogate key needs at least one column.")
    parts = [
        coalesce(as_column(column).cast("string"), lit(null_token))
        for column in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def normalize_label(column: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """Uppercase and trim a label. Null defaults to `unknown`; empty strings stay empty."""
    return trim(upper(coalesce(column, lit(unknown))))
