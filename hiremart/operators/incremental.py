"""Incremental loading: high-water marks, schema evolution and upserts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from hiremart.functions.columns import quote_identifier
from hiremart.functions.times import to_microseconds
from hiremart.operators.joins import join_null_safe, without_keys
from hiremart.operators.unions import union_all


def high_water_mark(df: DataFrame, time_col: str) -> int | None:
    """Return the latest timestamp in epoch microseconds, or None if there is none."""
    return df.select(unix_micros(F.max(time_col))).first()[0]


def filter_after_mark(
    df: DataFrame,
    time_col: str,
    watermark: int | None,
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Return rows strictly newer than `watermark` minus `lookback`, or all rows if `watermark` is None.

    The watermark is a literal in the query plan, so predicate pushdown can skip whole files.
    """
    return (
        df
        if watermark is None
        else df.filter(
            col(time_col) > timestamp_micros(lit(watermark - to_microseconds(lookback)))
        )
    )


def filter_incremental(
    source: DataFrame,
    target: DataFrame,
    source_time_col: str,
    target_time_col: str,
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Return source rows strictly newer than the target's high-water mark minus `lookback`, or all if it has none."""
    return filter_after_mark(
        source, source_time_col, high_water_mark(target, target_time_col), lookback
    )


def append_new_columns(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Append the columns that exist only in `updates` to the target, filled with nulls."""
    target_cols = {name.lower() for name in target.columns}
    new_fields = [
        field for field in updates.schema if field.name.lower() not in target_cols
    ]
    return target.select(
        "*", *(lit(None).cast(field.dataType).alias(field.name) for field in new_fields)
    )


def replace_groups(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete all target rows whose keys appear in `updates`, then insert the updates."""
    return union_all([without_keys(target, updates, keys), updates])


def merge_upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into the target, matching keys with null-safe equality.

    Keys must be unique on both sides. The target keeps its column types, and its values in columns missing from
    the updates. Columns that exist only in the updates are added. No rows are deleted.
    """
    target = append_new_columns(target, updates)
    update_cols = {name.lower() for name in updates.columns}
    upserts = updates.select(
        *(
            col(quote_identifier(f.name)).cast(f.dataType).alias(f.name)
            for f in target.schema
            if f.name.lower() in update_cols
        )
    )
    if missing_cols := [
        quote_identifier(name)
        for name in target.columns
        if name.lower() not in update_cols
    ]:
        upserts = join_null_safe(
            upserts, target.select(*keys, *missing_cols), keys, "left"
        )
    return join_null_safe(target, updates.select(*keys), keys, "left_anti").unionByName(
        upserts
    )
