"""Column profiling and aggregate checks, over a whole table or grouped by the `by` columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from hiremart.functions.arithmetic import safe_divide
from hiremart.functions.times import as_instant, add_calendar_units, utc_date
from hiremart.quality.rules import accepted_range, violations


def column_profile(
    rows: DataFrame,
    columns: Iterable[str],
    by: Sequence[str] = (),
    **metrics: Callable[[str], Column]
) -> DataFrame:
    """Compute `group_rows`, non-null `filled_rows` and any named `metrics` per group and `column_name` in one scan."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("group_rows"),
            count(column).alias("filled_rows"),
            *(metric(column).alias(name) for name, metric in metrics.items()),
        )
        for column in columns
    ]
    return (
        rows.groupBy(*by)
        .agg(array(*profiles).alias("_profiles"))
        .select(*by, inline("_profiles"))
    )


def column_changes(
    rows: DataFrame, before: Sequence[str], delivered: Sequence[str]
) -> DataFrame:
    """Return each column's non-null count and schema change ('added', 'vanished' or 'kept') after a delivery."""

    def get_position(column: str) -> Column:
        return lit(rows.columns.index(column) + 1)

    def classify_change(column: str) -> Column:
        return lit(
            "added"
            if column not in before
            else "kept" if column in delivered else "vanished"
        )

    profile = column_profile(
        rows, rows.columns, position=get_position, change=classify_change
    )
    counts = [
        col("filled_rows").alias("non_null_rows"),
        col("group_rows").alias("total_rows"),
    ]
    return profile.select("column_name", "position", "change", *counts)


def dead_columns(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the all-null or constant columns in each group, with `problem` set to 'no_value' or 'constant'.

    Comparing min and max avoids a distinct count per column.
    """
    profile = column_profile(
        rows, columns, by, is_constant=lambda column: F.min(column) == F.max(column)
    )
    problem = when(col("filled_rows") == 0, "no_value").when(
        col("is_constant"), "constant"
    )
    return profile.filter(problem.isNotNull()).select(
        *by, "column_name", problem.alias("problem"), "group_rows"
    )


def at_least_one(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the groups in which the column has no non-null values. An empty, ungrouped table fails."""
    return (
        rows.groupBy(*by)
        .agg(count(column).alias("filled_rows"))
        .filter(col("filled_rows") == 0)
    )


def not_constant(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the groups in which the column has exactly one distinct non-null value."""
    return dead_columns(rows, [column], by).filter(col("problem") == "constant")


def fill_rates(
    rows: DataFrame, bounds: Mapping[str, tuple[float, float]], by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups and columns whose `not_null_proportion` is outside the column's inclusive bounds."""
    fill_rate = safe_divide("filled_rows", "group_rows")
    rates_df = (
        column_profile(rows, bounds, by)
        .withColumn("not_null_proportion", fill_rate)
        .drop("filled_rows")
    )
    rules = [
        (col("column_name") != column)
        | accepted_range("not_null_proportion", min_rate, max_rate)
        for column, (min_rate, max_rate) in bounds.items()
    ]
    return violations(rates_df, *rules)


def not_null_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `fill_rates` on a single column."""
    return fill_rates(rows, {column: (at_least, at_most)}, by)


def recency(
    rows: DataFrame,
    column: str,
    datepart: str,
    interval: int,
    ignore_time_component: bool = False,
    by: Sequence[str] = (),
    now: Column | None = None,
) -> DataFrame:
    """Return stale groups, whose `most_recent` timestamp is null or earlier than the freshness `threshold`.

    The threshold is `interval` units of `datepart` before `now`, which defaults to the current timestamp.
    With `ignore_time_component`, UTC dates are compared.
    """
    most_recent = F.max(as_instant(column, rows.schema[column].dataType))
    threshold = add_calendar_units(
        current_timestamp() if now is None else now, datepart, -interval
    )
    if ignore_time_component:
        most_recent = utc_date(most_recent)
        threshold = utc_date(threshold)
    freshness_df = (
        rows.groupBy(*by)
        .agg(most_recent.alias("most_recent"))
        .withColumn("threshold", threshold)
    )
    return freshness_df.filter(
        col("most_recent").isNull() | (col("most_recent") < col("threshold"))
    )
