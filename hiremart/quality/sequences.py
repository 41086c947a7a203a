"""Checks that compare adjacent rows without sorting a large group or the whole table in a single task."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from hiremart.functions.columns import ColumnOrName, as_column
from hiremart.functions.times import as_instant, add_calendar_units
from hiremart.operators.windows import SlicedWindow, equal_frequency_slices

# Required comparison between a range's upper bound and the next lower bound, for each `gaps` mode.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    rows: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: Sequence[str] = (),
    tie_breaks: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Return the rows whose value isn't exactly `interval` after the previous value, added as `previous_<column>`.

    For dates and timestamps, `interval` is in units of `datepart`. The first row and nulls pass; duplicates
    fail. `slice_by` is passed to `SlicedWindow` and defaults to `equal_frequency_slices`.
    """
    lag_column = f"previous_{column}"
    non_null_df = rows.filter(col(column).isNotNull())
    slices = (
        equal_frequency_slices(non_null_df, column, *tie_breaks)
        if slice_by is None
        else slice_by
    )
    lag_df = SlicedWindow(by, [column, *tie_breaks], slices).neighbours(
        non_null_df, previous={lag_column: column}
    )
    if datepart is None:
        return lag_df.filter(col(column) != col(lag_column) + interval)
    current_ts, previous_ts = (
        as_instant(name, rows.schema[column].dataType) for name in (column, lag_column)
    )
    return lag_df.filter(
        current_ts != add_calendar_units(previous_ts, datepart, interval)
    )


def mutually_exclusive_ranges(
    rows: DataFrame,
    lower: ColumnOrName,
    upper: ColumnOrName,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose range has null or misordered bounds, overlaps the next range or violates `gaps`.

    The result includes `next_lower_bound`. `gaps` between adjacent ranges are 'allowed', 'not_allowed' or
    'required'. The input is read three times, so materialize it if it is expensive to compute.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {sorted(GAP_RULES)}, not {gaps!r}")
    lower, upper = as_column(lower), as_column(upper)
    order_by = [asc_nulls_last(column) for column in (lower, upper, *tie_breaks)]
    window = SlicedWindow(
        partition_by, order_by, equal_frequency_slices(rows, lower, upper, *tie_breaks)
    )
    lead_df = window.neighbours(
        rows, following={"next_lower_bound": lower, "_followed": lit(True)}
    )
    has_valid_bounds = lower <= upper if zero_length_range_allowed else lower < upper
    has_valid_gap = col("_followed").isNull() | GAP_RULES[gaps](
        upper, col("next_lower_bound")
    )
    return lead_df.filter(~(has_valid_bounds & has_valid_gap).eqNullSafe(True)).drop(
        "_followed"
    )
