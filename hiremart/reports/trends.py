"""Period-over-period change calculations."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import lag, when


def change_since(
    value: Column, series_col: str, period_col: str, previous_period: Column
) -> Column:
    """Return `value` minus the series' value in `previous_period`, or null if that period has no row.

    Each series has one row per period, so window size is bounded by the number of periods.
    """
    window = Window.partitionBy(series_col).orderBy(period_col)
    is_consecutive = lag(period_col).over(window) == previous_period
    return when(is_consecutive, value - lag(value).over(window)).cast("double")
