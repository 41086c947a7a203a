"""Number series and date spines for filling gaps in sparse counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add

SECONDS_PER_CLOCK_PART = {"hour": 3600, "minute": 60, "second": 1}
MONTHS_PER_PART = {"year": 12, "quarter": 3, "month": 1}
DAYS_PER_PART = {"week": 7, "day": 1}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a DataFrame with `generated_number` ranging from 1 to `upper_bound`, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"A series needs at least one step, not {upper_bound}.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(spark: SparkSession, datepart: str, start: date, end: date) -> DataFrame:
    """Generate one `date_<datepart>` row per period from `start` up to, but excluding, the period containing `end`.

    Offsets are relative to `start`, so monthly steps from 31 January give 28 February and then 31 March. The column
    type is `date` if `start` is a date and the step is a day or longer; otherwise it is `timestamp_ntz`.
    """
    series_df = generate_series(
        spark, _period_index(end, datepart) - _period_index(start, datepart)
    )
    start_ts = lit(start.isoformat()).cast("timestamp_ntz")
    period_ts = timestamp_add(datepart, col("generated_number") - 1, start_ts)
    cast_to_date = type(start) is date and datepart not in SECONDS_PER_CLOCK_PART
    return series_df.select(
        (period_ts.cast("date") if cast_to_date else period_ts).alias(
            f"date_{datepart}"
        )
    )


def _period_index(value: date, datepart: str) -> int:
    """Return the sequential index of the `datepart` period containing `value`. Weeks start on Monday."""
    if datepart in MONTHS_PER_PART:
        return (value.year * 12 + value.month - 1) // MONTHS_PER_PART[datepart]
    days = value.toordinal() - 1
    if datepart in DAYS_PER_PART:
        return days // DAYS_PER_PART[datepart]
    if datepart in SECONDS_PER_CLOCK_PART:
        hour, minute, second = value.timetuple()[3:6]
        return (
            ((days * 24 + hour) * 60 + minute) * 60 + second
        ) // SECONDS_PER_CLOCK_PART[datepart]
    raise ValueError(f"Unknown datepart {datepart!r}.")
