"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from hiremart.operators.windows import SlicedWindow, magnitude_slices


def exact_summary(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Compute the `count`, `mean`, exact `median` and `max` of a numeric column per group, ignoring nulls.

    Spark's built-in `median` holds all of a group's values in one task's memory. This counts each distinct
    value first, then uses the cumulative counts to find the one or two middle values.
    """
    value, weight = col(column), col("_weight")
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_by, column)
        .agg(count("*").alias("_weight"))
    )
    cumulative = SlicedWindow(group_by, [column], magnitude_slices(column)).running_sum(
        value_counts, "_reached", weight, "_all"
    )
    is_middle_value = col("_all").between(
        2 * (col("_reached") - weight), 2 * col("_reached")
    )
    return cumulative.groupBy(*group_by).agg(
        F.sum(weight).alias("count"),
        (F.sum(value.cast("double") * weight) / F.sum(weight)).alias("mean"),
        avg(when(is_middle_value, value.cast("double"))).alias("median"),
        F.max(value).alias("max"),
    )
