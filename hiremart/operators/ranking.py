"""Top-N rows per group, deduplication and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc

from hiremart.functions.columns import ColumnOrName
from hiremart.operators.reshape import unpivot


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies limits up to `spark.sql.optimizer.windowGroupLimitThreshold` before the shuffle,
    so each task shuffles at most `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the first row of each group, with all its columns. Null keys are grouped like any other value."""
    return top_per_group(df, partition_by, order_by, 1, "_position").drop("_position")


def column_values(
    df: DataFrame,
    column: str,
    measure: Column | None = None,
    ascending: bool = False,
    max_records: int | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Return each distinct `value` of a column, including null, ordered by an aggregate `measure` and then by value.

    The default measure is the row count.
    """
    filtered = df if where is None else df.filter(where)
    measure = count("*") if measure is None else measure
    aggregated = filtered.groupBy(col(column).alias("value")).agg(
        measure.alias("measure")
    )
    ordered = aggregated.orderBy(
        (asc if ascending else desc)("measure"), asc_nulls_last("value")
    )
    return ordered if max_records is None else ordered.limit(max_records)


def top_values(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the `n` most frequent values of each given column as strings, using a single scan."""
    unpivoted = unpivot(df.select(*columns), field_name="column_name")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    top = top_per_group(
        value_counts, ["column_name"], [desc("row_count"), asc_nulls_last("value")], n
    )
    return top.select("column_name", "position", "value", "row_count")
