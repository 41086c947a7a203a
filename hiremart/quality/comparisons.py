"""Data quality checks that compare two tables.

Each check unions the tables and aggregates once. Unlike a pair of set differences or a join, this scans and
shuffles each side only once, and duplicate rows are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.types import FractionalType

from hiremart.functions.columns import quote_identifier
from hiremart.operators.columns import star


def equality(
    df_a: DataFrame,
    df_b: DataFrame,
    compare_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the distinct rows found in only one table, with `which_diff` set to 'a_minus_b' or 'b_minus_a'.

    The comparison is null-safe and ignores duplicates. A non-zero `precision` rounds fractional columns to that
    many decimal places first.
    """
    if compare_columns and exclude_columns:
        raise ValueError("Give either compare_columns or exclude_columns, not both.")
    dfs = [
        df.select(*compare_columns) if compare_columns else star(df, exclude_columns)
        for df in (df_a, df_b)
    ]
    names_a, names_b = ({name.lower() for name in df.columns} for df in dfs)
    if names_a != names_b:
        raise ValueError(
            f"Only one of the tables has the columns {sorted(names_a ^ names_b)}."
        )
    if precision:
        dfs = [_round_fractional_columns(df, precision) for df in dfs]
    columns = [quote_identifier(name) for name in dfs[0].columns]
    diff_type = when(col("count_b") == 0, "a_minus_b").when(
        col("count_a") == 0, "b_minus_a"
    )
    return (
        _count_both_sides(*dfs, columns)
        .filter(diff_type.isNotNull())
        .select(diff_type.alias("which_diff"), *columns)
    )


def cardinality_equality(
    df_a: DataFrame,
    column_a: str,
    df_b: DataFrame,
    column_b: str,
    side_labels: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Return `num_rows` per `side` for each value, including null, whose count differs between the tables."""
    counts = _count_both_sides(
        df_a, df_b.select(col(column_b).alias(column_a)), [column_a]
    )
    counts_by_side = create_map(
        lit(side_labels[0]), "count_a", lit(side_labels[1]), "count_b"
    )
    mismatched_df = counts.filter(col("count_a") != col("count_b"))
    exploded_df = mismatched_df.select(
        column_a, explode(counts_by_side).alias("side", "num_rows")
    )
    return exploded_df.filter(col("num_rows") > 0).select("side", column_a, "num_rows")


def equal_rowcount(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return the groups whose `count_a` and `count_b` differ, with the absolute difference as `failures`.

    Groups with a null key or with rows in only one table pass unless `strict` is set.
    """
    counts = _comparable_counts(df_a, df_b, group_by, strict)
    return counts.withColumn("failures", F.abs(col("count_a") - col("count_b"))).filter(
        col("failures") > 0
    )


def fewer_rows_than(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return the groups in which `df_a` has at least as many rows as `df_b`.

    `failures` is the number of excess rows, or 1 if the counts are equal. `strict` works as in `equal_rowcount`.
    """
    excess = col("count_a") - col("count_b")
    return (
        _comparable_counts(df_a, df_b, group_by, strict)
        .filter(excess >= 0)
        .withColumn("failures", greatest(excess, lit(1)))
    )


def grain_row_count(
    source_df: DataFrame, grain: Sequence[str], result_df: DataFrame
) -> DataFrame:
    """Compare the row count of `result_df` with the number of distinct `grain` keys in `source_df`.

    Returns one row with `expected_count` and `actual_count` if they differ, and no rows otherwise.
    """
    mismatch_df = equal_rowcount(
        source_df.select(*grain).distinct(), result_df, strict=True
    )
    return mismatch_df.select(
        col("count_a").alias("expected_count"), col("count_b").alias("actual_count")
    )


def _count_both_sides(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    union_df = df_a.select(*group_by, lit(True).alias("_in_a")).union(
        df_b.select(*group_by, lit(False))
    )
    return union_df.groupBy(*group_by).agg(
        count_if("_in_a").alias("count_a"), count_if(~col("_in_a")).alias("count_b")
    )


def _comparable_counts(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str], strict: bool
) -> DataFrame:
    counts = _count_both_sides(df_a, df_b, group_by)
    return counts if strict else counts.dropna().filter(least("count_a", "count_b") > 0)


def _round_fractional_columns(df: DataFrame, scale: int) -> DataFrame:
    fractional_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {name: F.round(quote_identifier(name), scale) for name in fractional_columns}
    )
