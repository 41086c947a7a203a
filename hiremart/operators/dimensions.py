"""Dimension tables whose surrogate keys are hashes of their normalised labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hiremart.functions.keys import UNKNOWN, normalize_label, surrogate_key
from hiremart.operators.joins import join_null_safe


def build_dimension(df: DataFrame, labels: Sequence[str], key_col: str) -> DataFrame:
    """Build one row per distinct combination of normalised `labels`, with the surrogate key `key_col` first."""
    members = df.select(
        *(normalize_label(label).alias(label) for label in labels)
    ).distinct()
    return members.select(surrogate_key(*labels).alias(key_col), *labels)


def dimension_key(labels: Sequence[str]) -> Column:
    """Compute the same surrogate key as `build_dimension`, avoiding a join for the dimension's source rows."""
    return surrogate_key(*map(normalize_label, labels))


def lookup_dimension(
    df: DataFrame,
    dimension: DataFrame,
    labels: Sequence[str],
    key_col: str,
    found_col: str,
) -> DataFrame:
    """Look up `key_col` in an existing dimension, defaulting to the unknown member's key. `found_col` flags matches."""
    normalized = {f"_normalized_{label}": normalize_label(label) for label in labels}
    members = dimension.select(key_col, *labels).toDF(key_col, *normalized)
    joined = join_null_safe(
        df.withColumns(normalized), members, list(normalized), "left"
    ).drop(*normalized)
    unknown_key = surrogate_key(*(lit(UNKNOWN) for _ in labels))
    return joined.withColumns(
        {key_col: coalesce(key_col, unknown_key), found_col: col(key_col).isNotNull()}
    )
