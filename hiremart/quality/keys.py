"""Key checks: uniqueness, referential integrity and key collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, upper

from hiremart.functions.arithmetic import safe_divide
from hiremart.functions.keys import UNKNOWN, normalize_label
from hiremart.operators.joins import without_keys
from hiremart.operators.reshape import unpivot

# Maximum allowed fraction of colliding job ids, set just above the feed's normal rate.
MAX_COLLISION_RATE = 0.03


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their count in `n_records`."""
    return unique_combination(df.filter(col(column).isNotNull()), [column])


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns` with their count in `n_records`, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return orphan rows, including duplicates, whose non-null `column` has no match in `parent_df`."""
    return without_keys(
        df.filter(col(column).isNotNull()),
        parent_df.select(col(parent_column).alias(column)),
        [column],
    )


def relationships_where(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    child_condition: Column | str = "true",
    parent_condition: Column | str = "true",
) -> DataFrame:
    """Run `relationships` after filtering each table by its condition."""
    return relationships(
        df.filter(child_condition),
        column,
        parent_df.filter(parent_condition),
        parent_column,
    )


def dimension_coverage(
    source_df: DataFrame,
    dimension_df: DataFrame,
    labels: Sequence[str],
    trim: bool = True,
) -> DataFrame:
    """Return the distinct label combinations in `source_df` that are missing from the dimension.

    Nulls become 'UNKNOWN' and matching is case-insensitive. With `trim=False`, leading and trailing spaces are
    significant, which exposes padding in the source.
    """
    source_labels = source_df.select(*labels).fillna(UNKNOWN).distinct()
    join_keys = {
        f"_compared_{label}": normalize_label(label) if trim else upper(label)
        for label in labels
    }
    members = dimension_df.fillna(UNKNOWN, list(labels)).withColumns(join_keys)
    return without_keys(
        source_labels.withColumns(join_keys), members, list(join_keys)
    ).drop(*join_keys)


def functional_dependency(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key and `column_name` with multiple non-null `distinct_values`, plus the `lowest` and `highest`."""
    unpivoted_df = unpivot(
        df.select(*key, *columns).distinct(), exclude=key, field_name="column_name"
    )
    value_stats = unpivoted_df.groupBy(*key, "column_name").agg(
        count_distinct("value").alias("distinct_values"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return value_stats.filter(col("distinct_values") > 1)


def key_collision_rate(
    df: DataFrame, key: str, attribute: str, max_rate: float = MAX_COLLISION_RATE
) -> DataFrame:
    """Return one row with the counts of all `keys` and `colliding` keys, the collision `rate` and `exceeds_limit`.

    A key collides if it maps to more than one `attribute` value. Rows with a null in either column are ignored.
    """
    non_null_df = df.filter(col(key).isNotNull() & col(attribute).isNotNull())
    values_per_key = non_null_df.groupBy(key).agg(
        count_distinct(attribute).alias("values")
    )
    counts = values_per_key.agg(
        count("*").alias("keys"), count_if(col("values") > 1).alias("colliding")
    )
    rate = safe_divide("colliding", "keys")
    return counts.withColumns(
        {"rate": rate, "exceeds_limit": (rate > max_rate).eqNullSafe(True)}
    )


def key_collision_guard(
    df: DataFrame, key: str, attribute: str, max_rate: float = MAX_COLLISION_RATE
) -> DataFrame:
    """Return the `key_collision_rate` row only if the rate exceeds `max_rate`."""
    return key_collision_rate(df, key, attribute, max_rate).filter("exceeds_limit")
