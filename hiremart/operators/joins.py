"""Joins on nullable or heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hiremart.functions.columns import ColumnOrName

SALT_BUCKETS = 4096

# Maximum Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 16.
FILTER_WORDS = 2**20

# An aggregate that can be applied to its own partial results: F.sum, F.min or F.max.
Aggregate = Callable[[ColumnOrName], Column]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality. The join keys appear once in the result.

    A side that isn't broadcast always gets its own shuffle, even directly after an aggregation on the same
    keys. This plan shape lets adaptive execution split a skewed key across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def without_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys don't appear in `other` (null-safe anti join)."""
    return join_null_safe(rows, other.select(*keys).distinct(), keys, "left_anti")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in `other` (null-safe semi join)."""
    return join_null_safe(rows, other.select(*keys).distinct(), keys, "left_semi")


def split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible key matches with `other` and definite non-matches, without shuffling them.

    Only a bounded-size Bloom filter is broadcast, however large `other` is. The first DataFrame therefore contains
    every match plus some false positives, and still needs an exact join.
    """
    key_types = zip(
        keys, rows.select(*keys).dtypes, other.select(*keys).dtypes, strict=True
    )
    # Values of different types, or under a collation, can compare equal but hash differently.
    hashable_keys = [
        key
        for key, (_, dtype), (_, other_dtype) in key_types
        if dtype == other_dtype and "collate" not in dtype
    ]
    key_hash = xxhash64(lit(0), *hashable_keys)
    word_index = pmod(shiftright(key_hash, 18), lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), p) for p in bit_positions),
    )
    bloom_filter = broadcast(
        other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Aggregate, ColumnOrName]],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to every row, like an unordered window, without moving a whole group to one partition.

    Rows are salted by a hash of `spread_by`, which should vary within a group. Only one partial aggregate per
    salt bucket goes through the window, and the totals are joined back on key and salt.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(
            aggregate(column).alias(name)
            for name, (aggregate, column) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: aggregate(name).over(window)
            for name, (aggregate, _) in aggregations.items()
        }
    )
    return join_null_safe(salted, totals, [*keys, "_salt"], "left").drop("_salt")
