"""Mix sources to target weights by upsampling and downsampling documents. Runs entirely in the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hiremart.functions.arithmetic import or_zero
from hiremart.functions.columns import ColumnOrName
from hiremart.llm.tasks import temp_column_name
from hiremart.operators.bounded import fits_broadcast
from hiremart.operators.windows import SlicedWindow, equal_frequency_slices
from hiremart.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A weight per source name, or a sequence of weights cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return or_zero(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def compute_sampling_rates(
    df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Return one row per `source`, with its `source_size`, `weight`, `target` and `rate` (target divided by size).

    Allocates `budget` times the total size to the sources by weight. Each target is capped at `max_rate` times its
    source's size, and the excess is redistributed by weight; if all sources are capped, the mix stays below the
    budget. Null is treated as a regular source, null and negative sizes count as 0, and a source with no weight or
    size gets a target of 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "Give at least one weight. Weights, budget and max_rate can't be negative."
        )
    sizes_df = df.select(
        col(source).alias("source"),
        greatest(col(size).cast("long"), lit(0)).alias("size"),
    )
    totals_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_df = materialize(_with_weight(totals_df, weights))
    size_cap = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _solve_size_per_weight(weighted_df, size_cap, budget), size_cap
    )
    return weighted_df.withColumns(
        {"target": target, "rate": or_zero(try_divide(target, col("source_size")))}
    )


def plan_copies(
    docs_df: DataFrame,
    rates_df: DataFrame,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add the `source_size`, `target` and `rate` of each document's source, and its number of `copies`.

    `copies` is the integer part of the rate, plus one with probability equal to the fractional part. Sampling uses a
    hash of `seed` and `key`, so it is deterministic across reruns and task retries, and rows with the same key,
    including null, get the same random value. Sources missing from `rates_df` get no copies. The rates are broadcast
    if their measured size is small enough, which avoids shuffling the documents; otherwise adaptive query execution
    splits skewed sources.
    """
    temp_col = temp_column_name()
    lookup_df = rates_df.select(
        struct("source", "source_size", "target", "rate").alias(temp_col)
    )
    rate_struct = col(temp_col)
    can_broadcast = fits_broadcast(lookup_df)
    joined_df = docs_df.join(
        broadcast(lookup_df) if can_broadcast else lookup_df,
        col(source).eqNullSafe(rate_struct["source"]),
        "left",
    )
    rate = or_zero(rate_struct["rate"])
    random_value = shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
    copies = floor(rate) + (random_value < rate - floor(rate)).cast("long")
    new_columns = {
        "source_size": rate_struct["source_size"],
        "target": rate_struct["target"],
        "rate": rate,
        "copies": copies,
    }
    return joined_df.withColumns(new_columns).drop(temp_col)


def explode_copies(planned_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbered from 1 in `copy`."""
    return planned_df.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    size: Column,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Return the mixed corpus, with the same columns as `docs_df`; see `compute_sampling_rates` and `plan_copies`.

    `size` is a document's token count, for example `word_count("text")`. Empty input returns no rows.
    """
    rates_df = compute_sampling_rates(
        docs_df.select(col(source).alias("source"), size.alias("size")),
        weights,
        budget,
        max_rate,
    )
    wrapped_df = docs_df.select(
        col(source).alias("source"),
        col(key).alias("doc_id"),
        struct("*").alias("document"),
    )
    return explode_copies(plan_copies(wrapped_df, rates_df, seed)).select("document.*")


def _with_weight(totals_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            struct(lit(name).cast("string"), lit(float(weight)))
            for name, weight in weights.items()
        ]
        weights_df = (
            totals_df.sparkSession.range(1)
            .select(inline(array(*entries)))
            .toDF("name", "weight")
        )
        joined_df = totals_df.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
        return joined_df.select(
            "source", "source_size", or_zero("weight").alias("weight")
        )
    source_window = SlicedWindow(
        [], [asc_nulls_last("source")], equal_frequency_slices(totals_df, "source")
    )
    numbered_df = source_window.running_sum(totals_df, "number", lit(1))
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered_df.select(
        "source", "source_size", weight_array[weight_index].alias("weight")
    )


def _solve_size_per_weight(
    weighted_df: DataFrame, size_cap: Column, budget: float
) -> float:
    """Return the size allocated per unit of weight after redistributing the excess from capped sources.

    Each iteration runs one aggregation over the sources, and either caps at least one more source or is the last.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        total_size, capped_size, uncapped_weight = weighted_df.select(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
