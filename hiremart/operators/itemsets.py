"""Co-occurrence and frequent itemset mining. A basket is a sorted array of distinct items from a small vocabulary."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode_outer,
    size,
    struct,
)

from hiremart.functions.columns import array_literal
from hiremart.operators.columns import empty_frame
from hiremart.operators.joins import join_null_safe
from hiremart.operators.unions import union_all
from hiremart.scratch import materialize, temporary_folder


def with_indicators(
    baskets: DataFrame, items_col: str, vocabulary: Sequence[str], name: str
) -> DataFrame:
    """Add a sparse multi-hot vector of each basket's items, indexed by position in `vocabulary`."""
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), inputCol=items_col, outputCol=name
    ).transform(baskets)


def cooccurrence(
    baskets: DataFrame, items_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Return the nonzero entries (`item`, `other`, `baskets`) of the co-occurrence matrix, including the diagonal.

    An item's matrix row is the sum of its baskets' indicator vectors. This avoids exploding baskets into
    pairs, and each task shuffles at most one vector per item.
    """
    if not vocabulary:
        return empty_frame(
            baskets.sparkSession, "item string, other string, baskets bigint"
        )
    exploded = with_indicators(baskets, items_col, vocabulary, "vector").select(
        explode(items_col).alias("item"), "vector"
    )
    sums = exploded.groupBy("item").agg(
        vector_to_array(Summarizer.sum(col("vector"))).alias("baskets")
    )
    matrix_row = arrays_zip(
        array_literal(vocabulary, "string").alias("other"), "baskets"
    )
    entries = sums.select("item", inline(matrix_row)).filter(col("baskets") > 0)
    return entries.withColumn("baskets", F.round("baskets").cast("long"))


def frequent_itemsets(
    baskets: DataFrame, items_col: str, min_support: int
) -> DataFrame:
    """Return every sorted `itemset`, of any size, whose support count (`baskets`) is at least `min_support`.

    Itemsets are counted level by level with map-side aggregation. Each level is materialized, with identical projected
    baskets merged into one weighted row, so no work is recomputed. FP-growth would instead build the tree of all
    baskets containing a popular item in a single task.
    """
    projected = baskets.select(
        F.slice(items_col, 1, 0).alias("prefix"),
        col(items_col).alias("rest"),
        lit(1).alias("weight"),
    )
    levels = []
    with temporary_folder(baskets.sparkSession, "itemsets") as temp_dir:
        while True:
            merged = materialize(
                projected.groupBy("prefix", "rest").agg(
                    F.sum("weight").alias("weight")
                ),
                temp_dir,
            )
            levels.append(materialize(_frequent_extensions(merged, min_support)))
            extendable = levels[-1].filter(size("counts") > 1)
            if extendable.isEmpty():
                break
            projected = _extend_prefixes(merged, extendable)
    frequent = union_all(levels).select(
        "prefix", explode("counts").alias("item", "baskets")
    )
    return frequent.select(
        array_append("prefix", col("item")).alias("itemset"), "baskets"
    )


def _frequent_extensions(projected: DataFrame, min_support: int) -> DataFrame:
    """For each `prefix`, return the support `counts` of the extension items that meet `min_support`."""
    candidates = projected.select("prefix", explode("rest").alias("item"), "weight")
    counts = candidates.groupBy("prefix", "item").agg(F.sum("weight").alias("baskets"))
    frequent = counts.filter(col("baskets") >= min_support).groupBy("prefix")
    return frequent.agg(
        map_from_entries(collect_list(struct("item", "baskets"))).alias("counts")
    )


def _extend_prefixes(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each prefix by each of its frequent items, pruning `rest` to the frequent items that follow."""
    matched = join_null_safe(projected, extensions, ["prefix"])
    pruned = matched.withColumn("rest", array_intersect("rest", map_keys("counts")))
    exploded = pruned.select(
        "prefix", "rest", "weight", posexplode_outer("rest").alias("at", "item")
    )
    return exploded.filter(col("at") < size("rest") - 1).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        "weight",
    )
