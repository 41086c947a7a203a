"""Context trees that are too large to broadcast, stored as tables and queried with joins.

Code lengths match those of `language.ContextTree` with no counts pruned. Only the precomputed lengths of the most
frequent n-grams are broadcast. These score most bytes map-side, so only the remaining n-grams are shuffled. A tree
node has at most 257 children, so building or traversing a tree causes no key skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    log2,
    map_from_entries,
    sha2,
    shiftright,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hiremart.functions.arithmetic import or_zero
from hiremart.functions.columns import array_literal
from hiremart.llm.grams import SYMBOL_BITS, find, gram_mask, iter_ngram_windows
from hiremart.llm.tasks import temp_column_name, sanitize_text
from hiremart.scratch import materialize, temporary_folder


class StoredTrees:
    """Table-backed context trees built from counts (`uses`) per `lang` and `gram`.

    At most `max_broadcast` code lengths are ever collected to the driver.
    """

    def __init__(
        self, counts: DataFrame, names: list[str], order: int, max_broadcast: int
    ):
        self.names, self._order = names, order
        spark = counts.sparkSession
        with temporary_folder(spark, "trees") as temp_dir:
            self._gram_bits, self._escape_bits = map(
                materialize, _build_code_length_tables(counts, order, temp_dir)
            )
            max_order_counts = counts.where(col("gram") > gram_mask(order - 1))
            common_grams = materialize(
                _most_frequent_grams(max_order_counts, max_broadcast // len(names)),
                temp_dir,
            )
            lookup_table = self._gram_lengths(common_grams).toArrow().sort_by("gram")
        bits = (
            lookup_table["bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(names))
        )
        self._common = spark.sparkContext.broadcast(
            (lookup_table["gram"].to_numpy(), bits)
        )

    def with_code_lengths(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with each full text's code length in bits per language in `names`. Null counts as empty."""
        digest = unhex(sha2(sanitize_text(text_col), 256))
        digest_col = temp_column_name()
        texts = docs.select(
            digest.alias("digest"), sanitize_text(text_col).alias("text")
        )
        with temporary_folder(docs.sparkSession, "code-lengths") as temp_dir:
            partial_scores = materialize(self._settle_common_grams(texts), temp_dir)
            rare_grams = partial_scores.where(col("gram").isNotNull()).drop("bits")
            code_lengths = materialize(
                self._gram_lengths(
                    materialize(rare_grams.select("gram").distinct(), temp_dir)
                ),
                temp_dir,
            )
            terms = partial_scores.where(col("gram").isNull()).unionByName(
                rare_grams.join(code_lengths, "gram")
            )
            sums = terms.groupBy("digest").agg(
                vector_to_array(
                    Summarizer.sum(array_to_vector("bits"), col("uses").cast("double"))
                ).alias("bits"),
                count_if(col("gram").isNull()).alias("copies"),
            )
            bits_per_copy = transform("bits", lambda bits: bits / col("copies"))
            totals = materialize(
                sums.select(
                    col("digest").alias(digest_col), bits_per_copy.alias(output_col)
                )
            )
        return docs.join(totals, digest == col(digest_col), "left").drop(digest_col)

    def _settle_common_grams(self, texts: DataFrame) -> DataFrame:
        """Score common n-grams map-side using the broadcast lookup table.

        For each text, emits one row with a null `gram` and the total `bits` of its common n-grams, plus rows with the
        counts (`uses`) of its remaining n-grams.
        """
        broadcast_lookup = self._common
        order = self._order
        schema = DataType.fromDDL(
            "digest binary, gram long, uses long, bits array<double>"
        )
        arrow_schema = to_arrow_schema(schema)

        def build_batch(digests: pa.Array, **columns: object) -> pa.RecordBatch:
            null_columns = dict.fromkeys(arrow_schema.names, pa.nulls(len(digests)))
            return pa.record_batch(null_columns | columns | {"digest": digests}).cast(
                arrow_schema
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_grams, common_bits = broadcast_lookup.value
            for batch in batches:
                bits = np.zeros((len(batch), common_bits.shape[1]))
                for grams, rows, starts in iter_ngram_windows(batch["text"], order):
                    row_indices = np.repeat(rows, np.diff(starts, append=len(grams)))
                    grouped = pa.table({"row": row_indices, "gram": grams}).group_by(
                        ["row", "gram"], use_threads=False
                    )
                    gram_counts = grouped.aggregate([([], "count_all")])
                    row, gram, counts = (
                        gram_counts[column].to_numpy()
                        for column in ("row", "gram", "count_all")
                    )
                    lookup_indices, is_common = find(common_grams, gram)
                    for lang_index, code_lengths in enumerate(common_bits.T):
                        bits[:, lang_index] += np.bincount(
                            row[is_common],
                            counts[is_common] * code_lengths[lookup_indices[is_common]],
                            len(batch),
                        )
                    yield build_batch(
                        batch["digest"].take(row[~is_common]),
                        gram=gram[~is_common],
                        uses=counts[~is_common],
                    )
                yield build_batch(
                    batch["digest"], uses=np.ones(len(batch), np.int64), bits=list(bits)
                )

        return texts.mapInArrow(score_partition, schema)

    def _gram_lengths(self, grams: DataFrame) -> DataFrame:
        """Compute per-language code lengths (`bits`) for each full-order `gram`, starting from the empty context."""

        def code_length(lang: Column, lang_index: Column) -> Column:
            backoff_bits = (
                or_zero(try_element_at("escape_bits", lang))
                + col("parent_bits")[lang_index]
            )
            return coalesce(try_element_at("gram_bits", lang), backoff_bits)

        bits = transform(array_literal(self.names, "string"), code_length)
        code_lengths = grams.sparkSession.range(1).withColumn(
            "bits", array_repeat(lit(8.0), len(self.names))
        )
        for order in range(self._order + 1):
            level_grams = grams.select(
                col("gram").bitwiseAND(gram_mask(order)).alias("gram")
            ).distinct()
            code_lengths = (
                _with_context_and_parent(level_grams, order)
                .join(code_lengths.toDF("parent", "parent_bits"), "parent")
                .join(self._escape_bits, "context", "left")
                .join(self._gram_bits, "gram", "left")
                .select("gram", bits.alias("bits"))
            )
        return code_lengths


def _with_context_and_parent(grams: DataFrame, max_order: int) -> DataFrame:
    gram, orders = col("gram"), range(max_order + 1)
    parents = [
        when(gram <= gram_mask(order), gram.bitwiseAND(gram_mask(order - 1)))
        for order in orders
    ]
    return grams.withColumns(
        {"context": shiftright(gram, SYMBOL_BITS), "parent": coalesce(*parents)}
    )


def _build_code_length_tables(
    counts: DataFrame, order: int, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build tables of `gram_bits` per `gram` and `escape_bits` per `context`, both as maps keyed by language."""

    def aggregate_code_lengths(
        df: DataFrame, key_col: str, output_col: str
    ) -> DataFrame:
        entries = collect_list(struct("lang", -log2("chance")))
        return df.groupBy(key_col).agg(map_from_entries(entries).alias(output_col))

    context_window = Window.partitionBy("lang", "context")
    n_distinct_symbols = count("*").over(context_window)
    denominator = F.sum("uses").over(context_window) + n_distinct_symbols
    nodes = _with_context_and_parent(counts, order).withColumns(
        {
            "chance": col("uses") / denominator,
            "escape": n_distinct_symbols / denominator,
        }
    )
    nodes = materialize(nodes, temp_dir)
    parents = nodes.select(
        "lang", col("gram").alias("parent"), col("chance").alias("parent_chance")
    )
    excluded_mass = F.sum(coalesce("parent_chance", lit(1 / 256)))
    contexts = nodes.join(parents, ["lang", "parent"], "left").groupBy(
        "lang", "context"
    )
    escape_probs = contexts.agg((F.max("escape") / (1 - excluded_mass)).alias("chance"))
    return aggregate_code_lengths(nodes, "gram", "gram_bits"), aggregate_code_lengths(
        escape_probs, "context", "escape_bits"
    )


def _most_frequent_grams(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent n-grams, selecting only complete log-frequency bands."""
    gram_bands = counts.groupBy("gram").agg(
        floor(log2(F.sum("uses")) * 4).alias("band")
    )
    # Safe to collect: a count has 63 bits, so there are at most 252 bands.
    band_sizes = sorted(gram_bands.groupBy("band").count().collect(), reverse=True)
    selected_bands = [
        band
        for (band, _), cumulative_size in zip(
            band_sizes, np.cumsum([size for _, size in band_sizes])
        )
        if cumulative_size <= limit
    ]
    return gram_bands.where(col("band").isin(selected_bands)).select("gram")
