"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is encoded in the
longest context in which it was observed; each longer context costs an escape. Escapes follow method C with full
exclusion (Moffat, IEEE Transactions on Communications, 1990). The counts are frozen after training, and a text is
assigned to the language that encodes the full text in the fewest bits.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, struct

from hiremart.llm.grams import SYMBOL_BITS, find, gram_mask, iter_ngram_windows
from hiremart.llm.stored_trees import StoredTrees
from hiremart.llm.tasks import (
    broadcast_model,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from hiremart.operators.bounded import collect_bounded
from hiremart.scratch import materialize, temporary_folder

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 2_000

_PREDICTION_TYPE = (
    "lang_pred string, score double, code_bits double, bits_per_byte double"
)
_LETTER = regex.compile(r"\p{L}")

log = logging.getLogger(__name__)


class ContextTree(NamedTuple):
    """Frozen PPM model for one language: the cost in bits of each known n-gram and of each context's escape."""

    order: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of the last byte of each full-order n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order in range(self.order, -1, -1):
            suffixes = ngrams[pending] & gram_mask(order)
            indices, found = find(self.grams, suffixes)
            bits[pending[found]] += self.gram_bits[indices[found]]
            pending = pending[~found]
            indices, found = find(self.contexts, suffixes[~found] >> SYMBOL_BITS)
            bits[pending[found]] += self.escape_bits[indices[found]]
        bits[pending] += 8
        return bits


LanguageModels = dict[str, ContextTree] | StoredTrees


def fit_languages(
    labelled_df: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    text: str = "text",
    language: str = "lang",
) -> LanguageModels:
    """Train one model per language from the n-gram counts of the full texts, with contexts of up to `order` bytes.

    Rows with a null language or no text are ignored; duplicate rows are counted each time. Models with up to
    `max_grams` n-grams in total are broadcast. Larger ones are stored in tables and give the same code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    texts_df = labelled_df.select(
        col(language).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    with temporary_folder(labelled_df.sparkSession, "languages") as temp_dir:
        counts_df = materialize(
            _count_ngrams(texts_df.filter(col("lang").isNotNull()), order), temp_dir
        )
        languages = sorted(
            lang
            for (lang,) in collect_bounded(
                counts_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
            )
        )
        if counts_df.count() > max_grams:
            return StoredTrees(counts_df, languages, order, max_grams)
        counts_table = counts_df.toArrow().sort_by("gram")
    tables = {lang: counts_table.filter(pc.field("lang") == lang) for lang in languages}
    return {
        lang: _build_context_tree(
            order, table["gram"].to_numpy(), table["uses"].to_numpy()
        )
        for lang, table in tables.items()
    }


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its posterior `score` over the trained languages, and its `code_bits` and `bits_per_byte`.

    Ties are broken by language name, ascending. The result is `und` with score 0 and null bits if the text is null
    or has no letters, or if no language was trained. Texts of any length are encoded in full, one window at a time.
    """
    if isinstance(models, StoredTrees):
        languages, temp_col = models.names, temp_column_name()

        @arrow_udf(_PREDICTION_TYPE)
        def predict_from_code_lengths(texts: pa.Array, bits: pa.Array) -> pa.Array:
            return _build_predictions(
                texts, bits.flatten().to_numpy().reshape(-1, len(languages)), languages
            )

        return with_struct_fields(
            models.with_code_lengths(docs_df, text, temp_col),
            predict_from_code_lengths(sanitize_text(text), temp_col),
        ).drop(temp_col)

    models_broadcast, languages = broadcast_model(docs_df.sparkSession, models), sorted(
        models
    )

    @arrow_udf(_PREDICTION_TYPE)
    def predict_language(texts: pa.Array) -> pa.Array:
        bits = (
            text_code_lengths(
                texts, [models_broadcast.value[lang] for lang in languages]
            )
            if languages
            else np.zeros((len(texts), 1))
        )
        return _build_predictions(texts, bits, languages)

    return with_struct_fields(docs_df, predict_language(sanitize_text(text)))


def filter_identified(
    docs_df: DataFrame,
    models: LanguageModels,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs_df`, unchanged, that are confidently identified as one trained language.

    Drops `und` texts, texts that score about equally in several languages, and texts that even the best model
    can't compress, such as those in an unseen script. If no language was trained, nothing can be scored, so only
    texts without letters are dropped.
    """
    if not models:
        log.warning("No language was learned, so every text with a letter is kept")
        return docs_df.filter(col(text).rlike(_LETTER.pattern))
    wrapped_df = docs_df.select(col(text).alias("text"), struct("*").alias("document"))
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return (
        identify_languages(wrapped_df, models).filter(is_confident).select("document.*")
    )


def text_code_lengths(texts: pa.Array, trees: list[ContextTree]) -> np.ndarray:
    """Return the code length in bits of each text (rows) under each tree (columns). Trees must have the same order."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, row_indices, offsets in iter_ngram_windows(texts, trees[0].order):
        encoded = pc.dictionary_encode(pa.array(ngrams))
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse_indices = encoded.indices.to_numpy().astype(np.intp)
        sort_indices = np.argsort(unique_ngrams)
        lengths = np.empty(len(unique_ngrams))
        for tree_index, tree in enumerate(trees):
            lengths[sort_indices] = tree.code_lengths(unique_ngrams[sort_indices])
            bits[row_indices, tree_index] += np.add.reduceat(
                lengths[inverse_indices], offsets
            )
    return bits


def _build_predictions(
    texts: pa.Array, bits: np.ndarray, languages: list[str]
) -> pa.Array:
    """Build `_PREDICTION_TYPE` structs from the code length of each text (rows) in each language (columns)."""
    is_undetermined = np.array(
        [not (languages and _LETTER.search(text.as_py())) for text in texts], dtype=bool
    )
    min_bits = bits.min(axis=1)
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(is_undetermined, len(languages), bits.argmin(axis=1))
        ),
        "score": np.where(
            is_undetermined, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        "code_bits": pa.array(min_bits, mask=is_undetermined),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=is_undetermined,
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count `uses` per `lang` and `gram` for every order up to `order`. Tasks pre-aggregate to avoid hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _, _ in iter_ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_ngrams,
                            "uses": counts,
                        }
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))

    full_order_df = sum_counts(
        texts_df.mapInArrow(count_partition, "lang string, gram long, uses long")
    )
    suffixes = array(
        *(
            col("gram").bitwiseAND(gram_mask(suffix_order))
            for suffix_order in range(order + 1)
        )
    )
    return sum_counts(full_order_df.withColumn("gram", explode(suffixes)))


def _build_context_tree(
    order: int, ngrams: np.ndarray, counts: np.ndarray
) -> ContextTree:
    """Convert n-gram counts to code lengths. `ngrams` must be sorted in ascending order.

    An escape rules out the bytes observed in that context. They are a subset of the parent context's bytes, so
    excluding them scales the parent's remaining probabilities by one factor, which is included in the escape cost.
    """
    contexts, context_indices, distinct_counts = np.unique(
        ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
    )
    context_totals = np.bincount(context_indices, counts) + distinct_counts
    probs = counts / context_totals[context_indices]
    masks = np.array([0, *map(gram_mask, range(order))])
    parents = ngrams & masks[np.searchsorted(masks, ngrams) - 1]
    excluded_mass = np.bincount(
        context_indices,
        np.where(parents == 0, 1 / 256, probs[np.searchsorted(ngrams, parents)]),
    )
    return ContextTree(
        order,
        ngrams,
        -np.log2(probs),
        contexts,
        -np.log2(distinct_counts / context_totals / (1 - excluded_mass)),
    )
