"""Toxicity scoring with a weighted k-nearest-neighbours (k-NN) classifier.

Texts are TF-IDF vectors over a vocabulary of words associated with the toxic label. Without this feature selection,
neighbours would match on topic, since a few insults barely change a vector. All out-of-vocabulary words map to one
final term, so a passing mention in a long text is close to similar mentions rather than to a short insult. The
examples are indexed once and broadcast, so the documents are never shuffled.
"""

import re
from collections import Counter
from collections.abc import Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    size,
    xxhash64,
)

from hiremart.llm.block_max import BlockMaxIndex
from hiremart.llm.calibration import CalibrationCurve, fit_calibration
from hiremart.llm.tasks import (
    batched_udf,
    broadcast_model,
    sanitize_text,
    with_struct_fields,
)
from hiremart.operators.ranking import deduplicate
from hiremart.scratch import materialize, temporary_folder

WORD = re.compile(r"\w+")

# Smoothing prior: one full vote for label 0 limits the influence of a few distant neighbours.
PRIOR_VOTE = 1.0


class ToxicitySettings(NamedTuple):
    """Hyperparameters for sampling, feature selection and k-NN voting.

    At most `max_examples` labelled documents are sampled by key hash, half per label. A word enters the vocabulary if
    it is over `min_ratio` times as common in toxic examples and its likelihood-ratio statistic reaches `min_evidence`
    (15 is about p = 0.0001). If set, `max_words` limits the vocabulary to the highest-scoring words.
    `neighbours` is the number of examples that vote on each text.
    """

    max_examples: int = 20_000
    max_words: int | None = None
    min_ratio: float = 4.0
    min_evidence: float = 15.0
    neighbours: int = 50


class ExampleIndex(NamedTuple):
    """Search index over the labelled examples, with its vocabulary, IDF weights, example keys and labels."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    keys: np.ndarray
    labels: np.ndarray

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the smoothed vote share of label 1, weighting each neighbour by its squared cosine similarity."""
        weights = similarities**2
        return float(weights @ self.labels[indices] / (weights.sum() + PRIOR_VOTE))


class ToxicityModel(NamedTuple):
    """A fitted classifier; see `fit_toxicity`."""

    examples: ExampleIndex
    neighbours: int
    calibration: CalibrationCurve


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    text_col: str = "text",
    key_col: str = "doc_id",
    label: str = "label",
) -> ToxicityModel:
    """Fit the classifier on documents whose integer key is labelled 0 or 1. IDF is computed over all documents.

    Null keys and other labels are ignored; a key with both labels is toxic. Examples are deduplicated by text and
    label. The calibration is fitted on leave-one-out votes, reweighted to the class distribution before sampling.
    If no document is labelled, every text scores 0.
    """
    texts = docs.select(
        col(key_col).cast("long").alias("key"), sanitize_text(text_col).alias("text")
    )
    raw_labels = labels.select(
        col(key_col).cast("long").alias("key"), col(label).cast("double").alias("label")
    )
    valid_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").cast("int").alias("label"))
    )
    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        valid_labels = materialize(
            valid_labels.join(texts.select("key").distinct(), "key", "left_semi"),
            temp_dir,
        )
        sample = materialize(
            _sample_examples(texts, valid_labels, settings.max_examples), temp_dir
        )
        n_labelled = _label_counts(valid_labels)
        n_sampled = _label_counts(sample)
        vocabulary = _select_vocabulary(sample, n_sampled, settings)
        examples = _index_examples(sample, vocabulary, _compute_idf(texts, vocabulary))
        weights = array(
            *(
                lit(total / max(sampled, 1))
                for total, sampled in zip(n_labelled, n_sampled)
            )
        )
        votes = _leave_one_out_votes(sample, examples, settings.neighbours).withColumn(
            "weight", weights[col("label")]
        )
        return ToxicityModel(
            examples, settings.neighbours, fit_calibration(votes, default=0.0)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    shown: int = 3,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted` (1 if `score` >= `threshold`) for each whole text.

    To explain the score, `nearest` lists the top `shown` neighbours (`example_id`, `label`, `cosine`), and
    `telling_words` the text's top `shown` vocabulary words by TF-IDF weight. A text with no vocabulary words, such as
    a null or empty one, has no neighbours and scores like the examples with none. Ties are broken by index order.
    """
    model_broadcast = broadcast_model(
        docs.sparkSession, (model, list(model.examples.vocabulary))
    )

    def score_text(text: str) -> tuple[float, list[tuple], list[str]]:
        (examples, n_neighbours, calibration), words = model_broadcast.value
        terms, weights = tfidf_vector(text, examples.vocabulary, examples.idf)
        indices, similarities, _ = examples.index.best(terms, weights, n_neighbours)
        top_k = indices[:shown]
        nearest = zip(
            examples.keys[top_k].tolist(),
            examples.labels[top_k].tolist(),
            np.minimum(similarities, 1.0),
        )
        ranked_words = [
            words[term]
            for term in terms[np.argsort(-weights, kind="stable")]
            if term < len(words)
        ]
        return (
            float(calibration(examples.vote(indices, similarities))),
            list(nearest),
            ranked_words[:shown],
        )

    neighbour_type = "struct<example_id: long, label: int, cosine: double>"
    score_udf = batched_udf(
        score_text,
        f"score double, nearest array<{neighbour_type}>, telling_words array<string>",
    )
    scored = with_struct_fields(docs, score_udf(sanitize_text(text_col)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def tfidf_vector(
    text: str, vocabulary: Mapping[str, int], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted term IDs and L2-normalised (1 + ln tf) * idf weights; empty if no word is in the vocabulary."""
    counts = _term_counts(text, vocabulary)
    has_vocabulary_word = any(term < len(vocabulary) for term in counts)
    terms, tf = (
        np.array(sorted(counts.items()) if has_vocabulary_word else [], dtype=np.int64)
        .reshape(-1, 2)
        .T
    )
    weights = (1 + np.log(tf)) * idf[terms]
    return terms, weights / np.sqrt(weights @ weights)


def _tokenize(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _term_counts(text: str, vocabulary: Mapping[str, int]) -> Counter[int]:
    return Counter(map(vocabulary.get, _tokenize(text), repeat(len(vocabulary))))


def _label_counts(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.select(count_if(col("label") == 0), count_if(col("label") == 1)).first()
    )


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    clean, toxic = (
        labels.filter(col("label") == label).orderBy(xxhash64("key"), "key")
        for label in (0, 1)
    )
    sampled_labels = broadcast(clean.limit(limit // 2).union(toxic.limit(limit // 2)))
    unique_by_key = deduplicate(
        texts.join(sampled_labels, "key"), ["key"], [xxhash64("text")]
    )
    return deduplicate(unique_by_key, [xxhash64("text"), "label"], ["key"])


def _select_vocabulary(
    sample: DataFrame, label_counts: tuple[int, int], settings: ToxicitySettings
) -> dict[str, int]:
    """Select vocabulary words using Dunning's likelihood-ratio test on per-label document frequencies."""

    def get_distinct_words(text: str) -> list[str]:
        return list(set(_tokenize(text)))

    def entropy(count_a: Column, count_b: Column) -> Column:
        xlogx_a, xlogx_b, xlogx_total = (
            x * log(greatest(x, lit(1))) for x in (count_a, count_b, count_a + count_b)
        )
        return xlogx_total - xlogx_a - xlogx_b

    tokens = sample.select(
        "label",
        explode(batched_udf(get_distinct_words, "array<string>")("text")).alias("word"),
    )
    doc_freqs = tokens.groupBy("word").agg(
        F.sum(1 - col("label")).alias("clean"), F.sum("label").alias("toxic")
    )
    (n_clean, n_toxic), clean, toxic = (
        map(lit, label_counts),
        col("clean"),
        col("toxic"),
    )
    gain = (
        entropy(n_clean, n_toxic)
        - entropy(clean, toxic)
        - entropy(n_clean - clean, n_toxic - toxic)
    )
    is_informative = (2 * gain >= settings.min_evidence) & (
        toxic * n_clean > settings.min_ratio * clean * n_toxic
    )
    ranked = doc_freqs.filter(is_informative).orderBy(desc(gain), "word").select("word")
    selected = (
        ranked.collect()
        if settings.max_words is None
        else ranked.take(settings.max_words)
    )
    return {word: term_id for term_id, (word,) in enumerate(selected)}


def _compute_idf(texts: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """Compute smoothed IDF over all documents: 1 + ln((1 + document count) / (1 + document frequency))."""

    def get_term_ids(text: str) -> list[int]:
        return list(_term_counts(text, vocabulary))

    doc_freqs = np.zeros(len(vocabulary) + 1)
    doc_terms = texts.select(
        explode(batched_udf(get_term_ids, "array<int>")("text")).alias("term")
    )
    for term, doc_count in doc_terms.groupBy("term").count().collect():
        doc_freqs[term] = doc_count
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))


def _index_examples(
    sample: DataFrame, vocabulary: dict[str, int], idf: np.ndarray
) -> ExampleIndex:
    def vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
        return tfidf_vector(text, vocabulary, idf)

    vectors = with_struct_fields(
        sample,
        batched_udf(vectorize, "terms array<long>, weights array<double>")("text"),
    ).drop("text")
    # Cluster examples into blocks by their highest-weighted word to keep the other blocks' upper bounds low.
    top_term = array_max(
        F.filter(
            arrays_zip("weights", "terms"), lambda pair: pair["terms"] < len(vocabulary)
        )
    )
    with_top_term = vectors.filter(size("terms") > 0).select(
        "*", top_term["terms"].alias("main")
    )
    table = with_top_term.toArrow().sort_by(
        [("main", "ascending"), ("key", "ascending")]
    )
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    row_indices = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
    index = BlockMaxIndex(
        row_indices, terms.flatten().to_numpy(), weights.flatten().to_numpy(), len(idf)
    )
    return ExampleIndex(
        vocabulary, idf, index, table["key"].to_numpy(), table["label"].to_numpy()
    )


def _leave_one_out_votes(
    sample: DataFrame, examples: ExampleIndex, n_neighbours: int
) -> DataFrame:
    examples_broadcast = broadcast_model(sample.sparkSession, examples)

    def vote_excluding_self(key: int, text: str) -> float:
        knn = examples_broadcast.value
        indices, similarities, _ = knn.index.best(
            *tfidf_vector(text, knn.vocabulary, knn.idf), n_neighbours + 1
        )
        neighbours = np.flatnonzero(knn.keys[indices] != key)[:n_neighbours]
        return knn.vote(indices[neighbours], similarities[neighbours])

    return sample.select(
        batched_udf(vote_excluding_self, "double")("key", "text").alias("raw"), "label"
    )
