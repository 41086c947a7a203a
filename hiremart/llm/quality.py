"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel with a fixed-width linear model.
Its normal equations are sums over rows, so training uses every labelled row and collects only one small matrix.
"""

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, lit, stddev_pop, struct

from hiremart.llm.calibration import CalibrationCurve, fit_calibration
from hiremart.llm.tasks import batched_udf, sanitize_text, with_struct_fields
from hiremart.scratch import materialize, temporary_folder

SENTENCE_TERMINATORS = tuple(".!?\"'”。！？")
PROSE_PUNCTUATION = ".,;:'\"-()’“”。，、"
SHORT_WORD_LENGTH = 3

_CAPITAL, _LETTER, _DIGIT, _SPACE, _PROSE_MARK, _SYMBOL = range(6)

# Floor on the standard deviation, so scaling doesn't amplify small differences in near-constant training features.
_MIN_STDDEV = 0.02


class TextStatistics(NamedTuple):
    """The model's input features for a text. They use no word lists, so they are language-agnostic."""

    log_words: float
    log_word_length: float
    log_words_per_line: float
    letter_share: float
    capital_share: float
    digit_share: float
    prose_mark_share: float
    symbol_share: float
    short_word_share: float
    top_word_share: float
    vocabulary_growth: float
    stutter_share: float
    repeated_pair_share: float
    repeated_line_share: float
    finished_line_share: float


class FourierFeatureMap(NamedTuple):
    """Features whose inner product approximates a Gaussian kernel, plus a constant for the intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


class QualityModel(NamedTuple):
    """A fitted classifier; see `fit_quality`."""

    features: FourierFeatureMap
    weights: np.ndarray
    calibration: CalibrationCurve


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `statistics` array with the `TextStatistics` of each full text. Null and empty texts yield zeros."""
    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(0x10000)],
        dtype=np.uint8,
    )

    def compute_statistics(text: str) -> TextStatistics:
        return _compute_text_statistics(text, char_classes)

    return docs.withColumn(
        "statistics",
        batched_udf(compute_statistics, "array<double>")(sanitize_text(text_col)),
    )


def fit_quality(
    labelled_df: DataFrame,
    label: str = "label",
    n_frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on rows with `statistics` and a label of 0 or 1. Null and other labels are ignored.

    `bandwidth` is the kernel width in standard deviations of the statistics. The calibration is fitted to exact
    leave-one-out scores, so it needs no holdout set. If only one label occurs, the model scores every text as that
    label; with no labelled rows, it scores every text 0.5.
    """
    valid_df = labelled_df.select(
        "statistics", col(label).cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    with temporary_folder(labelled_df.sparkSession, "quality") as temp_dir:
        train_df = materialize(valid_df, temp_dir)
        feature_map = _sample_fourier_features(train_df, n_frequencies, bandwidth, seed)
        gram_matrix, moments = _normal_equations(train_df, feature_map)
        inverse = np.linalg.inv(gram_matrix + ridge * np.eye(feature_map.width))
        weights = inverse @ moments
        calibration = fit_calibration(
            _leave_one_out_scores(train_df, feature_map, weights, inverse), default=0.5
        )
    return QualityModel(feature_map, weights, calibration)


def score_quality(
    statistics_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`) to rows with `statistics`.

    Texts without words, including null and empty ones, score 0. Identical texts get the same score.
    """

    @arrow_udf("double")
    def predict_quality(statistics: pa.Array) -> pa.Array:
        feature_matrix = _to_feature_matrix(statistics)
        has_words = feature_matrix[:, TextStatistics._fields.index("log_words")] > 0
        return pa.array(
            model.calibration(model.features(feature_matrix) @ model.weights)
            * has_words
        )

    scored_df = with_struct_fields(
        statistics_df, struct(predict_quality("statistics").alias("score"))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PROSE_MARK if character in PROSE_PUNCTUATION else _SYMBOL


def _compute_text_statistics(text: str, char_classes: np.ndarray) -> TextStatistics:
    # Code points beyond the lookup table, mostly emoji, are clipped to its last entry and so count as symbols.
    class_counts = np.bincount(
        char_classes.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        ),
        minlength=6,
    )
    capitals, letters, digits, spaces, punctuation, symbols = class_counts.tolist()
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_visible = max(len(text) - spaces, 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    next_words = words[1:]
    return TextStatistics(
        log_words=math.log1p(len(words)),
        log_word_length=math.log1p((len(text) - spaces) / n_words),
        log_words_per_line=math.log1p(len(words) / n_lines),
        letter_share=(capitals + letters) / n_visible,
        capital_share=capitals / n_visible,
        digit_share=digits / n_visible,
        prose_mark_share=punctuation / n_visible,
        symbol_share=symbols / n_visible,
        short_word_share=np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH) / n_words,
        top_word_share=max(word_counts.values(), default=0) / n_words,
        vocabulary_growth=math.log1p(len(word_counts)) / math.log1p(n_words),
        stutter_share=sum(map(operator.eq, words, next_words)) / n_words,
        repeated_pair_share=(len(next_words) - len(set(zip(words, next_words))))
        / n_words,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(line.endswith(SENTENCE_TERMINATORS) for line in lines)
        / n_lines,
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(TextStatistics._fields))


def _sample_fourier_features(
    train_df: DataFrame, n_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatureMap:
    stat_cols = [col("statistics")[i] for i in range(len(TextStatistics._fields))]
    moments = train_df.select(
        *(array(*map(agg_func, stat_cols)) for agg_func in (avg, stddev_pop))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, dtype=float))
    directions = np.random.default_rng(seed).standard_normal(
        (len(stat_cols), n_frequencies)
    )
    return FourierFeatureMap(
        mean, directions / (bandwidth * np.maximum(stddev, _MIN_STDDEV))[:, None]
    )


def _normal_equations(
    train_df: DataFrame, feature_map: FourierFeatureMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y by summing within each partition, then aggregating the partial sums by equation."""
    shape = (feature_map.width, feature_map.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch["statistics"]))
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.record_batch(
            {"equation": np.arange(len(sums)), "terms": pa.array(list(sums))}
        )

    partial_sums = train_df.mapInArrow(
        sum_partition, "equation long, terms array<double>"
    )
    total = np.zeros(shape)
    for equation, terms in (
        partial_sums.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    ):
        total[equation] = terms.toArray()
    return total[:, :-1], total[:, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Compute each row's leave-one-out ridge score from its leverage, without refitting."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            yield pa.record_batch(
                {
                    "raw": (features @ weights - leverage * labels) / (1 - leverage),
                    "label": labels,
                }
            )

    return train_df.mapInArrow(score_partition, "raw double, label double").withColumn(
        "weight", lit(1.0)
    )
