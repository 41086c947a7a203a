"""Tests for the quality classifier against NumPy reference results and held-out texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hiremart.llm import quality
from hiremart.llm.calibration import pool_adjacent_violators
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import make_df

# Corruptions used to generate low-quality (negative) examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 90,
    lambda text: f"{text[:30]}\n" * 20,
]


def examples(spark, seeds):
    rows = [(generate_text(seed, 40 + seed % 150), 1) for seed in seeds]
    rows += [
        (TEXT_CORRUPTIONS[seed % 4](generate_text(-seed, 40 + seed % 150)), 0)
        for seed in seeds
    ]
    return quality.with_statistics(make_df(spark, rows, "text string, label int"))


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(
        examples(spark, range(100)).drop("text").toArrow()
    ).repartition(5)


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality(training, ridge=0.1)


def collect_features_and_labels(training):
    training_pdf = training.toPandas()
    return np.stack(training_pdf.statistics), training_pdf.label.to_numpy()


def fit_ridge(features, labels):
    return np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]), features.T @ labels
    )


def test_classifies_held_out_texts(spark, model):
    scored_pdf = quality.score_quality(
        examples(spark, range(500, 600)), model
    ).toPandas()
    assert (scored_pdf.predicted == scored_pdf.label).mean() >= 0.98
    assert ((scored_pdf.score - scored_pdf.label) ** 2).mean() < 0.02


def test_distributed_fit_matches_local_ridge_solution(training, model):
    statistics, labels = collect_features_and_labels(training)
    assert np.allclose(model.weights, fit_ridge(model.features(statistics), labels))


def test_features_approximate_a_gaussian_kernel(training, model):
    statistics, _ = collect_features_and_labels(training)
    scaled = statistics / (4.0 * np.maximum(statistics.std(axis=0), 0.02))
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    fourier_features = model.features(statistics)[:, :-1]
    assert np.abs(fourier_features @ fourier_features.T - kernel).mean() < 0.05


def test_calibration_uses_leave_one_out_scores(training, model):
    statistics, labels = collect_features_and_labels(training)
    features = model.features(statistics)
    loo_scores = [
        row @ fit_ridge(np.delete(features, i, 0), np.delete(labels, i))
        for i, row in enumerate(features[:20])
    ]
    assert all(
        np.abs(model.calibration.scores - score).min() <= 0.000501
        for score in loo_scores
    )
    assert (np.diff(model.calibration.rates) >= 0).all()


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(sum),
        min_size=1,
        max_size=9,
    )
)
def test_pool_adjacent_violators_matches_max_min_formula(counts):
    positives = np.array([n_positive for n_positive, _ in counts])
    weights = np.array(list(map(sum, counts)))
    ends = range(1, len(counts) + 1)
    expected = [
        max(
            min(
                positives[start:end].sum() / weights[start:end].sum()
                for end in ends[i:]
            )
            for start in range(i + 1)
        )
        for i in range(len(counts))
    ]
    assert np.allclose(pool_adjacent_violators(positives, weights), expected)


def test_computes_statistics_for_known_text(spark):
    (row,) = quality.with_statistics(
        make_documents_df(spark, ["Go go 12 $.\nGo go 12 $."])
    ).collect()
    stats = quality.TextStatistics(*row.statistics)
    assert (
        stats.letter_share,
        stats.capital_share,
        stats.digit_share,
        stats.symbol_share,
    ) == (0.5, 1 / 8, 0.25, 1 / 8)
    assert (
        stats.stutter_share,
        stats.repeated_pair_share,
        stats.repeated_line_share,
    ) == (0.25, 3 / 8, 0.5)


def test_scores_all_edge_case_rows(spark, model):
    scored_pdf = quality.score_quality(
        quality.with_statistics(make_edge_case_documents_df(spark)), model
    ).toPandas()
    assert (
        len(scored_pdf) == len(EDGE_CASE_ROWS)
        and scored_pdf.columns.is_unique
        and (scored_pdf["a.b"] == "theirs").all()
    )
    assert scored_pdf.score.between(0, 1).all() and not scored_pdf.score[:3].any()
    assert (
        scored_pdf.groupby(scored_pdf.text.fillna("")).score.agg(np.ptp) < 1e-9
    ).all()


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (7, 0.5), (1, 1.0)])
def test_invalid_or_single_class_labels_give_constant_score(
    spark, training, label, score
):
    fitted_model = quality.fit_quality(
        training.limit(3).withColumn("label", lit(label))
    )
    assert quality.score_quality(training, fitted_model).select(
        "score", "predicted"
    ).distinct().collect() == [(score, 1)]
