"""Tests for nearest-neighbour toxicity scoring against brute force. The insults are made-up nonsense words."""

import random
import re

import numpy as np
import pytest

from hiremart.llm import toxicity
from hiremart.llm.block_max import BlockMaxIndex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

INSULTS = ["blarg", "snurf", "grobble", "vexnit", "drung", "plomp"]
LABEL_SCHEMA = "doc_id long, label int"
TEXTS = [
    generate_text(doc_id, 40)
    + " "
    + " ".join(random.Random(doc_id).choices(INSULTS, k=4 * (doc_id % 4 == 0))).title()
    for doc_id in range(400)
]


def build_index(matrix, block):
    entries, terms = np.nonzero(matrix)
    return BlockMaxIndex(entries, terms, matrix[entries, terms], matrix.shape[1], block)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    invalid_labels = [(None, 1), (301, None), (302, 2), (9999, 1), *labels[:9]]
    return toxicity.fit_toxicity(
        make_documents_df(spark, TEXTS),
        make_df(spark, labels + invalid_labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(("block", "count"), [(1, 3), (4, 1), (7, 10), (64, 500)])
def test_index_matches_brute_force_with_many_ties(block, count):
    rng = np.random.default_rng(block)
    matrix, queries = (
        rng.integers(1, 4, shape) * (rng.random(shape) < 0.15) / 4
        for shape in ((400, 20), (60, 20))
    )
    index = build_index(matrix, block)
    for query in queries:
        scores = matrix @ query
        expected = sorted(np.flatnonzero(scores), key=lambda entry: -scores[entry])[
            :count
        ]
        top_k = index.best(np.flatnonzero(query), query[query > 0], count)
        assert (top_k.entries.tolist(), top_k.scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_index_prunes_blocks_below_top_k_threshold():
    index = build_index(np.linspace(0.01, 1, 6400)[:, None], block=16)
    top_k = index.best(np.array([0]), np.array([1.0]), 5)
    assert top_k.entries.tolist() == [6399, 6398, 6397, 6396, 6395]
    assert top_k.blocks_read <= index.n_blocks / 20


def test_classifies_unlabelled_texts_without_a_shuffle(spark, model):
    scored_df = toxicity.score_toxicity(make_documents_df(spark, TEXTS[300:]), model)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)],
    )


def test_neighbour_cosines_match_brute_force_with_corpus_wide_idf(spark, model):
    vocabulary = list(model.examples.vocabulary)
    assert set(INSULTS) <= set(vocabulary)
    term_counts = np.array(
        [
            [re.findall(r"\w+", text.lower()).count(word) for word in vocabulary]
            for text in TEXTS
        ]
    )
    term_counts = np.column_stack(
        [
            term_counts,
            [len(re.findall(r"\w+", text)) for text in TEXTS] - term_counts.sum(axis=1),
        ]
    )
    tfidf = (
        (term_counts > 0)
        * (1 + np.log(np.maximum(term_counts, 1)))
        * (1 + np.log(401 / (1 + (term_counts > 0).sum(axis=0))))
    )
    tfidf *= term_counts[:, :-1].any(axis=1, keepdims=True)
    unit_vectors = tfidf / np.maximum(
        np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-9
    )
    for row in toxicity.score_toxicity(
        make_documents_df(spark, TEXTS), model, shown=5
    ).collect():
        cosines = unit_vectors[:300] @ unit_vectors[row.doc_id]
        assert [neighbour.cosine for neighbour in row.nearest] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:5]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.example_id])
            for neighbour in row.nearest
        )
        assert all(
            neighbour.label == (neighbour.example_id % 4 == 0)
            for neighbour in row.nearest
        )
        assert all(word in row.text.lower() for word in row.telling_words)


def test_detects_insults_at_end_of_long_text(spark, model):
    (row,) = toxicity.score_toxicity(
        make_documents_df(spark, [f"{LONG_TEXT} BLARG, snurf!"]), model
    ).collect()
    assert row.predicted == 1


def test_distinguishes_low_and_high_frequency_of_same_term(spark):
    text_specs = [(5, " blarg" * 4), (400, " blarg"), *[(40, "")] * 6]
    texts = [
        generate_text(doc_id, text_specs[doc_id % 8][0]) + text_specs[doc_id % 8][1]
        for doc_id in range(640)
    ]
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(560)], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(make_documents_df(spark, texts), labels_df)
    scored_df = toxicity.score_toxicity(make_documents_df(spark, texts[560:]), model)
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(80)],
    )


def test_classifies_edge_case_rows_as_non_toxic(spark, model):
    scored_df = toxicity.score_toxicity(make_edge_case_documents_df(spark), model)
    assert_rows_equal(
        scored_df.select("doc_id", "predicted", "key"),
        [(row[0], 0, "theirs") for row in EDGE_CASE_ROWS],
    )


def test_fit_respects_example_and_vocabulary_limits(spark):
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    settings = toxicity.ToxicitySettings(max_examples=60, max_words=3)
    examples = toxicity.fit_toxicity(
        make_documents_df(spark, TEXTS), labels_df, settings
    ).examples
    assert len(examples.vocabulary) == 3 and 0 < len(examples.keys) <= 30


def test_vocabulary_keeps_low_ranked_discriminative_terms(spark):
    long_toxic_text = " ".join(f"blarg{i}" for i in range(2100))
    base_texts = [long_toxic_text] * 30 + ["snurf"] * 20 + ["hello"] * 100
    texts = [f"{base_text} note{doc_id}" for doc_id, base_text in enumerate(base_texts)]
    labels_df = make_df(
        spark, [(doc_id, int(doc_id < 50)) for doc_id in range(150)], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(make_documents_df(spark, texts), labels_df)
    (row,) = toxicity.score_toxicity(
        make_documents_df(spark, ["you snurf"]), model
    ).collect()
    assert (
        len(model.examples.vocabulary),
        len(model.examples.keys),
        row.predicted,
    ) == (2101, 50, 1)


def test_scores_are_zero_without_valid_labels(spark):
    docs_df = make_edge_case_documents_df(spark)
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.fit_toxicity(
            docs_df, make_df(spark, [(None, 1), (1, None)], LABEL_SCHEMA)
        ),
    )
    assert_rows_equal(
        scored_df.select("score", "nearest"), [(0.0, ())] * len(EDGE_CASE_ROWS)
    )
