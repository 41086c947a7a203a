"""Test code lengths against a byte-by-byte reference PPM, and language predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hiremart.llm import grams, language
from hiremart.llm.stored_trees import StoredTrees
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, simulate_executor_loss

LABELLED_SCHEMA = "text string, lang string"
TRAINING = [
    (generate_text(seed, 60, lang), lang) for seed in range(30) for lang in SYLLABLES
] + [("t", "aa"), ("", "bb")]


def contexts(content, offset, order):
    padded = (None,) * order + tuple(content[:offset])
    return [padded[len(padded) - length :] for length in range(order, -1, -1)]


def reference_ngram_counts(texts, order):
    counts = defaultdict(Counter)
    for content in map(str.encode, texts):
        for offset, byte in enumerate(content):
            for context in contexts(content, offset, order):
                counts[context][byte] += 1
    return counts


def reference_bits(counts, text, order):
    content, bits = text.encode(), 0.0
    for offset, byte in enumerate(content):
        excluded = set()
        for byte_counts in filter(
            None, map(counts.get, contexts(content, offset, order))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return language.fit_languages(
        make_df(spark, [*TRAINING, (None, "cc"), ("stray", None)], LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("order", [0, 3, language.MAX_ORDER])
def test_code_lengths_match_reference_for_any_window_size(spark, monkeypatch, order):
    trees = language.fit_languages(make_df(spark, TRAINING, LABELLED_SCHEMA), order)
    texts = [
        "",
        "t",
        "ta",
        "",
        generate_text(99, 20),
        generate_text(99, 20, "bb"),
        "Q\0語 tari",
        "",
    ]
    counts = [
        reference_ngram_counts(
            [text for text, label in TRAINING if label == lang], order
        )
        for lang in trees
    ]
    expected = [
        [reference_bits(lang_counts, text, order) for lang_counts in counts]
        for text in texts
    ]
    for window_bytes in (1, 7, 10_000):
        monkeypatch.setattr(grams, "WINDOW_BYTES", window_bytes)
        assert np.allclose(
            language.text_code_lengths(
                pa.array(["cut off", *texts])[1:], [*trees.values()]
            ),
            expected,
        )


@pytest.mark.parametrize(("order", "max_grams"), [(0, 0), (3, 200)])
def test_code_lengths_match_reference_for_trees_too_large_to_broadcast(
    spark, order, max_grams
):
    stored_trees = language.fit_languages(
        make_df(spark, TRAINING, LABELLED_SCHEMA), order, max_grams
    )
    assert isinstance(stored_trees, StoredTrees)
    texts = [
        None,
        "",
        "12",
        "t",
        generate_text(99, 20),
        generate_text(99, 20),
        generate_text(99, 20, "bb"),
        "Q\0語 tari",
    ]
    predictions_df = language.identify_languages(
        make_documents_df(spark, texts), stored_trees
    )
    simulate_executor_loss(spark)
    counts = {
        lang: reference_ngram_counts(
            [text for text, label in TRAINING if label == lang], order
        )
        for lang in SYLLABLES
    }
    expected = [
        min(
            (reference_bits(lang_counts, text, order), lang)
            for lang, lang_counts in counts.items()
        )
        for text in texts[3:]
    ]
    assert_rows_equal(
        predictions_df.select("code_bits", "lang_pred"), [(None, "und")] * 3 + expected
    )


def test_stored_and_broadcast_trees_match_on_edge_case_and_empty_tables(spark, models):
    stored_trees = language.fit_languages(
        make_df(spark, TRAINING, LABELLED_SCHEMA), max_grams=200
    )
    docs_df = make_edge_case_documents_df(spark)
    joined_df, broadcast_df = (
        language.identify_languages(docs_df, trees).drop("code_bits")
        for trees in (stored_trees, models)
    )
    assert joined_df.columns == broadcast_df.columns
    assert_rows_equal(joined_df, broadcast_df.collect())
    assert language.filter_identified(
        make_documents_df(spark, []), stored_trees
    ).isEmpty()


def test_next_byte_probabilities_sum_to_one(models):
    trees = list(models.values())
    for prefix in (b"", b"tar", b"och", b"\xff\xfe"):
        bits = language.text_code_lengths(
            pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))]), trees
        )
        assert np.allclose(np.exp2(bits[0] - bits[1:]).sum(axis=0), 1)


def test_short_held_out_texts_are_identified(spark, models):
    held_out_df = make_df(
        spark,
        [
            (generate_text(seed, 3, lang), lang)
            for seed in range(100, 200)
            for lang in SYLLABLES
        ],
        LABELLED_SCHEMA,
    )
    assert (
        language.identify_languages(held_out_df, models)
        .filter("lang = lang_pred AND score > 0.9")
        .count()
        == 200
    )


def test_prediction_uses_full_text(spark, models):
    text = generate_text(1, 500) + generate_text(2, 2000, "bb")
    assert (
        language.identify_languages(make_documents_df(spark, [text]), models)
        .first()
        .lang_pred
        == "bb"
    )


def test_edge_case_rows_without_letters_are_undetermined(spark, models):
    predictions_df = language.identify_languages(
        make_edge_case_documents_df(spark), models
    ).select("lang_pred", "score")
    assert_rows_equal(
        predictions_df, [("und", 0.0)] * 4 + [("aa", 1.0)] * 4 + [("bb", 1.0)]
    )


def test_breaks_ties_alphabetically_and_returns_und_without_models(spark, models):
    docs_df = make_documents_df(spark, ["tari"])
    tied_df = language.identify_languages(
        docs_df, {"y": models["aa"], "x": models["aa"]}
    )
    assert_rows_equal(tied_df.select("lang_pred", "score"), [("x", 0.5)])
    assert_rows_equal(
        language.identify_languages(docs_df, {}).select(
            "lang_pred", "score", "code_bits"
        ),
        [("und", 0.0, None)],
    )


def test_filter_returns_only_confidently_identified_rows_unchanged(spark, models):
    docs_df = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, ["Это другое письмо"]), allowMissingColumns=True
    )
    filtered_df = language.filter_identified(docs_df, models)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select(*docs_df.columns[:5], "score"),
        [(*row, "theirs") for row in EDGE_CASE_ROWS[3:-1]],
    )
    assert language.filter_identified(docs_df, {}).count() == filtered_df.count() + 1
