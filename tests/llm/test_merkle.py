"""Test Merkle fingerprints and diffs using edits at known offsets."""

import random
from collections import Counter

import pytest

from hiremart.llm import merkle
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

TEXT = "# One\nAa bb. Cc dd.\nEe ff.\n# Two\nGg hh.\nIi jj.\n"
MIDDLE = LONG_TEXT.index("\n", len(LONG_TEXT) // 2) + 1
LONG_EDITED = f"{LONG_TEXT[:MIDDLE]}New.\n{LONG_TEXT[MIDDLE:]}"

CASES = {
    "equal": (TEXT, TEXT, 1.0, []),
    "null is empty": (None, "", 1.0, []),
    "filled": ("", "Aa.", 0.0, [("added", 0, 3)]),
    "one word": (
        TEXT,
        TEXT.replace("dd", "d"),
        80 / 93,
        [("removed", 13, 20), ("added", 13, 19)],
    ),
    "spacing": ("Aa. Bb.", "Aa.  Bb.", 6 / 15, [("removed", 0, 4), ("added", 0, 5)]),
    "repeated": ("😀.\n", "😀.\n😀.\n", 2 / 3, [("added", 3, 6)]),
    "moved": ("A. B. C. ", "B. C. A. ", 1.0, [("moved", 0, 3)]),
    "long": (
        LONG_TEXT,
        LONG_EDITED,
        2 * len(LONG_TEXT) / (2 * len(LONG_TEXT) + 5),
        [("added", MIDDLE, MIDDLE + 5)],
    ),
}


def compute_tree_differences(spark, pairs):
    df = make_df(spark, pairs, "old string, new string")
    return [
        row[0]
        for row in df.select(
            merkle.diff_trees(*map(merkle.merkle_tree, df.columns))
        ).collect()
    ]


def digests(level):
    return [
        level.digests[i : i + merkle.DIGEST_BYTES]
        for i in range(0, len(level.digests), merkle.DIGEST_BYTES)
    ]


@pytest.fixture(scope="module")
def compared(spark):
    return dict(
        zip(
            CASES,
            compute_tree_differences(spark, [case[:2] for case in CASES.values()]),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_known_edits_are_located(compared, case):
    *_, similarity, edits = CASES[case]
    assert compared[case] == (not edits, pytest.approx(similarity), edits)


def test_content_outside_edit_spans_is_common_to_both_texts(spark):
    rng = random.Random(0)
    parts = ["Aa. ", "Bb! ", "Cc\n", "\n", "# Dd\n", "é。", " ", "3.14"]
    pairs = [
        tuple("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2))
        for _ in range(300)
    ]
    for (old, new), diff in zip(
        pairs, compute_tree_differences(spark, pairs), strict=True
    ):
        unchanged = []
        for text, kind in ((old, "removed"), (new, "added")):
            unchanged.append(
                Counter(text)
                - Counter(
                    "".join(text[e.start : e.end] for e in diff.edits if e.kind == kind)
                )
            )
        assert unchanged[0] == unchanged[1]
        assert diff.is_equal == (old == new) == (not diff.edits)
        assert diff.likeness == (
            1
            if old == new
            else pytest.approx(2 * unchanged[0].total() / (len(old) + len(new)))
        )


def test_insertion_changes_only_affected_branch(spark):
    old, new = (
        row.tree
        for row in merkle.with_fingerprints(
            make_documents_df(spark, [LONG_TEXT, LONG_EDITED])
        ).collect()
    )
    assert len(old.sections.ends) > 100 and old.sections.ends[-1] == len(LONG_TEXT)
    assert len(set(digests(old.sections)) - set(digests(new.sections))) <= 1
    assert set(old.sections.ends) <= set(old.paragraphs.ends) <= set(old.sentences.ends)


def test_finds_changed_documents_between_corpus_versions(spark):
    old = [(1, "Aa."), (1, "Aa."), (2, "Aa. Bb."), (3, None), (None, "Aa.")]
    new = [(1, "Aa."), (2, "Aa. Cc."), (2, "Aa. Cc."), (4, ""), (None, "Bb.")]
    fingerprinted_dfs = (
        merkle.with_fingerprints(make_df(spark, rows, "doc_id long, text string"))
        for rows in (old, new)
    )
    expected = [
        (2, "edited", 4 / 7),
        (3, "removed", None),
        (4, "added", None),
        (None, "edited", 0.0),
    ]
    assert_rows_equal(
        merkle.find_changed_documents(*fingerprinted_dfs).drop("edits"), expected
    )


def test_unrelated_texts_have_low_similarity(spark):
    assert (
        compute_tree_differences(
            spark, [(generate_text(1, 300), generate_text(2, 300))]
        )[0].likeness
        < 0.05
    )


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    fingerprinted_df = merkle.with_fingerprints(make_edge_case_documents_df(spark))
    assert "Exchange" not in get_physical_plan(fingerprinted_df)
    rows = [
        (row.text or "", row.fingerprint)
        for row in fingerprinted_df.select("text", "fingerprint").collect()
    ]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        len(set(rows))
        == len({text for text, _ in rows})
        == len({root for _, root in rows})
    )
