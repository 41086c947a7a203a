"""Tests for the skill tagging options."""

import time

import pytest

from hiremart.plans.skills import SkillRules, ExclusionScope
from hiremart.sources.inputs import SCHEMAS
from tests.support import assert_rows_equal, make_df


def get_tagged_indices(
    spark, texts, phrases, exclusions=(), scope=ExclusionScope.WHOLE, regex=False
):
    """Return the indices of the texts tagged with a single skill defined by the phrases and exclusions."""
    rules = SkillRules(
        make_df(
            spark,
            [("Tools", "Skill", *phrase) for phrase in phrases],
            SCHEMAS["skill_lookup"],
        ),
        make_df(
            spark,
            [("Skill", exclusion) for exclusion in exclusions],
            SCHEMAS["skill_exclusions"],
        ),
        regex,
    )
    df = make_df(spark, enumerate(texts), "number int, job_description string")
    return rules.tag(df, scope).select("number").distinct()


@pytest.mark.parametrize(
    ("scope", "kept"),
    [(ExclusionScope.WHOLE, [1, 2, 3, 4]), (ExclusionScope.ANYWHERE, [3, 4])],
)
def test_exclusion_scopes(spark, scope, kept):
    texts = ["Run\nahead", "Run ahead\n", "We Run ahead", "Run AHEAD", "Run"]
    tagged = get_tagged_indices(
        spark, texts, [("Run", "contextual")], ["Run.ahead", "broken[", r"(x)\1"], scope
    )
    assert_rows_equal(tagged, [(index,) for index in kept])


@pytest.mark.parametrize(("regex", "hit"), [(False, [3]), (True, [0, 1])])
def test_phrases_match_as_literals_or_regexes(spark, regex, hit):
    texts = ["Spoke MODELLING", "modeling.", "remodeling", "modell?ing", None]
    assert_rows_equal(
        get_tagged_indices(spark, texts, [("modell?ing", "standard")], regex=regex),
        [(index,) for index in hit],
    )


@pytest.mark.parametrize("scope", ExclusionScope)
def test_long_text_is_fully_scanned_in_linear_time(spark, scope):
    start_time = time.monotonic()
    texts = ["open " * 200_000 + "open sponsor"]
    assert_rows_equal(
        get_tagged_indices(
            spark, texts, [("open sponsor", "standard")], [".*cannot sponsor.*"], scope
        ),
        [(0,)],
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    ("scope", "kept"), [(ExclusionScope.WHOLE, [1, 2]), (ExclusionScope.ANYWHERE, [2])]
)
def test_supports_large_number_of_exclusions(spark, scope, kept):
    exclusions = [*(f"Run {number}!" for number in range(5_001)), "broken["]
    tagged = get_tagged_indices(
        spark,
        ["Run 5000!", "We Run 7!", "Run 5001!"],
        [("Run", "contextual")],
        exclusions,
        scope,
    )
    assert_rows_equal(tagged, [(index,) for index in kept])


def test_supports_large_number_of_patterns(spark):
    patterns = [(f"tools?{number}", "standard") for number in range(1_001)]
    assert_rows_equal(
        get_tagged_indices(
            spark, ["TOOL1000", "a tools7.", "tool1001", None], patterns, regex=True
        ),
        [(0,), (1,)],
    )


def test_phrase_is_found_after_partial_word_matches(spark):
    texts = ["xa.a.a", "xa.a a.ax", "a.ax, (a.a)", "é😀 a.a"]
    assert_rows_equal(
        get_tagged_indices(spark, texts, [("a.a", "standard")]), [(0,), (2,), (3,)]
    )
