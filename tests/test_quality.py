"""Tests for each data quality check with passing and failing input."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from hiremart.quality import comparisons, keys, profiles, rules, sequences
from hiremart.quality.constraints import constraint_checks
from hiremart.quality.report import (
    Tolerance,
    check,
    failed_checks,
    quality_report,
    row_checks,
)
from tests.support import assert_rows_equal, make_df


@pytest.mark.parametrize(
    ("rule", "failing"),
    [
        (lambda: rules.not_null("text"), [4]),
        (lambda: rules.not_empty_string("text"), [2, 3]),
        (lambda: rules.not_empty_string("text", trim_whitespace=False), [2]),
        (lambda: rules.accepted_values("text", ["a", ""]), [3]),
        (lambda: rules.accepted_values("text", []), [1, 2, 3]),
        (lambda: rules.not_accepted_values("text", ["a", "A"]), [1]),
        (lambda: rules.accepted_range("n", 0, 10), [3]),
        (lambda: rules.accepted_range("n", 0, 10, inclusive=False), [1, 2, 3]),
        (lambda: rules.accepted_range("n", min_value=col("id")), [1]),
        (lambda: rules.accepted_range("n"), []),
        (lambda: rules.expression_is_true("n + id > 1"), [1]),
        (lambda: rules.expression_is_true("= 10", column="n"), [1, 3]),
    ],
)
def test_row_rules_other_than_not_null_allow_nulls(spark, rule, failing):
    df = make_df(
        spark,
        [(1, "a", 0), (2, "", 10), (3, " ", 11), (4, None, None)],
        "id int, text string, n int",
    )
    assert_rows_equal(
        rules.violations(df, rule()).select("id"), [(row_id,) for row_id in failing]
    )


def test_only_unique_combination_treats_nulls_as_duplicates(spark):
    df = make_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (None, "c")], "k int, v string"
    )
    assert_rows_equal(keys.unique(df, "k"), [(1, 2)])
    assert_rows_equal(keys.unique_combination(df, ["k", "v"]), [(None, "c", 2)])


def test_relationships(spark):
    children = make_df(spark, [(1,), (2,), (3,), (3,), (None,)], "ref int")
    parents = make_df(spark, [(1,), (2,)], "id int")
    assert_rows_equal(keys.relationships(children, "ref", parents, "id"), [(3,), (3,)])
    assert_rows_equal(
        keys.relationships_where(children, "ref", parents, "id", "ref < 3", "id <> 2"),
        [(2,)],
    )


def test_dimension_coverage(spark):
    source = make_df(
        spark, [("vospos",), (" Vospos",), (None,), ("Munmul",)], "city string"
    )
    dimension = make_df(spark, [("VOSPOS",), ("UNKNOWN",)], "city string")
    assert_rows_equal(
        keys.dimension_coverage(source, dimension, ["city"]), [("Munmul",)]
    )
    assert_rows_equal(
        keys.dimension_coverage(source, dimension, ["city"], trim=False),
        [("Munmul",), (" Vospos",)],
    )


def test_key_collision_guard_fails_only_above_max_rate(spark):
    df = make_df(
        spark,
        [(1, "a"), (1, "A"), (2, "a"), (2, None), (None, "b"), (None, "c")],
        "uid int, name string",
    )
    assert_rows_equal(keys.key_collision_guard(df, "uid", "name"), [(2, 1, 0.5, True)])
    assert_rows_equal(keys.key_collision_guard(df, "uid", "name", max_rate=0.5), [])


@pytest.fixture
def groups(spark):
    return make_df(
        spark,
        [("none", None), ("one", 1), ("one", None), ("two", 1), ("two", 2)],
        "k string, v int",
    )


def test_at_least_one(groups):
    assert_rows_equal(
        profiles.at_least_one(groups, "v", by=["k"]).select("k"), [("none",)]
    )
    assert profiles.at_least_one(groups, "v").isEmpty()
    assert profiles.at_least_one(groups.limit(0), "v").count() == 1


def test_not_constant(groups):
    assert_rows_equal(
        profiles.not_constant(groups, "v", by=["k"]).select("k"), [("one",)]
    )
    assert profiles.not_constant(groups, "v").isEmpty()


def test_not_null_proportion_bounds_are_inclusive(groups):
    violations = profiles.not_null_proportion(groups, "v", 0.5, 0.9, by=["k"])
    assert_rows_equal(
        violations.select("k", "not_null_proportion"), [("none", 0.0), ("two", 1.0)]
    )
    assert profiles.not_null_proportion(groups, "v", 0.6, 0.6).isEmpty()


def test_recency(spark):
    now = datetime(2026, 3, 9, 6, tzinfo=UTC)
    hour = timedelta(hours=1)
    rows = [
        ("fresh", now - 24 * hour),
        ("hours", now - 25 * hour),
        ("days", now - 31 * hour),
        ("never", None),
    ]
    df = make_df(spark, rows, "k string, at timestamp")

    def get_stale_keys(**options):
        return profiles.recency(
            df, "at", "day", 1, by=["k"], now=lit(now), **options
        ).select("k")

    assert_rows_equal(get_stale_keys(), [("hours",), ("days",), ("never",)])
    assert_rows_equal(
        get_stale_keys(ignore_time_component=True), [("days",), ("never",)]
    )
    assert (
        profiles.recency(
            make_df(spark, [(date(2000, 1, 1),)], "at date"), "at", "year", 1
        ).count()
        == 1
    )


@pytest.fixture
def sides(spark):
    a = make_df(
        spark,
        [(key,) for key in ["more"] * 3 + ["same", "less", "only", None, None]],
        "k string",
    )
    return a, make_df(
        spark, [(key,) for key in ["more", "same", "less", "less", None]], "k string"
    )


def test_equal_rowcount(sides):
    mismatches = [("more", 3, 1, 2), ("less", 1, 2, 1)]
    assert_rows_equal(comparisons.equal_rowcount(*sides), [(8, 5, 3)])
    assert_rows_equal(comparisons.equal_rowcount(*sides, ["k"]), mismatches)
    assert_rows_equal(
        comparisons.equal_rowcount(*sides, ["k"], strict=True),
        [*mismatches, ("only", 1, 0, 1), (None, 2, 1, 1)],
    )


def test_fewer_rows_than(sides):
    assert_rows_equal(
        comparisons.fewer_rows_than(*sides, ["k"]),
        [("more", 3, 1, 2), ("same", 1, 1, 1)],
    )
    assert_rows_equal(comparisons.fewer_rows_than(*reversed(sides)), [])


def test_cardinality_equality(sides):
    a, b = (df.filter("k IS NULL OR k IN ('same', 'only')") for df in sides)
    differences = comparisons.cardinality_equality(a, "k", b.toDF("other"), "other")
    assert_rows_equal(differences, [("a", "only", 1), ("a", None, 2), ("b", None, 1)])


def test_grain_row_count(sides):
    a, b = sides
    assert_rows_equal(comparisons.grain_row_count(a, ["k"], b), [])
    assert_rows_equal(comparisons.grain_row_count(a, ["k"], b.limit(0)), [(5, 0)])


def test_equality(spark):
    a = make_df(
        spark, [(None, 1.0), (None, 1.0), ("x", 2.000001)], "k string, v double"
    )
    b = make_df(spark, [(1.0, None), (2.000002, "x")], "V double, k string")
    assert_rows_equal(
        comparisons.equality(a, b),
        [("a_minus_b", "x", 2.000001), ("b_minus_a", "x", 2.000002)],
    )
    assert comparisons.equality(a, b, precision=4).isEmpty()
    assert comparisons.equality(a, b, exclude_columns=["v"]).isEmpty()
    assert comparisons.equality(a, b.select("k"), compare_columns=["k"]).isEmpty()
    with pytest.raises(ValueError, match="Only one"):
        comparisons.equality(a, b.select("k"))
    with pytest.raises(ValueError, match="not both"):
        comparisons.equality(a, b, ["k"], ["v"])


def test_sequential_numbers(spark):
    df = make_df(
        spark,
        [("a", 2), ("a", 4), ("a", 4), ("b", 8), ("b", 10), ("b", None)],
        "k string, n int",
    )
    assert_rows_equal(
        sequences.sequential_values(df, "n", 2), [("a", 4, 4), ("b", 8, 4)]
    )
    assert_rows_equal(sequences.sequential_values(df, "n", 2, by=["k"]), [("a", 4, 4)])


def test_sequential_timestamps(spark):
    timestamps = [datetime(2026, 3, 8, hour) for hour in (1, 2, 3, 5)]
    df = make_df(spark, [(ts,) for ts in timestamps], "at timestamp_ntz")
    assert_rows_equal(
        sequences.sequential_values(df, "at", datepart="hour"),
        [(timestamps[3], timestamps[2])],
    )


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({}, ["overlaps", "point", "open"]),
        ({"zero_length_range_allowed": True}, ["overlaps", "open"]),
        (
            {"zero_length_range_allowed": True, "gaps": "required"},
            ["touches", "overlaps", "open"],
        ),
        (
            {"zero_length_range_allowed": True, "gaps": "not_allowed"},
            ["gap", "overlaps", "open"],
        ),
    ],
)
def test_mutually_exclusive_ranges(spark, options, failing):
    ranges = [
        ("touches", 1, 0, 2),
        ("gap", 1, 2, 3),
        ("overlaps", 1, 5, 9),
        ("point", 1, 8, 8),
        ("open", 2, 0, None),
    ]
    df = make_df(spark, ranges, "name string, k int, low int, high int")
    violations = sequences.mutually_exclusive_ranges(
        df, "low", "high", ["k"], **options
    )
    assert_rows_equal(violations.select("name"), [(name,) for name in failing])


def test_report_evaluates_each_check_against_its_tolerance(groups, sides):
    checks = [
        row_checks(
            groups, {"has key": rules.not_null("k"), "has value": rules.not_null("v")}
        ),
        check("unique", keys.unique(groups, "k")),
        check("counts", comparisons.equal_rowcount(*sides, ["k"]), col("failures")),
    ]
    report = quality_report(checks, {"unique": Tolerance(warn_above=1, error_above=2)})
    assert_rows_equal(
        report,
        [
            ("has key", 0, False, False),
            ("has value", 2, True, True),
            ("unique", 2, True, False),
            ("counts", 3, True, True),
        ],
    )
    assert failed_checks(report) == ["counts", "has value"]
    with pytest.raises(ValueError, match="distinct names"):
        quality_report(checks * 2)


def test_single_pass_constraint_checks_match_individual_checks(spark):
    dst_ambiguous_time = datetime(2026, 11, 1, 8, 30, tzinfo=UTC)
    times = [dst_ambiguous_time, dst_ambiguous_time + timedelta(hours=1)]
    children = [
        (1, times[0]),
        (1, times[1]),
        (9, None),
        (9, None),
        (9, None),
        (None, None),
        (None, times[0]),
    ]
    parents = make_df(spark, [(1,), (None,)], "id int")
    tables = {
        "child": make_df(spark, children, "id int, at timestamp"),
        "parent": parents,
    }
    key_columns = {"child": ["id"], "parent": ["id"]}
    suite = constraint_checks(
        tables,
        key_columns,
        key_columns,
        {"child": ["id", "at"]},
        [("child", "id", "parent")],
    )
    expected = {
        "not_null:child:id": 2,
        "not_null:parent:id": 1,
        "unique:child:id": 2,
        "unique:parent:id": 0,
    }
    expected |= {"unique_combination:child:id+at": 1, "relationships:child:id": 3}
    assert_rows_equal(
        quality_report([suite]).select("check_name", "failures"), expected.items()
    )
