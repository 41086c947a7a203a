"""Tests for the basic DataFrame operators."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sum_distinct

from hiremart.functions.keys import surrogate_key
from hiremart.operators.bounded import collect_bounded, fits_broadcast
from hiremart.operators.columns import nullcheck_table, star
from hiremart.operators.dimensions import (
    build_dimension,
    dimension_key,
    lookup_dimension,
)
from hiremart.operators.incremental import filter_incremental, merge_upsert
from hiremart.operators.joins import join_null_safe, with_group_aggregates
from hiremart.operators.ranking import column_values, deduplicate
from hiremart.operators.reshape import pivot, unpivot
from hiremart.operators.series import date_spine, generate_series
from hiremart.operators.unions import union_relations
from tests.support import as_tuples, assert_rows_equal, assert_tables_equal, make_df


def test_size_checks_reject_oversized_input_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
    assert fits_broadcast(spark.range(3), max_bytes=100)
    assert not fits_broadcast(spark.range(300), max_bytes=100)


def test_star_ignores_case_and_unknown_columns(spark):
    df = make_df(spark, [(1, 2, 3)], "Id int, `a.b` int, note int")
    result = star(
        df,
        exclude=["NOTE", "no_such_column"],
        prefix="x_",
        suffix="_y",
        rename={"iD": "key"},
    )
    assert result.columns == ["key", "x_a.b_y"]
    assert_rows_equal(result, [(1, 2)])


def test_nullcheck_table_nullifies_only_empty_strings_in_selected_columns(spark):
    df = make_df(spark, [("", "", 0), (" ", "b", 1)], "a string, b string, n int")
    assert_rows_equal(nullcheck_table(df), [(None, None, 0), (" ", "b", 1)])
    assert_rows_equal(nullcheck_table(df, ["A", "n"]), [(None, "", 0), (" ", "b", 1)])


def test_null_safe_full_join_preserves_keys_from_both_sides(spark):
    left = make_df(spark, [(None, "l0"), (1, "l1")], "k int, l string")
    right = make_df(spark, [(None, "r0"), (2, "r2")], "k int, r string")
    assert_rows_equal(
        join_null_safe(left, right, ["k"], "full"),
        [(None, "l0", "r0"), (1, "l1", None), (2, None, "r2")],
    )


def test_group_aggregates_are_added_to_every_row(spark):
    df = make_df(
        spark,
        [("a", 1), ("a", 1), ("a", 5), ("a", None), (None, 2), (None, 3)],
        "k string, v int",
    )
    result = with_group_aggregates(
        df, ["k"], {"sum": (F.sum, "v"), "top": (F.max, "v")}, spread_by=["v"]
    )
    assert_rows_equal(
        result,
        [("a", 1, 7, 5)] * 2
        + [("a", 5, 7, 5), ("a", None, 7, 5), (None, 2, 5, 3), (None, 3, 5, 3)],
    )


def test_deduplicate_keeps_rows_with_nulls(spark):
    df = make_df(
        spark,
        [(1, "old", 1), (1, None, 2), (None, "x", 1), (None, "y", 3)],
        "k int, v string, version int",
    )
    assert_rows_equal(
        deduplicate(df, ["k"], [desc("version")]), [(1, None, 2), (None, "y", 3)]
    )


def test_column_values(spark):
    df = make_df(
        spark, [("b", 1), ("b", 2), (None, 3), ("c", 9), ("a", 5)], "v string, n int"
    )
    assert as_tuples(column_values(df, "v")) == [
        ("b", 2),
        ("a", 1),
        ("c", 1),
        (None, 1),
    ]
    lowest = column_values(
        df, "v", F.max("n"), ascending=True, max_records=2, where="n > 2"
    )
    assert as_tuples(lowest) == [(None, 3), ("a", 5)]


def test_pivot_fills_missing_values_and_slugifies_column_names(spark):
    df = make_df(
        spark,
        [("x", "O'Neil - East"), ("x", "O'Neil - East"), ("y", "3rd Shift")],
        "k string, v string",
    )
    pivoted = pivot(df, ["k"], "v", ["O'Neil - East", "3rd Shift"], slug=True)
    assert pivoted.columns == ["k", "oneil_east", "_3rd_shift"]
    assert_rows_equal(pivoted, [("x", 2, 0), ("y", 0, 1)])
    assert_rows_equal(
        pivot(df, [], "v", ["O'Neil - East"], aggregate=sum_distinct), [(1,)]
    )


def test_unpivot_preserves_nulls_and_column_name_case(spark):
    df = make_df(
        spark,
        [(1, "gone", True, None)],
        "id int, secret string, IsOpen boolean, pay int",
    )
    unpivoted = unpivot(
        df, exclude=["ID"], remove=["Secret"], field_name="name", value_name="text"
    )
    assert unpivoted.columns[1:] == ["name", "text"]
    assert_rows_equal(unpivoted, [(1, "IsOpen", "true"), (1, "pay", None)])


@pytest.fixture
def uneven_tables(spark):
    return {
        "first": make_df(
            spark, [(1, "7", "a")], "id int, code string, left_only string"
        ),
        "second": make_df(
            spark, [(2.5, 8, 2), (0.0, 9, 3)], "right_only double, CODE int, id bigint"
        ),
    }


def test_union_relations_keeps_first_seen_names_and_types(uneven_tables):
    unioned = union_relations(uneven_tables, where="id < 3")
    assert unioned.columns == [
        "source_relation",
        "id",
        "code",
        "left_only",
        "right_only",
    ]
    assert_rows_equal(
        unioned, [("first", 1, "7", "a", None), ("second", 2, "8", None, 2.5)]
    )


def test_union_relations_options(uneven_tables):
    codes = union_relations(
        uneven_tables, {"Code": "int"}, include=["CODE"], source_column=None
    )
    assert_rows_equal(codes, [(7,), (8,), (9,)])
    assert union_relations(uneven_tables, exclude=["left_only", "code"]).columns[
        1:
    ] == ["id", "right_only"]
    with pytest.raises(ValueError, match="not both"):
        union_relations(uneven_tables, include=["id"], exclude=["code"])
    with pytest.raises(ValueError, match="No column"):
        union_relations(uneven_tables, include=["absent"])


def test_generate_series(spark):
    assert as_tuples(generate_series(spark, 3)) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError):
        generate_series(spark, 0)


@pytest.mark.parametrize(
    ("datepart", "end", "expected"),
    [
        ("day", date(2026, 3, 1), [date(2026, 2, 27), date(2026, 2, 28)]),
        ("week", date(2026, 3, 9), [date(2026, 3, 1), date(2026, 3, 8)]),
        (
            "month",
            date(2026, 4, 1),
            [date(2026, 1, 31), date(2026, 2, 28), date(2026, 3, 31)],
        ),
        ("quarter", date(2026, 4, 1), [date(2026, 3, 31)]),
        ("year", date(2027, 12, 31), [date(2026, 1, 1)]),
        (
            "hour",
            datetime(2026, 3, 8, 3),
            [datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 2, 30)],
        ),
    ],
)
def test_date_spine_generates_one_row_per_boundary_crossed(
    spark, datepart, end, expected
):
    spine = date_spine(spark, datepart, expected[0], end)
    assert spine.columns == [f"date_{datepart}"]
    assert as_tuples(spine) == [(value,) for value in expected]


def test_date_spine_rejects_empty_ranges_and_unknown_dateparts(spark):
    with pytest.raises(ValueError, match="at least one"):
        date_spine(spark, "month", date(2026, 1, 1), date(2026, 1, 31))
    with pytest.raises(ValueError, match="fortnight"):
        date_spine(spark, "fortnight", date(2026, 1, 1), date(2027, 1, 1))


def test_dimension_lookup_falls_back_to_unknown_member(spark):
    attributes = ["city", "state"]
    schema = "city string, state string"
    dimension = build_dimension(
        make_df(spark, [("Vospos", None), (" VOSPOS", "unknown")], schema),
        attributes,
        "key",
    )
    assert dimension.count() == 1
    df = make_df(spark, [("vospos ", None), ("Munmul", None)], schema)
    result = lookup_dimension(df, dimension, attributes, "key", "found")
    member_key = dimension_key(attributes)
    unknown_key = surrogate_key(lit("UNKNOWN-UNKNOWN"))
    assert_rows_equal(
        result.select(
            "city", "found", col("key") == member_key, col("key") == unknown_key
        ),
        [("vospos ", True, True, False), ("Munmul", False, False, True)],
    )


def test_filter_incremental_applies_high_water_mark(spark):
    watermark = datetime(2026, 11, 1, 9, 30, tzinfo=UTC)
    hour = timedelta(hours=1)
    source = make_df(
        spark,
        [(None,), (watermark - hour,), (watermark,), (watermark + hour,)],
        "at timestamp",
    )
    target = make_df(spark, [(None,), (watermark,)], "seen timestamp")
    assert_rows_equal(
        filter_incremental(source, target, "at", "seen"), [(watermark + hour,)]
    )
    assert_rows_equal(
        filter_incremental(source, target, "at", "seen", lookback=hour),
        [(watermark,), (watermark + hour,)],
    )
    assert_tables_equal(
        filter_incremental(source, target.limit(0), "at", "seen"), source
    )


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target = make_df(
        spark,
        [(None, 1, "kept"), (1, 1, "kept"), (2, 2, "kept")],
        "k int, pay decimal(9,0), old string",
    )
    updates = make_df(
        spark,
        [(None, Decimal("2.5"), "n"), (1, None, "n"), (3, 3, "n")],
        "k int, pay decimal(5,1), new string",
    )
    merged = merge_upsert(target, updates, ["k"])
    assert merged.dtypes == [*target.dtypes, ("new", "string")]
    assert_rows_equal(
        merged,
        [
            (None, 3, "kept", "n"),
            (1, None, "kept", "n"),
            (2, 2, "kept", None),
            (3, 3, None, "n"),
        ],
    )
    assert_tables_equal(merge_upsert(merged, updates, ["k"]), merged)
