"""Tests that sliced windows and exact medians match their reference implementations regardless of slicing."""

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, ifnull, lag, lead, lit

from hiremart.operators.medians import exact_summary
from hiremart.operators.windows import SlicedWindow, equal_frequency_slices
from tests.support import as_tuples, assert_rows_equal, assert_tables_equal, make_df


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    records = [
        (rng.choice(["hot", "hot", None, f"k{i}"]), i, rng.choice([None, -3, 1, 8]))
        for i in range(-60, 90)
    ]
    return make_df(
        spark, [*records, ("hot", None, 5)], "key string, at int, value int"
    ).repartition(3)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("width", [1, 7, 1000])
def test_sliced_window_matches_native_window(rows, keys, width):
    order_by = [asc_nulls_last("at")]
    sliced_window = SlicedWindow(keys, order_by, floor(col("at") / width))
    window = Window.partitionBy(keys).orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_tables_equal(
        sliced_window.neighbours(rows, {"before": "value"}, {"after": "value"}),
        rows.withColumns(
            {"before": lag("value").over(window), "after": lead("value").over(window)}
        ),
    )
    assert_tables_equal(
        sliced_window.preceding(rows, "peak", F.max, "value"),
        rows.withColumn("peak", F.max("value").over(preceding_window)),
    )
    running_sum = F.sum(ifnull("value", lit(0))).over(window)
    total = F.sum("value").over(Window.partitionBy(keys))
    assert_tables_equal(
        sliced_window.running_sum(rows, "sum", "value", "all"),
        rows.withColumns({"sum": running_sum, "all": total}),
    )


def test_lag_and_lead_order_tied_rows_consistently(spark):
    tied_df = make_df(spark, [(sort_key,) for sort_key in [1, 1, 1, 2, 2, 5]], "at int")
    result_df = SlicedWindow([], ["at"], col("at")).neighbours(
        tied_df, {"before": "at"}, {"after": "at"}
    )
    assert_rows_equal(
        result_df,
        [(1, None, 1), (1, 1, 1), (1, 1, 2), (2, 1, 2), (2, 2, 5), (5, 2, None)],
    )


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        ([*range(1990), *(2**power for power in range(52, 62))], "bigint"),
        ([float("-inf")] * 100 + [step / 7 for step in range(1900)], "double"),
        ([date(1968, 1, 1) + timedelta(days=step) for step in range(2000)], "date"),
        (
            [datetime(2026, 3, 8, 2, 30, 0, step) for step in range(2000)],
            "timestamp_ntz",
        ),
    ],
)
def test_equal_frequency_slices_are_ordered_and_split_ties(spark, values, data_type):
    skewed_values = [*values[:1] * 2000, *values, *[None] * 2000]
    df = make_df(
        spark, enumerate(skewed_values), f"id int, value {data_type}"
    ).coalesce(1)
    slice_ids = [
        slice_id
        for (slice_id,) in as_tuples(
            df.select(equal_frequency_slices(df, "value", "id").alias("slice"))
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < 2000


def test_exact_summary_matches_statistics_module(spark):
    rng = random.Random(3)
    candidate_values = [-1e12, -2.5, 0.0, 0.0, 1e-9, 100.0, 100.25, 100.5, 7e15]
    groups = {size: rng.choices(candidate_values, k=size) for size in range(1, 30)}
    df = make_df(
        spark,
        [(key, v) for key, values in groups.items() for v in [*values, None]],
        "key int, v double",
    )
    expected = [
        (key, len(v), statistics.fmean(v), statistics.median(v), max(v))
        for key, v in groups.items()
    ]
    assert_rows_equal(exact_summary(df, ["key"], "v"), expected)
