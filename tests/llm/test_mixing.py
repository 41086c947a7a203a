"""Test source mixing against hand-computed targets and an iterative reference implementation."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hiremart.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    get_physical_plan,
)

SOURCE_SIZE_SCHEMA = "source string, size long"


def reference_targets(sizes, weights, budget, max_rate):
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [name for name in sizes if name not in targets]:
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            capped := {
                name: max_rate * sizes[name]
                for name in uncapped
                if shares[name] > max_rate * sizes[name]
            }
        ):
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
    return targets


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a\xa0b\x1cc", " a\x0bb  c\n"]
    assert as_tuples(
        make_documents_df(spark, texts).select(mixing.word_count("text"))
    ) == [(0,), (0,), (0,), (1,), (3,)]


def test_redistributes_excess_budget_from_capped_source(spark):
    sizes_df = make_df(
        spark,
        [("a", 10), ("b", 60), ("b", 40), (None, 90), (None, None), ("unnamed", 100)],
        SOURCE_SIZE_SCHEMA,
    )
    rates_df = mixing.compute_sampling_rates(
        sizes_df, {"a": 3, "b": 1, None: 3, "absent": 9}, budget=0.6, max_rate=2
    )
    expected = [
        ("a", 20.0, 2.0),
        ("b", 40.0, 0.4),
        (None, 120.0, 4 / 3),
        ("unnamed", 0.0, 0.0),
    ]
    assert_rows_equal(rates_df.select("source", "target", "rate"), expected)


@pytest.mark.parametrize("budget", [1.5, 3.0])
def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, budget):
    names = [
        *sorted(
            ["", "Z", "a", "é", "～", "\U0001f600", *(f"s{i}" for i in range(300))]
        ),
        None,
    ]
    sizes = {
        name: random.Random(i).choice([0, 1, 50, 900, 1000, 20_000])
        for i, name in enumerate(names)
    }
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    rates_df = mixing.compute_sampling_rates(
        make_df(spark, sizes.items(), SOURCE_SIZE_SCHEMA),
        (3, 1, 2),
        budget,
        max_rate=2.0,
    )
    assert_rows_equal(
        rates_df.select("source", "target"),
        reference_targets(sizes, weights, budget, 2.0).items(),
    )


def test_copy_counts_use_reproducible_stochastic_rounding(spark):
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), (col("id") % 3).cast("string").alias("source")
    )

    def mix(df, seed):
        return mixing.mix_sources(
            df, {"0": 0.25, "1": 1, "2": 2.5}, lit(10), budget=1.25, seed=seed
        )

    mixed_df = mix(docs_df, seed=0)
    assert not re.search(
        r"Python|Pandas|Arrow|RDD|(?<!Broadcast)Exchange", get_physical_plan(mixed_df)
    )
    copies = Counter(doc_id for doc_id, _ in as_tuples(mixed_df))
    for source, rate in enumerate([0.25, 1, 2.5]):
        source_copies = [copies[doc_id] for doc_id in range(source, 30_000, 3)]
        assert set(source_copies) == {math.floor(rate), math.ceil(rate)}
        assert sum(source_copies) / len(source_copies) == pytest.approx(rate, abs=0.02)
    assert_tables_equal(mix(docs_df.repartition(5), seed=0), mixed_df)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs_df = make_edge_case_documents_df(spark)
    mixed_df = mixing.mix_sources(
        docs_df, [1], mixing.word_count("text"), budget=2, max_rate=2
    )
    assert mixed_df.columns == docs_df.columns
    non_empty_source_rows = [row for row in EDGE_CASE_ROWS if row[3] != ""]
    assert_rows_equal(
        mixed_df.select(*docs_df.columns[:5], "copies"),
        [(*row, "theirs") for row in non_empty_source_rows * 2],
    )


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        mixing.compute_sampling_rates(make_df(spark, [], SOURCE_SIZE_SCHEMA), weights)
