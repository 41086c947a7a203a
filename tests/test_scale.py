"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from hiremart.jobs import checks, reports
from hiremart.operators import itemsets
from hiremart.operators.incremental import filter_incremental
from hiremart.operators.joins import with_group_aggregates, without_keys
from hiremart.operators.spreading import repartition_if_small
from hiremart.operators.windows import SlicedWindow, equal_frequency_slices
from hiremart.plans.history import posting_history
from hiremart.plans.marts import with_lifetime
from hiremart.plans.responses import build_landing_objects, rejected_responses
from hiremart.plans.staging import stage_jobs
from hiremart.scratch import materialize
from hiremart.session import default_settings
from hiremart.sources.inputs import read_input
from hiremart.sources.tables import Partitioning
from tests.support import get_physical_plan

ROW_COUNT = 90_000

# Disable auto-broadcast and partition coalescing so a small table shuffles like a large one.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which half of the rows share a single hot key."""
    with default_settings(spark, LARGE_DATA_SETTINGS):
        key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
        yield spark.range(0, ROW_COUNT, numPartitions=8).withColumn("key", key)


def largest_task_share(df):
    partition_counts = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(xxhash64(*df.columns))
    )
    return max(partition.rows for partition in partition_counts.collect()) / ROW_COUNT


def test_group_aggregates_distribute_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(
            with_group_aggregates(skewed, ["key"], {"first": (F.min, "id")}, ["id"])
        )
        < 0.2
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_distribute_hot_key_across_partitions(skewed, keys):
    window = SlicedWindow(keys, ["id"], floor(col("id") / 300))
    assert (
        largest_task_share(window.neighbours(skewed, previous={"before": "id"})) < 0.2
    )
    assert largest_task_share(window.running_sum(skewed, "sum", "id")) < 0.2


def test_global_window_avoids_single_partition(skewed):
    window = SlicedWindow([], ["id"], equal_frequency_slices(skewed, "id"))
    plan = get_physical_plan(window.neighbours(skewed, previous={"before": "id"}))
    assert "SinglePartition" not in plan
    assert "from_json" not in plan, "the cuts should have become a constant"


def test_only_small_input_is_repartitioned_and_only_large_input_is_rebalanced(spark):
    small = spark.range(10, numPartitions=1)
    large = spark.range(10**12)
    assert (
        repartition_if_small(small).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large) is large
    by_parity = Partitioning("parity", col("id") % 2)
    assert "REBALANCE" not in get_physical_plan(by_parity.cluster(small))
    assert re.findall(
        "REBALANCE|REPARTITION", get_physical_plan(by_parity.cluster(large))
    ) == ["REBALANCE"]


def test_aqe_splits_skewed_join_with_aggregate(spark, skewed):
    with default_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        unmatched = without_keys(skewed, spark.range(1, ROW_COUNT).toDF("key"), ["key"])
        assert len(unmatched.collect()) == ROW_COUNT / 2
    assert "skew=true" in get_physical_plan(unmatched)


def test_with_lifetime_aggregates_per_posting_and_uses_skew_join(spark, skewed):
    with default_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        facts = with_lifetime(
            skewed.withColumn("at", timestamp_seconds("id")), "key", "at"
        )
        assert sum(row.is_active for row in facts.collect()) == ROW_COUNT / 2 + 1
    assert "skew=true" in get_physical_plan(facts)
    assert {
        len(keys.split(","))
        for keys in re.findall(r"Aggregate\(keys=\[(.*?)]", get_physical_plan(facts))
    } == {1}


def test_skill_demand_report_deduplicates_once_and_avoids_per_row_regex_compilation(
    spark, sample_data
):
    report = reports.skill_demand_by_role(spark, sample_data)
    assert len(re.findall("WindowGroupLimit.*Final", get_physical_plan(report))) == 1
    nodes = json.loads(report._jdf.queryExecution().optimizedPlan().toJSON())
    assert set(get_pattern_expression_types(nodes)) == {"Literal"}


def get_pattern_expression_types(nodes):
    """Yield the expression type of each regex pattern in a plan's JSON, which lists nodes in pre-order."""
    for index, node in enumerate(nodes):
        if isinstance(node, list):
            yield from get_pattern_expression_types(node)
        elif isinstance(node, dict):
            yield from get_pattern_expression_types(list(node.values()))
            if node.get("class", "").endswith(("RLike", "RegExpReplace")):
                nodes_to_skip = 1
                while nodes_to_skip:
                    index += 1
                    nodes_to_skip += nodes[index]["num-children"] - 1
                yield nodes[index + 1]["class"].rpartition(".")[2]


def test_frequent_itemsets_does_not_recompute_earlier_levels(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, *args):
        plans.append(get_physical_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(itemsets, "materialize", capture_plan_and_materialize)
    baskets = spark.range(2).select(sequence(lit(1), lit(4)).alias("items"))
    assert itemsets.frequent_itemsets(baskets, "items", 2).count() == 15
    assert max(plan.count("Join") for plan in plans) == 1


def test_posting_history_deduplicates_before_its_only_shuffle(spark, sample_data):
    plan = get_physical_plan(
        posting_history(read_input(spark, sample_data, "job_sightings"))
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_postings_by_role_prunes_description_column(spark, sample_data):
    assert "job_description" not in get_physical_plan(
        reports.postings_by_role(spark, sample_data)
    )


def test_row_rules_are_pushed_down_to_scan(spark, sample_data):
    assert "PushedFilters: [Or(" in get_physical_plan(
        checks.check_value_lists(spark, sample_data)
    )


def test_each_document_is_parsed_once(spark, sample_data):
    staging_plan = get_physical_plan(
        stage_jobs(read_input(spark, sample_data, "raw_jobs"))
    )
    assert staging_plan.count("from_json") == 1
    assert "Exchange" not in staging_plan
    responses = read_input(spark, sample_data, "api_responses")
    assert get_physical_plan(rejected_responses(responses)).count("from_json") == 1
    assert "from_json" not in get_physical_plan(
        build_landing_objects(responses, responses.filter("http_status = 500"))
    )


def test_high_water_mark_filter_is_pushed_down_to_raw_scan(spark, sample_data):
    staged = stage_jobs(read_input(spark, sample_data, "raw_jobs"))
    target = read_input(spark, sample_data, "job_sightings")
    new_records = filter_incremental(
        staged, target, "source_ingest_timestamp", "source_ingest_timestamp"
    )
    assert "GreaterThan(source_ingest_timestamp" in get_physical_plan(new_records)
