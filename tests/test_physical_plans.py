"""Tests for the physical plan properties that determine whether a query scales."""

import re
from collections import Counter

import pytest

from tidewatch.cli import discover_queries
from tidewatch.operators.skew import ROWS_PER_SEGMENT
from tidewatch.operators.windows import COUNTS_PER_TASK
from tidewatch.session import SHUFFLE_PARTITIONS, settings


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name, overrides=None):
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": 1000, **(overrides or {})}
        ):
            discover_queries()[name](spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


def test_hot_items_prunes_columns_pushes_down_filters_and_reduces_before_shuffles(
    plan_of,
):
    plan = plan_of("hot_items")
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan
    assert "EqualTo(behavior,pv)" in plan
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan and re.search("WindowGroupLimit .* Partial", plan)


def test_hot_items_sizes_sort_partitions_by_counts_per_task(plan_of):
    exchange_pattern = re.compile(
        r"WindowGroupLimit [^\n]* Partial.*?Exchange (\w+)\(.*?, (\d+)\)", re.S
    )
    few_tasks, many_tasks = (
        exchange_pattern.search(plan_of("hot_items", {COUNTS_PER_TASK: n}))
        for n in (24, 6)
    )
    assert few_tasks[1] == many_tasks[1] == "rangepartitioning"
    assert int(many_tasks[2]) == 4 * int(few_tasks[2])


def test_hot_item_streaks_aggregates_views_before_repartitioning(plan_of):
    plan = plan_of("hot_item_streaks", {COUNTS_PER_TASK: 24})
    *_, range_stage, repartition_stage, aggregate_stage = plan.split("Exchange ")
    assert (
        range_stage.startswith("rangepartitioning") and "Aggregate" not in range_stage
    )
    assert (
        "REPARTITION_BY_NUM" in repartition_stage and "partial_sum" in aggregate_stage
    )


@pytest.mark.parametrize(("counts_per_task", "is_buffered"), [(100, False), (2, True)])
def test_hot_items_repartitions_views_only_for_buffered_shuffle(
    plan_of, counts_per_task, is_buffered
):
    plan = plan_of(
        "hot_items", {COUNTS_PER_TASK: counts_per_task, SHUFFLE_PARTITIONS: 1_000}
    )
    num_partitions = int(
        re.search(r"Exchange rangepartitioning\(.*?, (\d+)\)", plan)[1]
    )
    assert (num_partitions > 200) == is_buffered
    assert plan.count("Exchange") == (4 if is_buffered else 3)


def test_reconciling_simple_transactions_prunes_duplicate_key_partition(plan_of):
    assert re.search(
        r"PartitionFilters: \[[^\]]*NOT _crowded", plan_of("tx_reconciliation")
    )


def test_click_cap_applies_partial_limit_before_its_only_shuffle(plan_of):
    plan = plan_of("click_cap")
    assert plan.count("Exchange") == 1 and re.search(
        "WindowGroupLimit .* 11, Partial", plan
    )


def test_each_line_is_split_once(plan_of):
    assert plan_of("url_view_counts").count("split(") == 1


def test_pattern_matching_without_skew_uses_one_shuffle_and_no_join(plan_of):
    plan = plan_of("login_takeover_pattern", {"spark.sql.shuffle.partitions": 1})
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    ["gate_period_stats", "login_failures", "rising_alerts", "tx_reconciliation"],
)
def test_splitting_skewed_keys_scans_each_feed_at_most_twice(plan_of, name):
    scan_counts = Counter(
        re.findall(r"(\w+)\.parquet", plan_of(name, {ROWS_PER_SEGMENT: 2}))
    )
    assert max(scan_counts.values(), default=0) <= 2


@pytest.mark.parametrize(
    "name",
    [
        "channel_funnel",
        "freezing_episodes",
        "gate_period_stats",
        "lateness_audit",
        "login_failures",
        "running_concat",
        "running_unique_visitors",
        "switch_gate",
    ],
)
def test_ordered_queries_split_skewed_keys_in_the_jvm(plan_of, name):
    plan = plan_of(name, {ROWS_PER_SEGMENT: 2})
    assert re.search(r"Exchange hashpartitioning\(.*_segment", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["filter_threshold", "shard_filter", "split_select", "udtf_flat_map"]
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)
