"""Tests that Timeline matches a sequential per-key loop regardless of how keys are segmented."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.support import assert_rows
from tidewatch.operators.skew import (
    ROWS_PER_SEGMENT,
    SkewedKeys,
    explode_range,
    salted_join,
)
from tidewatch.operators.timeline import WindowFrame, Timeline
from tidewatch.session import settings

SCHEMA = "key string, ts_ms bigint, seq bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    keys = ["busy"] * 6 + ["busy too"] * 3 + ["", 'q"\\', "🧊"]
    values = [None, *range(-5, 6)]
    return [
        (rng.choice(keys), rng.randint(-3, 3), seq, rng.choice(values))
        for seq in range(150)
    ]


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=lambda r: r[:3]), lambda r: r[0])
    ]


def non_null_values(rows):
    return [value for *_, value in rows if value is not None]


def test_running_aggregates_and_lags(spark, any_split, rows):
    value = col("value")
    result = (
        Timeline.of(spark.createDataFrame(rows, SCHEMA), ["key"])
        .running_sum(total=value)
        .running_max(WindowFrame.BEFORE, highest=value)
        .running_min(WindowFrame.AFTER, lowest=value)
        .lag(value, "one", "two", "three")
    )
    expected = (
        (
            *row,
            sum(non_null_values(group[: i + 1])),
            max(non_null_values(group[:i]), default=None),
            min(non_null_values(group[i + 1 :]), default=None),
            *(group[i - lag][3] if i >= lag else None for lag in (1, 2, 3)),
        )
        for group in group_by_key(rows)
        for i, row in enumerate(group)
    )
    assert_rows(result.rows, expected)


def test_lag_spans_single_row_segments(spark):
    with settings(spark, {ROWS_PER_SEGMENT: 1}):
        result = Timeline.of(spark.range(5), [], ["id"]).lag(
            col("id"), "one", "two", "three"
        )
    expected = [
        (n, *(n - lag if n >= lag else None for lag in (1, 2, 3))) for n in range(5)
    ]
    assert_rows(result.rows, expected)


def test_running_concat_preserves_order(spark, any_split, rows):
    timeline = Timeline.of(spark.createDataFrame(rows, SCHEMA), ["key"])
    expected = (
        (*row, running_seqs)
        for group in group_by_key(rows)
        for row, running_seqs in zip(group, accumulate([row[2]] for row in group))
    )
    assert_rows(timeline.running_concat(seen=array("seq")).rows, expected)


def test_running_clamp(spark, any_split, rows):
    low = zeroifnull("value") - col("seq") % 9
    high = zeroifnull("value") + col("seq") % 7
    timeline = Timeline.of(spark.createDataFrame(rows, SCHEMA), ["key"])
    expected = []
    for group in group_by_key(rows):
        level = 0
        for key, ts_ms, seq, value in group:
            level = min(max(level, (value or 0) - seq % 9), (value or 0) + seq % 7)
            expected.append((key, ts_ms, seq, value, level))
    assert_rows(timeline.running_clamp("level", low, high).rows, expected)


def test_skewed_key_with_identical_timestamps_is_split_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    events = spark.range(300_000).select(
        key, lit(0).alias("ts_ms"), col("id").alias("seq")
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        assert len(SkewedKeys.of(events, ["key"]).hashes) == 1
        numbered = Timeline.of(events, ["key"]).running_sum(number=lit(1)).rows
        by_partition = numbered.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(F.count("*"), F.max("number")).collect()
    assert max(count for _, count, _ in partition_stats) < 60_000
    assert max(row_number for *_, row_number in partition_stats) == 100_000


def test_running_sum_scales_to_thousands_of_segments(spark):
    with settings(spark, {ROWS_PER_SEGMENT: 4}):
        timeline = Timeline.of(spark.range(20_000), [], ["id"])
    numbered = timeline.running_sum(WindowFrame.BEFORE, number=lit(1)).rows
    assert numbered.filter(col("number") == col("id")).count() == 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, how):
    left = spark.createDataFrame(rows, SCHEMA)
    right = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("", 3), (None, 4)], "key string, n int"
    )
    with settings(spark, {ROWS_PER_SEGMENT: 5}):
        joined = salted_join(left, right, ["key"], how)
    assert Counter(joined.collect()) == Counter(left.join(right, "key", how).collect())


def test_lookup_rows_are_replicated_once_per_segment_of_their_key(spark):
    events = spark.range(60_000).selectExpr("least(id div 1000, 40) AS key")
    with settings(spark, {ROWS_PER_SEGMENT: 100}):
        skewed_keys = SkewedKeys.of(events, ["key"])
    replicated = skewed_keys.repeat(spark.range(42).toDF("key"), ["key"])
    replica_counts = dict(replicated.groupBy("key").count().collect())
    assert all(8 <= replica_counts[key] <= 12 for key in range(40))
    assert 180 <= replica_counts[40] <= 220 and replica_counts[41] == 1


def test_segment_size_is_respected_with_many_segments(spark):
    with settings(spark, {ROWS_PER_SEGMENT: 2}):
        assert len(SkewedKeys.of(spark.range(100_000), [], ["id"]).cuts) == 49_999


def test_source_evaluation_count_is_independent_of_chain_length(spark):
    def count_source_evaluations(num_steps):
        counter = spark.sparkContext.accumulator(0)

        def record_evaluation(batches):
            counter.add(1)
            yield from batches

        df = spark.range(0, 60, 1, 1).select(greatest("id", lit(50)).alias("key"), "id")
        with settings(spark, {ROWS_PER_SEGMENT: 5}):
            source = df.mapInArrow(record_evaluation, df.schema)
            timeline = Timeline.of(source, ["key"], ["id"], like=df)
        for step in range(num_steps):
            timeline = timeline.running_sum(**{f"sum_{step}": col("id")})
        timeline.rows.collect()
        return counter.value

    assert count_source_evaluations(1) == count_source_evaluations(5) == 2


def test_salted_join_rejects_join_types_that_would_duplicate_rows(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_explode_range_handles_empty_and_large_ranges(spark):
    ranges = spark.createDataFrame([(0,), (1,), (25_000,)], "last bigint")
    numbers = explode_range(ranges, "n", lit(1), col("last"))
    totals = numbers.groupBy("last").agg(F.count("n"), count_distinct("n"), F.max("n"))
    assert_rows(totals, [(1, 1, 1, 1), (25_000,) * 4])
