"""Tests for window bounds, sliding-window counts and rankings."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_rows
from tidewatch.analytics import shop, web
from tidewatch.functions.time import millis, utc_day, window_label
from tidewatch.operators.ranking import find_streaks, rank_top_keys
from tidewatch.operators.windows import COUNTS_PER_TASK, Windows
from tidewatch.session import settings

RANKING = "window_end_ms bigint, rnk bigint, key string, cnt bigint"


@pytest.mark.parametrize(
    ("size", "slide"), [(10, 10), (10, 5), (60, 1), (10, 4), (7, 3)]
)
def test_window_counts_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    events = [(rng.choice("aab"), rng.randint(-70, 70)) for _ in range(60)] + [
        ("a", 1000)
    ]
    df = spark.createDataFrame([*events, ("a", None)], "key string, ts_ms bigint")
    expected = Counter(
        (key, start + size)
        for key, ts_ms in events
        for start in range(ts_ms - size + 1, ts_ms + 1)
        if start % slide == 0
    )
    expected = [(*window, count) for window, count in expected.items()]
    assert_rows(Windows(size, slide).count(df, ["key"]), expected)
    assert_rows(Windows(size, slide).aggregate(df, ["key"], F.count("*")), expected)


@pytest.mark.parametrize(("size", "slide"), [(10, 5), (60, 1), (10, 4), (7, 3)])
def test_window_totals_are_exact_across_partitions(spark, size, slide):
    rng = random.Random(size)
    events = [
        (rng.choice([*"aab", None]), rng.randint(-70, 70), rng.choice([None, 0]), cnt)
        for cnt in (1, 2, 3) * 20
    ] * 2
    df = spark.createDataFrame(
        events, "key string, ts_ms bigint, closed bigint, cnt bigint"
    )
    expected = Counter(
        (key, start + size)
        for key, ts_ms, closed, cnt in events
        for start in [*range(ts_ms - size + 1, ts_ms + 1)] * cnt
        if start % slide == 0 and (closed is None or start + size > closed)
    )
    with settings(spark, {COUNTS_PER_TASK: 50}):
        totals = Windows(size, slide).add_up(df, ["key"], after="closed")
        assert totals.rdd.getNumPartitions() > 2
        assert_rows(totals, [(*window, count) for window, count in expected.items()])


@pytest.mark.parametrize("items", [500, 2_000])
def test_peak_hour_has_bounded_partitions_clustered_by_category(spark, items):
    views = spark.range(items).selectExpr(
        "id AS item_id",
        "id % 8 AS category_id",
        "'pv' AS behavior",
        "id * 1000 AS ts_ms",
    )
    with settings(spark, {COUNTS_PER_TASK: 2_000}):
        counts = shop.count_item_views(views, within=["category_id"])
        rows = counts.select(
            spark_partition_id(), "window_end_ms", "category_id"
        ).collect()
    assert len(rows) == 12 * items
    assert max(Counter(partition_id for partition_id, *_ in rows).values()) <= 2_000
    assert max(Counter(row[1:] for row in set(rows)).values()) <= 3


def test_partition_size_is_bounded_with_skewed_categories(spark):
    dense = [(1, item, pane * 300_000) for item in range(300) for pane in range(12)]
    sparse = [(2, item, 0) for item in range(600)]
    views = spark.createDataFrame(dense + sparse, ["category_id", "item_id", "ts_ms"])
    with settings(spark, {COUNTS_PER_TASK: 2_000}):
        counts = shop.SLIDING_HOUR_WINDOWS.count(views, ["category_id", "item_id"])
        rows = counts.select(spark_partition_id(), "cnt").collect()
    assert sum(cnt for _, cnt in rows) == 12 * len(dense + sparse)
    assert max(Counter(partition_id for partition_id, _ in rows).values()) <= 2_000


def test_sliding_window_count_supports_streaming_input(spark, tmp_path):
    events = spark.createDataFrame([("a", 1), ("a", 6)], "key string, ts_ms bigint")
    events.write.parquet(f"{tmp_path}/events")
    stream = spark.readStream.schema(events.schema).parquet(f"{tmp_path}/events")
    writer = (
        Windows(10, 5).count(stream, ["key"]).writeStream.trigger(availableNow=True)
    )
    writer.start(
        format="memory",
        outputMode="complete",
        queryName="sliding_counts",
        checkpointLocation=f"{tmp_path}/state",
    ).awaitTermination()
    assert_rows(
        spark.table("sliding_counts"), [("a", 5, 1), ("a", 10, 2), ("a", 15, 1)]
    )


@pytest.mark.parametrize(
    ("size", "slide"), [(0, None), (5, 10), (5, 0), ("soon", None), (-1, None)]
)
def test_rejects_invalid_window_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        Windows(size, slide)


def test_millis_parses_durations():
    expected = {250: 250, "250": 250, "1 second": 1_000, "90 minutes": 5_400_000}
    assert {duration: millis(duration) for duration in expected} == expected


def test_timestamps_are_formatted_in_utc_during_session_dst_gap(spark):
    timestamps = spark.createDataFrame([(1741487400999,), (-1,)], "t bigint")
    formatted = timestamps.select(
        window_label(col("t")), utc_day(col("t")).cast("string")
    )
    assert_rows(
        formatted,
        [("2025/03/09-02:30:00", "2025-03-09"), ("1969/12/31-23:59:59", "1969-12-31")],
    )


def test_ranking_breaks_ties_by_ascending_key(spark):
    counts = [(0, 7, 3), (0, 9, 2), (0, 2, 2), (0, 5, 2)]
    ranking = rank_top_keys(
        spark.createDataFrame(counts, ["window_end_ms", "item", "cnt"]), "item", 3
    )
    assert_rows(ranking, [(0, 1, 7, 3), (0, 2, 2, 2), (0, 3, 5, 2)])


def test_missing_window_ends_streak(spark):
    ranking = spark.createDataFrame(
        [(5, 2, "a", 4), (10, 1, "a", 3), (20, 3, "a", 1)], RANKING
    )
    assert_rows(
        find_streaks(ranking, "key", 5), [("a", 5, 10, 2, 1, 4), ("a", 20, 20, 1, 3, 1)]
    )


def test_streaks_span_partition_boundaries(spark):
    dense = [(item, "pv", pane * 300_000) for item in range(300) for pane in range(12)]
    sparse = [(item, "pv", 23 * 300_000) for item in range(600)]
    views = spark.createDataFrame(dense + sparse, ["item_id", "behavior", "ts_ms"])
    with settings(spark, {COUNTS_PER_TASK: 2_000}):
        partition_ids = (
            shop.count_item_views(views).select(spark_partition_id()).collect()
        )
        streaks = find_streaks(shop.hot_items(views), "item_id", 300_000)
        assert_rows(
            streaks,
            [(item, 300_000, 35 * 300_000, 35, item + 1, 12) for item in range(3)],
        )
    assert max(Counter(partition_ids).values()) <= 2_000


@pytest.mark.parametrize("items", [3_000, 9_000])
def test_range_shuffle_rows_per_task_stay_bounded_as_items_grow(
    spark, monkeypatch, items
):
    views = spark.range(items).selectExpr(
        "id AS item_id", "'pv' AS behavior", "300000L AS ts_ms"
    )
    original_repartition = type(views).repartitionByRange
    rows_per_partition = Counter()

    def repartition_spy(df, *args):
        rows_per_partition.update(df.select(spark_partition_id()).collect())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(views), "repartitionByRange", repartition_spy)
    with settings(spark, {COUNTS_PER_TASK: 2_500}):
        streaks = find_streaks(shop.hot_items(views), "item_id", 300_000)
        assert_rows(
            streaks,
            [(item, 600_000, 13 * 300_000, 12, item + 1, 1) for item in range(3)],
        )
    assert rows_per_partition.total() == 2 * items
    assert max(rows_per_partition.values()) <= 2_500


def test_range_shuffle_replicates_few_rows_for_long_history(spark, monkeypatch):
    views = spark.range(3_000).selectExpr("id AS item_id", "id * 300000 AS ts_ms")
    original_repartition = type(views).repartitionByRange
    shuffle_row_counts = []

    def repartition_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(views), "repartitionByRange", repartition_spy)
    with settings(spark, {COUNTS_PER_TASK: 10_000}):
        assert shop.SLIDING_HOUR_WINDOWS.count(views, ["item_id"]).count() == 12 * 3_000
    assert 3_000 <= sum(shuffle_row_counts) < 3_300


@pytest.mark.parametrize(("size", "slide"), [(12, 1), (7, 3), (300, 1)])
def test_counts_with_nulls_and_duplicates_are_exact_across_long_blocks(
    spark, size, slide
):
    rng = random.Random(size)
    events = [
        (rng.choice([*"aab", "", None]), rng.randint(-900, 900)) for _ in range(400)
    ] * 2
    df = spark.createDataFrame([*events, ("a", None)], "key string, ts_ms bigint")
    expected = Counter(
        (key, start + size)
        for key, ts_ms in events
        for start in range(ts_ms - size + 1, ts_ms + 1)
        if start % slide == 0
    )
    with settings(spark, {COUNTS_PER_TASK: 50 * size}):
        counts = Windows(size, slide).count(df, ["key"])
        assert counts.rdd.getNumPartitions() > 2
        assert_rows(counts, [(*window, count) for window, count in expected.items()])
        assert_rows(Windows(size, slide).count(df.limit(0), ["key"]), [])


def test_report_layouts(spark):
    ranking = spark.createDataFrame(
        [(300_000, 2, "/100%s", 4), (300_000, 1, "7", 1234)], RANKING
    )
    [(_, item_report)] = shop.ITEM_REPORT.render(ranking, "key").collect()
    [(_, url_report)] = web.URL_REPORT.render(ranking, "key").collect()
    assert item_report.split("\n") == [
        "=" * 24,
        "时间:1970-01-01 00:05:00.0",
        "No1: 商品ID=7 浏览量=1234",
        "No2: 商品ID=/100%s 浏览量=4",
        "=" * 24,
        "",
    ]
    assert url_report.split("\n") == [
        "=" * 36,
        "时间：1970-01-01 00:05:00.0",
        "No1: URL=7  流量=1234",
        "No2: URL=/100%s  流量=4",
        "=" * 36,
        "",
        "",
    ]
