"""Test that approximate queries stay within their error bounds of the exact result."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    length,
    lit,
    unix_millis,
    when,
)

from tests.support import collect_sorted_rows, run_sql
from tidewatch.operators.distinct import merge_sketches, sketch_panes
from tidewatch.operators.frequent import heavy_hitters
from tidewatch.operators.windows import Windows
from tidewatch.plans import lateness, readings, sql, visitors, web


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_key(num_key_columns, result):
    rows = collect_sorted_rows(result)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert 0 < len(rows_by_key) == len(rows)
    return rows_by_key


def test_hourly_and_daily_unique_visitors_are_within_tolerance(spark, data_dir):
    exact = " UNION ALL ".join(
        f"""SELECT '{grain}', window_end_ms, count(*), count(DISTINCT user_id)
            FROM {sql.windowed(sql.ARCHIVED_VIEWS, size)} WHERE user_id IS NOT NULL GROUP BY 2"""
        for grain, size in (("hour", 3600), ("day", 86400))
    )
    exact = collect_by_key(3, run_sql(exact, data_dir))
    estimated = collect_by_key(3, visitors.unique_visitors_approx(spark, data_dir))
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(exact[key], rel=0.05, abs=2) for key in exact
    )


def test_category_reach_is_within_tolerance(spark, data_dir):
    exact = f"""
        SELECT category_id, window_end_ms, count(DISTINCT user_id)
        FROM {sql.windowed(sql.ARCHIVED_VIEWS, 3600, 300)}
        WHERE user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(2, run_sql(exact, data_dir))
    estimated = collect_by_key(2, visitors.category_reach_approx(spark, data_dir))
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key][0] - count) <= max(2, 0.05 * count)
        for key, (count,) in exact.items()
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events = spark.range(600_000).select(
        (col("id") % 400_000).alias("user"), col("id").alias("ts_ms")
    )
    panes = sketch_panes(events, [], "user", Windows(200_000))
    assert panes.agg(F.max(length("sketch"))).first()[0] < 17_000
    [(_, count, estimate)] = merge_sketches(panes, [], Windows(600_000)).collect()
    assert (count, estimate) == (600_000, pytest.approx(400_000, rel=0.03))


def test_heavy_hitter_urls_are_within_tolerance(spark, data_dir):
    exact = f"""
        SELECT window_end_ms, url, CAST(sum(count(*)) OVER (PARTITION BY window_end_ms) AS BIGINT),
               count(*)
        FROM {sql.windowed(sql.REQUESTS, 3600)} GROUP BY window_end_ms, url"""
    exact = collect_by_key(3, run_sql(exact, data_dir))
    estimated = collect_by_key(3, web.heavy_urls_approx(spark, data_dir))
    assert {
        key for key, (count,) in exact.items() if count >= 0.01 * key[2]
    } <= estimated.keys()
    for key, (estimate,) in estimated.items():
        assert exact[key][0] >= 0.005 * key[2] >= abs(estimate - exact[key][0])


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    url = (
        when(bucket < 10, "one percent")
        .when(bucket < 14, "too light")
        .when(bucket < 350, "a third")
    )
    events = spark.range(300_000).select(
        coalesce(url, F.hex("id")).alias("url"), lit(0).alias("ts_ms")
    )
    estimated = {
        row.url: row.est_cnt
        for row in heavy_hitters(events, "url", Windows(1), 0.01).collect()
    }
    assert estimated == pytest.approx(
        {"one percent": 3_000, "a third": 100_800}, abs=1_500
    )


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = f"""(
        SELECT {sql.ARRIVAL_MS} - ts_ms AS delay, {sql.ARRIVAL_MS} AS ts_ms
        FROM sensor_readings WHERE sensor_readings.ts_ms IS NOT NULL)"""
    exact = f"""
        SELECT window_end_ms, list(delay ORDER BY delay)
        FROM {sql.windowed(delays, 60)} GROUP BY 1"""
    exact = collect_by_key(1, run_sql(exact, data_dir))
    estimated = collect_by_key(1, lateness.arrival_delay_quantiles(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        [sorted_delays] = exact[key]
        assert count == len(sorted_delays)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert value in sorted_delays[max(min_rank - 1, 0) : max_rank]


def test_spark_watermark_drops_only_late_records(spark, odd_dir):
    exact = collect_by_key(2, run_sql(lateness.LATE_DROP_SQL, odd_dir))
    actual = collect_by_key(2, lateness.stream_bounded_watermark(spark, odd_dir))
    assert actual.keys() <= exact.keys()
    for key, (on_time, late) in exact.items():
        assert on_time <= actual.get(key, (0,))[0] <= on_time + late


def test_processing_time_windows_count_each_reading_once(spark, odd_dir):
    windows = readings.stream_wall_clock_window(spark, odd_dir)
    age_ms = unix_millis(current_timestamp()) - col("window_end_ms")
    totals = (
        windows.filter(F.abs(age_ms) < 600_000)
        .groupBy("sensor_id")
        .agg(F.sum("readings"), F.min("min_temperature"), F.max("max_temperature"))
    )
    exact = """
        SELECT sensor_id, count(*), min(temperature), max(temperature) FROM sensor_readings
        WHERE sensor_id IS NOT NULL AND isfinite(temperature) GROUP BY 1"""
    assert collect_sorted_rows(totals) == collect_sorted_rows(run_sql(exact, odd_dir))
