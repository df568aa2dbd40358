"""Test the operators that run user-defined functions."""

import math
import uuid

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.support import assert_rows
from tidewatch.operators import custom
from tidewatch.operators.windows import Windows
from tidewatch.session import settings

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}


@pytest.mark.parametrize("fails", [False, True])
def test_resource_is_opened_and_closed_once_per_task(spark, tmp_path, fails):
    def setup():
        marker = tmp_path / uuid.uuid4().hex
        marker.write_text("open")
        return marker

    num_tasks = 1 if fails else 2
    result = custom.map_with_resource(
        spark.range(20, numPartitions=num_tasks),
        "id",
        "twice bigint",
        setup=setup,
        compute=lambda _, number: number // 0 if fails else 2 * number,
        teardown=lambda marker: marker.write_text("closed"),
    )
    with settings(spark, SMALL_BATCHES):
        if fails:
            with pytest.raises(PythonException, match="ZeroDivisionError"):
                result.collect()
        else:
            assert_rows(result, [(number, 2 * number) for number in range(20)])
    assert [marker.read_text() for marker in tmp_path.iterdir()] == [
        "closed"
    ] * num_tasks


def test_flat_map_preserves_nulls_nan_and_large_integers(spark):
    rows = [(2**62 + 1, math.nan), (None, None), (0, 1.5)]
    df = spark.createDataFrame(rows, "n bigint, x double").coalesce(1)
    result = custom.flat_map(
        df, lambda n, x: [] if n == 0 else [(n, x)] * 2, "n bigint, x double"
    )
    assert_rows(result, rows[:2] * 2)


def test_partial_aggregates_are_merged_across_tasks_and_spills(spark, monkeypatch):
    monkeypatch.setattr(custom, "_MAX_OPEN_ACCUMULATORS", 2)
    events = spark.range(60, numPartitions=4).select(
        (col("id") % 3).alias("key"), lit(0).alias("ts_ms"), col("id").alias("value")
    )
    collect_set = custom.Aggregate(
        start=set,
        add=lambda acc, value: acc | {value},
        merge=set.union,
        result=lambda acc: (sorted(acc),),
        schema="items array<bigint>",
    )
    result = custom.aggregate_windows(events, "key", "value", Windows(10), collect_set)
    assert_rows(result, [(key, 10, list(range(key, 60, 3))) for key in range(3)])


def test_window_function_receives_key_bounds_and_all_rows_in_order(spark):
    events = [("k", 9 - seq // 2, seq, f"v{seq}") for seq in range(12)]
    df = spark.createDataFrame(events, ["key", "ts_ms", "seq", "value"])

    def format_window(key, start_ms, end_ms, rows):
        yield (f"{key} {start_ms}-{end_ms} {''.join(value for _, _, value in rows)}",)

    with settings(spark, SMALL_BATCHES):
        result = custom.apply_window_function(
            df, "key", ["value"], Windows(5), format_window, "text string"
        )
        assert_rows(
            result, [("k", 5, "k 0-5 v10v11"), ("k", 10, "k 5-10 v8v9v6v7v4v5v2v3v0v1")]
        )
