"""Filter and aggregate events by time intervals that control messages open.

A control message ``(key, ts_ms, duration_ms)`` opens the interval ``[ts_ms, ts_ms + duration_ms)``
for its key. Control messages and events are unioned into one timeline, where the running maximum
of the end times determines whether an event is inside an interval. This avoids a range join, so
intervals may have any length and overlap freely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_add, when

from tidewatch.functions.time import MAX_TIME_MS
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.timeline import WindowFrame, Timeline


def openings(control_messages: DataFrame, key: str) -> DataFrame:
    """Convert valid control messages to intervals with the key, ``ts_ms`` and ``close_ms``."""
    close_ms = coalesce(try_add("ts_ms", "duration_ms"), lit(MAX_TIME_MS))
    valid = filter_not_null(control_messages, key, "ts_ms").filter(
        col("duration_ms") > 0
    )
    return valid.select(key, "ts_ms", close_ms.alias("close_ms"))


def filter_by_open_intervals(
    events: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Return each event that falls within any interval once, adding ``open_until_ms``."""
    df = (
        _build_timeline(events, intervals, key)
        .running_max(open_until_ms=col("close_ms"))
        .rows
    )
    in_interval = col("_is_event") & (col("ts_ms") < col("open_until_ms"))
    return df.filter(in_interval).select(*events.columns, "open_until_ms")


def get_newly_passed_events(
    events: DataFrame,
    is_new: Column,
    old_intervals: DataFrame,
    new_intervals: DataFrame,
    key: str,
) -> DataFrame:
    """Return events within ``old_intervals`` or ``new_intervals`` that were not already emitted.

    An event counts as already emitted if it is not new and falls within an old interval.
    """
    intervals = new_intervals.unionByName(
        old_intervals.withColumn("known_ms", col("close_ms")), True
    )
    end_times = {"_until": col("close_ms"), "_known_until": col("known_ms")}
    df = _build_timeline(events, intervals, key).running_max(**end_times).rows
    already_emitted = ~is_new & (col("ts_ms") < col("_known_until")).eqNullSafe(True)
    in_interval = col("_is_event") & (col("ts_ms") < col("_until"))
    return df.filter(in_interval & ~already_emitted).select(*events.columns)


def aggregate_open_periods(
    events: DataFrame, intervals: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals, and aggregate the events in each merged period.

    The aggregates must ignore nulls, because each interval adds a row with null event columns.
    """
    ts_ms = col("ts_ms")
    prev_close_ms = col("_closes")
    is_event = col("_is_event")
    starts_period = ~is_event & (prev_close_ms.isNull() | (prev_close_ms < ts_ms))
    return (
        _build_timeline(events, intervals, key)
        .running_max(WindowFrame.BEFORE, _closes=col("close_ms"))
        .running_max(open_ms=when(starts_period, ts_ms))
        .rows.filter(~is_event | (ts_ms < prev_close_ms))
        .groupBy(key, "open_ms")
        .agg(F.max("close_ms").alias("close_ms"), *aggregates)
    )


def _build_timeline(events: DataFrame, intervals: DataFrame, key: str) -> Timeline:
    """Union events with the longest interval per key and start time, which sorts first on ties."""
    events = filter_not_null(events, key, "ts_ms").withColumn("_is_event", lit(True))

    def union_events(control_df: DataFrame) -> DataFrame:
        tagged = control_df.withColumns({"_is_event": lit(False), "seq": lit(0)})
        return events.unionByName(tagged, allowMissingColumns=True)

    max_end_times = (
        F.max(name).alias(name) for name in intervals.drop(key, "ts_ms").columns
    )
    longest = intervals.groupBy(key, "ts_ms").agg(*max_end_times)
    order_by = ["ts_ms", "_is_event", "seq"]
    return Timeline.of(
        union_events(longest), [key], order_by, like=union_events(intervals)
    )
