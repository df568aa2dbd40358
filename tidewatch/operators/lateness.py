"""Deterministic late event detection using per-row watermarks.

Spark's built-in watermark advances once per micro-batch, so which events are late depends on
timing. Here it advances with every row in ``seq`` order, so the same feed always produces the same
result. The other functions expect the ``newest_ms`` column added by ``with_max_event_time``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidewatch.functions.time import Duration, millis
from tidewatch.operators.skew import explode_range
from tidewatch.operators.timeline import WindowFrame, Timeline
from tidewatch.operators.windows import Windows


def with_max_event_time(
    events: DataFrame,
    *,
    markers: Column | None = None,
    initial_ms: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``newest_ms``, the maximum ``ts_ms`` among earlier arrivals, or null if there are none.

    If ``markers`` is given, only rows matching that condition advance it. ``initial_ms`` is the
    maximum carried over from rows before ``events``. ``like`` is a DataFrame that is cheaper to
    compute and has a similar ``seq`` distribution.
    """
    event_time = col("ts_ms") if markers is None else when(markers, col("ts_ms"))
    if isinstance(events.schema["seq"].dataType, StructType):
        # For text sources, seq starts with the file and block, which already partition the rows.
        timeline = Timeline.already_cut(
            events, ["seq.row"], col("seq").dropFields("row")
        )
    else:
        timeline = Timeline.of(events, [], ["seq"], like=like)
    with_max = timeline.running_max(WindowFrame.BEFORE, newest_ms=event_time)
    return with_max.rows.withColumn("newest_ms", greatest("newest_ms", lit(initial_ms)))


def watermark(delay: Duration) -> Column:
    """Return the watermark in effect when the event arrived."""
    return col("newest_ms") - millis(delay)


def is_late(delay: Duration) -> Column:
    """Check whether the event time is strictly before the watermark."""
    return coalesce(col("ts_ms") < watermark(delay), lit(False))


def is_window_closed(windows: Windows, delay: Duration) -> Column:
    """Check whether the watermark had reached the end of the event's last window on arrival."""
    return coalesce(windows.last_end(col("ts_ms")) <= watermark(delay), lit(False))


def audit_lateness(events: DataFrame, delay: Duration) -> DataFrame:
    """Add ``watermark_ms``, ``lag_ms`` (relative to the maximum event time) and ``is_late``."""
    lag = col("newest_ms") - col("ts_ms")
    audit_columns = {
        "watermark_ms": watermark(delay),
        "lag_ms": lag,
        "is_late": is_late(delay),
    }
    return events.withColumns(audit_columns).drop("newest_ms")


def count_in_open_windows(
    events: DataFrame, keys: Sequence[str], windows: Windows, delay: Duration
) -> DataFrame:
    """Count events per key and window, excluding those that arrived after the window closed."""
    watermarked = events.withColumns({"cnt": lit(1), "_watermark": watermark(delay)})
    return windows.add_up(watermarked, keys, after="_watermark")


def sweep_watermark_delays(
    events: DataFrame, windows: Windows, delays: Sequence[Duration], lateness: Duration
) -> DataFrame:
    """Count ``total``, ``late``, ``closed`` and ``expired`` events per ``delay_ms`` in one pass."""
    metrics = (
        struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            count("*").alias("total"),
            count_if(is_late(delay)).alias("late"),
            count_if(is_window_closed(windows, delay)).alias("closed"),
            count_if(is_window_closed(windows, delay + millis(lateness))).alias(
                "expired"
            ),
        )
        for delay in map(millis, delays)
    )
    return events.agg(array(*metrics).alias("outcomes")).select(inline("outcomes"))


def count_by_lateness(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    delay: Duration,
    lateness: Duration,
) -> DataFrame:
    """Count ``on_time`` and ``late`` events per key and tumbling window.

    Events beyond the allowed ``lateness`` are dropped.
    """
    allowed = events.filter(
        ~is_window_closed(windows, millis(delay) + millis(lateness))
    )
    is_closed = is_window_closed(windows, delay)
    counts = count_if(~is_closed).alias("on_time"), count_if(is_closed).alias("late")
    return windows.aggregate(allowed, keys, *counts)


def expected_firing_count() -> Column:
    """Return a window's firing count: one if it has on-time events, plus one per late event."""
    return least("on_time", lit(1)) + col("late")


def firings(counts: DataFrame, keys: Sequence[str], already_fired: Column) -> DataFrame:
    """Return one row per window ``firing`` after ``already_fired``, with ``cnt`` and ``label``."""
    firing = col("firing")
    return explode_range(
        counts, "firing", already_fired + 1, expected_firing_count()
    ).select(
        *keys,
        "window_end_ms",
        firing,
        (greatest("on_time", lit(1)) + firing - 1).alias("cnt"),
        when(firing == 1, "first").otherwise("second").alias("label"),
    )
