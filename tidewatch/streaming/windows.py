"""Streaming window aggregations that emit each window once, when Spark's watermark closes it.

Suitable for feeds that arrive in event-time order. For out-of-order feeds, see ``revisions``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tidewatch.functions.time import Duration, millis
from tidewatch.operators.windows import Windows
from tidewatch.streaming.run import Run

DEFAULT_WATERMARK_DELAY = "30 seconds"

# Event time of the end signal, close to the maximum representable timestamp.
_END_OF_TIME_MS = 9 * 10**15
# Spark's watermark starts at the Unix epoch, so earlier events would be treated as late. All event
# times are shifted forward by this offset, and also appear shifted in Spark's progress reports.
_EVENT_TIME_OFFSET_MS = _END_OF_TIME_MS // 2
# About 126,000 years on either side of the Unix epoch.
_MAX_ABS_TIME_MS = 4 * 10**15


@dataclass(frozen=True, kw_only=True)
class StreamingWindows(Windows):
    """Streaming implementation of ``Windows``, backed by Spark's state store.

    A window is closed and its state evicted when the latest event time is ``delay`` past its end or
    the feed ends. Spark drops events for closed windows and counts them as
    ``numRowsDroppedByWatermark``. Events matching ``is_out_of_range`` are excluded from all windows
    and should be quarantined by the job.
    """

    run: Run
    delay: Duration

    @classmethod
    def of(cls, windows: Windows, run: Run, delay: Duration) -> Self:
        """Create streaming windows with the same size and slide as ``windows``."""
        return cls(windows.size, windows.slide, run=run, delay=delay)

    def aggregate(
        self, events: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        return self._with_end(
            self._windowed(events).groupBy(*keys, "window").agg(*aggregates)
        )

    def count(self, events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        return self.aggregate(events, keys, F.count("*").alias("cnt"))

    def count_distinct(self, events: DataFrame, column: str) -> DataFrame:
        value_counts = self._windowed(events).groupBy(column, "window").count()
        aggregates = F.sum("count").alias("cnt"), F.count(column).alias("distinct_cnt")
        return self._with_end(value_counts.groupBy("window").agg(*aggregates))

    @property
    def _shift_ms(self) -> int:
        """Offset of Spark's event time and watermark from ``ts_ms``, aligned to the slide."""
        return _EVENT_TIME_OFFSET_MS // self.slide_ms * self.slide_ms

    def _watermarked(self, events: DataFrame) -> DataFrame:
        """Add the shifted event-time column ``_time`` and define the watermark on it."""
        time_ms = col("ts_ms")
        valid_events = events.filter(~is_out_of_range(time_ms))
        valid_events = valid_events.withColumn(
            "_time", timestamp_millis(time_ms + self._shift_ms)
        )
        end_time = timestamp_millis(lit(_END_OF_TIME_MS))
        end_signal = self.run.end_signal(events.sparkSession).select(
            end_time.alias("_time")
        )
        # Event-time filters are not pushed below the watermark, so the end signal still advances it.
        return (
            valid_events.unionByName(end_signal, allowMissingColumns=True)
            .withWatermark("_time", _format_interval(millis(self.delay)))
            .filter(col("_time") < end_time)
        )

    def _windowed(self, events: DataFrame) -> DataFrame:
        """Add Spark's ``window`` column, producing one row per event and window."""
        # Make columns nullable up front. The end signal would otherwise change the nullability of
        # the state keys, which Spark rejects.
        is_event = isnotnull("ts_ms")
        nullable_columns = (
            when(is_event, col(name)).alias(name) for name in events.columns
        )
        window = F.window(
            "_time", _format_interval(self.size_ms), _format_interval(self.slide_ms)
        )
        return self._watermarked(events).select(*nullable_columns, window)

    def _with_end(self, df: DataFrame) -> DataFrame:
        window_end_ms = unix_millis("window.end") - self._shift_ms
        return df.withColumn("window", window_end_ms).withColumnRenamed(
            "window", "window_end_ms"
        )


def is_out_of_range(time_ms: Column) -> Column:
    """Check whether a time is too far from the Unix epoch for Spark's timestamps and watermarks."""
    return ~time_ms.between(-_MAX_ABS_TIME_MS, _MAX_ABS_TIME_MS)


def _format_interval(duration_ms: int) -> str:
    return f"{duration_ms} milliseconds"
