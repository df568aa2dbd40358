"""Watermark and late-data handling for the heavily out-of-order feed of ``key seconds`` lines.

``arrivals`` has ``seq``, ``event_key``, ``ts_ms`` and ``newest_ms``. Requires tumbling windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by

from tidewatch.functions.time import Duration
from tidewatch.operators import lateness
from tidewatch.operators.windows import Windows

WINDOWS = Windows("10 seconds")
DELAY = "5 seconds"
ALLOWED_LATENESS = "5 seconds"
KEYS = ("event_key",)


def kept(
    arrivals: DataFrame, windows: Windows = WINDOWS, delay: Duration = DELAY
) -> DataFrame:
    """Return the events that arrived before the watermark closed their window."""
    return arrivals.filter(~lateness.is_window_closed(windows, delay)).select(
        "seq", *KEYS, "ts_ms"
    )


def get_last_arrivals(events: DataFrame, windows: Windows = WINDOWS) -> DataFrame:
    """Return the ``seq`` and ``ts_ms`` of the last event to arrive per key and window."""
    agg_exprs = F.max("seq").alias("seq"), max_by("ts_ms", "seq").alias("ts_ms")
    return windows.aggregate(events, KEYS, *agg_exprs)


def select_last_timestamps(last_events: DataFrame) -> DataFrame:
    """Select each last arrival's event time as ``last_ms``; it may not be the window's maximum."""
    return last_events.select(*KEYS, "window_end_ms", col("ts_ms").alias("last_ms"))


def count_watermark_drops(
    arrivals: DataFrame, windows: Windows = WINDOWS, delay: Duration = DELAY
) -> DataFrame:
    """Count the events ``kept`` and ``dropped`` by the watermark per key and window."""
    is_closed = lateness.is_window_closed(windows, delay)
    agg_exprs = count_if(~is_closed).alias("kept"), count_if(is_closed).alias("dropped")
    return windows.aggregate(arrivals, KEYS, *agg_exprs)


def compute_late_updates(
    arrivals: DataFrame,
    windows: Windows = WINDOWS,
    delay: Duration = 0,
    allowed_lateness: Duration = ALLOWED_LATENESS,
) -> DataFrame:
    """Return each window's initial count and one update per late event within allowed lateness."""
    counts = lateness.count_by_lateness(
        arrivals, KEYS, windows, delay, allowed_lateness
    )
    return lateness.firings(counts, KEYS, already_fired=lit(0))
