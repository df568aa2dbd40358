"""Sessionize each key's events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, try_subtract, when

from tidewatch.operators.skew import salted_join


def with_sessions(
    events: DataFrame, key: str, time_col: str, max_gap: int
) -> DataFrame:
    """Add ``session_start``, beginning a new session after any gap longer than ``max_gap``.

    The key and timestamp must not be null. Events in the same gap-sized time bucket always share a
    session, so only each key's buckets are sorted. Their number is bounded by the time range, even
    for a skewed key.
    """
    bucketed = events.withColumn(
        "_cell", expr(_time_bucket_index(time_col, max_gap + 1))
    )
    buckets = bucketed.groupBy(key, "_cell").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_cell")
    within_gap = try_subtract("first", lag("last").over(window)) <= max_gap
    starts = buckets.withColumn(
        "start", when(~within_gap.eqNullSafe(True), col("first"))
    )
    sessions = starts.select(
        key, "_cell", F.max("start").over(window).alias("session_start")
    )
    return salted_join(bucketed, sessions, [key, "_cell"]).drop("_cell")


def _time_bucket_index(time_col: str, bucket_size: int) -> str:
    """Return a SQL expression for the bucket index, using overflow-safe floor division."""
    return f"`{time_col}` div {bucket_size} - int(`{time_col}` % {bucket_size} < 0)"
