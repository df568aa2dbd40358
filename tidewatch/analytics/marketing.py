"""App marketing analytics: total and per-channel activity, and channel conversion funnels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidewatch.functions.time import window_label
from tidewatch.operators.funnels import compute_funnel
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.windows import Windows

CHANNEL_WINDOWS = Windows("10 seconds", "5 seconds")
TRAILING_HOUR_WINDOWS = Windows("1 hour", "1 second")


def activity(events: DataFrame) -> DataFrame:
    """Filter out uninstalls. Events with a null or unknown ``behavior`` still count as activity."""
    return events.filter(~col("behavior").eqNullSafe("UNINSTALL"))


def count_by_channel(
    events: DataFrame, windows: Windows = CHANNEL_WINDOWS
) -> DataFrame:
    """Count activity events per window, channel and behavior."""
    keys = ["channel", "behavior"]
    return _format_dashboard_rows(
        windows.count(filter_not_null(activity(events), *keys), keys), windows
    )


def totals(events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS) -> DataFrame:
    """Count activity per window across all channels, using the per-channel output schema."""
    counts = windows.count(activity(events))
    labelled = counts.withColumns({"channel": lit("total"), "behavior": lit("all")})
    return _format_dashboard_rows(labelled, windows)


def channel_funnel(events: DataFrame) -> DataFrame:
    """Count the users who browsed, then clicked, then purchased within each channel."""
    behavior = col("behavior")
    steps = {
        "browsed": behavior == "BROWSE",
        "clicked": behavior == "CLICK",
        "purchased": behavior == "PURCHASE",
    }
    return compute_funnel(
        filter_not_null(events, "user_id", "channel", "ts_ms"),
        ["channel"],
        "user_id",
        steps,
    )


def _format_dashboard_rows(counts: DataFrame, windows: Windows) -> DataFrame:
    window_end = col("window_end_ms")
    return counts.select(
        window_end,
        window_label(window_end - windows.size_ms).alias("window_start"),
        window_label(window_end).alias("window_end"),
        "channel",
        "behavior",
        "cnt",
    )
