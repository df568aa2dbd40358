"""Ad click analytics: counts by province and a daily cap that excludes excess clicks from billing.

The cap is checked before a click is counted. With a cap of 10, a user's first 11 clicks on an ad
in a UTC day pass. The 12th triggers the day's only warning and is dropped, as are all later clicks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tidewatch.functions.time import Duration, utc_day, window_label
from tidewatch.operators.matching import asof_join
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.windows import Windows

PROVINCE_WINDOWS = Windows("1 minute", "5 seconds")
DAILY_CAP = 10
LOOKBACK = "24 hours"
CAP_KEYS = ("user_id", "ad_id", "click_day")


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with a non-null user, ad and timestamp, and add ``click_day``."""
    valid_clicks = filter_not_null(clicks, "user_id", "ad_id", "ts_ms")
    return valid_clicks.withColumn("click_day", utc_day(col("ts_ms")))


def rank_daily_clicks(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Add ``click_no`` in arrival order, keeping clicks up to and including the first dropped one.

    Spark applies the rank limit in each task before the shuffle, so bot traffic is pruned early.
    """
    row_number = F.row_number().over(Window.partitionBy(*CAP_KEYS).orderBy("seq"))
    return (
        filter_valid_clicks(clicks)
        .withColumn("click_no", row_number)
        .filter(col("click_no") <= _first_dropped_rank(cap))
        .withColumn("click_no", col("click_no").cast("bigint"))
    )


def apply_click_cap(ranked_clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Return the clicks allowed by the daily cap."""
    return ranked_clicks.filter(col("click_no") < _first_dropped_rank(cap)).drop(
        "click_day"
    )


def warnings(ranked_clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Return one warning per user, ad and day, triggered by the first click the cap drops."""
    message = lit(f"Click over{cap}times today").alias("msg")
    first_dropped = ranked_clicks.filter(col("click_no") == _first_dropped_rank(cap))
    return first_dropped.select(*CAP_KEYS, "seq", "ts_ms", message)


def count_daily_clicks(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Count total ``clicks`` and ``dropped`` clicks per user, ad and day."""
    dropped_count = greatest(count("*") - (_first_dropped_rank(cap) - 1), lit(0))
    agg_exprs = count("*").alias("clicks"), dropped_count.alias("dropped")
    return filter_valid_clicks(clicks).groupBy(*CAP_KEYS).agg(*agg_exprs)


def summarize_cap_impact(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Count raw, passed and dropped clicks and capped users per day and ad."""
    return (
        count_daily_clicks(clicks, cap)
        .groupBy("click_day", "ad_id")
        .agg(
            F.sum("clicks").alias("raw_clicks"),
            (F.sum("clicks") - F.sum("dropped")).alias("passed_clicks"),
            F.sum("dropped").alias("dropped_clicks"),
            count_if(col("dropped") > 0).alias("blacklisted_users"),
        )
    )


def count_by_province(
    clicks: DataFrame, windows: Windows = PROVINCE_WINDOWS
) -> DataFrame:
    """Count clicks per window and province, adding a formatted ``window_end`` for dashboards."""
    counts = windows.count(filter_not_null(clicks, "province"), ["province"])
    label = window_label(col("window_end_ms")).alias("window_end")
    return counts.select("window_end_ms", label, "province", "cnt")


def credit_purchases(
    events: DataFrame,
    clicks: DataFrame,
    cap: int = DAILY_CAP,
    lookback: Duration = LOOKBACK,
) -> DataFrame:
    """Attribute each purchase to the buyer's last click within ``lookback`` that passed the cap.

    Purchases are deduplicated by user and timestamp. Several can be attributed to the same click.
    """
    raw_purchases = filter_not_null(events, "user_id", "ts_ms").filter(
        col("behavior") == "PURCHASE"
    )
    purchases = raw_purchases.select("user_id", "ts_ms").distinct()
    valid_clicks = apply_click_cap(
        rank_daily_clicks(clicks.drop("city"), cap), cap
    ).drop("click_no")
    return asof_join(purchases, valid_clicks, "user_id", lookback).select(
        "user_id",
        col("left.ts_ms").alias("purchase_ms"),
        col("right.seq").alias("click_seq"),
        "right.ad_id",
        "right.province",
        (col("left.ts_ms") - col("right.ts_ms")).alias("lag_ms"),
    )


def _first_dropped_rank(cap: int) -> int:
    return cap + 2
