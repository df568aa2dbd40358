"""Anomaly scoring of each account's daily ad clicks.

The daily cap only blocks accounts that repeatedly click the same ad. This unsupervised model
estimates the tail probability of each signal level across all account-days, then scores a day by
summing the surprisal of its levels (based on Li et al., "ECOD", 2022). A bot that stays under the
cap is still detectable by its click volume, click rate, regular intervals, province changes or
round-the-clock activity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from tidewatch.analytics import ads
from tidewatch.functions.time import HOUR, SECOND, floor_to
from tidewatch.operators.timeline import Timeline

SIGNALS = (
    "clicks",
    "top_ad_clicks",
    "quick_clicks",
    "even_clicks",
    "moves",
    "active_hours",
)

QUICK_GAP_MS = 10 * SECOND
# Maximum relative difference for two consecutive click gaps to count as regular.
REGULAR_GAP_TOLERANCE = 0.1
# Signals are 64-bit counts, so each has at most 64 times this many levels.
_LEVELS_PER_DOUBLING = 4


def compute_daily_signals(clicks: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` per ``user_id`` and ``click_day``. Higher values are more suspicious."""
    keys = ["user_id", "click_day"]
    valid = ads.filter_valid_clicks(clicks).select(
        *keys, "ad_id", "province", "ts_ms", "seq"
    )
    lagged = (
        Timeline.of(valid, keys)
        .lag(struct("ts_ms", "province"), "last", "before_last")
        .rows
    )
    gap = col("ts_ms") - col("last.ts_ms")
    prev_gap = col("last.ts_ms") - col("before_last.ts_ms")
    # A zero gap indicates a redelivered row, not a second click.
    is_regular = (gap > 0) & (F.abs(gap - prev_gap) <= REGULAR_GAP_TOLERANCE * prev_gap)
    hour = pmod((floor_to(col("ts_ms"), HOUR) / HOUR).cast("bigint"), lit(24))
    counts = {
        "clicks": F.count("*"),
        "quick_clicks": count_if(gap.between(1, QUICK_GAP_MS)),
        "even_clicks": count_if(is_regular),
        "moves": count_if(col("province") != col("last.province")),
    }
    per_ad = lagged.groupBy(*keys, "ad_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        bit_or(F.pow(2, hour).cast("int")).alias("hour_bits"),
    )
    return per_ad.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.max("clicks").alias("top_ad_clicks"),
        bit_count(bit_or("hour_bits")).cast("bigint").alias("active_hours"),
    )


def fit_baseline(signals: DataFrame) -> DataFrame:
    """Fit the upper-tail surprisal in bits (``surprise``) for each ``signal`` and ``level``."""
    unpivoted = signals.unpivot([], list(SIGNALS), "signal", "value")
    histogram = unpivoted.groupBy(
        "signal", _log_bucket(col("value")).alias("level")
    ).count()
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("level")))
    surprisal = log2(F.sum("count").over(signal_window) / tail_count)
    return histogram.select("signal", "level", surprisal.alias("surprise"))


def score_days(signals: DataFrame, model: DataFrame) -> DataFrame:
    """Add the total surprisal (``score``) and its largest contributor (``main_signal``), if any.

    A level not seen in training falls back to the nearest lower level in the model.
    """
    entries = model.agg(
        collect_list(struct("signal", "level", "surprise")).alias("steps")
    )
    lookups = entries.select(
        struct(*(_build_surprisal_lookup(name).alias(name) for name in SIGNALS))
    )
    surprisals = {name: col("_model")[name][_log_bucket(col(name))] for name in SIGNALS}
    contributions = (
        struct(bits.alias("bits"), lit(name).alias("name"))
        for name, bits in surprisals.items()
    )
    return (
        signals.withColumn("_model", lookups.scalar())
        .withColumn("score", sum(surprisals.values()))
        .withColumn(
            "main_signal", when(col("score") > 0, greatest(*contributions)["name"])
        )
        .drop("_model")
    )


def _log_bucket(count: Column) -> Column:
    return floor(log2(count + 1) * _LEVELS_PER_DOUBLING).cast("int")


def _build_surprisal_lookup(signal: str) -> Column:
    def get_surprisal(level: Column) -> Column:
        entries = F.filter(
            "steps", lambda entry: (entry.signal == signal) & (entry.level <= level)
        )
        return zeroifnull(array_max(entries["surprise"]))

    return transform(sequence(lit(0), lit(64 * _LEVELS_PER_DOUBLING)), get_surprisal)
