"""Time series trend detection: sustained rises, consecutive runs and linear trends.

The key, ``ts_ms`` and the measured value must not be null.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    try_subtract,
    when,
)

from tidewatch.functions.time import Duration, millis
from tidewatch.operators.timeline import WindowFrame, Timeline
from tidewatch.operators.windows import Windows


def find_sustained_rises(
    series: DataFrame, key: str, value_col: str, hold: Duration
) -> DataFrame:
    """Find rises after which the value does not fall for ``hold``, a period ending at ``alert_ms``.

    A rise starts a timer unless one is already running, and a fall cancels it. A timer that expires
    at a row's timestamp fires before that row, and missing data does not count as a fall. A long
    upward trend therefore alerts once per ``hold``.
    """
    hold_ms = millis(hold)
    ts = col("ts_ms")
    next_fall = col("_next_fall")
    is_rise = col(value_col) > col("_previous")
    is_fall = col(value_col) < col("_previous")
    candidates = (
        Timeline.of(series, [key])
        .lag(col(value_col), "_previous")
        .running_min(WindowFrame.AFTER, _next_fall=when(is_fall, ts))
        .rows.filter(is_rise & (next_fall.isNull() | (next_fall >= ts + hold_ms)))
        .groupBy(key, "_next_fall", "ts_ms")
        .agg(F.min("seq").alias("seq"), min_by(value_col, "seq").alias(value_col))
    )
    # Which rise starts the next timer depends on the previous timer, so each non-decreasing run is
    # scanned sequentially. The scan streams batches and sees at most one row per millisecond.
    run_keys = [key, "_next_fall"]
    sorted_df = candidates.withColumn(
        "_number", row_number().over(Window.partitionBy(*run_keys).orderBy(ts))
    ).sortWithinPartitions(*run_keys, ts)
    timer_starts = sorted_df.mapInArrow(
        partial(_throttle_rows, hold_ms), sorted_df.schema
    )
    return timer_starts.select(
        key, "seq", "ts_ms", value_col, (ts + hold_ms).alias("alert_ms")
    )


def summarize_blocks(
    series: DataFrame, key: str, value_col: str, blocks: Windows
) -> DataFrame:
    """Return ``first``/``last`` rows and ``low``/``high`` values per key and block (``ts_ms``)."""
    row = struct("ts_ms", "seq", col(value_col).alias("value"))
    aggregates = F.min("row"), F.max("row"), F.min(value_col), F.max(value_col)
    summaries = blocks.panes(series.withColumn("row", row), [key], *aggregates)
    return summaries.toDF(key, "ts_ms", "first", "last", "low", "high")


def summary_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several block summaries into one."""
    agg_funcs = {"first": F.min, "last": F.max, "low": F.min, "high": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def find_affected_blocks(
    summaries: DataFrame, changed: DataFrame, key: str, hold: Duration
) -> DataFrame:
    """Find the blocks needed to recompute ``find_sustained_rises`` for the ``changed`` blocks.

    The result contains each block's key and ``ts_ms``. No timer outlasts a fall, or a flat period
    or data gap of at least ``hold``. The affected range therefore ends, in both directions, at the
    nearest unchanged block that shows one of these.
    """
    asc_window = Window.partitionBy(key).orderBy("ts_ms")
    block_ts = col("ts_ms")
    first, last, low, high = map(col, ("first", "last", "low", "high"))
    is_changed = col("changed").isNotNull()
    hold_ms = millis(hold)
    has_fall = (first["value"] > low) | (high > last["value"])
    is_flat = (low == high) & (last["ts_ms"] - first["ts_ms"] >= hold_ms)
    previous_ts = lag(when(~is_changed, last["ts_ms"])).over(asc_window)
    follows_gap = try_subtract(first["ts_ms"], previous_ts) >= hold_ms

    def is_affected(window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(when(is_changed, True).when(col("resets"), False), True).over(
            preceding
        )

    desc_window = Window.partitionBy(key).orderBy(block_ts.desc())
    return (
        summaries.join(
            changed.select(key, block_ts, expr("1 AS changed")), [key, "ts_ms"], "full"
        )
        .withColumn("resets", has_fall | is_flat | follows_gap)
        .withColumn(
            "reached", is_changed | is_affected(asc_window) | is_affected(desc_window)
        )
        # Include the preceding block, since the last value before a gap is still needed.
        .withColumn("needed", col("reached") | lead("reached").over(asc_window))
        .filter("needed")
        .select(key, block_ts)
    )


def find_runs(
    series: DataFrame, key: str, condition: Column, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive rows within a key that satisfy ``condition``.

    The result contains ``first_seq``, ``start_ms``, ``last_ms``, ``cnt``, the ``lowest`` and
    ``highest`` values, and ``ended_ms``, the timestamp of the row that ended the run, if any.
    """
    sort_key = struct("ts_ms", "seq")
    return (
        Timeline.of(series, [key])
        .running_min(WindowFrame.AFTER, _break=when(~condition, sort_key))
        .rows.filter(condition)
        .groupBy(
            key, col("_break.ts_ms").alias("ended_ms"), col("_break.seq").alias("_by")
        )
        .agg(
            F.min(sort_key)["seq"].alias("first_seq"),
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("last_ms"),
            count("*").alias("cnt"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
        )
        .drop("_by")
    )


def fit_linear_trends(
    series: DataFrame, key: str, value_col: str, windows: Windows
) -> DataFrame:
    """Fit a least-squares line for each key and window with at least two distinct timestamps.

    The result contains ``cnt``, the fitted ``level`` at the window end and the ``slope`` per
    millisecond. Time is measured from the window end, since epoch timestamps would lose too much
    floating-point precision.
    """
    offset = col("ts_ms") - col("window_end_ms")
    fits = windows.aggregate(
        series,
        [key],
        count("*").alias("cnt"),
        regr_intercept(value_col, offset).alias("level"),
        regr_slope(value_col, offset).alias("slope"),
        (F.min("ts_ms") < F.max("ts_ms")).alias("_has_slope"),
    )
    return fits.filter("_has_slope").drop("_has_slope")


def _throttle_rows(
    gap_ms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep each group's first row, then each row at least ``gap_ms`` after the last one kept.

    Timestamps are mapped to an elapsed time with a full gap before every group, so the kept rows
    form a single linked chain. Pointer jumping doubles the resolved part of the chain on each pass.
    """
    gap_ms, last_kept_ms = max(gap_ms, 1), 0
    for batch in batches:
        times = batch["ts_ms"].to_numpy()
        is_first = batch["_number"].to_numpy() == 1
        deltas = np.where(
            is_first, gap_ms, np.diff(times, prepend=last_kept_ms).clip(max=gap_ms)
        )
        elapsed = np.cumsum(deltas)
        next_index = np.append(np.searchsorted(elapsed, elapsed + gap_ms), len(elapsed))
        chain = np.searchsorted(elapsed, [gap_ms])
        while chain[-1] < len(elapsed):
            chain = np.append(chain, next_index[chain])
            next_index = next_index[next_index]
        kept_indices = chain[chain < len(elapsed)]
        last_kept_ms = times[kept_indices[-1]] if len(kept_indices) else last_kept_ms
        yield batch.take(kept_indices)
