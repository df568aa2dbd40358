"""Exact running distinct counts, and approximate counts using mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from tidewatch.operators.skew import salted_join
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import Windows

# 2**14 registers: at most 16 KiB per sketch and a standard error of about 0.8%.
SKETCH_BITS = 14


def running_distinct_count(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the running distinct count (``distinct_cnt``) of ``column`` per key at each ``seq``.

    Each value's first occurrence is found by aggregation and ordered just before its source row,
    so a very frequent value is never joined or sorted in a single partition.
    """
    return count_first_occurrences(
        df, df.groupBy(*keys, column).agg(F.min("seq").alias("seq")), keys
    )


def count_first_occurrences(
    df: DataFrame,
    first_seen: DataFrame,
    keys: Sequence[str],
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Count each key's ``first_seen`` rows at or before each ``seq``, as ``distinct_cnt``.

    Keys present in ``prior_counts`` resume from their previous ``distinct_cnt``.
    """
    events = df.select(*keys, "seq", lit(True).alias("_is_row"))
    combined = events.unionByName(
        first_seen.select(*keys, "seq", lit(False).alias("_is_row"))
    )
    timeline = Timeline.of(combined, keys, ["seq", "_is_row"], like=events)
    counts = (
        timeline.running_sum(distinct_cnt=(~col("_is_row")).cast("int"))
        .rows.filter("_is_row")
        .select("seq", *keys, "distinct_cnt")
    )
    if prior_counts is None:
        return counts
    offsets = prior_counts.select(*keys, col("distinct_cnt").alias("_start"))
    total = (zeroifnull("_start") + col("distinct_cnt")).alias("distinct_cnt")
    return salted_join(counts, offsets, keys, "left", busy=timeline.busy).select(
        "seq", *keys, total
    )


def sketch_panes(
    events: DataFrame, keys: Sequence[str], column: str, windows: Windows
) -> DataFrame:
    """Compute the exact ``cnt`` and an HLL ``sketch`` of a column per key and pane (``ts_ms``)."""
    sketch = hll_sketch_agg(column, SKETCH_BITS).alias("sketch")
    return windows.panes(events, keys, count("*").alias("cnt"), sketch)


def merge_sketches(
    panes: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Merge panes into an exact ``cnt`` and an approximate ``distinct_cnt`` per key and window."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return windows.aggregate(
        panes, keys, F.sum("cnt").alias("cnt"), estimate.alias("distinct_cnt")
    )
