"""Approximate heavy hitter detection per window using frequent-items sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

from tidewatch.operators.windows import Windows


def heavy_hitters(
    events: DataFrame, column: str, windows: Windows, support: float
) -> DataFrame:
    """Find the values in each window with a relative frequency of at least ``support``.

    Values below ``support / 2`` are never reported. The result includes the window's exact
    ``total`` and the value's ``est_cnt``. Only one frequent-items sketch per task and window is
    shuffled. A sketch tracking ``n`` values has an error below ``3 / n`` of the total, here
    ``support / 8``, so a threshold of ``0.75 * support`` satisfies both bounds.
    """
    k = math.ceil(2 / support)
    max_tracked = math.ceil(24 / support)
    top_items = call_function("approx_top_k", col(column), lit(k), lit(max_tracked))
    return (
        windows.aggregate(
            events, [], count("*").alias("total"), top_items.alias("_leaders")
        )
        .select("window_end_ms", "total", inline("_leaders").alias(column, "est_cnt"))
        .filter(col("est_cnt") >= col("total") * (0.75 * support))
    )
