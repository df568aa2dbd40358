"""Top-N keys per window, ranking streaks and text reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
)

from tidewatch.functions.time import format_utc


def rank_top_keys(
    counts: DataFrame, key: str, top_n: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` keys by ``cnt`` per window and group; ties go to the lower key.

    Spark limits each task to ``top_n`` rows per group before the shuffle, so a large window is
    never shuffled to one partition in full.
    """
    partition_cols = ["window_end_ms", *group_by]
    rank_window = Window.partitionBy(*partition_cols).orderBy(desc("cnt"), key)
    return (
        counts.withColumn("rnk", row_number().over(rank_window))
        .filter(col("rnk") <= top_n)
        .select(
            *partition_cols,
            col("rnk").cast("bigint"),
            *counts.drop(*partition_cols).columns
        )
    )


def find_streaks(ranking: DataFrame, key: str, slide_ms: int) -> DataFrame:
    """Return one row per run of consecutive windows in which a key stays in the ranking.

    A key has at most one row per window, regardless of its event count.
    """
    row_num = row_number().over(Window.partitionBy(key).orderBy("window_end_ms"))
    return (
        ranking.withColumn(
            "_streak", col("window_end_ms") - row_num.cast("bigint") * slide_ms
        )
        .groupBy(key, "_streak")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            count("*").alias("n_windows"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("_streak")
    )


@dataclass(frozen=True)
class ReportLayout:
    """The printf-style templates for a ranking report."""

    head: str
    """Header template, formatted with the window end time."""
    entry: str
    """Entry template, formatted with the rank, key and count."""
    foot: str

    def render(self, ranking: DataFrame, key: str) -> DataFrame:
        """Render a ranking as one ``report`` string per ``window_end_ms``."""
        entry = format_string(self.entry, "rnk", key, "cnt").alias("text")
        entries = array_join(sort_array(collect_list(struct("rnk", entry)))["text"], "")
        header = format_string(self.head, format_utc(col("window_end_ms")))
        report = concat(header, entries, lit(self.foot))
        return ranking.groupBy("window_end_ms").agg(report.alias("report"))
