"""Streaming top-N rankings that stay correct with arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tidewatch.operators.ranking import rank_top_keys
from tidewatch.operators.windows import Windows
from tidewatch.sources.keyed_table import KeyedTable, RangeSet
from tidewatch.streaming.batches import MicroBatch


class StreamingRanking:
    """Maintains the ``top`` values of ``key`` per window in the keyed table ``<output>/rankings``.

    Each batch's partial counts per key and pane are stored in ``<state_path>/panes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_path: str,
        key: str,
        windows: Windows,
        top: int,
    ) -> None:
        end_column = "window_end_ms"
        self.table = KeyedTable(
            spark, f"{output}/rankings", [end_column, "rnk"], end_column
        )
        self._panes = KeyedTable(spark, f"{state_path}/panes", place="ts_ms")
        self._key = key
        self._windows = windows
        self._top = top

    def update(self, batch: MicroBatch, events: DataFrame) -> DataFrame:
        """Count a batch's events and return the full ranking of every window that changed.

        Counts never decrease, so a key can only appear in the updated ranking if it is already
        ranked or has new events. Only the panes of keys with new events are re-aggregated.
        """
        key, windows = self._key, self._windows
        new_panes = batch.upsert(
            self._panes, windows.panes(events, [key], count("*").alias("cnt"))
        )
        if batch.finds_empty(self._panes):
            return batch.upsert(
                self.table,
                rank_top_keys(windows.add_up(new_panes, [key]), key, self._top),
            )
        end_ranges = RangeSet.of(new_panes, col("ts_ms")).widened(-1, windows.size_ms)
        stored_panes = batch.earlier(
            self._panes, end_ranges.widened(windows.size_ms, -1)
        )
        counts = windows.add_up(
            new_panes.unionByName(stored_panes.join(new_panes, key, "left_semi")), [key]
        )
        is_affected = end_ranges.start_of(col("window_end_ms")).isNotNull()
        top_keys = rank_top_keys(counts, key, self._top).filter(is_affected)
        return batch.upsert(
            self.table, self._merged(top_keys, batch.earlier(self.table, end_ranges))
        )

    def _merged(self, top_keys: DataFrame, stored_rankings: DataFrame) -> DataFrame:
        candidates = (
            top_keys.unionByName(
                stored_rankings.withColumn("stored_cnt", col("cnt")), True
            )
            .repartition("window_end_ms")
            .groupBy("window_end_ms", self._key)
            .agg(F.max("cnt").alias("cnt"), F.max("stored_cnt").alias("stored_cnt"))
        )
        is_changed = ~col("cnt").eqNullSafe(col("stored_cnt"))
        return (
            rank_top_keys(candidates, self._key, self._top)
            .withColumn(
                "changed", bool_or(is_changed).over(Window.partitionBy("window_end_ms"))
            )
            .filter("changed")
            .select(*top_keys.columns)
        )
