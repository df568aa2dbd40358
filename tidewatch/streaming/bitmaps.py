"""Bitmap-based distinct counts per window, with no limit on event lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, lit, shiftright, zeroifnull

from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.streaming.batches import MicroBatch


class WindowBitmaps:
    """One bitmap per window, stored as its nonzero 64-bit words.

    The bitmaps are sparse, so most of Spark's built-in 4 KiB bitmaps would hold a single set bit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._words = KeyedTable(
            spark, path, ["window_end_ms", "word_no"], "window_end_ms"
        )

    def set(self, batch: MicroBatch, bits: DataFrame) -> DataFrame:
        """Set bits and return the new ones. (``window_end_ms``, ``bit``) pairs must be unique."""
        keys = self._words.keys
        mask = expr("shiftleft(1L, int(bit % 64))")
        indexed_bits = bits.withColumn("word_no", shiftright("bit", 6))
        if batch.finds_empty(self._words):
            indexed_bits = indexed_bits.withColumn("word", lit(0).cast("bigint"))
        else:
            indexed_bits = batch.cache(indexed_bits)
            indexed_bits = indexed_bits.join(
                batch.matching(self._words, indexed_bits), keys, "left"
            )
        word = zeroifnull("word")
        new_bits = batch.cache(indexed_bits.filter(word.bitwiseAND(mask) == 0))
        updated_words = new_bits.groupBy(keys).agg(
            bit_or(word.bitwiseOR(mask)).alias("word")
        )
        batch.upsert(self._words, updated_words)
        return new_bits.select(bits.columns)
