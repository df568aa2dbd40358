"""Helpers for keying, filtering and sampling corpus rows that avoid shuffling document text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from tidewatch.sources.storage import store

BROADCAST_ROWS_CONF = "spark.tidewatch.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def row_key() -> Column:
    """Build a compact composite ``key`` that identifies documents even with null or duplicate ids.

    Rows with the same id and text have the same key. Keys sort by ``doc_id``, nulls last.
    """
    text_hash = xxhash64("text").alias("text_hash")
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", text_hash).alias("key")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if its row count is small enough.

    Above ``spark.tidewatch.llm.broadcastRows``, the join shuffles. A materialized table has no
    partitioning to preserve, which lets adaptive query execution split skewed join partitions.
    """
    lookup_df = store(df)
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in the ``key`` column of ``keys``."""
    return _filter_by_key(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the ``key`` column of ``keys``."""
    return _filter_by_key(docs, keys, "left_anti")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / lit(2.0**53)


def count_labels(df: DataFrame, max_labels: int) -> dict:
    """Return the row count for each non-null ``label``, sorted by label."""
    counts_df = df.filter(isnotnull("label")).groupBy("label").count()
    counts = counts_df.orderBy("label").limit(max_labels + 1).collect()
    if len(counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    return dict(counts)


def sample_per_label(df: DataFrame, counts: dict, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``label``, given the per-label row ``counts``.

    Sampling uses a content hash, so it is independent of partitioning. Rows are prefiltered so that
    little more than the sample itself is shuffled.
    """
    if not counts:
        return df.limit(0)
    rates = (
        lit(value)
        for label, count in counts.items()
        for value in (label, 2 * size / count)
    )
    sample_key = deterministic_uniform(*df.columns)
    candidates_df = df.filter(
        sample_key < try_element_at(create_map(*rates), col("label"))
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy(sample_key))
    return (
        candidates_df.withColumn("place", rank)
        .filter(col("place") <= size)
        .drop("place")
    )


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_df = docs.select(row_key(), struct("*").alias("row"))
    return keyed_df.join(materialize_lookup(keys.select("key")), "key", how).select(
        "row.*"
    )
