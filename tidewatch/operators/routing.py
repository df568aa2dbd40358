"""Shuffle-free row filtering and routing for batch and streaming DataFrames."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, when


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(reduce(operator.and_, map(isnotnull, columns)))


def label_rows(df: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Emit one copy of each row per ``label`` whose condition it satisfies."""
    matched_labels = array(
        *(when(condition, label) for label, condition in labels.items())
    )
    return df.withColumn("label", explode(matched_labels)).filter(
        col("label").isNotNull()
    )


def select_labels(labelled_df: DataFrame, *labels: str) -> DataFrame:
    """Return the rows whose ``label`` is one of ``labels``."""
    return labelled_df.filter(col("label").isin(*labels))


def select_shards(
    df: DataFrame, column: str, shards: int, wanted: Sequence[int]
) -> DataFrame:
    """Return the rows in the ``wanted`` shards, with ``shard`` (``column % shards``) prepended.

    The remainder keeps the sign of the value, so nulls and most negative values match no shard.
    """
    if not wanted or not all(0 <= shard < shards for shard in wanted):
        raise ValueError(f"{wanted} are not shards out of {shards}")
    shard = (col(column) % shards).cast("int").alias("shard")
    return df.select(shard, "*").filter(col("shard").isin(*wanted))
