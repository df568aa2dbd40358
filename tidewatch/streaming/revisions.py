"""Incremental results that are revised when late events arrive.

No watermark is used, so events can be arbitrarily late. Job state is stored in tables organized by
event time, so a micro-batch reads only the time ranges around its own events. It applies the regular
batch operators, which handle skewed keys, to those ranges and writes only the changed rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_add

from tidewatch.functions.time import Duration, floor_to, millis
from tidewatch.operators.skew import salted_join
from tidewatch.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable, RangeSet
from tidewatch.streaming.batches import MicroBatch


def compute_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the rows only in ``current``, plus tombstones for the rows only in ``previous``."""
    retractions = previous.withColumn("_sign", lit(-1))
    signed = current.withColumn("_sign", lit(1)).unionByName(retractions)
    deltas = signed.groupBy(current.columns).agg(F.sum("_sign").alias("_sign"))
    return (
        deltas.filter("_sign <> 0")
        .withColumn(TOMBSTONE_COLUMN, col("_sign") < 0)
        .drop("_sign")
    )


def merge_partial_aggregates(
    batch: MicroBatch,
    table: KeyedTable,
    partials: DataFrame,
    merge_exprs: Sequence[Column],
) -> DataFrame:
    """Merge the batch's partial aggregates, one per key, with the stored ones and upsert them."""
    if not batch.finds_empty(table):
        partials = batch.cache(partials)
        combined = partials.unionByName(batch.matching(table, partials))
        partials = combined.groupBy(table.keys).agg(*merge_exprs)
    return batch.upsert(table, partials)


def add_counts(batch: MicroBatch, table: KeyedTable, counts: DataFrame) -> DataFrame:
    """Add the batch's ``cnt`` to the stored count for each key."""
    return merge_partial_aggregates(batch, table, counts, [F.sum("cnt").alias("cnt")])


def compute_incremental_changes(
    batch: MicroBatch,
    operator: Callable[[DataFrame], DataFrame],
    new_events: DataFrame,
    context: DataFrame | None,
) -> DataFrame:
    """Return the changes that ``new_events`` make to an operator's result (see ``compute_changes``).

    ``context`` holds the earlier events that can interact with them. The operator runs over it with
    and without the new events, so any errors at the boundaries of the context cancel out.
    """
    if context is None:
        return operator(new_events)
    context = batch.cache(context)
    return compute_changes(operator(new_events.unionByName(context)), operator(context))


def read_nearby_events(
    batch: MicroBatch,
    event_log: KeyedTable,
    new_events: DataFrame,
    key: str,
    max_gap: Duration,
) -> DataFrame | None:
    """Read a superset of the earlier events within ``max_gap`` of a new event with the same key."""
    block_size_ms = max(millis(max_gap), 1)
    block_start = floor_to(col("ts_ms"), block_size_ms)
    nearby_starts = explode(
        array(
            *(
                try_add(block_start, lit(offset * block_size_ms))
                for offset in (-1, 0, 1)
            )
        )
    )
    return read_events_in_blocks(
        batch,
        event_log,
        new_events.select(key, nearby_starts.alias("ts_ms")),
        block_size_ms,
    )


def read_events_in_blocks(
    batch: MicroBatch, event_log: KeyedTable, blocks: DataFrame, block_size_ms: int
) -> DataFrame | None:
    """Read earlier batches' events in ``blocks``, or return None if the log has none at all.

    Each block is identified by a key and a start time, ``ts_ms``, aligned to ``block_size_ms``.
    """
    if batch.finds_empty(event_log):
        return None
    time_ranges = RangeSet.of(blocks, col("ts_ms")).widened(after=block_size_ms - 1)
    events = batch.earlier(event_log, time_ranges).withColumn(
        "_block", floor_to(col("ts_ms"), block_size_ms)
    )
    block_keys = blocks.withColumnRenamed("ts_ms", "_block").distinct()
    return salted_join(events, block_keys, block_keys.columns, "left_semi").drop(
        "_block"
    )
