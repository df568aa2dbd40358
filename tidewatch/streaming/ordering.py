"""Streaming queries whose results depend on arrival order.

Spark's keyed state routes all rows for a key to one task, which a single hot account or sensor
would overload. These queries instead run the batch operators, which split hot keys, on each
micro-batch, and carry pending rows over to the next one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import DataStreamWriter

from tidewatch.functions.time import MAX_TIME_MS, MIN_TIME_MS, Duration, millis
from tidewatch.operators.lateness import with_max_event_time
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.run import Run


@dataclass(frozen=True)
class WatermarkAdvance:
    """The watermark before and after a micro-batch, in epoch milliseconds."""

    since: int
    until: int


def process_in_arrival_order(
    run: Run,
    delay: Duration,
    handler: Callable[[MicroBatch, WatermarkAdvance, DataFrame], None],
    feed: DataFrame,
    to_events: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataStreamWriter:
    """Build a query that calls ``handler(batch, advance, events)`` on each micro-batch.

    Each event has its running maximum event time in ``newest_ms``. The feed must arrive in ``seq``
    order, so that lateness is evaluated exactly as in batch mode, regardless of micro-batch
    boundaries. This function does not buffer or drop events.
    """

    def process_batch(batch: MicroBatch) -> None:
        is_signal = col("_ended").isNotNull()
        state = batch.recall()
        events = batch.cache(to_events(batch.rows.filter(~is_signal).drop("_ended")))
        progress_df = batch.rows.filter(is_signal).select("_ended")
        progress_df = progress_df.unionByName(
            events.select("ts_ms"), allowMissingColumns=True
        )
        has_ended, batch_max_ms = progress_df.agg(
            bool_or("_ended"), F.max("ts_ms")
        ).first()
        prev_watermark = state.get("watermark", MIN_TIME_MS)
        prev_max_ms = state.get("newest")
        watermark = max(prev_watermark, _watermark(batch_max_ms, delay, has_ended))
        handler(
            batch,
            WatermarkAdvance(prev_watermark, watermark),
            with_max_event_time(events, initial_ms=prev_max_ms),
        )
        batch.remember(
            watermark=watermark, newest=_max_timestamp(prev_max_ms, batch_max_ms)
        )

    end_signal = run.end_signal(feed.sparkSession)
    return foreach_batch(
        feed.unionByName(end_signal, allowMissingColumns=True), run, process_batch
    )


def _watermark(
    max_event_time_ms: int | None, delay: Duration, has_ended: bool | None
) -> int:
    if has_ended:
        return MAX_TIME_MS
    return (
        MIN_TIME_MS if max_event_time_ms is None else max_event_time_ms - millis(delay)
    )


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
