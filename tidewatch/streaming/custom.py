"""User-defined functions over stream windows. Late events update their windows' results."""

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidewatch.operators import custom
from tidewatch.operators.windows import Windows
from tidewatch.sources.keyed_table import KeyedTable, RangeSet
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.revisions import compute_changes
from tidewatch.streaming.run import Run

_WINDOW_END_COLUMN = "window_end_ms"


def aggregate_stream(
    events: DataFrame,
    key: str,
    value: str,
    windows: Windows,
    aggregate: custom.Aggregate,
    output_path: str,
    run: Run,
) -> DataStreamWriter:
    """Build a query that upserts aggregates per key and window into a table at ``output_path``.

    The ``accumulator`` is stored alongside the result. Each task pre-aggregates its own rows, so a
    hot key has only one partial accumulator per task and batch to merge into the stored one.
    """
    table = KeyedTable(
        events.sparkSession, output_path, [key, _WINDOW_END_COLUMN], _WINDOW_END_COLUMN
    )

    def merge_batch(batch: MicroBatch) -> None:
        partials = custom.accumulate(batch.rows, key, value, windows, aggregate)
        if not batch.finds_empty(table):
            partials = batch.cache(partials)
            partials = partials.union(
                batch.matching(table, partials).select(partials.columns)
            )
        batch.upsert(table, custom.merge_accumulators(partials, key, aggregate))

    return foreach_batch(events, run, merge_batch)


def apply_to_stream_windows(
    events: DataFrame,
    key: str,
    columns: Sequence[str],
    windows: Windows,
    window_fn: Callable[[Any, int, int, custom.Rows], Iterable[tuple]],
    schema: str,
    output_path: str,
    run: Run,
) -> DataStreamWriter:
    """Build a query that upserts ``apply_window_function`` results into a table at ``output_path``.

    Whenever a window receives a new row, ``window_fn`` is rerun on all of that window's rows. Its
    results are numbered by ``result_no`` and replace all previous results for the window.
    """
    spark = events.sparkSession
    event_log = KeyedTable(spark, f"{run.checkpoint}/events", place="ts_ms")
    table = KeyedTable(
        spark, output_path, [key, _WINDOW_END_COLUMN, "result_no"], _WINDOW_END_COLUMN
    )

    def enumerate_results(*window_args: Any) -> custom.Rows:
        return (
            (result_no, *result)
            for result_no, result in enumerate(window_fn(*window_args))
        )

    def recompute_windows(batch: MicroBatch) -> None:
        new_events = batch.upsert(
            event_log, batch.rows.select(key, "ts_ms", "seq", *columns)
        )
        rows = windows.assign(new_events)
        affected_windows = rows.select(key, _WINDOW_END_COLUMN).distinct()
        if not batch.finds_empty(event_log):
            ranges = RangeSet.of(new_events, event_log.place).widened(
                windows.size_ms, windows.size_ms
            )
            previous_rows = windows.assign(batch.earlier(event_log, ranges))
            rows = rows.unionByName(
                previous_rows.join(
                    affected_windows, [key, _WINDOW_END_COLUMN], "left_semi"
                )
            )
        results = custom.apply_to_assigned_windows(
            rows, key, columns, windows, enumerate_results, f"result_no int, {schema}"
        )
        if not batch.finds_empty(table):
            results = compute_changes(
                results,
                batch.matching(table, affected_windows, [key, _WINDOW_END_COLUMN]),
            )
        batch.upsert(table, results)

    return foreach_batch(events, run, recompute_windows)
