"""Apply user-defined Python functions to rows, which are sent to workers in Arrow batches.

Functions receive plain Python values, so a null is ``None`` and stays distinct from NaN. Prefer
native column expressions where possible; they are much faster.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tidewatch.operators.windows import Windows

Rows = Iterator[tuple]

_BATCH_ROWS = 10_000
_MAX_OPEN_ACCUMULATORS = 200_000


@dataclass(frozen=True)
class Aggregate[A]:
    """An incremental aggregate. Accumulators must be picklable and mergeable in any order."""

    start: Callable[[], A]
    add: Callable[[A, Any], A]
    merge: Callable[[A, A], A]
    result: Callable[[A], tuple]
    schema: str
    """The result schema as a DDL string."""

    def merge_pickled(self, partials: Iterable[bytes]) -> A:
        """Merge one or more pickled accumulators."""
        return reduce(self.merge, map(pickle.loads, partials))


def filter_with(
    rows: DataFrame, columns: Sequence[str], predicate: Callable[..., pd.Series]
) -> DataFrame:
    """Filter rows with ``predicate``, which receives one pandas Series per column."""
    predicate_udf = pandas_udf(lambda *series: predicate(*series), "boolean")
    return rows.where(predicate_udf(*columns))


def map_with(
    rows: DataFrame,
    columns: Sequence[str],
    compute: Callable[..., pd.Series],
    result: str,
) -> DataFrame:
    """Add the column ``result`` (``"name type"``), computed from one pandas Series per column."""
    [field] = DataType.fromDDL(result)
    compute_udf = pandas_udf(lambda *series: compute(*series), field.dataType)
    return rows.withColumn(field.name, compute_udf(*columns))


def map_with_resource[R](
    rows: DataFrame,
    column: str,
    result: str,
    *,
    setup: Callable[[], R],
    compute: Callable[[R, Any], Any],
    teardown: Callable[[R], None],
) -> DataFrame:
    """Add the column ``result`` (``"name type"``) as ``compute(resource, value)``.

    Each task sets the resource up once, and tears it down even if a row fails.
    """
    [field] = DataType.fromDDL(result)
    arrow_type = to_arrow_type(field.dataType)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resource = setup()
        try:
            for values in batches:
                yield pa.array(
                    [compute(resource, value) for value in _to_python_list(values)],
                    arrow_type,
                )
        finally:
            teardown(resource)

    return rows.withColumn(field.name, arrow_udf(map_batches, field.dataType)(column))


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and return the yielded tuples as rows of ``schema``."""

    def map_partition(inputs: Rows) -> Rows:
        for row in inputs:
            yield from func(*row)

    return _map_rows(rows, map_partition, DataType.fromDDL(schema))


def aggregate_windows(
    events: DataFrame, key: str, value: str, windows: Windows, aggregate: Aggregate
) -> DataFrame:
    """Apply ``aggregate`` per key and window, returning the key, ``window_end_ms`` and the result.

    Each task pre-aggregates its rows map-side. Only accumulators are shuffled and merged, so hot
    keys do not cause skew.
    """
    partials = accumulate(events, key, value, windows, aggregate)
    return merge_accumulators(partials, key, aggregate).drop("accumulator")


def merge_accumulators(
    partials: DataFrame, key: str, aggregate: Aggregate
) -> DataFrame:
    """Merge the output of ``accumulate`` into one result and ``accumulator`` per key and window."""

    def merge_group(_key: Any, _end_ms: int, group_rows: Rows) -> Rows:
        merged = aggregate.merge_pickled(pickled for (pickled,) in group_rows)
        yield *aggregate.result(merged), pickle.dumps(merged)

    return _map_groups(
        partials, key, [], merge_group, f"{aggregate.schema}, accumulator binary"
    )


def accumulate(
    events: DataFrame, key: str, value: str, windows: Windows, aggregate: Aggregate
) -> DataFrame:
    """Pre-aggregate each partition into a pickled ``accumulator`` per key and window.

    Tasks flush at ``_MAX_OPEN_ACCUMULATORS`` to bound memory, so they may emit several per group.
    """

    def aggregate_partition(rows: Rows) -> Rows:
        accumulators = {}

        def flush() -> Rows:
            while accumulators:
                group, accumulator = accumulators.popitem()
                yield *group, pickle.dumps(accumulator)

        for key_value, end_ms, item in rows:
            group = key_value, end_ms
            current = (
                accumulators[group] if group in accumulators else aggregate.start()
            )
            accumulators[group] = aggregate.add(current, item)
            if len(accumulators) >= _MAX_OPEN_ACCUMULATORS:
                yield from flush()
        yield from flush()

    values = windows.assign(events).select(key, "window_end_ms", value)
    return _map_rows(
        values,
        aggregate_partition,
        _per_window_schema(values, key, "accumulator binary"),
    )


def apply_window_function(
    events: DataFrame,
    key: str,
    columns: Sequence[str],
    windows: Windows,
    func: Callable[[Any, int, int, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the key, ``window_end_ms`` and each tuple from ``func(key, start_ms, end_ms, rows)``.

    ``rows`` yields ``(ts_ms, seq, *columns)`` for the whole window, sorted by ``ts_ms`` and
    ``seq``. It streams from Spark's spillable sort, so memory holds only what ``func`` retains. A
    single call still processes the entire window; use ``aggregate_windows`` if partial results can
    be merged.
    """
    return apply_to_assigned_windows(
        windows.assign(events), key, columns, windows, func, schema
    )


def apply_to_assigned_windows(
    windowed_events: DataFrame,
    key: str,
    columns: Sequence[str],
    windows: Windows,
    func: Callable[[Any, int, int, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``apply_window_function``, but for events that already have ``window_end_ms``."""
    size_ms = windows.size_ms
    order_by = ["ts_ms", "seq"]

    def process_window(key_value: Any, end_ms: int, rows: Rows) -> Iterable[tuple]:
        return func(key_value, end_ms - size_ms, end_ms, rows)

    rows = windowed_events.select(key, "window_end_ms", *order_by, *columns)
    return _map_groups(rows, key, order_by, process_window, schema)


def _per_window_schema(rows: DataFrame, key: str, ddl: str) -> StructType:
    """Build a schema from the ``key`` field of ``rows``, ``window_end_ms`` and ``ddl``."""
    return StructType(
        [rows.schema[key], *DataType.fromDDL(f"window_end_ms bigint, {ddl}")]
    )


def _map_groups(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: Callable[[Any, int, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` per key and window (the first two columns) with the remaining columns."""

    def map_partition(inputs: Rows) -> Rows:
        for group, group_rows in groupby(inputs, key=lambda row: row[:2]):
            for result in func(*group, (row[2:] for row in group_rows)):
                yield *group, *result

    group_keys = [key, "window_end_ms"]
    ordered = rows.repartition(*group_keys).sortWithinPartitions(*group_keys, *order_by)
    return _map_rows(ordered, map_partition, _per_window_schema(rows, key, schema))


def _map_rows(
    rows: DataFrame, func: Callable[[Rows], Rows], schema: StructType
) -> DataFrame:
    """Stream each partition through ``func`` as tuples."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            row
            for batch in batches
            for row in zip(*map(_to_python_list, batch.columns))
        )
        for outputs in batched(func(inputs), _BATCH_ROWS):
            yield pa.record_batch([*zip(*outputs, strict=True)], schema=arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def _to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    NumPy converts much faster, but is only lossless for strings and numeric arrays without nulls.
    """
    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    if pa.types.is_string(values.type) or (is_numeric and values.null_count == 0):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()
