"""Skew-tolerant running aggregates and lags over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in one task. A timeline splits skewed keys into
segments of consecutive rows and evaluates the window within each segment. State is carried across
segments through one summary row per segment. Without skewed keys, the plan is a plain window.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tidewatch.functions.evaluation import evaluate_once
from tidewatch.operators.skew import SkewedKeys, single_partition_key
from tidewatch.sources.storage import store

_SEGMENT = "_segment"


class WindowFrame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()


class _MergeableAggregate(NamedTuple):
    """An aggregate whose finalized results can be re-aggregated or merged pairwise."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result
    unsorted: Callable[[Column], Column] | None = None
    """Replaces ``aggregate`` on unsorted input when the aggregate is order-sensitive."""


@dataclass(frozen=True)
class _Segments:
    """Window operations on rows whose skewed keys, if any, are partitioned by ``_segment``."""

    keys: Sequence[str]
    order: Sequence[str]
    busy: SkewedKeys
    given: Column | None = None
    """The segment ID expression, if the input is already segmented."""

    def number(self, df: DataFrame) -> DataFrame:
        """Add the segment ID: the count of split points at or before the row, or 0 if not skewed.

        Each binary search step is a separate column. This keeps the search in generated code and
        prevents the optimiser from inlining the steps into each other.
        """
        if self.given is not None:
            return df.withColumn(_SEGMENT, self.given)
        columns = [*self.keys, *self.order]
        skewed_keys = self.busy
        # A literal with thousands of split points would be printed and compared on each plan change.
        splits_df = df.sparkSession.createDataFrame(
            pa.table({"cuts": [f"[{','.join(skewed_keys.cuts)}]"]})
        )
        parsed = from_json("cuts", ArrayType(df.select(columns).schema))
        splits = splits_df.select(sort_array(parsed)).scalar()
        segment_id = col(_SEGMENT)
        sort_key = when(skewed_keys.include(self.keys), struct(columns))
        df = df.withColumns({"_place": sort_key, _SEGMENT: lit(0)})
        for bit in reversed(range(len(skewed_keys.cuts).bit_length())):
            probe = segment_id + (1 << bit)
            step = when(get(splits, probe - 1) <= col("_place"), probe).otherwise(
                segment_id
            )
            df = df.withColumn(_SEGMENT, evaluate_once(step))
        return df.drop("_place")

    def running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        frame: WindowFrame,
        agg: _MergeableAggregate,
    ) -> DataFrame:
        """Compute a running aggregate per segment and merge in the other segments in the frame."""
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order
        # and use a preceding frame instead.
        direction = desc if frame is WindowFrame.AFTER else asc
        frame_end = Window.currentRow if frame is WindowFrame.SO_FAR else -1
        local_window = self._window(direction).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        local = {
            name: agg.aggregate(value).over(local_window)
            for name, value in values.items()
        }
        aggregated = df.withColumns({name: agg.finish(local[name]) for name in values})
        if not self.busy:
            return aggregated
        segment_agg = agg.unsorted or agg.aggregate
        totals = (
            agg.finish(segment_agg(value)).alias(name) for name, value in values.items()
        )
        segments = self.only_busy(df).groupBy(*self._segment_keys()).agg(*totals)
        carry_window = self._across_segments(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        summary = (
            agg.aggregate(col(name)).over(carry_window).alias(name) for name in values
        )
        aggregated = self._with_summary(
            aggregated, segments, struct(*summary).alias("_outside")
        )
        carry = {name: agg.finish(col("_outside")[name]) for name in values}
        combined = {name: agg.combine(carry[name], col(name)) for name in values}
        return aggregated.withColumns(combined).drop("_outside")

    def lag(self, df: DataFrame, value: Column, names: Sequence[str]) -> DataFrame:
        """Add lag columns per segment, falling back to the last rows of preceding segments."""
        window = self._window()
        lags = {
            name: F.lag(value, offset).over(window)
            for offset, name in enumerate(names, start=1)
        }
        if not self.busy or not names:
            return df.withColumns(lags)
        last_rows = self._last_rows(self.only_busy(df), len(names))
        tail = sort_array(collect_list(struct("_back", value.alias("value"))))
        tails = last_rows.groupBy(*self._segment_keys()).agg(tail.alias("_tail"))
        lookback_window = self._across_segments(desc).rowsBetween(1, len(names))
        preceding_values = flatten(collect_list("_tail.value").over(lookback_window))
        df = df.withColumns({**lags, "_number": row_number().over(window)})
        df = self._with_summary(
            df, tails, preceding_values.alias("_earlier")
        ).withColumns(
            {
                name: coalesce(name, get("_earlier", offset - col("_number")))
                for offset, name in enumerate(names, start=1)
            }
        )
        return df.drop("_earlier", "_number")

    def clamp(self, df: DataFrame, name: str, low: Column, high: Column) -> DataFrame:
        """Clamp each segment's initial value to the composed bounds of its rows so far."""

        def apply_bounds(value: Column) -> Column:
            return least(greatest(value, "_low"), "_high")

        bounds = {"_low": low.cast("bigint"), "_high": high.cast("bigint")}
        sort_cols = [*self._segment_keys(), *self.order]
        initial = lit(0)
        df = df.withColumns(bounds)
        composed = _compose_ranges(df, self._window(), sort_cols)
        if self.busy:
            local = _compose_ranges(self.only_busy(df), self._window(), sort_cols)
            window = self._across_segments()
            segments = _compose_ranges(
                self._last_rows(local, 1), window, self._segment_keys()
            )
            carry = F.lag(apply_bounds(initial)).over(window).alias("_start")
            composed = self._with_summary(composed, segments, carry)
            initial = zeroifnull("_start")
        return composed.withColumn(name, apply_bounds(initial)).drop("_start", *bounds)

    def only_busy(self, df: DataFrame) -> DataFrame:
        """Return only the rows with a skewed key."""
        return df.filter(self.busy.include(self.keys))

    def _segment_keys(self) -> list[str]:
        return [*self.keys, _SEGMENT] if self.busy else [*self.keys]

    def _window(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        return Window.partitionBy(*self._segment_keys()).orderBy(
            *map(direction, self.order)
        )

    def _across_segments(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        partition_cols = self.keys or [single_partition_key(_SEGMENT)]
        return Window.partitionBy(*partition_cols).orderBy(direction(_SEGMENT))

    def _last_rows(self, df: DataFrame, count: int) -> DataFrame:
        """Return each segment's last ``count`` rows, with ``_back`` as the reverse row number."""
        numbered = df.withColumn("_back", row_number().over(self._window(desc)))
        return numbered.filter(col("_back") <= count)

    def _with_summary(
        self, df: DataFrame, segments: DataFrame, summary: Column
    ) -> DataFrame:
        join_keys = self._segment_keys()
        return df.join(
            segments.select(*join_keys, summary).hint("merge"), join_keys, "left"
        )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with chainable steps that add columns."""

    _source: DataFrame
    _segments: _Segments
    _steps: Sequence[Callable[[_Segments, DataFrame], DataFrame]] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("ts_ms", "seq"),
        *,
        like: DataFrame | None = None,
    ) -> Self:
        """Create a timeline partitioned by ``keys``; with no keys, all rows form one sequence.

        Key and order columns must not be null, and ``order`` must be unique within a key. If
        ``df`` is expensive to compute, pass a cheaper DataFrame with the same distribution of those
        columns as ``like``, and it is sampled instead.
        """
        skewed_keys = SkewedKeys.of(df if like is None else like, list(keys), order)
        return cls(df, _Segments(keys, order, skewed_keys))

    @classmethod
    def already_cut(cls, df: DataFrame, order: Sequence[str], segment: Column) -> Self:
        """Create an unkeyed timeline from pre-segmented rows, without sampling.

        ``segment`` must be non-decreasing in ``order`` and produce reasonably sized segments.
        """
        return cls(df, _Segments([], order, SkewedKeys({0: 0}), segment))

    @property
    def busy(self) -> SkewedKeys:
        """The skewed keys split into segments. A join on the same keys can reuse this sample."""
        return self._segments.busy

    @cached_property
    def rows(self) -> DataFrame:
        """The DataFrame with all steps applied. The source is scanned at most twice.

        A segmented step reads its input twice, so each chained step would double the number of
        scans. To avoid this, non-skewed keys run all steps in one shuffle, and only rows with
        skewed keys are materialized between steps.
        """
        segmented = self._segments
        unsegmented = replace(self._segments, busy=SkewedKeys())
        if segmented.busy and len(self._steps) == 1:
            return self._steps[0](segmented, segmented.number(self._source)).drop(
                _SEGMENT
            )
        non_skewed_df = (
            self._source.filter(~segmented.busy.include(segmented.keys))
            if segmented.busy
            else self._source
        )
        for step in self._steps:
            non_skewed_df = step(unsegmented, non_skewed_df)
        if not segmented.busy:
            return non_skewed_df
        skewed_df = segmented.number(segmented.only_busy(self._source))
        for step in self._steps:
            skewed_df = step(segmented, store(skewed_df))
        return non_skewed_df.unionByName(skewed_df.drop(_SEGMENT))

    def running_sum(
        self, frame: WindowFrame = WindowFrame.SO_FAR, **values: Column
    ) -> Self:
        """Add the sum of each value over ``frame``, or 0 if the frame is empty."""
        return self._running(
            values, frame, _MergeableAggregate(F.sum, operator.add, zeroifnull)
        )

    def running_max(
        self, frame: WindowFrame = WindowFrame.SO_FAR, **values: Column
    ) -> Self:
        """Add the maximum of each value over ``frame``, or null if the frame is empty."""
        return self._running(values, frame, _MergeableAggregate(F.max, greatest))

    def running_min(
        self, frame: WindowFrame = WindowFrame.SO_FAR, **values: Column
    ) -> Self:
        """Add the minimum of each value over ``frame``, or null if the frame is empty."""
        return self._running(values, frame, _MergeableAggregate(F.min, least))

    def running_concat(self, **arrays: Column) -> Self:
        """Add the concatenation of each array up to and including the current row."""

        def flatten_parts(parts: Column) -> Column:
            return coalesce(flatten(parts), F.array())

        def collect_sorted(array: Column) -> Column:
            parts = collect_list(struct(*self._segments.order, array.alias("_part")))
            return sort_array(parts)["_part"]

        agg = _MergeableAggregate(
            collect_list, concat, finish=flatten_parts, unsorted=collect_sorted
        )
        return self._running(arrays, WindowFrame.SO_FAR, agg)

    def lag(self, value: Column, *names: str) -> Self:
        """Add one column per name, holding ``value`` lagged by 1 row, 2 rows, and so on."""
        return self._then(lambda segments, df: segments.lag(df, value, names))

    def running_clamp(self, name: str, low: Column, high: Column) -> Self:
        """Add a running integer that starts at 0 and is clamped to ``[low, high]`` at each row.

        Successive clamps compose into a single clamp, so a whole segment is summarised by one
        pair of bounds.
        """
        return self._then(lambda segments, df: segments.clamp(df, name, low, high))

    def _running(
        self, values: Mapping[str, Column], frame: WindowFrame, agg: _MergeableAggregate
    ) -> Self:
        return self._then(lambda segments, df: segments.running(df, values, frame, agg))

    def _then(self, step: Callable[[_Segments, DataFrame], DataFrame]) -> Self:
        return replace(self, _steps=[*self._steps, step])


def _compose_ranges(
    df: DataFrame, window: WindowSpec, sort_cols: Sequence[str]
) -> DataFrame:
    """Replace ``[_low, _high]`` with the composition of the window's clamp ranges up to each row.

    Only three numbers per row are sent to Python. The UDF depends on row order, so it is marked
    nondeterministic to stop Spark from pushing a filter below it or removing the sort.
    """
    sorted_df = df.withColumn(
        "_number", row_number().over(window)
    ).sortWithinPartitions(*sort_cols)
    compose_udf = arrow_udf(
        _compose_batches, "_low bigint, _high bigint"
    ).asNondeterministic()
    composed = sorted_df.withColumn("_range", compose_udf("_number", "_low", "_high"))
    return composed.select(*df.drop("_low", "_high").columns, "_range.*")


def _compose_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Run a doubling prefix scan: each pass composes a range with the one ``stride`` rows back."""
    carry = None
    for row_num_array, *bounds in batches:
        row_nums = row_num_array.to_numpy()
        ranges = np.stack(bounds)
        if row_nums[0] > 1:
            ranges[:, 0] = np.clip(carry, *ranges[:, 0])
        rows_before = np.minimum(row_nums - 1, np.arange(len(row_nums)))
        stride = 1
        while (indices := np.flatnonzero(rows_before >= stride)).size:
            ranges[:, indices] = np.clip(
                ranges[:, indices - stride], *ranges[:, indices]
            )
            stride *= 2
        carry = ranges[:, -1]
        yield pa.StructArray.from_arrays(list(ranges), ["_low", "_high"])
