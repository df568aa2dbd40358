"""Tumbling and sliding windows over stored events."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    stack,
    xxhash64,
)

from tidewatch.functions.time import Duration, floor_to, millis
from tidewatch.session import shuffle_partitions

# Above this, an aggregation with one column per window exceeds Spark's codegen limits.
MAX_COLUMNS_PER_BLOCK = 32
# Well above the typical overlap, but low enough to keep the ranking work per task small.
_WINDOWS_PER_LONG_BLOCK = 256
# Spark writes a shuffle with up to this many partitions straight to files, and buffers larger ones.
_BYPASS_THRESHOLD = "spark.shuffle.sort.bypassMergeThreshold"

COUNTS_PER_TASK = "spark.tidewatch.countsPerTask"
DEFAULT_COUNTS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Windows:
    """Fixed-size event-time windows over ``ts_ms``: sliding if a slide is given, else tumbling.

    Windows start at multiples of the slide and are end-exclusive. Empty windows produce no rows,
    and events with a null timestamp are ignored.
    """

    size: Duration
    slide: Duration | None = None

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(f"the slide must be positive and at most the size: {self}")

    def __str__(self) -> str:
        return (
            f"{self.size}" if self.slide is None else f"{self.size} every {self.slide}"
        )

    @property
    def size_ms(self) -> int:
        """The window size in milliseconds."""
        return millis(self.size)

    @property
    def slide_ms(self) -> int:
        """The slide interval in milliseconds."""
        return self.size_ms if self.slide is None else millis(self.slide)

    @property
    def pane_ms(self) -> int:
        """The pane size in milliseconds. A pane is a time slice that crosses no window boundary."""
        return math.gcd(self.size_ms, self.slide_ms)

    @property
    def overlap(self) -> int:
        """The maximum number of windows an event can belong to."""
        return math.ceil(self.size_ms / self.slide_ms)

    def first_end(self, time_ms: Column) -> Column:
        """Return the end of the first window containing ``time_ms`` (the only one if tumbling)."""
        return floor_to(time_ms - self.size_ms, self.slide_ms) + (
            self.size_ms + self.slide_ms
        )

    def last_end(self, time_ms: Column) -> Column:
        """Return the end of the last window containing ``time_ms``."""
        return floor_to(time_ms, self.slide_ms) + self.size_ms

    def assign(self, events: DataFrame) -> DataFrame:
        """Return one row per event and containing window, adding ``window_end_ms``."""
        event_time = col("ts_ms")
        window_end = self.first_end(event_time)
        if self.slide_ms < self.size_ms:
            window_end = explode(
                sequence(window_end, self.last_end(event_time), lit(self.slide_ms))
            )
        return events.filter(event_time.isNotNull()).withColumn(
            "window_end_ms", window_end
        )

    def panes(
        self, events: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Pre-aggregate events by key and pane, setting ``ts_ms`` to the pane start."""
        pane_start = floor_to(col("ts_ms"), self.pane_ms)
        valid_events = events.filter(col("ts_ms").isNotNull())
        return valid_events.groupBy(*keys, pane_start.alias("ts_ms")).agg(*aggregates)

    def aggregate(
        self, events: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate events by ``keys`` and ``window_end_ms``."""
        return self.assign(events).groupBy(*keys, "window_end_ms").agg(*aggregates)

    def count_distinct(self, events: DataFrame, column: str) -> DataFrame:
        """Count events (``cnt``) and distinct non-null values (``distinct_cnt``) per window."""
        distinct_count = F.count_distinct(column).alias("distinct_cnt")
        return self.aggregate(events, [], F.count("*").alias("cnt"), distinct_count)

    def count(self, events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Count events by ``keys`` and ``window_end_ms``, returning the count as ``cnt``."""
        if self.slide_ms == self.size_ms:
            return self.aggregate(events, keys, F.count("*").alias("cnt"))
        return self.add_up(events.withColumn("cnt", lit(1)), keys)

    def add_up(
        self, events: DataFrame, keys: Sequence[str], after: str = "ts_ms"
    ) -> DataFrame:
        """Sum ``cnt`` by key and window; each event skips windows ending at or before ``after``.

        Exploding each event into all its windows would multiply the work by the overlap: 3,600 for
        a one-hour window with a one-second slide. Instead, ``overlap`` consecutive windows form a
        *block*. An event maps to at most two blocks, and block size is independent of data volume.

        Spark sizes tasks by input bytes, so it does not account for each block exploding into one
        count per window, which a downstream ranking then sorts. An extra pass therefore estimates
        the output size and picks enough tasks to keep each within roughly
        ``spark.tidewatch.countsPerTask`` output rows. Streaming input cannot be scanned in advance
        and uses the session's task count.

        Events are shuffled to those tasks once per block. In that case, blocks are made larger
        than the overlap so that few events are duplicated across two blocks.
        """
        event_time = col("ts_ms")
        first_end = self.first_end(greatest(event_time, after))
        last_end = self.last_end(event_time)
        valid_events = events.filter(event_time.isNotNull())
        spans = valid_events.select(
            *keys, "cnt", first_end.alias("_first"), last_end.alias("_last")
        )
        num_tasks = (
            self._tasks_for(valid_events, keys)
            if keys and not events.isStreaming
            else None
        )
        slots = (
            max(self.overlap, _WINDOWS_PER_LONG_BLOCK) if num_tasks else self.overlap
        )
        sum_fn = _sum_by_columns if slots <= MAX_COLUMNS_PER_BLOCK else _sum_by_deltas
        if num_tasks or sum_fn is _sum_by_deltas:
            spans = spans.groupBy(*keys, "_first", "_last").agg(
                F.sum("cnt").alias("cnt")
            )
        if num_tasks:
            blocks = self._in_ranges(spans, slots, keys, num_tasks)
        else:
            blocks = self._in_blocks(spans, slots)
        totals = sum_fn(blocks, [*keys, "_block"], slots)
        window_end = col("_block") + col("_slot").cast("bigint") * self.slide_ms
        return totals.select(*keys, window_end.alias("window_end_ms"), "cnt")

    def _tasks_for(self, events: DataFrame, keys: Sequence[str]) -> int | None:
        """Estimate the number of tasks needed, or return None if one per core is enough.

        Spans are distributed evenly across tasks. A hot key's spans share output rows, but a task
        may receive only sparse keys, so the estimate assumes that no rows are shared. With a large
        overlap, adjacent spans are bucketed together so hot keys do not cause many tiny tasks.
        """
        spark = events.sparkSession
        slides_per_bucket = math.ceil(self.overlap / MAX_COLUMNS_PER_BLOCK)
        time_bucket = floor_to(col("ts_ms"), slides_per_bucket * self.slide_ms)
        [(num_spans,)] = events.agg(
            approx_count_distinct(xxhash64(*keys, time_bucket))
        ).collect()
        # A span overlaps at most two blocks.
        estimated_rows = num_spans * 2 * self.overlap
        max_rows_per_task = int(
            spark.conf.get(COUNTS_PER_TASK, str(DEFAULT_COUNTS_PER_TASK))
        )
        num_tasks = math.ceil(estimated_rows / max_rows_per_task)
        return num_tasks if num_tasks > _default_task_count(spark) else None

    def _in_ranges(
        self, spans: DataFrame, slots: int, keys: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Apply ``_in_blocks`` and range-partition by block and key into ``num_tasks`` partitions.

        A map task writing to many partitions buffers its rows in memory. By default, this falls on
        the few tasks that aggregated the spans and still hold them in memory. So if the shuffle
        would be buffered, or the session has too few shuffle partitions, the spans are
        repartitioned first, keeping each map task's input within roughly the per-task output limit.
        """
        spark = spans.sparkSession
        min_map_tasks = math.ceil(num_tasks / min(self.overlap, MAX_COLUMNS_PER_BLOCK))
        is_buffered = num_tasks > int(spark.conf.get(_BYPASS_THRESHOLD, "200"))
        if is_buffered or min_map_tasks > shuffle_partitions(spark):
            # Spark may optimize away a repartition on the same columns as the preceding groupBy.
            spans = spans.repartition(
                max(min_map_tasks, _default_task_count(spark)), *keys, "_last"
            )
        # Range partitioning colocates a window's keys, so a ranking prunes most before its shuffle.
        return self._in_blocks(spans, slots).repartitionByRange(
            num_tasks, "_block", *keys
        )

    def _in_blocks(self, spans: DataFrame, slots: int) -> DataFrame:
        """Explode each span of window ends into one row per overlapping block, with its slot range.

        ``_block`` is the end of the block's first window. A slot is a zero-based window index
        within the block.
        """

        def get_block(end_col: str) -> Column:
            return (
                floor_to(col(end_col) - self.size_ms, slots * self.slide_ms)
                + self.size_ms
            )

        blocks = posexplode(array(get_block("_first"), get_block("_last")))
        start_slot = expr(f"greatest((_first - _block) div {self.slide_ms}, 0)")
        end_slot = expr(f"least((_last - _block) div {self.slide_ms} + 1, {slots})")
        return (
            spans.select("*", blocks.alias("_copy", "_block"))
            .filter("_first <= _last AND (_copy = 0 OR _block > _first)")
            .withColumns({"_enters": start_slot, "_leaves": end_slot})
        )


def _default_task_count(spark: SparkSession) -> int:
    """Return the default parallelism, capped at the number of shuffle partitions."""
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def _sum_by_columns(spans: DataFrame, keys: Sequence[str], slots: int) -> DataFrame:
    """Sum counts per block and ``_slot`` in a single aggregation, using one column per slot."""
    sum_exprs = (
        f"sum(if(_enters <= {slot} AND {slot} < _leaves, cnt, 0))"
        for slot in range(slots)
    )
    return (
        spans.groupBy(*keys)
        .agg(expr(f"array({', '.join(sum_exprs)}) AS _sums"))
        .select(*keys, posexplode("_sums").alias("_slot", "cnt"))
        .filter(col("cnt") > 0)
    )


def _sum_by_deltas(spans: DataFrame, keys: Sequence[str], slots: int) -> DataFrame:
    """Sum counts per block and ``_slot`` using a running sum of deltas at span boundaries."""
    deltas = stack(lit(2), "_enters", "cnt", "_leaves", -col("cnt")).alias("_at", "_by")
    slot_window = Window.partitionBy(*keys).orderBy("_at")
    cumulative_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_delta_slot = lead("_at", default=slots).over(slot_window)
    return (
        spans.select(*keys, deltas)
        .withColumns(
            {"_until": next_delta_slot, "cnt": F.sum("_by").over(cumulative_window)}
        )
        .filter((col("_at") < col("_until")) & (col("cnt") > 0))
        .withColumn("_slot", explode(sequence("_at", col("_until") - 1)))
    )
