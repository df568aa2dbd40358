"""Jobs for the feed of ``key seconds`` lines. Each job also writes malformed lines to ``quarantine``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidewatch.analytics import keyed
from tidewatch.functions.time import Duration, millis
from tidewatch.jobs import ingest
from tidewatch.operators import lateness
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import KEYED_LINES
from tidewatch.sources.files import LineFiles
from tidewatch.streaming.batches import MicroBatch
from tidewatch.streaming.ordering import WatermarkAdvance, process_in_arrival_order
from tidewatch.streaming.run import Run, write_to_table
from tidewatch.streaming.windows import StreamingWindows


def count_keys(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    windows: Windows = keyed.WINDOWS,
    delay: Duration = keyed.DELAY,
) -> None:
    """Write event counts per key and window to ``counts``, using ``delay`` as the watermark delay."""
    lines = source.stream(spark, KEYED_LINES, run.max_files)
    counts = StreamingWindows.of(windows, run, delay).count(
        KEYED_LINES.layout.events(lines), keyed.KEYS
    )
    quarantine_sink = ingest.quarantine(lines, KEYED_LINES, output)
    run.execute(
        spark,
        counts=write_to_table(counts, f"{output}/counts"),
        quarantine=quarantine_sink,
    )


def keep_last_arrivals(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    size: Duration = keyed.WINDOWS.size,
    delay: Duration = keyed.DELAY,
) -> None:
    """When a window closes, write the timestamp of each key's last-arriving event to ``last``."""
    windows = Windows(size)

    def process_batch(
        batch: MicroBatch, advance: WatermarkAdvance, arrivals: DataFrame
    ) -> None:
        events = batch.with_carried("open", keyed.kept(arrivals, windows, delay))
        last_arrivals = batch.cache(keyed.get_last_arrivals(events, windows))
        is_closed = col("window_end_ms") <= advance.until
        batch.write(
            keyed.select_last_timestamps(last_arrivals.filter(is_closed)),
            f"{output}/last",
        )
        batch.carry("open", last_arrivals.filter(~is_closed))

    _run_in_arrival_order(spark, source, output, run, delay, process_batch)


def correct_late_counts(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    size: Duration = keyed.WINDOWS.size,
    delay: Duration = 0,
    allowed_lateness: Duration = keyed.ALLOWED_LATENESS,
) -> None:
    """Write each window's count to ``firings``, then an update per late event within ``allowed_lateness``."""
    windows, keys = Windows(size), keyed.KEYS

    def process_batch(
        batch: MicroBatch, advance: WatermarkAdvance, arrivals: DataFrame
    ) -> None:
        new_counts = lateness.count_by_lateness(
            arrivals, keys, windows, delay, allowed_lateness
        )
        counts = batch.cache(
            batch.with_carried(
                "tallies", new_counts.withColumn("fired", lit(0).cast("bigint"))
            )
            .groupBy(*keys, "window_end_ms")
            .agg(*(F.sum(name).alias(name) for name in ("on_time", "late", "fired")))
        )
        window_end = col("window_end_ms")
        is_closed = window_end <= advance.until
        is_retained = window_end + millis(allowed_lateness) > advance.until
        firings = lateness.firings(
            counts.filter(is_closed), keys, already_fired=col("fired")
        )
        batch.write(firings, f"{output}/firings")
        firing_count = when(is_closed, lateness.expected_firing_count()).otherwise(0)
        batch.carry(
            "tallies", counts.filter(is_retained).withColumn("fired", firing_count)
        )

    _run_in_arrival_order(spark, source, output, run, delay, process_batch)


def _run_in_arrival_order(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    delay: Duration,
    process_batch: Callable[[MicroBatch, WatermarkAdvance, DataFrame], None],
) -> None:
    def parse_events(df: DataFrame) -> DataFrame:
        return KEYED_LINES.layout.events(source.number(df))

    lines = source.stream(spark, KEYED_LINES, run.max_files)
    run.execute(
        spark,
        windows=process_in_arrival_order(
            run, delay, process_batch, lines, parse_events
        ),
        quarantine=ingest.quarantine(lines, KEYED_LINES, output),
    )
