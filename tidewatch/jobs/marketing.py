"""Jobs for the marketing feed. Counts are stored in keyed tables and updated when late events arrive."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import marketing
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import MARKETING_EVENTS
from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.revisions import add_counts
from tidewatch.streaming.run import Run


def total_marketing_activity(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    windows: Windows = marketing.TRAILING_HOUR_WINDOWS,
) -> None:
    """Maintain event counts per window in ``totals``, excluding uninstalls."""
    table = _dashboard_table(spark, f"{output}/totals")

    def update_totals(batch: MicroBatch) -> None:
        add_counts(batch, table, marketing.totals(batch.rows, windows))

    run.execute(
        spark,
        totals=foreach_batch(
            _read_event_stream(spark, source, run), run, update_totals
        ),
    )


def count_channels(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    windows: Windows = marketing.CHANNEL_WINDOWS,
) -> None:
    """Maintain event counts per window, channel and behaviour in ``counts``."""
    table = _dashboard_table(spark, f"{output}/counts")

    def update_counts(batch: MicroBatch) -> None:
        add_counts(batch, table, marketing.count_by_channel(batch.rows, windows))

    run.execute(
        spark,
        counts=foreach_batch(
            _read_event_stream(spark, source, run), run, update_counts
        ),
    )


def _read_event_stream(spark: SparkSession, source: Files, run: Run) -> DataFrame:
    return source.stream(spark, MARKETING_EVENTS, run.max_files)


def _dashboard_table(spark: SparkSession, path: str) -> KeyedTable:
    keys = ["window_end_ms", "window_start", "window_end", "channel", "behavior"]
    return KeyedTable(spark, path, keys, "window_end_ms")
