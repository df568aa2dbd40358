"""Ingestion of line feeds into typed tables.

Each line is parsed once and written once, to the ``status=accepted`` or ``status=rejected``
partition of ``<output>/lines``, so valid and quarantined records always commit together.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, timestamp_millis, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter

from tidewatch.sources.feeds import LINE_FEEDS, LineFeed
from tidewatch.sources.files import LineFiles
from tidewatch.streaming.batches import MicroBatch
from tidewatch.streaming.run import Run, write_to_table

ACCEPTED, REJECTED = "accepted", "rejected"


def load_lines(
    spark: SparkSession, source: LineFiles, output: str, *, feed: LineFeed
) -> None:
    """Load a line feed's files into a typed table and quarantine malformed lines."""
    load_events(source.read(spark, feed), feed, output)


def load_lines_live(
    spark: SparkSession, source: LineFiles, output: str, run: Run, *, feed: LineFeed
) -> None:
    """Stream a line feed into a typed table as files arrive, writing each line exactly once."""
    parsed = _parse_with_status(source.stream(spark, feed, run.max_files), feed)
    run.execute(
        spark, lines=write_to_table(parsed, f"{output}/lines").partitionBy("status")
    )


def collect_rejects(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the malformed lines from all stored line feeds to a single ``quarantine`` table."""
    rejects = (
        _get_rejected_lines(feed.table(spark, data_dir), feed) for feed in LINE_FEEDS
    )
    reduce(DataFrame.unionByName, rejects).write.parquet(f"{output}/quarantine")


def load_events(lines: DataFrame, feed: LineFeed, output: str) -> DataFrame:
    """Parse lines, write them partitioned by status and return the valid events with ``ts_ms``."""
    _parse_with_status(lines, feed).write.partitionBy("status").parquet(
        f"{output}/lines"
    )
    return read_accepted(lines, feed, output).withColumn("ts_ms", unix_millis("ts"))


def read_accepted(like: DataFrame, feed: LineFeed, output: str) -> DataFrame:
    """Read the accepted records, deriving their schema from the raw-line DataFrame ``like``."""
    reader = like.sparkSession.read.schema(_parse_with_status(like, feed).schema)
    accepted = reader.parquet(f"{output}/lines").filter(col("status") == ACCEPTED)
    return accepted.drop("line", "reason", "status")


def quarantine(lines: DataFrame, feed: LineFeed, output: str) -> DataStreamWriter:
    """Return a stream writer that appends malformed lines to ``<output>/quarantine``."""
    return write_to_table(_get_rejected_lines(lines, feed), f"{output}/quarantine")


def sort_out(
    batch: MicroBatch, lines: DataFrame, feed: LineFeed, output: str
) -> DataFrame:
    """Parse a micro-batch once, quarantine the malformed lines and return the valid events."""
    is_valid = isnull("reason")
    passthrough_cols = lines.drop("line").columns
    parsed = feed.layout.parse(lines).withColumn("line", when(~is_valid, col("line")))
    rejects = batch.cache(parsed).filter(~is_valid).drop("event")
    batch.write(
        rejects.select(lit(feed.name).alias("feed"), "*"), f"{output}/quarantine"
    )
    return parsed.filter(is_valid).select(*passthrough_cols, "event.*")


def _get_rejected_lines(lines: DataFrame, feed: LineFeed) -> DataFrame:
    return feed.layout.rejects(lines).select(lit(feed.name).alias("feed"), "*")


def _parse_with_status(lines: DataFrame, feed: LineFeed) -> DataFrame:
    """Parse valid lines into typed columns, keep invalid ones as raw text and add a ``status``."""
    is_valid = isnull("reason")
    return (
        feed.layout.parse(lines)
        .withColumn("event", when(is_valid, col("event")))
        .select(
            "seq",
            "event.*",
            when(~is_valid, col("line")).alias("line"),
            "reason",
            when(is_valid, ACCEPTED).otherwise(REJECTED).alias("status"),
        )
        .withColumn("ts_ms", timestamp_millis("ts_ms"))
        .withColumnRenamed("ts_ms", "ts")
    )
