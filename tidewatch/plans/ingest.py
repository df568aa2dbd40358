"""Queries that ingest the line-delimited feeds."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import ingest as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import ACCESS_LOG, BEHAVIOR_LINES, KEYED_LINES, LineFeed
from tidewatch.sources.files import Files
from tidewatch.sources.storage import scratch_path
from tidewatch.streaming.replay import Replay


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the behavior feed and return the typed table."""
    return _ingest_feed(spark, data_dir, BEHAVIOR_LINES)


INGEST_BEHAVIOR_SQL = f"""
    SELECT seq, user_id, item_id, category_id, behavior, epoch_ms(ts_ms) AS ts
    FROM {sql.BEHAVIOR_EVENTS}"""


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log and return the typed request table with UTC timestamps."""
    return _ingest_feed(spark, data_dir, ACCESS_LOG)


INGEST_ACCESS_LOG_SQL = f"""
    SELECT seq, ip, user_id, epoch_ms(ts_ms) AS ts, method, url FROM {sql.REQUESTS}"""


def ingest_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the keyed feed as a stream, across a restart, and return the typed table."""
    replay = Replay(spark)
    lines = KEYED_LINES.table(spark, data_dir)
    replay.run(
        jobs.load_lines_live, replay.files(lines), replay.output, feed=KEYED_LINES
    )
    return jobs.read_accepted(lines, KEYED_LINES, replay.output)


INGEST_KEYED_LINES_SQL = (
    f"SELECT seq, event_key, epoch_ms(ts_ms) AS ts FROM {sql.KEYED_EVENTS}"
)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined lines with their source feed and rejection reason."""
    output_dir = scratch_path(spark)
    jobs.collect_rejects(spark, data_dir, output_dir)
    return spark.read.parquet(f"{output_dir}/quarantine")


def _ingest_feed(spark: SparkSession, data_dir: str, feed: LineFeed) -> DataFrame:
    output_dir = scratch_path(spark)
    jobs.load_lines(spark, Files(feed.path(data_dir)), output_dir, feed=feed)
    return jobs.read_accepted(feed.table(spark, data_dir), feed, output_dir)
