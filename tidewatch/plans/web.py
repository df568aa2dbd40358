"""Queries on the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tidewatch.analytics import web
from tidewatch.jobs import web as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import ACCESS_LOG
from tidewatch.sources.search import FolderIndex
from tidewatch.sources.storage import scratch_path
from tidewatch.streaming.replay import Replay, export_text_files

_SLIDING_REQUESTS = sql.windowed(sql.REQUESTS, 60, 5)


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL in one-minute sliding windows."""
    return web.SLIDING_MINUTE_WINDOWS.count(ACCESS_LOG.events(spark, data_dir), ["url"])


URL_VIEW_COUNTS_SQL = f"""
    SELECT url, window_end_ms, count(*) AS cnt FROM {_SLIDING_REQUESTS} GROUP BY ALL"""


def top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five client IPs per one-minute sliding window, to spot crawlers and floods."""
    return web.rank_by_requests(ACCESS_LOG.events(spark, data_dir), "ip")


TOP_CLIENT_IPS_SQL = sql.ranked(_SLIDING_REQUESTS, "ip", 5)


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per one-minute sliding window."""
    return web.rank_by_requests(ACCESS_LOG.events(spark, data_dir), "url")


def stream_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``top_urls`` by replaying the log files through the streaming job."""
    replay = Replay(spark)
    source = replay.text_files(ACCESS_LOG.table(spark, data_dir))
    replay.run(jobs.rank_urls_live, source, replay.output)
    return replay.read("rankings")


TOP_URLS_SQL = sql.ranked(_SLIDING_REQUESTS, "url", 5)


def top_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report of top URLs per one-minute sliding window, with a 5s watermark delay."""
    output_dir = scratch_path(spark)
    log_files = export_text_files(ACCESS_LOG.table(spark, data_dir), keep_order=True)
    jobs.report_top_urls(spark, log_files, output_dir)
    return spark.read.parquet(f"{output_dir}/reports")


_OPEN_WINDOW_REQUESTS = f"""(
    FROM {sql.windowed(sql.arrivals(sql.REQUESTS), 60, 5)}
    WHERE newest_ms IS NULL OR window_end_ms > newest_ms - 5000)"""
TOP_URLS_REPORT_SQL = f"""
    SELECT window_end_ms, concat_ws(chr(10),
        repeat('=', 36),
        strftime(epoch_ms(window_end_ms), '时间：%Y-%m-%d %H:%M:%S.0'),
        string_agg('No' || rnk || ': URL=' || url || '  流量=' || cnt, chr(10) ORDER BY rnk),
        repeat('=', 36), '', '') AS report
    FROM ({sql.ranked(_OPEN_WINDOW_REQUESTS, "url", 5)}) GROUP BY window_end_ms"""


def stream_log_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access log lines from a topic to a search index and return the indexed documents."""
    replay = Replay(spark, max_files=64)
    index = FolderIndex(replay.output, "requests")
    source = replay.topic(ACCESS_LOG.table(spark, data_dir))
    replay.run(jobs.index_requests, source, index, replay.output)
    body_schema = "ip string, user_id string, ts_ms bigint, method string, url string"
    documents = index.read(spark).withColumn("body", from_json("body", body_schema))
    return documents.select(col("id").alias("doc_id"), "body.*")


def heavy_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs that account for at least one percent of an hour's requests."""
    return web.find_heavy_hitter_urls(ACCESS_LOG.events(spark, data_dir))
