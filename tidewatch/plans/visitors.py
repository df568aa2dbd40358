"""Queries on shop traffic and unique visitors."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import shop
from tidewatch.jobs import shop as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import BEHAVIOR_LINES, USER_BEHAVIOR
from tidewatch.sources.files import Files
from tidewatch.sources.storage import scratch_path
from tidewatch.streaming.replay import Replay, export_text_files


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    actions = shop.normalize_archived_actions(USER_BEHAVIOR.table(spark, data_dir))
    return shop.HOURLY_WINDOWS.count(shop.page_views(actions))


PAGE_VIEWS_SQL = f"""
    SELECT window_end_ms, count(*) AS cnt
    FROM {sql.windowed(sql.ARCHIVED_VIEWS, 3600)} GROUP BY 1"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly unique visitor counts from the behaviour file."""
    output_dir = scratch_path(spark)
    jobs.count_visitors(
        spark, export_text_files(BEHAVIOR_LINES.table(spark, data_dir)), output_dir
    )
    return spark.read.parquet(f"{output_dir}/visitors").drop("page_views")


UNIQUE_VISITORS_SQL = f"""
    SELECT window_end_ms, count(DISTINCT user_id) AS visitors
    FROM {sql.windowed(sql.LINE_VIEWS, 3600)} GROUP BY 1"""


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page views and exact unique visitor counts with the streaming job.

    The input is ordered by event time, so no watermark delay is needed.
    """
    replay = Replay(spark)
    source = replay.files(USER_BEHAVIOR.table(spark, data_dir), "ts_s")
    replay.run(jobs.count_visitors_live, source, replay.output, delay=0)
    return replay.read("visitors")


STREAM_UNIQUE_VISITORS_SQL = f"""
    SELECT window_end_ms, count(*) AS page_views, count(DISTINCT user_id) AS visitors
    FROM {sql.windowed(sql.ARCHIVED_VIEWS, 3600)} GROUP BY 1"""


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's final keyed table of bitmap visitor counts per 5s window."""
    replay = Replay(spark)
    source = replay.files(BEHAVIOR_LINES.table(spark, data_dir))
    replay.run(jobs.track_bitmap_visitors, source, replay.output)
    return replay.read("visitors")


_VISITOR_BITS = f"""(
    SELECT seq, window_end_ms, list_reduce(
        [CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
        lambda h, code: (h * 61 + code) % 536870912) AS user_bit
    FROM {sql.windowed(sql.LINE_VIEWS, 5)})"""
UNIQUE_VISITORS_BITMAP_SQL = f"""
    SELECT window_end_ms, count(DISTINCT user_bit) AS visitors FROM {_VISITOR_BITS} GROUP BY 1"""


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running bitmap visitor count per five-second window after each page view."""
    return shop.count_running_visitors(BEHAVIOR_LINES.events(spark, data_dir))


def stream_running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``running_unique_visitors`` with the streaming job, appending a row per page view."""
    replay = Replay(spark)
    source = replay.files(BEHAVIOR_LINES.table(spark, data_dir))
    replay.run(jobs.count_visitors_per_view, source, replay.output)
    return replay.read("running")


RUNNING_UNIQUE_VISITORS_SQL = f"""
    SELECT seq, window_end_ms,
           count(DISTINCT user_bit) OVER (PARTITION BY window_end_ms ORDER BY seq) AS visitors
    FROM {_VISITOR_BITS}"""


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user activity per session. An inactivity gap over 30 minutes ends a session."""
    output_dir = scratch_path(spark)
    jobs.cut_sessions(spark, Files(USER_BEHAVIOR.path(data_dir)), output_dir)
    return spark.read.parquet(f"{output_dir}/sessions")


SHOPPER_SESSIONS_SQL = """
    WITH gaps AS (
        SELECT *, if(behavior = 'pv', item_id, NULL) AS viewed,
               ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) AS gap
        FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL),
    visits AS (
        SELECT *, sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts_s) AS visit
        FROM gaps)
    SELECT user_id, min(ts_s) AS start_s, max(ts_s) AS last_s, count(*) AS actions,
           count(*) FILTER (behavior = 'pv') AS page_views,
           count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT viewed) AS items_viewed,
           first(viewed ORDER BY ts_s, viewed) FILTER (viewed IS NOT NULL) AS entry_item_id
    FROM visits GROUP BY user_id, visit"""


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly views, visitors, new visitors and top item across the archive and raw feed."""
    output_dir = scratch_path(spark)
    history, lines = (
        Files(feed.path(data_dir)) for feed in (USER_BEHAVIOR, BEHAVIOR_LINES)
    )
    jobs.summarize_traffic(spark, history, lines, output_dir)
    return spark.read.parquet(f"{output_dir}/summary")


HOURLY_TRAFFIC_SUMMARY_SQL = f"""
    WITH hourly AS (
        SELECT *, min(window_end_ms) OVER (PARTITION BY user_id) AS first_end_ms
        FROM {sql.windowed(sql.ALL_VIEWS, 3600)})
    SELECT window_end_ms, count(*) AS page_views, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (window_end_ms = first_end_ms) AS new_visitors,
           min(leader.item_id) AS top_item_id
    FROM hourly LEFT JOIN ({sql.ranked("hourly", "item_id", 1)}) leader USING (window_end_ms)
    GROUP BY 1"""


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily unique visitors from the stored hourly sketches."""
    output_dir = scratch_path(spark)
    jobs.sketch_visitors(spark, Files(USER_BEHAVIOR.path(data_dir)), output_dir)
    return spark.read.parquet(f"{output_dir}/visitors")


def category_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique viewers per category in one-hour sliding windows."""
    return shop.estimate_category_reach(
        shop.normalize_archived_actions(USER_BEHAVIOR.table(spark, data_dir))
    )
