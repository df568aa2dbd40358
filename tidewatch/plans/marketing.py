"""Queries on the marketing feed. It has no arrival sequence, so backfills are unordered."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import marketing
from tidewatch.jobs import marketing as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import MARKETING_EVENTS
from tidewatch.streaming.replay import Replay


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-uninstall events by channel and behaviour in 10s windows sliding every 5s."""
    return marketing.count_by_channel(MARKETING_EVENTS.table(spark, data_dir)).drop(
        "window_end_ms"
    )


def stream_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``channel_counts`` with the streaming job."""
    replay = Replay(spark)
    source = replay.shuffled_files(MARKETING_EVENTS.table(spark, data_dir))
    replay.run(jobs.count_channels, source, replay.output)
    return replay.read("counts").drop("window_end_ms")


CHANNEL_COUNTS_SQL = f"""
    SELECT {sql.label("window_end_ms - 10000")} AS window_start,
           {sql.label("window_end_ms")} AS window_end, channel, behavior, count(*) AS cnt
    FROM {sql.windowed("marketing_events", 10, 5)}
    WHERE channel IS NOT NULL AND behavior <> 'UNINSTALL' GROUP BY ALL"""


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all non-uninstall events in one-hour windows sliding every second."""
    return marketing.totals(MARKETING_EVENTS.table(spark, data_dir)).drop(
        "window_end_ms"
    )


def stream_marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``marketing_total`` with the streaming job."""
    replay = Replay(spark)
    source = replay.shuffled_files(MARKETING_EVENTS.table(spark, data_dir))
    replay.run(jobs.total_marketing_activity, source, replay.output)
    return replay.read("totals").drop("window_end_ms")


MARKETING_TOTAL_SQL = f"""
    WITH activity AS (FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
    seconds AS (SELECT window_end_ms, count(*) AS n FROM {sql.windowed("activity", 1)} GROUP BY 1),
    hours AS (
        SELECT DISTINCT window_end_ms AS hour_end FROM {sql.windowed("activity", 7200, 3600)}),
    grid AS (SELECT hour_end - back * 1000 AS window_end_ms FROM hours, range(3600) r(back))
    SELECT {sql.label("window_end_ms - 3600000")} AS window_start,
           {sql.label("window_end_ms")} AS window_end, 'total' AS channel, 'all' AS behavior,
           CAST(sum(n) OVER (ORDER BY window_end_ms RANGE 3599000 PRECEDING) AS BIGINT) AS cnt
    FROM grid LEFT JOIN seconds USING (window_end_ms) QUALIFY cnt > 0"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the browse, click and purchase funnel per channel."""
    return marketing.channel_funnel(MARKETING_EVENTS.table(spark, data_dir))


CHANNEL_FUNNEL_SQL = """
    WITH known AS (
        FROM marketing_events
        WHERE user_id IS NOT NULL AND channel IS NOT NULL AND ts_ms IS NOT NULL),
    browses AS (
        SELECT *, min(ts_ms) FILTER (behavior = 'BROWSE')
                  OVER (PARTITION BY channel, user_id) AS browse_ms FROM known),
    clicks AS (
        SELECT *, min(ts_ms) FILTER (behavior = 'CLICK' AND ts_ms >= browse_ms)
                  OVER (PARTITION BY channel, user_id) AS click_ms FROM browses)
    SELECT channel, count(DISTINCT user_id) FILTER (browse_ms IS NOT NULL) AS browsed,
           count(DISTINCT user_id) FILTER (click_ms IS NOT NULL) AS clicked,
           count(DISTINCT user_id) FILTER (behavior = 'PURCHASE' AND ts_ms >= click_ms) AS purchased
    FROM clicks GROUP BY channel"""
