"""Queries for item views and popularity rankings."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import shop
from tidewatch.jobs import shop as jobs
from tidewatch.operators.ranking import find_streaks
from tidewatch.operators.routing import select_shards
from tidewatch.plans import sql
from tidewatch.sources.feeds import BEHAVIOR_LINES, EVENTS, USER_BEHAVIOR
from tidewatch.sources.files import Files
from tidewatch.sources.storage import scratch_path
from tidewatch.sources.topics import FolderTopic, StartingOffset
from tidewatch.streaming.replay import Replay, export_text_files


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and one-hour sliding window."""
    return shop.count_item_views(_load_archived_actions(spark, data_dir))


ITEM_VIEW_COUNTS_SQL = f"""
    SELECT item_id, window_end_ms, count(*) AS cnt
    FROM {sql.windowed(sql.ARCHIVED_VIEWS, 3600, 300)} WHERE item_id IS NOT NULL GROUP BY ALL"""


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour sliding window."""
    return shop.hot_items(_load_archived_actions(spark, data_dir))


HOT_ITEMS_SQL = sql.ranked(sql.windowed(sql.ARCHIVED_VIEWS, 3600, 300), "item_id", 3)


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and one-hour sliding window."""
    return shop.hot_items(
        _load_archived_actions(spark, data_dir), within=["category_id"]
    )


HOT_ITEMS_BY_CATEGORY_SQL = sql.ranked(
    sql.windowed(
        f"(FROM {sql.ARCHIVED_VIEWS} WHERE category_id IS NOT NULL)", 3600, 300
    ),
    "item_id",
    3,
    groups="window_end_ms, category_id",
)


def hot_items_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``hot_items`` from a generic event table, parsing item IDs from its JSON payload."""
    return shop.hot_items(shop.extract_payload_actions(EVENTS.table(spark, data_dir)))


_PAYLOAD_VIEWS = """(
    SELECT try_cast(payload ->> '$.k' AS BIGINT) AS item_id,
           epoch_ms(date_trunc('second', ts)) AS ts_ms
    FROM (SELECT ts, if(json_valid(props), props, NULL) AS payload
          FROM events WHERE event_type = 'view')
    WHERE json_type(payload, '$.k') IN ('BIGINT', 'UBIGINT'))"""
HOT_ITEMS_FROM_EVENTS_SQL = sql.ranked(
    sql.windowed(_PAYLOAD_VIEWS, 3600, 300), "item_id", 3
)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks in the hourly top three, with start, length and best rank."""
    return find_streaks(
        hot_items(spark, data_dir), "item_id", shop.SLIDING_HOUR_WINDOWS.slide_ms
    )


HOT_ITEM_STREAKS_SQL = f"""
    SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
           count(*) AS n_windows, min(rnk) AS best_rnk, max(cnt) AS peak_cnt
    FROM (SELECT *, count_if(is_entry) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS streak
          FROM (SELECT *, lag(window_end_ms) OVER (PARTITION BY item_id ORDER BY window_end_ms)
                          IS DISTINCT FROM window_end_ms - 300000 AS is_entry
                FROM ({HOT_ITEMS_SQL})))
    GROUP BY item_id, streak"""


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior feed to the streaming job's topic and return its final rankings."""
    replay = Replay(spark)
    source = replay.topic(BEHAVIOR_LINES.table(spark, data_dir))
    report_topic = FolderTopic(f"{replay.output}/reports")
    replay.run(
        jobs.publish_hot_items,
        source,
        report_topic,
        replay.output,
        start=StartingOffset.EARLIEST,
    )
    return replay.read("rankings")


STREAM_HOT_ITEMS_SQL = sql.ranked(sql.windowed(sql.LINE_VIEWS, 3600, 300), "item_id", 3)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report of the behavior feed's top three items per one-hour sliding window."""
    output_dir = scratch_path(spark)
    jobs.report_hot_items(
        spark, export_text_files(BEHAVIOR_LINES.table(spark, data_dir)), output_dir
    )
    return spark.read.parquet(f"{output_dir}/reports")


HOT_ITEMS_REPORT_SQL = f"""
    SELECT window_end_ms, concat_ws(chr(10),
        repeat('=', 24),
        strftime(epoch_ms(window_end_ms), '时间:%Y-%m-%d %H:%M:%S.0'),
        string_agg('No' || rnk || ': 商品ID=' || item_id || ' 浏览量=' || cnt, chr(10) ORDER BY rnk),
        repeat('=', 24), '') AS report
    FROM ({STREAM_HOT_ITEMS_SQL}) GROUP BY window_end_ms"""


def item_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view totals per item, backfilled from the archive and upserted from the stream."""
    replay = Replay(spark)
    source = replay.files(BEHAVIOR_LINES.table(spark, data_dir))
    replay.run(
        jobs.track_item_totals,
        Files(USER_BEHAVIOR.path(data_dir)),
        source,
        replay.output,
    )
    return replay.read("totals")


ITEM_TOTALS_UPSERT_SQL = f"""
    SELECT item_id, count(*) AS views, max(ts_ms) // 1000 AS last_view_s
    FROM {sql.ALL_VIEWS} WHERE item_id IS NOT NULL GROUP BY item_id"""


def item_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the graph of consecutive views."""
    return shop.compute_navigation_rank(_load_archived_actions(spark, data_dir))


def shard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard user actions across two consumers by user ID modulo 2."""
    actions = USER_BEHAVIOR.table(spark, data_dir).drop("category_id")
    return select_shards(actions, "user_id", shards=2, wanted=[0, 1])


SHARD_FILTER_SQL = """
    SELECT CAST(user_id % 2 AS INTEGER) AS shard, user_id, item_id, behavior, ts_s
    FROM user_behavior WHERE shard IN (0, 1)"""


def _load_archived_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.normalize_archived_actions(USER_BEHAVIOR.table(spark, data_dir))
