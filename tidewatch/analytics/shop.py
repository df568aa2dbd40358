"""Shop traffic analytics: item views, unique visitors, sessions and navigation.

An *action* has ``user_id``, ``item_id``, ``category_id``, ``behavior`` and ``ts_ms``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
    try_multiply,
    unix_millis,
    when,
)

from tidewatch.functions.evaluation import evaluate_once
from tidewatch.functions.numbers import decimal_hash
from tidewatch.functions.text import get_json_integer
from tidewatch.functions.time import SECOND, Duration, millis
from tidewatch.operators.distinct import (
    merge_sketches,
    running_distinct_count,
    sketch_panes,
)
from tidewatch.operators.graphs import page_rank
from tidewatch.operators.ranking import ReportLayout, rank_top_keys
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.sessions import with_sessions
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import Windows
from tidewatch.sources.storage import store

HOURLY_WINDOWS = Windows("1 hour")
SLIDING_HOUR_WINDOWS = Windows("1 hour", "5 minutes")
BITMAP_WINDOWS = Windows("5 seconds")
TOP_ITEMS = 3
SESSION_GAP = "30 minutes"

# Report layout for merchandisers. The labels translate to "time", "item id" and "views".
ITEM_REPORT = ReportLayout(
    head="========================\n时间:%s.0\n",
    entry="No%s: 商品ID=%s 浏览量=%s\n",
    foot="========================\n",
)

# Polynomial base and output width in bits of the visitor bitmap's single hash function.
HASH_BASE = 61
HASH_BITS = 29


def normalize_archived_actions(archive: DataFrame) -> DataFrame:
    """Add ``ts_ms`` to archived actions, which store their timestamp in seconds as ``ts_s``.

    If the conversion overflows, ``ts_ms`` is null and the action is not assigned to any window.
    """
    return archive.withColumn("ts_ms", try_multiply("ts_s", lit(SECOND)))


def extract_payload_actions(events: DataFrame) -> DataFrame:
    """Convert generic ``view`` events to actions, reading the item ID from ``props.k``."""
    return events.filter(col("event_type") == "view").select(
        evaluate_once(get_json_integer(col("props"), "k")).alias("item_id"),
        lit("pv").alias("behavior"),
        unix_millis("ts").alias("ts_ms"),
    )


def page_views(actions: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views where ``ts_ms`` and all ``required_cols`` are non-null."""
    return filter_not_null(
        actions.filter(col("behavior") == "pv"), "ts_ms", *required_cols
    )


def count_item_views(
    actions: DataFrame,
    windows: Windows = SLIDING_HOUR_WINDOWS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count page views per item and window."""
    keys = [*within, "item_id"]
    return windows.count(page_views(actions, *keys), keys)


def hot_items(
    actions: DataFrame,
    windows: Windows = SLIDING_HOUR_WINDOWS,
    top: int = TOP_ITEMS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the most viewed items per window, overall or ``within`` groups such as categories."""
    return rank_top_keys(
        count_item_views(actions, windows, within), "item_id", top, within
    )


def compute_item_totals(actions: DataFrame) -> DataFrame:
    """Return each item's total ``views`` and latest view time in epoch seconds, ``last_view_s``."""
    if "ts_s" not in actions.columns:
        actions = actions.withColumn("ts_s", floor(col("ts_ms") / SECOND))
    views = filter_not_null(actions.filter(col("behavior") == "pv"), "ts_s", "item_id")
    aggregates = count("*").alias("views"), F.max("ts_s").alias("last_view_s")
    return views.groupBy("item_id").agg(*aggregates)


def summarize_sessions(
    archive: DataFrame, max_gap: Duration = SESSION_GAP
) -> DataFrame:
    """Aggregate actions per user session. An inactivity gap over ``max_gap`` ends a session."""
    valid_actions = filter_not_null(archive, "user_id", "ts_s").select(
        "user_id", "ts_s", "behavior", "item_id"
    )
    viewed_item_id = when(col("behavior") == "pv", col("item_id"))
    first_view = when(isnotnull("item_id"), struct("first_s", "item_id"))
    return (
        with_sessions(valid_actions, "user_id", "ts_s", millis(max_gap) // SECOND)
        .groupBy(
            "user_id",
            col("session_start").alias("start_s"),
            viewed_item_id.alias("item_id"),
        )
        .agg(
            F.min("ts_s").alias("first_s"),
            F.max("ts_s").alias("last_s"),
            count("*").alias("actions"),
            count_if(col("behavior") == "pv").alias("page_views"),
            count_if(col("behavior") == "buy").alias("purchases"),
        )
        .groupBy("user_id", "start_s")
        .agg(
            F.max("last_s").alias("last_s"),
            *(
                F.sum(name).alias(name)
                for name in ("actions", "page_views", "purchases")
            ),
            count("item_id").alias("items_viewed"),
            min_by("item_id", first_view).alias("entry_item_id"),
        )
    )


def visitors(actions: DataFrame, windows: Windows = HOURLY_WINDOWS) -> DataFrame:
    """Count ``page_views`` and exact distinct ``visitors`` per window."""
    counts = windows.count_distinct(page_views(actions), "user_id")
    return counts.withColumnsRenamed({"cnt": "page_views", "distinct_cnt": "visitors"})


def estimate_category_reach(
    actions: DataFrame, windows: Windows = SLIDING_HOUR_WINDOWS
) -> DataFrame:
    """Estimate distinct ``visitors`` per category and window, adding each view to one sketch."""
    keys = ["category_id"]
    pane_sketches = sketch_panes(
        page_views(actions, "user_id", *keys), keys, "user_id", windows
    )
    reach = merge_sketches(pane_sketches, keys, windows)
    return reach.select(*keys, "window_end_ms", col("distinct_cnt").alias("visitors"))


def assign_visitor_bits(actions: DataFrame) -> DataFrame:
    """Hash each page view's user ID to a bitmap position, ``bit``.

    Hash collisions can undercount visitors, but never overcount them.
    """
    bit_index = decimal_hash("user_id", HASH_BASE, HASH_BITS)
    return page_views(actions, "user_id").withColumn("bit", bit_index)


def count_running_visitors(
    actions: DataFrame, windows: Windows = BITMAP_WINDOWS
) -> DataFrame:
    """Return the window's running bitmap count of distinct ``visitors`` at each page view."""
    visitor_bits = store(
        windows.assign(assign_visitor_bits(actions)).select(
            "seq", "window_end_ms", "bit"
        )
    )
    counts = running_distinct_count(visitor_bits, ["window_end_ms"], "bit")
    return counts.withColumnRenamed("distinct_cnt", "visitors")


def traffic_summary(actions: DataFrame, windows: Windows = HOURLY_WINDOWS) -> DataFrame:
    """Return views, visitors, first-time visitors and the most viewed item per tumbling window."""
    is_first_visit = col("window_end_ms") == F.min("window_end_ms").over(
        Window.partitionBy("user_id")
    )
    traffic = (
        windows.count(page_views(actions), ["user_id"])
        .withColumn("is_new", is_first_visit & col("user_id").isNotNull())
        .groupBy("window_end_ms")
        .agg(
            F.sum("cnt").alias("page_views"),
            count("user_id").alias("visitors"),
            count_if("is_new").alias("new_visitors"),
        )
    )
    top_items = hot_items(actions, windows, top=1)
    top_items = top_items.select("window_end_ms", col("item_id").alias("top_item_id"))
    return traffic.join(top_items, "window_end_ms", "left")


def build_navigation_edges(
    actions: DataFrame, max_gap: Duration = SESSION_GAP
) -> DataFrame:
    """Count users' direct transitions from item ``src`` to item ``dst`` as the edge ``weight``."""
    views = page_views(actions, "user_id", "item_id").select(
        "user_id", "ts_ms", "item_id"
    )
    consecutive_views = (
        Timeline.of(views.distinct(), ["user_id"], ["ts_ms", "item_id"], like=views)
        .lag(struct("ts_ms", "item_id"), "previous")
        .rows.filter(col("ts_ms") - col("previous.ts_ms") <= millis(max_gap))
        .select(col("previous.item_id").alias("src"), col("item_id").alias("dst"))
    )
    transitions = consecutive_views.filter(col("src") != col("dst"))
    return transitions.groupBy("src", "dst").agg(count("*").alias("weight"))


def compute_navigation_rank(
    actions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score items by PageRank over the navigation graph, ignoring page reloads (self-loops)."""
    nodes = page_views(actions, "user_id", "item_id").select(
        col("item_id").alias("node")
    )
    scores = page_rank(
        nodes.distinct(), build_navigation_edges(actions), iterations, damping
    )
    return scores.withColumnRenamed("node", "item_id")
