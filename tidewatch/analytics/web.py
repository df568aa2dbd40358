"""Web traffic analytics: top URLs and clients. A *request* has ``ip``, ``url`` and ``ts_ms``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tidewatch.functions.time import Duration
from tidewatch.operators.frequent import heavy_hitters
from tidewatch.operators.lateness import count_in_open_windows, with_max_event_time
from tidewatch.operators.ranking import ReportLayout, rank_top_keys
from tidewatch.operators.windows import Windows

SLIDING_MINUTE_WINDOWS = Windows("1 minute", "5 seconds")
HOURLY_WINDOWS = Windows("1 hour")
TOP_ENTRIES = 5

# Report layout for site operators. The labels translate to "time" and "traffic".
URL_REPORT = ReportLayout(
    head="====================================\n时间：%s.0\n",
    entry="No%s: URL=%s  流量=%s\n",
    foot="====================================\n\n",
)


def rank_by_requests(
    requests: DataFrame,
    key: str,
    windows: Windows = SLIDING_MINUTE_WINDOWS,
    top: int = TOP_ENTRIES,
) -> DataFrame:
    """Return the top values of ``key`` by request count per window, including late requests."""
    return rank_top_keys(windows.count(requests, [key]), key, top)


def rank_by_requests_with_watermark(
    requests: DataFrame, key: str, windows: Windows, top: int, delay: Duration
) -> DataFrame:
    """Like ``rank_by_requests``, but close each window once event time is ``delay`` past its end."""
    requests_with_max_time = with_max_event_time(requests.select("seq", "ts_ms", key))
    return rank_top_keys(
        count_in_open_windows(requests_with_max_time, [key], windows, delay), key, top
    )


def documents(requests: DataFrame) -> DataFrame:
    """Build one search document per request, with its ``id`` and its fields as a JSON ``body``."""
    body = to_json(struct("ip", "user_id", "ts_ms", "method", "url"))
    return requests.select("id", body.alias("body"))


def find_heavy_hitter_urls(
    requests: DataFrame, windows: Windows = HOURLY_WINDOWS, min_share: float = 0.01
) -> DataFrame:
    """Return URLs with at least ``min_share`` of a window's requests, with estimated counts."""
    frequent_urls = heavy_hitters(requests, "url", windows, min_share)
    return frequent_urls.withColumnRenamed("total", "requests").select(
        "window_end_ms", "url", "requests", "est_cnt"
    )
