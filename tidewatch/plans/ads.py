"""Ad click queries."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import ads
from tidewatch.jobs import ads as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import AD_CLICKS, MARKETING_EVENTS
from tidewatch.sources.files import Files
from tidewatch.sources.storage import scratch_path
from tidewatch.streaming.replay import Replay

_NUMBERED_CLICKS = """(
    SELECT *, CAST(epoch_ms(ts_ms) AS DATE) AS click_day,
           row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY seq) AS click_no
    FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_ms IS NOT NULL)"""


def _province_counts_sql(clicks_relation: str) -> str:
    return f"""
    SELECT {sql.label("window_end_ms")} AS window_end, province, count(*) AS cnt
    FROM {sql.windowed(clicks_relation, 60, 5)} WHERE province IS NOT NULL GROUP BY ALL"""


def province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all clicks per province in one-minute windows sliding every five seconds."""
    return ads.count_by_province(AD_CLICKS.table(spark, data_dir)).drop("window_end_ms")


PROVINCE_CLICKS_SQL = _province_counts_sql("ad_clicks")


def click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks within the daily cap for each user and ad."""
    return ads.apply_click_cap(ads.rank_daily_clicks(AD_CLICKS.table(spark, data_dir)))


CLICK_CAP_SQL = (
    f"SELECT * EXCLUDE (click_day) FROM {_NUMBERED_CLICKS} WHERE click_no <= 11"
)


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day on which the click cap was exceeded."""
    return ads.warnings(ads.rank_daily_clicks(AD_CLICKS.table(spark, data_dir)))


BLACKLIST_WARNINGS_SQL = f"""
    SELECT user_id, ad_id, click_day, seq, ts_ms, 'Click over10times today' AS msg
    FROM {_NUMBERED_CLICKS} WHERE click_no = 12"""


def capped_province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the cap per province in one-minute windows sliding every five seconds."""
    return ads.count_by_province(click_cap(spark, data_dir)).drop("window_end_ms")


def stream_capped_province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay clicks through the streaming job and return its capped counts per province."""
    replay = Replay(spark)
    replay.run(
        jobs.cap_clicks, replay.files(AD_CLICKS.table(spark, data_dir)), replay.output
    )
    return replay.read("counts").drop("window_end_ms")


CAPPED_PROVINCE_CLICKS_SQL = _province_counts_sql(f"({CLICK_CAP_SQL})")


def click_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily billing per ad: clicks before and after the cap, and blacklisted users."""
    return ads.summarize_cap_impact(AD_CLICKS.table(spark, data_dir))


CLICK_CAP_IMPACT_SQL = f"""
    SELECT click_day, ad_id, count(*) AS raw_clicks,
           count(*) FILTER (click_no <= 11) AS passed_clicks,
           count(*) FILTER (click_no > 11) AS dropped_clicks,
           count(*) FILTER (click_no = 12) AS blacklisted_users
    FROM {_NUMBERED_CLICKS} GROUP BY ALL"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last click within the cap in the preceding 24 hours."""
    output_dir = scratch_path(spark)
    sources = (Files(feed.path(data_dir)) for feed in (MARKETING_EVENTS, AD_CLICKS))
    jobs.attribute_purchases(spark, *sources, output_dir)
    return spark.read.parquet(f"{output_dir}/purchases")


AD_PURCHASE_ATTRIBUTION_SQL = f"""
    SELECT p.user_id, p.ts_ms AS purchase_ms, c.seq AS click_seq, c.ad_id, c.province,
           p.ts_ms - c.ts_ms AS lag_ms
    FROM (SELECT DISTINCT user_id, ts_ms FROM marketing_events
          WHERE behavior = 'PURCHASE' AND user_id IS NOT NULL AND ts_ms IS NOT NULL) p
    LEFT JOIN ({CLICK_CAP_SQL}) c
      ON c.user_id = p.user_id AND p.ts_ms - c.ts_ms BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (
        PARTITION BY p.user_id, p.ts_ms ORDER BY c.ts_ms DESC, c.seq DESC) = 1"""
