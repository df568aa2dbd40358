"""Jobs that process the ad click feed."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tidewatch.analytics import ads
from tidewatch.functions.time import DAY, Duration
from tidewatch.models import click_fraud
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import AD_CLICKS, MARKETING_EVENTS
from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.sources.storage import store
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.revisions import add_counts
from tidewatch.streaming.run import Run


def cap_clicks(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    cap: int = ads.DAILY_CAP,
    windows: Windows = ads.PROVINCE_WINDOWS,
) -> None:
    """Cap daily clicks per user and ad, write ``warnings`` and count allowed clicks by province.

    The feed must be delivered in ``seq`` order. A click, however late, counts toward the cap for
    its event date and, if allowed, updates its event-time windows in the keyed table ``counts``.
    """
    keys = list(ads.CAP_KEYS)
    day_start_expr = f"unix_date(click_day) * {DAY}L"
    state_table = KeyedTable(spark, f"{run.checkpoint}/tallies", keys, day_start_expr)
    window_keys = ["window_end_ms", "window_end", "province"]
    counts_table = KeyedTable(spark, f"{output}/counts", window_keys, "window_end_ms")

    def process_batch(batch: MicroBatch) -> None:
        ranked_clicks = batch.cache(ads.rank_daily_clicks(batch.rows, cap))
        if not batch.finds_empty(state_table):
            clicks_with_state = ranked_clicks.join(
                batch.matching(state_table, ranked_clicks), keys, "left"
            )
            running_count = col("click_no") + zeroifnull("tally")
            ranked_clicks = batch.cache(
                clicks_with_state.withColumn("click_no", running_count)
            )
        batch.upsert(
            state_table,
            ranked_clicks.groupBy(keys).agg(F.max("click_no").alias("tally")),
        )
        batch.write(ads.warnings(ranked_clicks, cap), f"{output}/warnings")
        add_counts(
            batch,
            counts_table,
            ads.count_by_province(ads.apply_click_cap(ranked_clicks, cap), windows),
        )

    clicks = source.stream(spark, AD_CLICKS, run.max_files)
    run.execute(spark, counts=foreach_batch(clicks, run, process_batch))


def attribute_purchases(
    spark: SparkSession,
    events: Files,
    clicks: Files,
    output: str,
    *,
    cap: int = ads.DAILY_CAP,
    lookback: Duration = ads.LOOKBACK,
) -> None:
    """Write all ``purchases``, attributing each to the buyer's last ad click within the cap."""
    feeds = events.read(spark, MARKETING_EVENTS), clicks.read(spark, AD_CLICKS)
    ads.credit_purchases(*feeds, cap, lookback).write.parquet(f"{output}/purchases")


def score_click_fraud(spark: SparkSession, source: Files, output: str) -> None:
    """Fit a baseline ``model`` of click behavior and write fraud ``scores`` per account and day."""
    signals = store(click_fraud.compute_daily_signals(source.read(spark, AD_CLICKS)))
    model = store(click_fraud.fit_baseline(signals), f"{output}/model")
    click_fraud.score_days(signals, model).write.parquet(f"{output}/scores")
