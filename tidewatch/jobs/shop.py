"""Jobs for the shop's user behaviour feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidewatch.analytics import shop
from tidewatch.functions.time import MIN_TIME_MS, SECOND, Duration
from tidewatch.jobs import ingest
from tidewatch.models import propensity, recommender
from tidewatch.operators.distinct import (
    merge_sketches,
    count_first_occurrences,
    sketch_panes,
)
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import BEHAVIOR_LINES, USER_BEHAVIOR
from tidewatch.sources.files import Files, LineFiles, write_reports
from tidewatch.sources.keyed_table import KeyedTable, RangeSet
from tidewatch.sources.storage import Folder, store
from tidewatch.sources.topics import StartingOffset, Topic
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.bitmaps import WindowBitmaps
from tidewatch.streaming.ranking import StreamingRanking
from tidewatch.streaming.revisions import merge_partial_aggregates
from tidewatch.streaming.run import Run, Until, write_to_table
from tidewatch.streaming.windows import (
    DEFAULT_WATERMARK_DELAY,
    StreamingWindows,
    is_out_of_range,
)

_LOG = logging.getLogger(__name__)


def report_hot_items(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    *,
    windows: Windows = shop.SLIDING_HOUR_WINDOWS,
    top: int = shop.TOP_ITEMS,
) -> None:
    """Report the most viewed items per window in a behaviour file.

    Writes the ``reports`` table, a ``text`` version of it, and the parsed ``lines``.
    """
    actions = ingest.load_events(
        source.read(spark, BEHAVIOR_LINES), BEHAVIOR_LINES, output
    )
    write_reports(
        shop.ITEM_REPORT.render(shop.hot_items(actions, windows, top), "item_id"),
        output,
    )


def publish_hot_items(
    spark: SparkSession,
    source: Topic,
    reports: Topic,
    output: str,
    run: Run,
    *,
    windows: Windows = shop.SLIDING_HOUR_WINDOWS,
    top: int = shop.TOP_ITEMS,
    start: StartingOffset = StartingOffset.LATEST,
    console: bool = False,
) -> None:
    """Consume behaviour lines from a topic and publish each window's report when it closes.

    If a late event changes a ranking, its report is republished regardless of the window's age.
    Also writes the keyed table ``rankings``. Malformed lines go to ``quarantine``.
    """
    ranking = StreamingRanking(spark, output, run.checkpoint, "item_id", windows, top)
    table = ranking.table
    window_end = col("window_end_ms")

    def publish_reports(rankings: DataFrame, delivery_id: str) -> None:
        rendered_reports = shop.ITEM_REPORT.render(rankings, "item_id")
        reports.publish(rendered_reports, "report", delivery_id)
        if console:
            for row in rendered_reports.orderBy(window_end).toLocalIterator():
                print(row.report)

    def update_rankings(batch: MicroBatch) -> None:
        actions = ingest.sort_out(batch, batch.rows, BEHAVIOR_LINES, output)
        updated_rankings = ranking.update(batch, shop.page_views(actions, "item_id"))
        [max_end_ms] = updated_rankings.agg(F.max(window_end)).first()
        prev_cutoff_ms = batch.recall().get("over", MIN_TIME_MS)
        cutoff_ms = (
            prev_cutoff_ms
            if max_end_ms is None
            else max(prev_cutoff_ms, max_end_ms - windows.size_ms)
        )
        newly_closed = table.read(RangeSet.joined([(prev_cutoff_ms + 1, cutoff_ms)]))
        publish_reports(
            newly_closed.unionByName(
                updated_rankings.filter(window_end <= prev_cutoff_ms)
            ),
            batch.name,
        )
        batch.remember(over=cutoff_ms)

    lines = source.subscribe(spark, run, start).select(col("msg_value").alias("line"))
    run.execute(spark, reports=foreach_batch(lines, run, update_rankings))
    if run.until is Until.END and not table.is_empty():
        rankings = table.read()
        is_open = (
            window_end > rankings.agg(F.max(window_end)).scalar() - windows.size_ms
        )
        publish_reports(rankings.filter(is_open), f"{run.job_id(spark)}-end")


def count_visitors(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    *,
    windows: Windows = shop.HOURLY_WINDOWS,
) -> None:
    """Write exact page view and distinct visitor counts per window of a behaviour file to ``visitors``."""
    actions = ingest.load_events(
        source.read(spark, BEHAVIOR_LINES), BEHAVIOR_LINES, output
    )
    shop.visitors(actions, windows).write.parquet(f"{output}/visitors")


def count_visitors_live(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    windows: Windows = shop.HOURLY_WINDOWS,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """When a window closes, write its page views and exact visitor count to ``visitors`` and evict its state.

    The feed should arrive in event-time order. Rows with out-of-range timestamps go to ``quarantine``.
    """
    actions = shop.normalize_archived_actions(
        source.stream(spark, USER_BEHAVIOR, run.max_files)
    )
    counts = shop.visitors(actions, StreamingWindows.of(windows, run, delay))
    invalid_actions = actions.filter(
        is_out_of_range(col("ts_s").cast("double") * SECOND)
    ).drop("ts_ms")
    run.execute(
        spark,
        visitors=write_to_table(counts, f"{output}/visitors"),
        quarantine=write_to_table(invalid_actions, f"{output}/quarantine"),
    )


def track_bitmap_visitors(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    windows: Windows = shop.BITMAP_WINDOWS,
) -> None:
    """Maintain each window's bitmap-based visitor count in the keyed table ``visitors``.

    Late events are always included. Malformed lines go to ``quarantine``.
    """
    bitmaps = WindowBitmaps(spark, f"{run.checkpoint}/bitmaps")
    counts = _visitors_table(spark, output)

    def update_counts(batch: MicroBatch) -> None:
        actions = ingest.sort_out(batch, batch.rows, BEHAVIOR_LINES, output)
        bits = windows.assign(shop.assign_visitor_bits(actions)).select(
            "window_end_ms", "bit"
        )
        _add_visitors(batch, counts, bitmaps.set(batch, bits.distinct()))

    lines = source.stream(spark, BEHAVIOR_LINES, run.max_files)
    run.execute(spark, visitors=foreach_batch(lines, run, update_counts))


def count_visitors_per_view(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    windows: Windows = shop.BITMAP_WINDOWS,
) -> None:
    """For each page view, append its window's running bitmap-based visitor count to ``running``.

    The feed must be delivered in ``seq`` order. Late views always continue their window's running
    count. Also writes the keyed table ``visitors``. Malformed lines go to ``quarantine``.
    """
    bitmaps = WindowBitmaps(spark, f"{run.checkpoint}/bitmaps")
    counts = _visitors_table(spark, output)
    window_keys = ["window_end_ms"]

    def update_counts(batch: MicroBatch) -> None:
        actions = ingest.sort_out(
            batch, source.number(batch.rows), BEHAVIOR_LINES, output
        )
        views = windows.assign(shop.assign_visitor_bits(actions))
        new_bits = bitmaps.set(
            batch, views.groupBy(*window_keys, "bit").agg(F.min("seq").alias("seq"))
        )
        _add_visitors(batch, counts, new_bits)
        prev_counts = None
        if not batch.finds_empty(counts):
            stored_counts = batch.earlier(counts, RangeSet.of(views, counts.place))
            prev_counts = stored_counts.withColumnRenamed("visitors", "distinct_cnt")
        running_counts = count_first_occurrences(
            views, new_bits, window_keys, prev_counts
        )
        batch.write(
            running_counts.withColumnRenamed("distinct_cnt", "visitors"),
            f"{output}/running",
        )

    lines = source.stream(spark, BEHAVIOR_LINES, run.max_files)
    run.execute(spark, visitors=foreach_batch(lines, run, update_counts))


def track_item_totals(
    spark: SparkSession, history: Files, source: LineFiles, output: str, run: Run
) -> None:
    """Backfill item view counts from the archive into the keyed table ``totals``, then add streaming views."""
    table = KeyedTable(spark, f"{output}/totals", ["item_id"])
    checkpoint_dir = Folder(spark, run.checkpoint)
    if not checkpoint_dir.has("history_loaded"):
        table.write(
            shop.compute_item_totals(_read_archive(spark, history)),
            run.job_id(spark),
            batch=0,
        )
        checkpoint_dir.add_text("history_loaded", "")

    def update_totals(batch: MicroBatch) -> None:
        batch_totals = shop.compute_item_totals(
            ingest.sort_out(batch, batch.rows, BEHAVIOR_LINES, output)
        )
        merge_exprs = F.sum("views").alias("views"), F.max("last_view_s").alias(
            "last_view_s"
        )
        merge_partial_aggregates(batch, table, batch_totals, merge_exprs)

    lines = source.stream(spark, BEHAVIOR_LINES, run.max_files)
    run.execute(spark, totals=foreach_batch(lines, run, update_totals))


def cut_sessions(
    spark: SparkSession,
    source: Files,
    output: str,
    *,
    max_gap: Duration = shop.SESSION_GAP,
) -> None:
    """Sessionize the archive at inactivity gaps longer than ``max_gap`` and write the result to ``sessions``."""
    shop.summarize_sessions(source.read(spark, USER_BEHAVIOR), max_gap).write.parquet(
        f"{output}/sessions"
    )


def summarize_traffic(
    spark: SparkSession,
    history: Files,
    source: LineFiles,
    output: str,
    *,
    size: Duration = shop.HOURLY_WINDOWS.size,
) -> None:
    """Write the ``summary`` dashboard table from the union of the archive and the raw feed."""
    columns = ["user_id", "item_id", "behavior", "ts_ms"]
    recent_actions = ingest.load_events(
        source.read(spark, BEHAVIOR_LINES), BEHAVIOR_LINES, output
    )
    actions = (
        _read_archive(spark, history)
        .select(columns)
        .union(recent_actions.select(columns))
    )
    shop.traffic_summary(actions, Windows(size)).write.parquet(f"{output}/summary")


def sketch_visitors(spark: SparkSession, source: Files, output: str) -> None:
    """Write compact hourly ``sketches`` and merge them into hourly and daily ``visitors`` estimates."""
    views = shop.page_views(_read_archive(spark, source), "user_id")
    sketches = store(
        sketch_panes(views, [], "user_id", shop.HOURLY_WINDOWS), f"{output}/sketches"
    )
    hourly, daily = (
        merge_sketches(sketches, [], Windows(f"1 {grain}")).select(lit(grain), "*")
        for grain in ("hour", "day")
    )
    estimates = hourly.union(daily).toDF(
        "grain", "window_end_ms", "page_views", "visitors"
    )
    estimates.write.parquet(f"{output}/visitors")


def predict_purchases(
    spark: SparkSession, source: Files, output: str, *, cutoff_ms: int
) -> None:
    """Write purchase propensity for the day after the cutoff to ``scores`` and model metrics to ``quality``."""
    scores = propensity.score_visitors(_read_archive(spark, source), cutoff_ms)
    _report_model_metrics(
        propensity.evaluate_auc(store(scores, f"{output}/scores")), output
    )


def recommend_items(
    spark: SparkSession,
    source: Files,
    output: str,
    *,
    cutoff_ms: int,
    offers: int = recommender.NUM_RECOMMENDATIONS,
) -> None:
    """Write personalized recommendations to ``offers``.

    Their hit counts are written to ``quality`` alongside those of a non-personalized baseline.
    """
    model = recommender.Recommender(_read_archive(spark, source), cutoff_ms)
    recommendations = store(model.personal_offers(offers), f"{output}/offers")
    _report_model_metrics(
        model.hit_counts(recommendations, model.common_offers(offers)), output
    )


def _visitors_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/visitors", ["window_end_ms"], "window_end_ms")


def _add_visitors(
    batch: MicroBatch, counts: KeyedTable, new_bits: DataFrame
) -> DataFrame:
    increments = new_bits.groupBy("window_end_ms").agg(count("*").alias("visitors"))
    return merge_partial_aggregates(
        batch, counts, increments, [F.sum("visitors").alias("visitors")]
    )


def _report_model_metrics(metrics: DataFrame, output: str) -> None:
    """Write and log the evaluation metric for a model and its baseline."""
    metric_rows = store(metrics, f"{output}/quality").head(2)
    _LOG.info("%s on held-out data: %s", metrics.columns[1], dict(metric_rows))


def _read_archive(spark: SparkSession, source: Files) -> DataFrame:
    return shop.normalize_archived_actions(source.read(spark, USER_BEHAVIOR))
