"""Tests that the models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql.functions import avg, col, desc, lit, unix_date

from tests.support import assert_rows, collect_sorted_rows
from tidewatch.analytics.shop import normalize_archived_actions, page_views
from tidewatch.functions.time import DAY, HOUR
from tidewatch.jobs.shop import predict_purchases, recommend_items
from tidewatch.models import click_fraud, propensity
from tidewatch.operators.skew import ROWS_PER_SEGMENT
from tidewatch.plans import learned
from tidewatch.plans.learned import CUTOFF_MS
from tidewatch.session import settings
from tidewatch.sources.feeds import AD_CLICKS, USER_BEHAVIOR
from tidewatch.sources.files import Files


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def split_viewed_items(spark, data_dir):
    """Return the items each user viewed before the cutoff, and those viewed at or after it."""
    before, after = defaultdict(set), defaultdict(set)
    actions_df = normalize_archived_actions(USER_BEHAVIOR.table(spark, data_dir))
    for view in page_views(actions_df, "user_id", "item_id").toArrow().to_pylist():
        (before if view["ts_ms"] < CUTOFF_MS else after)[view["user_id"]].add(
            view["item_id"]
        )
    return before, after


def validate_recommendations(recommendations_df, seen):
    """Assert each user gets three unseen items (or all that remain), best first; return them by user."""
    catalog = set().union(*seen.values())
    recs_by_user = defaultdict(list)
    for user, rank, item, score in sorted(collect_sorted_rows(recommendations_df)):
        recs_by_user[user].append((rank, item, score))
    assert recs_by_user.keys() <= seen.keys()
    for user in seen:
        unseen = catalog - seen[user]
        ranks, items, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert ranks == (1, 2, 3)[: len(unseen)]
        assert len(set(items) & unseen) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
    return {user: {item for _, item, _ in recs} for user, recs in recs_by_user.items()}


def test_propensity_outperforms_activity_baseline_and_reports_auc(
    spark, sample_dir, tmp_path
):
    predict_purchases(
        spark, Files(USER_BEHAVIOR.path(sample_dir)), str(tmp_path), cutoff_ms=CUTOFF_MS
    )
    users_pdf = pd.read_parquet(tmp_path / "scores")
    auc_by_predictor = {
        name: auc(users_pdf[name], users_pdf.bought) for name in ("score", "activity")
    }
    assert users_pdf.user_id.is_unique and users_pdf.score.between(0, 1).all()
    assert auc_by_predictor["score"] > auc_by_predictor["activity"] + 0.05
    assert_rows(spark.read.parquet(str(tmp_path / "quality")), auc_by_predictor.items())


def test_propensity_ignores_events_at_or_after_cutoff(spark, sample_dir):
    actions_df = normalize_archived_actions(USER_BEHAVIOR.table(spark, sample_dir))
    expected_df = propensity.score_visitors(
        actions_df.where(col("ts_ms") < CUTOFF_MS), CUTOFF_MS
    )
    scores_df = learned.purchase_propensity(spark, sample_dir).select(
        "user_id", "score"
    )
    assert_rows(scores_df, collect_sorted_rows(expected_df.select("user_id", "score")))


def test_mean_propensity_is_robust_to_one_outlier_timestamp(spark, sample_dir):
    actions_df = normalize_archived_actions(USER_BEHAVIOR.table(spark, sample_dir))
    outlier_df = actions_df.dropna().limit(1).withColumn("ts_ms", lit(0))
    baseline_mean, mean_with_outlier = (
        propensity.score_visitors(df, CUTOFF_MS).agg(avg("score")).first()[0]
        for df in (actions_df, actions_df.union(outlier_df))
    )
    assert abs(mean_with_outlier - baseline_mean) < 0.001


def test_propensity_is_constant_with_insufficient_training_data(spark):
    actions = [
        (1, "pv", -5),
        (1, "buy", 0),
        (2, None, -5),
        (2, "buy", DAY),
        (3, "buy", 1),
        (None, "pv", -5),
    ]
    actions_df = spark.createDataFrame(actions, ["user_id", "behavior", "ts_ms"])
    assert_rows(
        propensity.score_visitors(actions_df, 0),
        [(1, True, 0.5, 1), (2, False, 0.5, 1)],
    )


def test_recommendations_outperform_popularity_baseline_and_report_hits(
    spark, sample_dir, tmp_path
):
    recommend_items(
        spark, Files(USER_BEHAVIOR.path(sample_dir)), str(tmp_path), cutoff_ms=CUTOFF_MS
    )
    seen, held_out = split_viewed_items(spark, sample_dir)
    viewer_counts = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recs_by_model = {
        "personal": validate_recommendations(
            spark.read.parquet(str(tmp_path / "offers")), seen
        ),
        "common": {
            user: {*[item for item in popular_items if item not in seen[user]][:3]}
            for user in seen
        },
    }
    hits = {
        name: sum(bool(recs_by_user[user] & held_out[user]) for user in seen)
        for name, recs_by_user in recs_by_model.items()
    }
    assert hits["personal"] > 1.3 * hits["common"]
    assert_rows(spark.read.parquet(str(tmp_path / "quality")), hits.items())


def test_recommendations_for_users_with_few_unseen_items(spark, odd_dir):
    with settings(spark, {ROWS_PER_SEGMENT: 5}):
        recommendations_df = learned.personal_hot_items(spark, odd_dir)
    recs_by_user = validate_recommendations(
        recommendations_df, split_viewed_items(spark, odd_dir)[0]
    )
    assert {0, 3} <= {len(items) for items in recs_by_user.values()}


def test_bots_under_click_cap_get_highest_fraud_scores(spark):
    # All accounts are synthetic: humans click occasionally, and bots never exceed ten clicks per ad.
    rng = random.Random(2)
    clicks = [
        (f"person{user}", f"{rng.randrange(30)}", "home", rng.randrange(DAY))
        for user in range(400)
        for _ in range(rng.choice([1, 1, 2, 3, 8]))
    ]
    clicks += [("metronome", "1", "home", 30_000 * i) for i in range(10)]
    clicks += [
        ("sprayer", f"{i % 20}", "home", rng.randrange(HOUR)) for i in range(200)
    ]
    clicks += [("roamer", f"{i % 3}", f"p{i}", i * HOUR + i**3) for i in range(20)]
    rows = [
        (seq, user, ad, province, None, ts)
        for seq, (user, ad, province, ts) in enumerate(clicks)
    ]
    signals_df = click_fraud.compute_daily_signals(
        spark.createDataFrame(rows, AD_CLICKS.schema)
    ).cache()
    for training_df in (
        signals_df,
        signals_df.where(col("user_id").startswith("person")),
    ):
        scores_df = click_fraud.score_days(
            signals_df, click_fraud.fit_baseline(training_df)
        )
        top_scoring_users = {
            row.user_id for row in scores_df.orderBy(desc("score")).take(3)
        }
        assert top_scoring_users == {"metronome", "sprayer", "roamer"}
    signals_df.unpersist()


def test_one_fraud_score_per_user_per_day(spark, odd_dir):
    scores_df = learned.click_fraud_scores(spark, odd_dir).where(col("score") >= 0)
    clicks_df = AD_CLICKS.table(spark, odd_dir).dropna(
        subset=["user_id", "ad_id", "ts_ms"]
    )
    daily_clicks = Counter(
        (click.user_id, click.ts_ms // DAY) for click in clicks_df.collect()
    )
    result_df = scores_df.select("user_id", unix_date("click_day"), "clicks")
    assert_rows(
        result_df, [(*user_day, count) for user_day, count in daily_clicks.items()]
    )
