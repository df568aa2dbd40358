"""Next-day purchase propensity model.

A logistic regression is trained with purchases on the last day before the cutoff as labels and
earlier activity as features. It then scores users on all of their activity before the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log1p,
    percentile,
    try_divide,
)

from tidewatch.functions.time import DAY
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.timeline import WindowFrame, Timeline
from tidewatch.sources.storage import store

# One feature per behaviour: log1p of the user's average daily count.
FEATURES = ("pv", "cart", "fav", "buy")


def score_visitors(actions: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the next-day purchase probability (``score``) of each user seen before the cutoff.

    ``bought`` (the actual outcome) and ``activity`` (the user's prior action count) are included
    for evaluation. No data at or after the cutoff leaks into the score.
    """
    actions = filter_not_null(actions, "user_id", "ts_ms")
    history = actions.filter(col("ts_ms") < cutoff_ms)
    start_ms = _estimate_start_ms(history, cutoff_ms)
    probability = _fit_model(
        store(_build_labeled_features(history, start_ms, cutoff_ms - DAY))
    )
    features = _build_labeled_features(actions, start_ms, cutoff_ms)
    return features.select("user_id", "bought", probability.alias("score"), "activity")


def evaluate_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (``auc``) of ranking by ``score`` and by ``activity``."""
    bought = col("bought")
    label_counts = (
        scores.unpivot("bought", ["score", "activity"], "ranking", "value")
        .groupBy("ranking", "value")
        .agg(
            count_if(bought).alias("buyers"),
            count_if(~bought).cast("double").alias("others"),
        )
    )
    ordered = Timeline.of(store(label_counts), ["ranking"], ["value"])
    u_statistic = F.sum(col("buyers") * (col("others_below") + col("others") / 2))
    return (
        ordered.running_sum(WindowFrame.BEFORE, others_below=col("others"))
        .rows.groupBy("ranking")
        .agg(try_divide(u_statistic, F.sum("buyers") * F.sum("others")).alias("auc"))
    )


def _estimate_start_ms(history: DataFrame, cutoff_ms: int) -> int:
    """Return the earliest timestamp on the day that contains the 5th percentile of action times.

    Unlike the minimum timestamp, this is robust to a few outliers.
    """
    days = history.groupBy(floor(col("ts_ms") / DAY)).agg(F.min("ts_ms"), count("*"))
    start = percentile("first_ms", lit(0.05), col("actions")).cast("bigint")
    estimate = days.toDF("day", "first_ms", "actions").agg(
        coalesce(start, lit(cutoff_ms))
    )
    return estimate.first()[0]


def _build_labeled_features(
    actions: DataFrame, start_ms: int, as_of_ms: int
) -> DataFrame:
    """Build per-user features from actions before ``as_of_ms``, with a next-day purchase label."""
    event_time = col("ts_ms")
    behavior = col("behavior")
    is_history = event_time < as_of_ms
    days = max((as_of_ms - start_ms) / DAY, 1.0)
    features = (
        log1p(count_if(is_history & (behavior == name)) / days).alias(name)
        for name in FEATURES
    )
    bought = count_if(~is_history & (behavior == "buy")) > 0
    return (
        actions.filter(event_time < as_of_ms + DAY)
        .groupBy("user_id")
        .agg(*features, bought.alias("bought"), count_if(is_history).alias("activity"))
        .filter(col("activity") > 0)
    )


def _fit_model(train_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over the features."""
    user_count, buyer_count = train_df.agg(count("*"), count_if("bought")).first()
    if buyer_count in (0, user_count):
        return lit((buyer_count + 1) / (user_count + 2))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    labeled = vectors.withColumn("label", col("bought").cast("double"))
    model = LogisticRegression(regParam=0.02, tol=1e-5).fit(labeled)
    weighted = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-(model.intercept + sum(weighted))))
