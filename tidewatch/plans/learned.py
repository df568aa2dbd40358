"""Queries that train a model on a stored feed and return its scores."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.time import SECOND
from tidewatch.jobs.ads import score_click_fraud
from tidewatch.jobs.shop import predict_purchases, recommend_items
from tidewatch.sources.feeds import AD_CLICKS, USER_BEHAVIOR
from tidewatch.sources.files import Files
from tidewatch.sources.storage import scratch_path

# The start of the archive's last day, which is the holdout set for evaluating the shop models.
CUTOFF_MS = int(datetime(2025, 3, 13, tzinfo=UTC).timestamp()) * SECOND


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted purchase probability and actual outcome on the holdout day."""
    output_dir = scratch_path(spark)
    predict_purchases(
        spark, Files(USER_BEHAVIOR.path(data_dir)), output_dir, cutoff_ms=CUTOFF_MS
    )
    return spark.read.parquet(f"{output_dir}/scores").drop("activity")


def personal_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three previously unviewed items to each user."""
    output_dir = scratch_path(spark)
    recommend_items(
        spark, Files(USER_BEHAVIOR.path(data_dir)), output_dir, cutoff_ms=CUTOFF_MS
    )
    return spark.read.parquet(f"{output_dir}/offers")


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a click anomaly score per user and day, with the underlying features."""
    output_dir = scratch_path(spark)
    score_click_fraud(spark, Files(AD_CLICKS.path(data_dir)), output_dir)
    return spark.read.parquet(f"{output_dir}/scores")
