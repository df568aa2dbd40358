"""Corpus table access and settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tidewatch.llm.mixing import Marginal, Mixture, term_topic
from tidewatch.llm.quality import QualityModel
from tidewatch.llm.text import word_count

# (number of folds, index of the fold held out from training)
LANGUAGE_HOLDOUT_FOLD = 3, 1
QUALITY_HOLDOUT_FOLD = 4, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null for a null ID."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding labels in the holdout fold."""
    return QualityModel.fit(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT_FOLD)))


def build_balanced_mixture() -> Mixture:
    """Build a mixture that targets half of the total word count.

    Large sources are downweighted more strongly than large languages and topics.
    """
    marginals = [
        Marginal("source", exponent=0.5),
        Marginal("lang", exponent=0.7),
        Marginal(term_topic("text", topics=8), exponent=0.7),
    ]
    return Mixture(marginals, word_count("text"), fraction=0.5)
