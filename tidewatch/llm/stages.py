"""Pipeline stages that turn raw documents into a training set.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and
``benchmark`` tables, and preserves the input columns regardless of their names.
All stages process the full text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import decontamination, pii
from tidewatch.llm.corpus import build_balanced_mixture, train_quality_model, table
from tidewatch.llm.near_duplicates import NearDuplicateDetector


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the compression classifier on labeled documents and drop documents scoring below 0.7.

    Null and empty texts score as average text, and duplicate rows are kept or dropped together.
    Training requires both good and bad examples; otherwise all documents are kept.
    """
    model = train_quality_model(docs, table(spark, data_dir, "labels"))
    return model.keep_good(docs) if model.is_trained else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return NearDuplicateDetector().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null.

    If an ``n_chars`` column exists, it is recomputed for the modified texts.
    """
    return pii.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half the corpus by word count, downweighting large sources, languages and topics.

    A null source or language is its own category, null text has zero words, and duplicate rows are
    kept or dropped together.
    """
    return build_balanced_mixture().sample(docs)
