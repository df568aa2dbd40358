"""Tests for the compression-based quality classifier. Clean and corrupted texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, get_physical_plan, generate_text, with_clashes
from tests.support import assert_rows
from tidewatch.llm.quality import QualityModel, fit_isotonic_curve

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text(seed: int, num_words: int = 80) -> str:
    """Generate text, corrupted with uppercase and "!!" when ``seed`` is a multiple of four."""
    text = generate_text(random.Random(seed), num_words)
    return text if seed % 4 else text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training(spark):
    docs = [(n, make_text(n)) for n in range(200)] + [
        (1, make_text(1)),
        (201, None),
        (None, "x"),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(202)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
    ]
    return with_clashes(documents(spark, docs)), with_clashes(
        spark.createDataFrame(labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(training):
    return QualityModel.fit(*training, docs_per_label=40)


def test_classifies_unseen_text_without_shuffle(spark, model):
    docs_df = with_clashes(
        documents(spark, ((n, make_text(n, n % 90 + 20)) for n in range(500, 700)))
    )
    scored_df = model.classify(docs_df.withColumn("score", lit("stale")))
    filtered_df = model.keep_good(docs_df)
    is_correct = "predicted = int(doc_id % 4 > 0) AND score > 0 AND score < 1"
    assert scored_df.filter(is_correct).count() == 200
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 150
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("calibrated(") == 1
    )


def test_scores_full_text_and_treats_null_as_empty(spark, model):
    mostly_corrupted_text = f"{make_text(1, 3_000)} {make_text(0, 100_000)}"
    docs_df = documents(
        spark, enumerate([mostly_corrupted_text, None, "", make_text(9), make_text(9)])
    )
    corrupted_score, null_score, empty_score, original_score, duplicate_score = (
        row.score for row in model.classify(docs_df).collect()
    )
    assert (
        corrupted_score < 0.3
        and 0 < null_score == empty_score < 1
        and original_score == duplicate_score
    )
    assert model.classify(documents(spark, [])).count() == 0


def test_partitioning_does_not_change_the_model(training, model):
    docs_df, labels_df = (df.repartition(5, "doc_id") for df in training)
    assert QualityModel.fit(docs_df, labels_df, docs_per_label=40) == model


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 0), (1, 1), (7, 1)], 0.5), ([(1, 1), (2, 1)], 0.75)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    model = QualityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert not model.is_trained
    assert_rows(model.classify(docs_df).select("score"), [(score,), (score,)])


def test_minimal_training_set_produces_valid_scores(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = QualityModel.fit(
        docs_df, spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert model.classify(docs_df).filter("score BETWEEN 0 AND 1").count() == 2


def test_isotonic_curve_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    raw_scores = rng.random(20_000)
    knots, probabilities = fit_isotonic_curve(
        raw_scores, rng.random(20_000) < raw_scores**2, np.ones(20_000)
    )
    grid = np.linspace(0.05, 0.95, 19)
    assert (np.diff(knots) > 0).all() and (np.diff(probabilities) >= 0).all()
    assert np.abs(np.interp(grid, knots, probabilities) - grid**2).max() < 0.05
