"""Tests that raking matches the target marginals and sampling follows the fitted probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import documents, get_physical_plan, with_clashes
from tests.support import assert_rows, collect_sorted_rows
from tidewatch.llm import mixing
from tidewatch.llm.mixing import Marginal, Mixture, term_topic

SCHEMA = "doc_id bigint, text string, source string, size bigint"
SOURCES = {0: 2, 1: 1, 2: 1}
LANGUAGES = {0: 0.6, 1: 0.4}


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents with one dominant source and languages correlated with the source."""
    return with_clashes(
        spark.range(30_000).selectExpr(
            "id AS doc_id",
            "string(id) AS text",
            "if(id % 10 < 7, 0, 1 + id % 2) AS source",
            "int(id % 7 < 1 + 3 * int(id % 10 >= 7)) AS lang",
            "id % 3 AS topic",
            "1 + id % 11 AS size",
        )
    )


def make_three_way_mixture() -> Mixture:
    topic_marginal = Marginal("topic", exponent=0)
    marginals = [
        Marginal("source", SOURCES),
        Marginal("lang", LANGUAGES),
        topic_marginal,
    ]
    return Mixture(marginals, col("size"), fraction=0.2, tolerance=1e-7)


@pytest.mark.parametrize("cells_per_task", [1_000, 5])
def test_raking_matches_reference_implementation(docs, monkeypatch, cells_per_task):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    tokens, probability = np.zeros((2, 3, 2, 3))
    for cell, *values in collect_sorted_rows(make_three_way_mixture().rake(docs)):
        tokens[cell], probability[cell] = values
    fitted = tokens.copy()
    targets = [[0.5, 0.25, 0.25], [0.6, 0.4], [1 / 3] * 3]
    for axis in [0, 1, 2] * 100:
        margin = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= 0.2 * tokens.sum() * np.reshape(targets[axis], margin.shape) / margin
    assert probability == pytest.approx(fitted / tokens, rel=1e-5)


def test_sample_matches_target_shares_regardless_of_partitioning(docs):
    sample_df = make_three_way_mixture().sample(docs)
    token_budget = 0.2 * docs.agg(F.sum("size")).first()[0]
    for column, target_shares in {
        "source": {0: 0.5, 1: 0.25, 2: 0.25},
        "lang": LANGUAGES,
    }.items():
        actual_shares = dict(
            sample_df.groupBy(column).agg(F.sum("size") / token_budget).collect()
        )
        assert actual_shares == pytest.approx(target_shares, abs=0.025)
    assert sample_df.columns == docs.columns
    assert "Python" not in get_physical_plan(
        sample_df
    ) and "hashpartitioning" not in get_physical_plan(sample_df)
    repartitioned_sample_df = make_three_way_mixture().sample(
        docs.repartition(5, "text")
    )
    assert collect_sorted_rows(
        repartitioned_sample_df.select("doc_id")
    ) == collect_sorted_rows(sample_df.select("doc_id"))


def test_handles_rare_unlisted_null_and_empty_categories(spark, any_join):
    sizes = [
        ("large", 980),
        ("large", None),
        ("scarce", 10),
        ("unlisted", 5),
        (None, 5),
        ("0", -1),
    ]
    docs_df = spark.createDataFrame([(None, None, *pair) for pair in sizes] * 2, SCHEMA)
    weights = {"large": 2, "scarce": 1, None: 1, "0": 9, "absent": 9}
    result_df = Mixture([Marginal("source", weights)], col("size"), fraction=0.49).draw(
        docs_df
    )
    expected = [("large", 0.25)] * 2 + [
        ("scarce", 1.0),
        ("unlisted", 0.0),
        (None, 1.0),
        ("0", 0.0),
    ]
    assert_rows(result_df.select("doc.source", "probability"), expected * 2)
    assert result_df.select("cell", "kept").distinct().count() == 5


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert Mixture([Marginal("source")], col("size"), 0.5).sample(empty_df).count() == 0
    with pytest.raises(ValueError, match="fraction"):
        Mixture([Marginal("source")], col("size"), 2).sample(empty_df)
    with pytest.raises(ValueError, match="negative"):
        Marginal("source", {"a": -1})


def test_texts_with_the_same_terms_share_a_topic(spark):
    texts = [
        "Émile saw Paris",
        "in Paris, Émile slept",
        "no terms",
        "",
        None,
        "X" + "y" * 10**6,
    ]
    topics_df = documents(spark, enumerate(texts)).select(term_topic("text", 50))
    topics = [topic for (topic,) in topics_df.collect()]
    assert topics[0] == topics[1] and topics[2:5] == [None] * 3 and 0 <= topics[5] < 50
