"""Test built-in queries on the sample corpus against SQL, held-out labels or a naive search."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from tests.llm.test_pii import find_spans_naive
from tests.support import assert_matches_sql, assert_rows
from tidewatch.llm import queries
from tidewatch.llm.corpus import table
from tidewatch.llm.pii import PII_KINDS


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return table(spark, sample_dir, "documents")


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_overlap", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, sample_dir), statement, sample_dir)


def test_language_accuracy_on_held_out_documents(spark, sample_dir, docs):
    result = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert result.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98


def test_quality_recall_on_held_out_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).filter("held_out")
    by_label = scores.join(table(spark, sample_dir, "labels"), "doc_id").groupBy(
        "quality"
    )
    recall = dict(by_label.agg(expr("avg(int(predicted = quality))")).collect())
    assert recall[1] > 0.95 and recall[0] > 0.85


def test_pii_spans_match_naive_search(spark, sample_dir, docs):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_spans_naive(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result = queries.personal_data(spark, sample_dir).drop("spans", "n_disguised")
    assert_rows(
        result,
        [build_expected_row(*row) for row in docs.select("doc_id", "text").collect()],
    )


def test_licensed_documents_match_documents_with_notice(spark, sample_dir, docs):
    licensed = queries.document_licenses(spark, sample_dir).filter(size("licenses") > 0)
    with_notice = docs.filter(col("text").rlike("[Ll]icense|rights reserved")).select(
        "doc_id"
    )
    assert_rows(licensed.select("doc_id"), with_notice.collect())


def test_duplicate_classes_group_exact_and_near_duplicates(spark, sample_dir, docs):
    classes = (
        queries.duplicate_classes(spark, sample_dir).join(docs, "doc_id").collect()
    )
    texts = {row.text for row in classes}
    assert len(classes) == docs.count()
    assert len({(row.text, row.class_id) for row in classes}) == len(texts)
    assert 0.8 * len(texts) < len({row.class_id for row in classes}) < len(texts)


def test_mixed_sample_downweights_largest_language(spark, sample_dir):
    by_language = queries.mixed_sample(spark, sample_dir).groupBy("lang")
    totals = by_language.agg(
        F.sum("tokens"), expr("sum(tokens * probability)")
    ).collect()
    budget = sum(tokens for _, tokens, _ in totals) / 2
    total_weight = sum(tokens**0.7 for _, tokens, _ in totals)
    for _, tokens, expected_tokens in totals:
        assert expected_tokens == pytest.approx(
            budget * tokens**0.7 / total_weight, rel=0.01
        )
