"""Tests for the corpus pipeline. The documents and the email address in them are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, with_clashes
from tests.llm.test_quality import make_text
from tidewatch.llm.corpus import table
from tidewatch.sources.storage import store

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LEAKED_TEXT = generate_text(random.Random(-1), 20)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(texts: list[tuple]) -> str:
        docs = [
            (doc_id, text, "x" if text else None, f"s{doc_id}"[:2], 0)
            for doc_id, text in texts
        ]
        tables = {
            "documents": with_clashes(spark.createDataFrame(docs, SCHEMA)),
            "labels": spark.range(200).selectExpr(
                "id AS doc_id", "int(id % 4 > 0) AS quality"
            ),
            "benchmark": spark.createDataFrame(
                [(1, LEAKED_TEXT)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_changes_only_targeted_rows_and_preserves_schema(spark, corpus):
    texts = [(doc_id, make_text(doc_id)) for doc_id in range(2, 200)] + [
        (2, make_text(2)),
        (301, f"{make_text(3)} kalo"),
        (302, f"{make_text(302)} {LEAKED_TEXT}"),
        (303, f"{make_text(303)} jane [at] example.org"),
        (None, make_text(305)),
    ]
    data_dir = corpus(texts)
    docs_df, stage_outputs = table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        input_schema, docs_df = docs_df.schema, store(stage(spark, docs_df, data_dir))
        assert docs_df.schema == input_schema
        stage_outputs.append(
            [(row.doc_id, row.text, row.n_chars) for row in docs_df.collect()]
        )

    filtered, deduplicated, decontaminated, redacted, mixed = stage_outputs
    assert {doc_id for doc_id, *_ in filtered} == {
        doc_id for doc_id, _ in texts if doc_id is None or doc_id % 4
    }
    assert len(deduplicated) == len(filtered) - 2 and {
        doc_id for doc_id, *_ in set(filtered) - set(deduplicated)
    } == {301}
    assert {doc_id for doc_id, *_ in set(deduplicated) ^ set(decontaminated)} == {302}
    expected = f"{make_text(303)} [EMAIL]"
    assert len(redacted) == len(decontaminated)
    assert set(redacted) - set(decontaminated) == {(303, expected, len(expected))}
    assert set(mixed) < set(redacted) and 0.35 < len(mixed) / len(redacted) < 0.65


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality", 6),
        ("near_duplicates", 2),
        ("decontamination", 6),
        ("personal_data", 6),
    ],
)
def test_stages_handle_null_empty_long_and_duplicate_rows(spark, corpus, name, rows):
    data_dir = corpus([(None, None), (900, ""), (901, "long " * 300_000)] * 2)
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, table(spark, data_dir, "documents"), data_dir).count() == rows


def test_mixing_drops_zero_token_cells_and_samples_duplicates_consistently(
    spark, corpus
):
    data_dir = corpus([(None, None), (900, ""), (901, "long " * 300_000)] * 2)
    docs_df = table(spark, data_dir, "documents")
    mixed_df = dict(corpus_pipeline.STAGES)["mixing"](spark, docs_df, data_dir)
    assert [row.doc_id for row in mixed_df.collect()] in ([], [901, 901])


def test_empty_corpus_produces_empty_output(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
