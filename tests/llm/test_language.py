"""Tests for language identification. All languages are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import documents, get_physical_plan, generate_text, with_clashes
from tests.support import assert_rows
from tidewatch.llm.language import LanguageModel, codewords

SCHEMA = "text string, lang string"


def generate_language_text(language_id: int, rng: random.Random, num_words: int) -> str:
    """Generate text in a synthetic language. Languages share an alphabet; only syllables differ."""
    syllable_rng = random.Random(language_id)
    syllables = ("".join(syllable_rng.choices("aeioklmnrstü", k=2)) for _ in range(12))
    return generate_text(rng, num_words, " ".join(syllables))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(generate_language_text(n % 8, rng, 40), f"l{n % 8}") for n in range(320)]
    edge_cases = [(None, "ghost"), ("text", None), ("", "l0"), *[rows[0]] * 50]
    return LanguageModel.fit(
        with_clashes(spark.createDataFrame(rows + edge_cases, SCHEMA))
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    codebook = codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codebook, 2))
        >= distance
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_identifies_language_of_unseen_text_without_shuffle(spark, model):
    rng = random.Random(1)
    result_df = model.identify(
        documents(
            spark, ((n % 8, generate_language_text(n % 8, rng, 12)) for n in range(200))
        )
    )
    assert (
        result_df.filter("lang_pred = 'l' || doc_id AND NOT ambiguous").count() >= 198
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("decode(") == 1
    )


def test_handles_null_empty_non_alphabetic_and_long_text(spark, model):
    long_text = "1 " * 1_100_000 + generate_language_text(5, random.Random(2), 30)
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "12 ½ ?!"), (4, long_text), (4, long_text)]
    )
    result_df = model.identify(with_clashes(docs_df).withColumn("score", lit("stale")))
    expected = [
        *((n, "und", 0.0, True) for n in (1, 2, None)),
        *[(4, "l5", 1.0, False)] * 2,
    ]
    assert_rows(
        result_df.select("doc_id", "lang_pred", F.round("score"), "ambiguous"), expected
    )


def make_fixed_vote_model(
    votes: np.ndarray, reliability: np.ndarray | None = None
) -> LanguageModel:
    """Build a model whose binary classifiers return ``votes`` for any text."""
    codebook = codewords(5)
    reliability = np.ones(codebook.shape) if reliability is None else reliability
    weights = np.broadcast_to(votes, (2**18, len(votes)))
    return LanguageModel(
        list("abcde"),
        codebook,
        weights,
        reliability / reliability.sum(axis=1, keepdims=True),
    )


def test_decoding_corrects_bit_errors_and_flags_ties():
    codebook = codewords(5)
    for flipped_bits in combinations(range(0, 15, 3), 3):
        votes = codebook[2].copy()
        votes[list(flipped_bits)] *= -1
        assert make_fixed_vote_model(votes).decode("text")[0] == "c"
    language, score, runner_up, margin = make_fixed_vote_model(
        codebook[1] + codebook[3]
    ).decode("text")
    assert {language, runner_up} == {"b", "d"} and score < 0.51 and margin < 1e-6


def test_decoding_downweights_unreliable_bits():
    codebook = codewords(5)
    unreliable_bits = np.flatnonzero(codebook[0] != codebook[1])[:5]
    votes = codebook[0].copy()
    reliability = np.ones(codebook.shape)
    votes[unreliable_bits], reliability[:, unreliable_bits] = (
        codebook[1][unreliable_bits],
        0.1,
    )
    assert make_fixed_vote_model(votes).decode("text")[0] == "b"
    assert make_fixed_vote_model(votes, reliability).decode("text")[0] == "a"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("a b", "x")], ("x", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    model = LanguageModel.fit(spark.createDataFrame(rows, SCHEMA))
    result_df = model.identify(documents(spark, [(1, "c")]))
    assert_rows(result_df.select("lang_pred", "score"), [expected])
    assert model.identify(documents(spark, [])).count() == 0
