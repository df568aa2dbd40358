"""Tests for near-duplicate detection against an all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, generate_text, with_clashes
from tests.support import assert_rows
from tidewatch.llm.bagminhash import ShingleBag, compute_signatures
from tidewatch.llm.near_duplicates import NearDuplicateDetector


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def find_similar_pairs(texts: list[str]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if 5 * (a & b).total() >= 4 * (a | b).total()
    ]


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    cluster_ids = list(range(len(texts)))
    for pair in find_similar_pairs(texts):
        min_id, max_id = sorted(cluster_ids[doc_id] for doc_id in pair)
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold variants, chained edits, shared boilerplate and repeated phrases."""
    rng = random.Random(0)
    originals = [generate_text(rng, num_words) for num_words in (60, 100, 150, 200)]
    corpus = [
        apply_random_edits(rng, text, rng.randint(1, 4))
        for text in originals
        for _ in range(25)
    ]
    corpus.append(generate_text(rng, 100))
    for _ in range(25):
        corpus.append(apply_random_edits(rng, corpus[-1], 2))
    boilerplate = generate_text(rng, 80)
    phrase = generate_text(rng, 6)
    corpus += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 30))}" for _ in range(60)
    ]
    corpus += [" ".join([phrase] * repeats) for repeats in (3, 10, 11, 40, 44, 400)]
    corpus += [
        " ".join(originals[0].split()[:num_words]) for num_words in (8, 9, 11)
    ] + corpus[:5]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 0], [0, 1, 1]),
        ([3], [4]),
        ([5, 700, 0, 2], [9, 300, 40, 2]),
        ([1] * 500, [2] * 500),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    def make_bag(hashes: np.ndarray, weights: list[int]) -> ShingleBag:
        return ShingleBag(
            hashes[np.nonzero(weights)], np.array(weights)[np.nonzero(weights)]
        )

    rng = np.random.default_rng(0)
    similarity = sum(map(min, one, other)) / sum(map(max, one, other))
    hash_samples = [
        np.sort(rng.integers(0, 2**64, len(one), np.uint64)) for _ in range(200)
    ]
    left, right = (
        compute_signatures([make_bag(hashes, w) for hashes in hash_samples], 128)
        for w in (one, other)
    )
    estimates = (left == right).mean(axis=1)
    variance = similarity * (1 - similarity) / 128
    assert (
        make_bag(hash_samples[0], one).similarity(make_bag(hash_samples[0], other))
        == similarity
    )
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * (variance / 200) ** 0.5
    )
    assert estimates.var() == pytest.approx(variance, rel=0.4)


def test_signatures_are_independent_of_batching(texts):
    bags = [ShingleBag.of(text, 5) for text in ["", "a", "a " * 5000, *texts]]
    assert (
        compute_signatures(bags, 64)
        == np.vstack([compute_signatures([bag], 64) for bag in bags])
    ).all()


def test_clusters_match_brute_force(spark, any_join, texts):
    clusters_df = NearDuplicateDetector().classes(documents(spark, enumerate(texts)))
    assert_rows(clusters_df, brute_force_clusters(texts))


def test_prefix_filter_keeps_all_similar_pairs_with_few_false_positives(spark, texts):
    nodes_df = documents(spark, enumerate(texts)).toDF("node", "text")
    candidate_pairs = (
        NearDuplicateDetector()
        ._possible_pairs(nodes_df.withColumn("component", col("node")))
        .collect()
    )
    assert set(find_similar_pairs(texts)) <= set(map(tuple, candidate_pairs)) and len(
        candidate_pairs
    ) < 4 * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    long_text = generate_text(random.Random(1), 100_000)
    unique_rows = [
        (1, "Same, words."),
        (2, None),
        (3, "?"),
        (3, "!"),
        (None, "no id"),
        (4, long_text),
    ]
    duplicates = [
        *unique_rows,
        (None, "same words"),
        (7, "SAME words"),
        (8, ""),
        (9, f"x {long_text}"),
    ]
    docs_df = with_clashes(documents(spark, [*duplicates, *unique_rows, (5, "alone")]))
    result_df = NearDuplicateDetector().keep_one(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(result_df.select("doc_id", "text"), [*unique_rows, (5, "alone")])


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        NearDuplicateDetector(threshold=0)
