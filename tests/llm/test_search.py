"""Test that pruned vector search returns exactly the same results as brute-force search."""

import math
import random
from itertools import zip_longest

import numpy as np
import pytest

from tests.llm.support import get_physical_plan, with_clashes
from tests.support import assert_rows
from tidewatch.llm.search import (
    SimilarityMetric,
    quantize,
    compute_segment_statistics,
    prune_pairs,
    top_k,
)

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k, metric):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            -((a - b) ** 2) if metric is SimilarityMetric.EUCLIDEAN else a * b
            for a, b in pairs
        )

    for query_id, query in queries:
        scored = sorted(
            (-score(query, vector), n) for n, vector in candidates if n != query_id
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("metric", SimilarityMetric)
@pytest.mark.parametrize("spread", [1, 2**26])
def test_top_k_handles_ties_duplicates_and_ragged_vectors_across_blocks(
    spark, metric, spread
):
    rng = random.Random(spread)
    lengths = rng.choices([0, 3, 37, 37, 37], k=300)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(d)])
        for n, d in enumerate(lengths)
    ]
    queries = rows[::9]
    rows += [(1000 + n, queries[2][1]) for n in range(150)] + [(-1, queries[3][1])] * 7
    invalid_rows = [
        (None, [1]),
        (2000, None),
        (2001, [1, None]),
        (2002, [2**62, 2**62]),
    ]
    tables = (
        spark.createDataFrame(side + invalid_rows, SCHEMA)
        for side in (queries * 2, rows)
    )
    block_sizes = {"queries_per_block": 20, "candidates_per_block": 150}
    result = top_k(
        *map(with_clashes, tables), 4, metric, skip_own_id=True, **block_sizes
    )
    assert_rows(result, brute_force_top_k(queries, rows, 4, metric))
    assert "Broadcast" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_top_k_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    df = spark.createDataFrame([(1, [2]), (2, [-3])], SCHEMA)
    assert_rows(top_k(df.filter("vec_id = 1"), df, 5), [(1, 1, 1, 4), (1, 2, 2, -6)])
    assert top_k(df, df.limit(0), 5).count() == top_k(df.limit(0), df, 5).count() == 0


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    values = [0.5, -0.001, math.nan, math.inf, -math.inf, None, 3e38]
    df = spark.createDataFrame([(values,), (None,)], "embedding array<float>")
    assert_rows(df.select(quantize("embedding")), [([128, -1, *[None] * 5],), (None,)])


def test_upper_bounds_converge_to_dot_product_and_prune_most_pairs():
    vectors = np.random.default_rng(0).integers(-50, 50, (400, 64))
    levels = compute_segment_statistics(vectors)
    exact = vectors @ vectors.T
    bounds = [*(level @ level.T for level in levels), exact]
    assert [level.shape[1] for level in levels] == [4, 16, 64]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    query_idx, candidate_idx = prune_pairs(
        levels, levels, np.full(exact.shape, 0.7) * exact.diagonal()
    )
    assert (query_idx == candidate_idx).sum() == 400 and len(
        query_idx
    ) < 0.01 * exact.size
