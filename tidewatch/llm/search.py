"""Exact top-k search that prunes with segment statistics (Hwang, Han and Ahn, CVPR 2012).

Vectors are split into aligned segments. Within a segment of length n, the squared distance between
two vectors is at least n times the sum of the squared differences of their means and standard
deviations. Given the norms, this yields an upper bound on the inner product. The bound is refined
from coarse to fine segments, and only pairs that can still enter the top k are scored.
"""

import math
from collections.abc import Iterator
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tidewatch.session import shuffle_partitions
from tidewatch.sources.storage import store

# Below this squared norm, inner products and squared distances cannot overflow int64.
_MAX_SQUARED_NORM = 2.0**60
_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 1024
# Above this fraction of unpruned pairs, a dense matrix multiply is cheaper than gathering pairs.
_DENSITY_THRESHOLD = 0.03
_VALUES_PER_GATHER = 2**17
_NO_SCORE = np.iinfo(np.int64).min + 1


class SimilarityMetric(StrEnum):
    """The metric used to score pairs. Higher scores mean more similar vectors."""

    INNER_PRODUCT = "inner product"
    EUCLIDEAN = "negated squared distance"


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x), or null if non-finite or above 2^30 in magnitude."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) <= math.sqrt(_MAX_SQUARED_NORM), floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: SimilarityMetric = SimilarityMetric.INNER_PRODUCT,
    *,
    skip_own_id: bool = False,
    queries_per_block: int = 4096,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id. Rows are dropped if the id, the vector or any component is null, or the norm is
    at least 2^30. Shorter vectors are zero-padded. Duplicate candidates are ranked separately.
    Queries are deduplicated by id, keeping the lexicographically largest vector.

    Each pair of query and candidate blocks is searched in a task of bounded size, which emits only
    its local top ``k`` per query. Neither side is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries_df = store(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    copy_indices = sequence(lit(1), least(col("count"), lit(k)))
    counts_df = _filter_valid_vectors(candidates).groupBy("vec_id", "vector").count()
    valid_candidates_df = store(
        counts_df.select("vec_id", "vector", explode(copy_indices).alias("repeat"))
    )
    num_query_blocks = max(1, math.ceil(valid_queries_df.count() / queries_per_block))
    num_candidate_blocks = max(
        1, math.ceil(valid_candidates_df.count() / candidates_per_block)
    )
    num_partitions = min(
        2 * num_query_blocks * num_candidate_blocks,
        shuffle_partitions(queries.sparkSession),
    )

    def replicate_blocks(
        df: DataFrame, axis: tuple[str, int], other_axis: tuple[str, int]
    ) -> DataFrame:
        block_id = (
            pmod(xxhash64("vec_id", "vector"), lit(axis[1])).cast("int").alias(axis[0])
        )
        other_block_id = explode(sequence(lit(0), lit(other_axis[1] - 1))).alias(
            other_axis[0]
        )
        replicated_df = df.select("vec_id", "vector", block_id, other_block_id)
        return replicated_df.repartition(num_partitions, "row", "column")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, metric, skip_own_id)

    query_axis = ("row", num_query_blocks)
    candidate_axis = ("column", num_candidate_blocks)
    matches_df = (
        replicate_blocks(valid_queries_df, query_axis, candidate_axis)
        .groupBy("row", "column")
        .cogroup(
            replicate_blocks(valid_candidates_df, candidate_axis, query_axis).groupBy(
                "row", "column"
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute each vector's segment means and standard deviations, from coarse to fine.

    Both are scaled by the square root of the segment length, so the inner product of two rows is an
    upper bound on that of the original vectors. Segment lengths are ..., 32, 8 and 2.
    """
    levels, length = [], 2
    while not levels or length < vectors.shape[1]:
        padded = np.pad(
            vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % length)]
        )
        segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)
        )
        length *= 4
    return levels[::-1]


def prune_pairs(
    query_levels: list[np.ndarray],
    candidate_levels: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose inner product bounds all meet ``thresholds``."""
    mask = np.ones(thresholds.shape, bool)
    for query_stats, candidate_stats in zip(query_levels, candidate_levels):
        if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
            mask &= query_stats @ candidate_stats.T >= thresholds
        else:
            pairs = np.nonzero(mask)
            mask[pairs] = (
                _compute_inner_products(query_stats, candidate_stats, *pairs)
                >= thresholds[pairs]
            )
    return np.nonzero(mask)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
    return valid_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


class _Tile:
    """A batch of vectors with precomputed squared norms and segment statistics."""

    def __init__(self, rows: pa.Table, dim: int) -> None:
        list_array = rows["vector"].combine_chunks()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), dim), np.int64)
        value_mask = np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]
        self.vectors[value_mask] = list_array.flatten().to_numpy()
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.levels = compute_segment_statistics(self.vectors)


def _search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    metric: SimilarityMetric,
    skip_own_id: bool,
) -> pa.Table:
    vector_lengths = (
        block["vector"].combine_chunks().value_lengths()
        for block in (queries, candidates)
    )
    dim = max(lengths.to_numpy().max(initial=1) for lengths in vector_lengths)
    candidate_tiles = list(
        _iter_tiles(candidates.sort_by("vec_id"), dim, 4 * k, _CANDIDATES_PER_TILE)
    )
    results = [np.empty((3, 0), np.int64)]
    for query_tile in _iter_tiles(queries, dim, _QUERIES_PER_TILE, _QUERIES_PER_TILE):
        # The three rows hold the query index within the tile, the candidate id and the score.
        top_pairs = np.full((3, len(query_tile.ids) * k), _NO_SCORE)
        top_pairs[0] = np.repeat(np.arange(len(query_tile.ids)), k)
        for candidate_tile in candidate_tiles:
            new_pairs = _find_improving_pairs(
                query_tile, candidate_tile, top_pairs[2, k - 1 :: k], metric
            )
            if skip_own_id:
                new_pairs = new_pairs[:, query_tile.ids[new_pairs[0]] != new_pairs[1]]
            top_pairs = _select_top_k_pairs(np.hstack([top_pairs, new_pairs]), k)
        top_pairs[0] = query_tile.ids[top_pairs[0]]
        results.append(top_pairs[:, top_pairs[2] > _NO_SCORE])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _iter_tiles(
    rows: pa.Table, dim: int, initial_size: int, max_size: int
) -> Iterator[_Tile]:
    """Yield tiles of doubling size. Small initial tiles set a pruning threshold for later ones."""
    start, size = 0, min(initial_size, max_size)
    while start < len(rows):
        yield _Tile(rows.slice(start, size), dim)
        start = start + size
        size = min(2 * size, max_size)


def _find_improving_pairs(
    queries: _Tile, candidates: _Tile, kth_scores: np.ndarray, metric: SimilarityMetric
) -> np.ndarray:
    """Return pairs that exceed their query's k-th best score. Ties lose, as candidate ids ascend."""
    squared_norm_sums = queries.squares[:, None] + candidates.squares
    is_euclidean = metric is SimilarityMetric.EUCLIDEAN
    thresholds = (
        (kth_scores[:, None] + squared_norm_sums) / 2
        if is_euclidean
        else kth_scores[:, None]
    )
    # Use a tolerance well above the bounds' floating-point error to avoid pruning valid pairs.
    query_idx, candidate_idx = prune_pairs(
        queries.levels, candidates.levels, thresholds - 1e-9 * squared_norm_sums
    )
    scores = _compute_inner_products(
        queries.vectors, candidates.vectors, query_idx, candidate_idx
    )
    if is_euclidean:
        scores = 2 * scores - squared_norm_sums[query_idx, candidate_idx]
    return np.stack([query_idx, candidates.ids[candidate_idx], scores])[
        :, scores > kth_scores[query_idx]
    ]


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given index pairs, gathering in cache-sized chunks."""
    products = np.empty(len(rows), left.dtype)
    chunk_size = max(1, _VALUES_PER_GATHER // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[rows[chunk]], right[columns[chunk]]
        )
    return products


def _select_top_k_pairs(pairs: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` pairs for each query, in rank order."""
    pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
    return pairs[:, np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) < k]
