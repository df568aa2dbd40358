"""A compression-based document quality classifier.

Zstandard dictionaries are trained in pairs, one on good text and one on bad. A document's
*advantage* is the number of bytes saved by the good dictionaries relative to the bad ones, per byte
of text. Isotonic regression calibrates this into the probability that the document is good.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tidewatch.llm.rows import count_labels, materialize_lookup, sample_per_label
from tidewatch.llm.text import valid_text
from tidewatch.sources.storage import store

BAD, GOOD = 0, 1
DEFAULT_THRESHOLD = 0.7

# Compress in independent blocks: in a long text, back-references soon outweigh the dictionary.
_BLOCK_BYTES = 384
_DICTIONARY_BYTES = 2**17
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Weight of the smoothing prior, in bytes of average text. Stabilizes scores for very short texts.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """A classifier made of eight dictionaries (up to 128 KiB each) and a calibration curve."""

    dictionaries: Sequence[Sequence[bytes]]
    """One (bad, good) dictionary pair per held-out fold."""
    mean_advantage: float
    advantages: Sequence[float]
    scores: Sequence[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 2000,
        blocks_per_doc: int = 8,
    ) -> Self:
        """Train on documents whose ``quality`` in ``labels`` is 0 or 1, joined on ``doc_id``.

        Samples up to ``docs_per_label`` documents per label and trains the dictionaries on up to
        ``blocks_per_doc`` blocks per document. The calibration curve is fitted on the out-of-fold
        advantages of the full sampled texts, reweighted to the original label distribution.

        Null, invalid and conflicting labels are ignored, and duplicates count once. If either class
        is missing, every score is the smoothed fraction of good labels (0.5 with no labels).
        """
        labels_df = store(
            _get_consistent_labels(labels).join(
                docs.select("doc_id").distinct(), "doc_id"
            )
        )
        counts = count_labels(labels_df, 2)
        if len(counts) < 2:
            positive_rate = (counts.get(GOOD, 0) + 1) / (sum(counts.values()) + 2)
            return cls([(b"", b"")], 0, [0], [positive_rate])

        sampled_labels_df = materialize_lookup(
            sample_per_label(labels_df, counts, docs_per_label)
        )
        sample_df = store(
            docs.select("doc_id", "text")
            .join(sampled_labels_df, "doc_id")
            .groupBy("doc_id", "label")
            .agg(valid_text(F.max("text")).alias("text"))
            .withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
        )
        blocks = _sample_training_blocks(sample_df, blocks_per_doc)
        dictionaries = [_train_dictionaries(blocks, fold) for fold in range(_NUM_FOLDS)]
        stats = sample_df.select(
            "label", _compression_savings(dictionaries), octet_length("text")
        ).collect()
        y, savings, lengths = np.array(sorted(stats)).T
        weights = np.where(y, counts[GOOD] / y.sum(), counts[BAD] / (1 - y).sum())
        mean = float(np.average(savings / np.maximum(lengths, 1), weights=weights))
        curve = fit_isotonic_curve(
            _smoothed_savings_rate(savings, lengths, mean), y, weights / weights.mean()
        )
        return cls(dictionaries, mean, *curve)

    @property
    def is_trained(self) -> bool:
        """Whether the training data contained both good and bad examples."""
        return len(self.scores) > 1

    def classify(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        Overwrites existing columns with these names. Does not shuffle.
        """
        scored_df = docs.withColumn("score", self.score("text"))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self.score("text") >= threshold)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text scores as average."""

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            compressors = _load_compressors(self.dictionaries)
            contents = texts.to_pylist()
            savings = np.array(
                [_bytes_saved(content, compressors) for content in contents]
            )
            lengths = np.array([len(content) for content in contents])
            advantages = _smoothed_savings_rate(savings, lengths, self.mean_advantage)
            return pa.array(np.interp(advantages, self.advantages, self.scores))

        return score_udf(coalesce(text, lit("")).cast("binary"))


def fit_isotonic_curve(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit an increasing curve from value to probability of label 1, and return its knots.

    Uses the pool adjacent violators algorithm (PAVA). A pseudocount of 0.5 for the opposite label
    at each end keeps the probabilities strictly between 0 and 1.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    totals = np.bincount(inverse, weights)
    positives = np.bincount(inverse, weights * labels)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, positives, unique_values * totals]):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_totals, pool_positives, weighted_sums = np.array(pools).T
    epsilon = 0.5 / (totals.sum() + 1)
    probabilities = np.clip(pool_positives / pool_totals, 2 * epsilon, 1 - 2 * epsilon)
    # A small slope beyond the outermost pools preserves the ranking of extreme values.
    knots = [
        unique_values[0] - 1,
        *(weighted_sums / pool_totals),
        unique_values[-1] + 1,
    ]
    return knots, [
        probabilities[0] - epsilon,
        *probabilities,
        probabilities[-1] + epsilon,
    ]


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def _sample_training_blocks(
    docs: DataFrame, blocks_per_doc: int
) -> list[tuple[int, int, bytes]]:
    """Return evenly spaced text blocks as (label, fold, content), in deterministic hash order."""
    length = greatest(F.length("text"), lit(1))
    stride = greatest(ceil(length / blocks_per_doc).cast("int"), lit(_BLOCK_BYTES))
    offsets_df = docs.withColumn("start", explode(sequence(lit(1), length, stride)))
    block = substring("text", col("start"), lit(_BLOCK_BYTES)).cast("binary")
    rows = offsets_df.select(xxhash64(block), "label", "fold", block).collect()
    return [(label, fold, bytes(content)) for _, label, fold, content in sorted(rows)]


def _train_dictionaries(blocks: list[tuple], holdout_fold: int) -> list[bytes]:
    def train(target_label: int) -> bytes:
        samples = [
            block
            for label, fold, block in blocks
            if label == target_label and fold != holdout_fold
        ]
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=200, d=8, level=_COMPRESSION_LEVEL
            )
        except zstandard.ZstdError:
            # With too little training data, fall back to a raw-content dictionary.
            return b"".join(samples)[:_DICTIONARY_BYTES]
        return dictionary.as_bytes()

    return [train(BAD), train(GOOD)]


def _compression_savings(dictionaries: Sequence[Sequence[bytes]]) -> Column:
    """Return the bytes saved on ``text`` by the dictionary pair that held out its ``fold``."""

    @arrow_udf("double")
    def savings_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
        compressors = _load_compressors(dictionaries)
        rows = zip(texts.to_pylist(), folds.to_pylist())
        return pa.array(
            [_bytes_saved(text, [compressors[fold]]) for text, fold in rows]
        )

    return savings_udf(col("text").cast("binary"), "fold")


def _load_compressors(
    dictionaries: Sequence[Sequence[bytes]],
) -> list[list[zstandard.ZstdCompressor]]:
    def load(dictionary: bytes) -> zstandard.ZstdCompressor:
        dict_data = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data, write_dict_id=False
        )

    return [[load(bad), load(good)] for bad, good in dictionaries]


def _bytes_saved(
    content: bytes, compressors: Sequence[Sequence[zstandard.ZstdCompressor]]
) -> float:
    """Estimate bytes saved, using every compressor pair round-robin over blocks to reduce variance."""
    block_size = (
        math.ceil(len(content) / max(1, round(len(content) / _BLOCK_BYTES))) or 1
    )
    blocks = [
        content[start : start + block_size]
        for start in range(0, len(content), block_size)
    ]
    num_trials = max(len(blocks), len(compressors))
    trials = islice(zip(cycle(blocks), cycle(compressors)), num_trials)
    savings = sum(
        len(bad.compress(block)) - len(good.compress(block))
        for block, (bad, good) in trials
    )
    return savings * len(blocks) / num_trials


def _smoothed_savings_rate(
    savings: np.ndarray, lengths: np.ndarray, prior_mean: float
) -> np.ndarray:
    return (savings + prior_mean * _PRIOR_BYTES) / (lengths + _PRIOR_BYTES)
