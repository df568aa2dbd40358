"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Every language has a codeword, and one logistic classifier over hashed byte n-grams predicts each
bit. Loss-weighted decoding (Escalera, Pujol and Radeva, TPAMI 2010) picks the nearest codeword,
weighting each bit by its classifier's accuracy for that language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tidewatch.llm.rows import count_labels, sample_per_label
from tidewatch.llm.text import normalize_words, valid_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 18
_LONGEST_NGRAM = 4
_BYTES_PER_CHUNK = 2**20
# Counted per language, so each shard has enough examples regardless of the number of languages.
_TEXTS_PER_SHARD = 500
_EPOCHS = 2
_LEARNING_RATE = 0.5
# Augment training with excerpts of these lengths, in characters, to handle short texts too.
_EXCERPT_LENGTHS = (16, 48, 160)


@dataclass(frozen=True)
class LanguageModel:
    """Language codewords and their per-bit classifiers (1 MB per bit, at most 80 bits)."""

    languages: Sequence[str]
    codewords: np.ndarray
    """Code matrix of 1 and -1 with shape (languages, bits)."""
    weights: np.ndarray
    """Classifier weights with shape (n-gram buckets, bits)."""
    trust: np.ndarray
    """Loss weights with shape (languages, bits). Each row sums to 1."""

    @classmethod
    def fit(cls, examples: DataFrame, texts_per_language: int = 2000) -> Self:
        """Train on ``text`` and ``lang``, sampling at most ``texts_per_language`` per language.

        Rows with a null in either column are ignored, and duplicates count once. Shards of the
        sample are trained in parallel and their weights are averaged.
        """
        labelled_df = examples.select(col("lang").alias("label"), "text").dropna()
        counts = count_labels(labelled_df, MAX_LANGUAGES)
        languages = list(counts)
        code_matrix = codewords(len(counts))
        sample_size = min(max(counts.values(), default=0), texts_per_language)
        num_shards = max(1, sample_size // _TEXTS_PER_SHARD)
        sort_key = xxhash64("text", "label")
        schema = "bit int, weights binary, accuracy binary"
        classifiers_df = (
            sample_per_label(labelled_df, counts, texts_per_language)
            .select("label", valid_text("text").alias("text"), sort_key.alias("order"))
            .withColumn("shard", pmod("order", lit(num_shards)))
            .repartition(2 * num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _train_shard(shard, languages, code_matrix), schema
            )
            .groupBy("bit")
            .applyInArrow(lambda models: _average_shard_models(models), schema)
        )
        weights = np.zeros((2**_HASH_BITS, code_matrix.shape[1]), np.float32)
        accuracy = np.ones(code_matrix.shape)
        for row in classifiers_df.collect():
            weights[:, row.bit] = np.frombuffer(row.weights, np.float32)
            accuracy[:, row.bit] = np.frombuffer(row.accuracy, np.float32)
        return cls(
            languages,
            code_matrix,
            weights,
            accuracy / accuracy.sum(axis=1, keepdims=True),
        )

    def identify(self, docs: DataFrame, min_score_gap: float = 0.25) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

        Predictions depend only on the full ``text``, so duplicate rows get the same result. A
        result is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties are
        broken by language name. Text that is null or has no letters gets ``und`` with score 0, as
        does all text if the model had no training data. Existing columns with any of the four
        output names are overwritten. Does not trigger a shuffle.
        """
        fields = {
            "lang_pred": "string",
            "score": "double",
            "runner_up": "string",
            "lead": "double",
        }

        @arrow_udf(
            ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
        )
        def decode(texts: pa.Array) -> pa.Array:
            decoded = [self.decode(text.as_py()) for text in texts]
            return pa.array(decoded, pa.struct(pa.schema(fields)))

        prediction = decode(valid_text("text"))
        columns = {
            name: prediction[name] for name in ("lang_pred", "score", "runner_up")
        }
        return docs.withColumns(
            columns | {"ambiguous": prediction["lead"] < min_score_gap}
        )

    def decode(self, text: str) -> tuple[str, float, str | None, float]:
        """Return the predicted language, its score, the runner-up and the gap between scores."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, 1.0
        margins = _compute_margins(self.weights, _hash_ngrams(text))
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        # Codewords differ in about half their bits, so doubling gives the gap per differing bit.
        odds = np.exp(2 * (losses.min() - losses))
        scores = odds / odds.sum()
        best, second = np.argsort(losses, kind="stable")[:2]
        score_gap = scores[best] - scores[second]
        return self.languages[best], scores[best], self.languages[second], score_gap


def codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 with large Hamming distances between rows.

    Uses an exhaustive code for up to six languages, and the best of 100 random codes otherwise.
    """
    if num_languages < 2:
        return np.ones((num_languages, 1), np.float32)
    if num_languages <= 6:
        splits = [
            (1, *rest)
            for rest in product((-1, 1), repeat=num_languages - 1)
            if -1 in rest
        ]
        return np.array(splits, np.float32).T
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(
        np.resize(np.float32([1, -1]), num_languages), (num_bits, 1)
    ).T
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the distinct hash buckets of the text's byte n-grams, ignoring frequency."""
    data = np.frombuffer(b" %b " % normalize_words(text), np.uint8)
    is_present = np.zeros(2**_HASH_BITS, bool)
    for start in range(0, len(data), _BYTES_PER_CHUNK):
        grams = chunk = data[start : start + _BYTES_PER_CHUNK + _LONGEST_NGRAM].astype(
            np.uint32
        )
        for length in range(1, _LONGEST_NGRAM + 1):
            is_present.put((grams * np.uint32(0x9E3779B1)) >> (32 - _HASH_BITS), True)
            grams = (grams[:-1] << 8) | chunk[length:]
    return np.flatnonzero(is_present)


def _compute_margins(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return np.full(len(buckets), len(buckets) ** -0.5, np.float32) @ weights.take(
        buckets, axis=0
    )


def _train_shard(
    shard: pa.Table, languages: list[str], code_matrix: np.ndarray
) -> pa.Table:
    """Train one classifier per bit with AdaGrad and return its weights and per-language accuracy.

    Accuracy uses progressive validation: each example is scored before its gradient update.
    """
    weights = np.zeros((2**_HASH_BITS, code_matrix.shape[1]), np.float32)
    grad_sq_sum = np.full(2**_HASH_BITS, 1e-3, np.float32)
    correct = np.ones(code_matrix.shape, np.float32)
    total = np.full((len(code_matrix), 1), 2, np.float32)
    for label, text in _iter_training_examples(shard):
        lang_idx = languages.index(label)
        buckets = _hash_ngrams(text)
        margins = code_matrix[lang_idx] * _compute_margins(weights, buckets)
        correct[lang_idx] += margins > 0
        total[lang_idx] += 1
        neg_grad = (
            code_matrix[lang_idx]
            * np.exp(-np.logaddexp(0, margins))
            * len(buckets) ** -0.5
        )
        grad_sq_sum[buckets] += np.mean(neg_grad**2)
        weights[buckets] += np.outer(
            _LEARNING_RATE / np.sqrt(grad_sq_sum[buckets]), neg_grad
        )
    return pa.table(
        {
            "bit": np.arange(code_matrix.shape[1], dtype=np.int32),
            "weights": [column.tobytes() for column in weights.T],
            "accuracy": [column.tobytes() for column in (correct / total).T],
        }
    )


def _iter_training_examples(shard: pa.Table) -> Iterator[tuple[str, str]]:
    rng = np.random.default_rng(0)
    examples = shard.sort_by("order").to_pylist()
    for example in examples * _EPOCHS:
        yield example["label"], example["text"]
        for length in _EXCERPT_LENGTHS:
            start = rng.integers(max(len(example["text"]) - length, 1))
            yield example["label"], example["text"][start : start + length]


def _average_shard_models(models: pa.Table) -> pa.Table:
    def average_column(name: str) -> list[bytes]:
        total = sum(
            np.frombuffer(value.as_buffer(), np.float32) for value in models[name]
        )
        return [(total / len(models)).tobytes()]

    models = models.sort_by("weights")
    bit = models["bit"][:1]
    return pa.table(
        {
            "bit": bit,
            "weights": average_column("weights"),
            "accuracy": average_column("accuracy"),
        }
    )
