"""Corpus sampling to target shares by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated per *cell*, such as a combination of source, language and topic. Raking
rescales the cells' sampling probabilities to each dimension's targets in turn until all are met.
The corpus is scanned twice and only cell aggregates are shuffled. Only column expressions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    named_struct,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tidewatch.llm.rows import materialize_lookup, deterministic_uniform
from tidewatch.sources.storage import store

_CELLS_PER_TASK = 1_000_000
_SWEEPS_PER_JOB = 5


@dataclass(frozen=True)
class Marginal:
    """The target distribution of sampled tokens over the values of one dimension.

    ``weights`` need not sum to 1. They are normalised over the values present in the corpus, and
    values without a weight are excluded. If omitted, each value is weighted by its token count
    raised to ``exponent``: 1 preserves the corpus distribution and 0 makes it uniform. Null is
    treated as a regular value.
    """

    values: Column | str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the weight of a value, given its token count in the corpus."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        cases = (
            when(value.eqNullSafe(v), float(weight))
            for v, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Samples a ``fraction`` of the corpus's ``tokens`` to match all ``marginals``.

    Sampling is without replacement. A value with too few tokens to meet its target is kept in
    full. If that causes the marginals to conflict, the first marginal takes priority.
    """

    marginals: Sequence[Marginal]
    tokens: Column
    fraction: float
    tolerance: float = 1e-4
    """Raking converges when an iteration reallocates less than this fraction of sampled tokens."""
    max_sweeps: int = 50

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the documents selected by ``draw``, unchanged."""
        return self.draw(docs, seed).filter("kept").select("doc.*")

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row as ``doc``, with its ``cell``, ``tokens``, ``probability`` and ``kept``.

        Sampling hashes ``doc_id``, ``text`` and ``seed``, so it is deterministic across retries and
        duplicate rows are kept or dropped together. Null or negative token counts are treated as 0.
        Such documents still get their cell's probability, which is 0 if the cell has no tokens.
        """
        sampling_rates = materialize_lookup(
            self.rake(docs).select("cell", "probability")
        )
        random_value = deterministic_uniform("doc.doc_id", "doc.text", lit(seed))
        return (
            docs.select(struct("*").alias("doc"), *self._cell_and_tokens())
            .join(sampling_rates, "cell")
            .withColumn("kept", random_value < col("probability"))
        )

    def rake(self, docs: DataFrame) -> DataFrame:
        """Return the ``tokens`` and fitted sampling ``probability`` of each ``cell``.

        ``cell`` is a struct with one field per marginal.
        """
        if not self.marginals or not 0 <= self.fraction <= 1:
            raise ValueError("a mixture needs a marginal, and a fraction from 0 to 1")
        doc_tokens = docs.select(*self._cell_and_tokens())
        cells = store(doc_tokens.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
        num_cells, total_tokens = cells.agg(
            count("*"), zeroifnull(F.sum("tokens"))
        ).first()
        token_budget = self.fraction * total_tokens
        initial_rate = when(col("tokens") > 0, float(self.fraction)).otherwise(0.0)
        cells = store(
            self._with_targets(cells, token_budget).withColumn(
                "probability", initial_rate
            )
        )
        for _ in range(
            math.ceil(self.max_sweeps / _SWEEPS_PER_JOB) if token_budget else 0
        ):
            observation = Observation()
            for _ in range(_SWEEPS_PER_JOB):
                cells = self._sweep(
                    cells.withColumn("before", col("probability")), num_cells
                )
            token_delta = F.sum(
                F.abs(col("probability") - col("before")) * col("tokens")
            )
            cells = store(cells.observe(observation, token_delta.alias("moved")))
            if observation.get["moved"] <= self.tolerance * token_budget:
                break
        return cells.select("cell", "tokens", "probability")

    def _cell_and_tokens(self) -> tuple[Column, Column]:
        fields = (
            (lit(f"value_{i}"), marginal.values)
            for i, marginal in enumerate(self.marginals)
        )
        cell = named_struct(*(part for field in fields for part in field))
        return cell.alias("cell"), greatest(self.tokens, lit(0)).cast("bigint").alias(
            "tokens"
        )

    def _with_targets(self, cells: DataFrame, token_budget: float) -> DataFrame:
        """Add a column per marginal with the target token total for all cells sharing a value."""
        result = cells
        for i, marginal in enumerate(self.marginals):
            value = col(f"cell.value_{i}")
            tokens = col("tokens")
            totals = cells.groupBy(value.alias("value")).agg(
                F.sum("tokens").alias("tokens")
            )
            weight = when(tokens > 0, marginal.weight(col("value"), tokens))
            weights = totals.select("value", weight.alias("weight"))
            share = try_divide("weight", weights.agg(F.sum("weight")).scalar())
            targets = weights.select(
                "value", (token_budget * share).alias(f"target_{i}")
            )
            result = result.join(targets, value.eqNullSafe(col("value"))).drop("value")
        return result

    def _sweep(self, cells: DataFrame, num_cells: int) -> DataFrame:
        for i in reversed(range(len(self.marginals))):
            scale_factor = zeroifnull(try_divide(f"target_{i}", "expected"))
            scaled_rate = least(col("probability") * scale_factor, lit(1.0))
            with_expected = _with_expected_tokens(
                cells, col(f"cell.value_{i}"), num_cells
            )
            cells = with_expected.withColumn("probability", scaled_rate).drop(
                "expected"
            )
        return cells


def term_topic(text: Column | str, topics: int) -> Column:
    """Assign a pseudo-topic from 0 to ``topics - 1``, for corpora without topic labels.

    The topic is the bucket of the minimum hash over the text's capitalised terms, so texts with
    more terms in common are more likely to share a topic. Returns null if there is no such term.
    """
    terms = regexp_extract_all(text, lit(r"\p{Lu}\p{Ll}{3,}+"), 0)
    return pmod(array_min(transform(terms, lambda term: xxhash64(term))), lit(topics))


def _with_expected_tokens(cells: DataFrame, value: Column, num_cells: int) -> DataFrame:
    """Add the ``expected`` number of sampled tokens across all cells with the same value.

    If the cells fit in one task, a single-partition window allows many steps without a shuffle.
    Otherwise, an aggregate and join is used so that a skewed value, such as one covering a third
    of all cells, never has its cells gathered in one partition.
    """
    expected = F.sum(col("probability") * col("tokens"))
    if num_cells <= _CELLS_PER_TASK:
        return cells.coalesce(1).withColumn(
            "expected", expected.over(Window.partitionBy(value))
        )
    keyed_cells = store(cells.withColumn("group", struct(value)))
    totals = keyed_cells.groupBy("group").agg(expected.alias("expected"))
    return keyed_cells.join(materialize_lookup(totals), "group").drop("group")
