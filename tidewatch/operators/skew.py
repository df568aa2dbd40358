"""Skewed key detection and salted joins.

A key is skewed when it has more rows than an average shuffle partition, or than
``spark.tidewatch.rowsPerSegment``. It is split into *segments* no larger than half that average and
no larger than that limit. Skewed keys are detected from a sample, and at most one row per segment
is collected to the driver. Sampling only affects how work is partitioned, never the results.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidewatch.session import shuffle_partitions

ROWS_PER_SEGMENT = "spark.tidewatch.rowsPerSegment"
DEFAULT_ROWS_PER_SEGMENT = 4_000_000
_SAMPLES_PER_SEGMENT = 64
_NUMBERS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class SkewedKeys:
    """The skewed keys of a DataFrame and the split points that divide them into segments."""

    hashes: Mapping[int, int] = field(default_factory=dict)
    """Maps the hash of each skewed key to its number of split points."""
    cuts: Sequence[str] = ()
    """Split points as JSON objects of the key and order columns; empty without order columns."""

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> Self:
        """Detect skewed keys by counting and sampling ``df``, reading only the named columns."""
        spark, row_count = df.sparkSession, df.count()
        if row_count == 0:
            return cls()
        max_segment_rows = int(
            spark.conf.get(ROWS_PER_SEGMENT, str(DEFAULT_ROWS_PER_SEGMENT))
        )
        half_partition_rows = math.ceil(row_count / (2 * shuffle_partitions(spark)))
        segment_rows = min(
            max_segment_rows, max(half_partition_rows, _SAMPLES_PER_SEGMENT)
        )
        stride = min(segment_rows, _SAMPLES_PER_SEGMENT)
        min_splits = 2 if 2 * segment_rows <= max_segment_rows else 1
        sample = df.select(*keys, *order).sample(stride / segment_rows, seed=0)
        if not order:
            split_count = expr(f"(count(*) - 1) div {stride} AS cuts")
            per_key = sample.groupBy(expr(_key_hash(keys))).agg(split_count)
            return cls(dict(per_key.filter(col("cuts") >= min_splits).collect()))
        window = Window.partitionBy(keys or single_partition_key(order[0])).orderBy(
            *keys, *order
        )
        split_points = (
            sample.withColumn("_before", row_number().over(window) - 1)
            .filter(f"_before > 0 AND _before % {stride} = 0")
            .select(expr(_key_hash(keys)), to_json(struct(*keys, *order)))
            .collect()
        )
        counts = Counter(key_hash for key_hash, _ in split_points)
        hashes = {
            key_hash: count for key_hash, count in counts.items() if count >= min_splits
        }
        return cls(
            hashes, [point for key_hash, point in split_points if key_hash in hashes]
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true where the ``keys`` columns hold a skewed key."""
        return _key_hash_in(keys, self.hashes) if self else lit(False)

    def salt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_salt`` to distribute a skewed key's rows across its segments; other keys get 0."""
        salt = pmod(xxhash64(*df.columns), self._cuts_of(keys) + 1).cast("int")
        return df.withColumn("_salt", when(self.include(keys), salt).otherwise(0))

    def repeat(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per possible ``_salt`` value of its key."""
        max_salt = when(self.include(keys), self._cuts_of(keys)).otherwise(0)
        return df.withColumn("_salt", explode(sequence(lit(0), max_salt)))

    def _cuts_of(self, keys: Sequence[str]) -> Column:
        by_count = defaultdict(list)
        for key_hash, count in self.hashes.items():
            by_count[count].append(key_hash)
        counts = (
            when(_key_hash_in(keys, hashes), count)
            for count, hashes in by_count.items()
        )
        return coalesce(*counts, lit(0))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    busy: SkewedKeys | None = None,
) -> DataFrame:
    """Run an inner or left join that distributes the skewed keys of ``left`` across tasks.

    Left rows with a skewed key are salted by a hash of their content, and the matching right rows
    are replicated once per salt value. All other keys join as usual. Pass previously detected
    skewed keys as ``busy`` to avoid resampling.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated partners")
    busy = SkewedKeys.of(left, keys) if busy is None else busy
    if not busy:
        return left.join(right, list(keys), how)
    return (
        busy.salt(left, keys)
        .join(busy.repeat(right, keys), [*keys, "_salt"], how)
        .drop("_salt")
    )


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Emit each row once per integer in ``[first, last]``, spreading long ranges across tasks."""
    chunk_starts = explode(sequence(first, last, lit(_NUMBERS_PER_CHUNK)))
    numbers = sequence("_chunk", least(col("_chunk") + (_NUMBERS_PER_CHUNK - 1), last))
    chunked = df.filter(first <= last).withColumn("_chunk", chunk_starts)
    repartitioned = chunked.repartition(
        shuffle_partitions(df.sparkSession), *chunked.columns
    )
    return repartitioned.withColumn(name, explode(numbers)).drop("_chunk")


def single_partition_key(column: str) -> Column:
    """Return a constant partition key for small inputs, avoiding Spark's no-partition warning."""
    return xxhash64(column) % 1


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Build the key hash ``IN`` predicate as SQL, since ``isin`` makes one JVM call per value."""
    return expr(f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})")
