"""Parquet tables that a streaming job upserts by key or appends to.

Every row has a *position* (``place``), usually a timestamp. The table is range-partitioned by
position, and a batch commits its changes only to the affected partitions. A row of any age can
therefore be updated, at a cost that depends on the partitions touched rather than the table size.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, from_json, get, lit, max_by, struct
from pyspark.sql.types import StructType

from tidewatch.functions.time import MAX_TIME_MS, MIN_TIME_MS, DAY, HOUR
from tidewatch.sources.storage import Folder

TOMBSTONE_COLUMN = "withdrawn"
"""An optional column of the rows written: true removes the row's key."""

_PLACE = "_place"
_BATCH = "_batch"
_ABOUT = "_about"
_NUM_HASH_PARTITIONS = 4
_RANGES_PER_FILTER = 32
_COMMITS_PER_COMPACTION = 8


@dataclass(frozen=True)
class RangeSet:
    """Sorted, disjoint position ranges with inclusive bounds."""

    ranges: Sequence[tuple[int, int]]

    @classmethod
    def joined(cls, ranges: Iterable[tuple[int, int]]) -> Self:
        """Return the union of the ranges, merging any that overlap or are adjacent."""
        merged: list[tuple[int, int]] = []
        for start, end in sorted(ranges):
            start = max(start, MIN_TIME_MS)
            end = min(end, MAX_TIME_MS)
            if merged and start <= merged[-1][1] + 1:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            elif start <= end:
                merged.append((start, end))
        return cls(merged)

    @classmethod
    def of(cls, rows: DataFrame, start: Column, end: Column | None = None) -> Self:
        """Build ranges covering every row's positions, collecting one range per start hour."""
        bounds = F.min(start), F.max(start if end is None else end)
        hourly_bounds = (
            rows.groupBy(floor(start / HOUR)).agg(*bounds).dropna().collect()
        )
        return cls.joined((earliest, latest) for _, earliest, latest in hourly_bounds)

    def __or__(self, other: Self) -> Self:
        return self.joined([*self.ranges, *other.ranges])

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Return the ranges padded by ``before`` at the start and ``after`` at the end."""
        return self.joined((start - before, end + after) for start, end in self.ranges)

    def first_within(self, start: int, end: int) -> int | None:
        """Return the lowest position in this set within ``[start, end]``, or None."""
        index = bisect_left(self.ranges, start, key=lambda bounds: bounds[1])
        if index < len(self.ranges) and self.ranges[index][0] <= end:
            return max(self.ranges[index][0], start)
        return None

    def start_of(self, place: Column) -> Column:
        """Return the start of the range containing ``place``, or null if there is none."""
        ranges_array = from_json(lit(json.dumps(self.ranges)), "array<array<bigint>>")
        return get(
            F.filter(ranges_array, lambda bounds: place.between(bounds[0], bounds[1])),
            0,
        )[0]

    def may_hold(self, place: Column) -> Column:
        """Build a Parquet pushdown predicate, ignoring the smallest gaps to limit its size."""
        gaps = sorted(pairwise(self.ranges), key=lambda pair: pair[0][1] - pair[1][0])
        predicate = place.between(self.ranges[0][0], self.ranges[-1][1])
        for (_, prev_end), (next_start, _) in gaps[:_RANGES_PER_FILTER]:
            predicate &= (place <= prev_end) | (place >= next_start)
        return predicate


class KeyedTable:
    """A table with one row per key and position, or an append-only table if ``keys`` is empty.

    ``place`` is a SQL expression for a timestamp in milliseconds. If omitted, rows are
    hash-partitioned by key. A table has a single writer job with increasing batch IDs. A batch is
    committed one partition at a time, and retrying it adds only the missing commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        place: str | None = None,
    ) -> None:
        self.keys = list(keys)
        self.place = expr(place or hash_partition_expr(*keys))
        self._spark = spark
        self._folder = Folder(spark, path)

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether the table has no commits, or none preceding batch ``before`` if given."""
        return not any(
            self._deliveries(partition, before) for partition in self._folders()
        )

    def extent(self) -> RangeSet:
        """Return the position ranges covered by existing partitions."""
        return RangeSet.joined(self._folders().values())

    def read(
        self, range_set: RangeSet | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``range_set`` prunes the scan: all rows in its ranges are returned, possibly with others.
        """
        if not self._folder.has(_ABOUT):
            raise FileNotFoundError(f"nothing was written to {self._folder.path}")
        partition_commits = [
            self._deliveries(partition, before)
            for partition in self._folders(range_set)
        ]
        df = self._scan([commit for commits in partition_commits for commit in commits])
        if range_set and range_set.ranges:
            df = df.filter(range_set.may_hold(col(_PLACE)))
        return self._current(df, any(len(commits) > 1 for commits in partition_commits))

    def write(self, rows: DataFrame, writer_id: str, batch: int) -> list[str]:
        """Write a batch and return the affected partitions.

        If a batch contains both a tombstone and a new row for a key, the new row takes precedence.
        """
        is_tombstone = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in rows.columns else lit(False)
        )
        internal_columns = {
            TOMBSTONE_COLUMN: is_tombstone,
            _PLACE: self.place.cast("bigint"),
            _BATCH: expr(f"{batch}L"),
        }
        rows = rows.withColumns(internal_columns)
        metadata = json.dumps(
            {"writer": writer_id, "keys": self.keys, "schema": rows.schema.jsonValue()}
        )
        if json.loads(self._folder.settle(_ABOUT, metadata))["writer"] != writer_id:
            raise ValueError(
                f"{self._folder.path} belongs to a job with another checkpoint"
            )
        partitioned_df = rows.withColumn(
            "range", expr(f"{_PLACE} div {DAY} - int({_PLACE} % {DAY} < 0)")
        )
        write_parquet = (
            partitioned_df.sortWithinPartitions("range", _PLACE)
            .write.partitionBy("range")
            .parquet
        )
        return self._folder.add_partitions(write_parquet, inside=f"batches={batch}")

    def written(self, partitions: Sequence[str], batch: int) -> DataFrame:
        """Return the rows a batch has just written to these partitions, excluding tombstones."""
        return self._current(
            self._scan([f"{partition}/batches={batch}" for partition in partitions]),
            False,
        )

    def compact(self, partition: str, before: int) -> None:
        """Compact a partition's recent commits once the newer ones total at least the oldest's size.

        This keeps both rewrites per row and commits per partition logarithmic. Compacted inputs are
        deleted if this instance wrote them; otherwise they remain and are listed by ``superseded``.
        """
        commits = self._deliveries(partition, before)
        if len(commits) < _COMMITS_PER_COMPACTION:
            return
        sizes = [self._folder.size(commit) for commit in commits]
        for start in range(len(commits) - _COMMITS_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                df = self._latest(self._scan(commits[start:]))
                df = df if start else df.filter(~col(TOMBSTONE_COLUMN))
                compacted_commit = f"{partition}/batches={_parse_batch_range(commits[start])[0]}-{_parse_batch_range(commits[-1])[1]}"
                self._folder.add(
                    compacted_commit, df.sortWithinPartitions(_PLACE).write.parquet
                )
                for commit in commits[start:]:
                    self._folder.discard(commit)
                return

    def superseded(self) -> list[str]:
        """Return the paths of commits from earlier runs that compaction has made obsolete."""
        stored = {
            commit
            for partition in self._folders()
            for commit in self._stored(partition)
        }
        active = {
            commit
            for partition in self._folders()
            for commit in self._deliveries(partition)
        }
        return sorted(f"{self._folder.path}/{commit}" for commit in stored - active)

    def _folders(self, range_set: RangeSet | None = None) -> dict[str, tuple[int, int]]:
        indices = {
            name: int(name.partition("=")[2]) for name in self._folder.names("range=*")
        }
        ranges = {
            name: (index * DAY, (index + 1) * DAY - 1)
            for name, index in indices.items()
        }
        if range_set is None:
            return ranges
        return {
            n: bounds
            for n, bounds in ranges.items()
            if range_set.first_within(*bounds) is not None
        }

    def _stored(self, partition: str) -> list[str]:
        return [
            f"{partition}/{name}"
            for name in self._folder.names(f"{partition}/batches=*")
        ]

    def _deliveries(self, partition: str, before: int | None = None) -> list[str]:
        """List a partition's commits, oldest first, excluding those superseded by compaction."""
        active, last_covered_batch = [], MIN_TIME_MS
        for commit in sorted(
            self._stored(partition),
            key=lambda c: (_parse_batch_range(c)[0], -_parse_batch_range(c)[1]),
        ):
            last_batch = _parse_batch_range(commit)[1]
            if last_batch > last_covered_batch and (
                before is None or last_batch < before
            ):
                active.append(commit)
                last_covered_batch = last_batch
        return active

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        paths = (f"{self._folder.path}/{commit}" for commit in commits)
        reader = self._spark.read.schema(_read_stored_schema(self._folder))
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return df if commits else df.limit(0)

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        version = struct(_BATCH, ~col(TOMBSTONE_COLUMN))
        latest_df = rows.groupBy(*self.keys, _PLACE).agg(
            max_by(struct("*"), version).alias("row")
        )
        return latest_df.select("row.*")

    def _current(self, rows: DataFrame, deduplicate: bool) -> DataFrame:
        rows = self._latest(rows) if deduplicate else rows
        return rows.filter(~col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _PLACE, _BATCH
        )


def open_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open an existing table for reading."""
    keys = json.loads(Folder(spark, path).read_text(_ABOUT))["keys"]
    return KeyedTable(spark, path, keys, _PLACE)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a job's output table, whether keyed or append-only."""
    if Folder(spark, path).has(_ABOUT):
        return open_table(spark, path).read()
    return spark.read.parquet(path).drop("batch")


def read_output_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output table as a stream. Keyed tables include tombstones (``withdrawn``)."""
    if not Folder(spark, path).has(_ABOUT):
        return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    reader = spark.readStream.schema(_read_stored_schema(Folder(spark, path)))
    is_compacted = col("_metadata.file_path").rlike("/batches=[0-9]+-")
    return (
        reader.parquet(path, recursiveFileLookup=True)
        .filter(~is_compacted)
        .drop(_PLACE, _BATCH)
    )


def hash_partition_expr(*columns: str) -> str:
    """Return a hash-based ``place`` expression for rows looked up by these columns, not by time."""
    return f"pmod(xxhash64({', '.join(columns)}), {_NUM_HASH_PARTITIONS * DAY})"


def _read_stored_schema(folder: Folder) -> StructType:
    return StructType.fromJson(json.loads(folder.read_text(_ABOUT))["schema"])


def _parse_batch_range(commit: str) -> tuple[int, int]:
    first, _, last = commit.rpartition("=")[2].partition("-")
    return int(first), int(last or first)
