"""Micro-batch processing with idempotent writes and state carried over between batches."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidewatch.sources.keyed_table import KeyedTable, RangeSet
from tidewatch.sources.storage import Folder, scratch_scope
from tidewatch.streaming.run import Run


@dataclass
class MicroBatch:
    """One micro-batch of a stream, with access to its state and output tables.

    After a failure, Spark replays the batch. The retry sees the same state and table snapshots,
    and any output that was already committed is left unchanged.
    """

    rows: DataFrame
    _job_id: str
    _number: int
    _carried: Folder
    _cached: list[DataFrame] = field(default_factory=list)
    _touched: list[tuple[KeyedTable, str]] = field(default_factory=list)

    @property
    def name(self) -> str:
        """An identifier that is stable across retries and unique across batches and jobs."""
        return f"{self._job_id}-{self._number:09d}"

    def feed(self, name: str) -> DataFrame:
        """Return the rows of one of the feeds combined by ``union_feeds``."""
        return self.rows.filter(isnotnull(name)).select(f"{name}.*")

    def upsert(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` and read them back. Pass all of a batch's changes to a table at once."""
        partitions = table.write(rows, self._job_id, self._version)
        self._touched += [(table, partition) for partition in partitions]
        return table.written(partitions, self._version)

    def finds_empty(self, table: KeyedTable) -> bool:
        """Return whether nothing was written to the table before this batch."""
        return table.is_empty(before=self._version)

    def earlier(self, table: KeyedTable, ranges: RangeSet | None = None) -> DataFrame:
        """Read the pre-batch snapshot of a table; with ``ranges``, at least the rows in them."""
        return table.read(ranges, before=self._version)

    def matching(
        self, table: KeyedTable, rows: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Semi-join the table's pre-batch snapshot with ``rows``, pruning by their range keys."""
        join_keys = list(join_keys) or table.keys
        return self.earlier(table, RangeSet.of(rows, table.place)).join(
            rows, join_keys, "left_semi"
        )

    def write(self, rows: DataFrame, table_path: str) -> DataFrame:
        """Append ``rows`` to a Parquet table as this batch's partition and read them back.

        Only the first batch writes a partition when empty, so that readers can infer the schema.
        """
        spark = rows.sparkSession
        partition = f"batch={self.name}"
        folder = Folder(spark, table_path)
        if self._number == 0:
            folder.add(partition, rows.write.parquet)
        else:
            output_df = rows.withColumn("batch", lit(self.name))
            folder.add_partitions(output_df.write.partitionBy("batch").parquet)
        paths = [f"{table_path}/{partition}"] if folder.has(partition) else []
        return spark.read.schema(rows.schema).parquet(*paths)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch is closed."""
        self._cached.append(rows.persist())
        return rows

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save rows as state for the next batch. Every batch of a job must save the same names."""
        self._carried.add(f"{name}-{self._number}", rows.write.parquet)
        self._carried.discard(f"{name}-{self._number - 2}")

    def carried(self, name: str, schema: StructType) -> DataFrame:
        """Load the state rows saved by the previous batch; empty for the first batch."""
        paths = (
            [f"{self._carried.path}/{name}-{self._number - 1}"] if self._number else []
        )
        return self.rows.sparkSession.read.schema(schema).parquet(*paths)

    def with_carried(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the previous batch's state rows, read with the same schema."""
        return rows.union(self.carried(name, rows.schema)) if self._number else rows

    def remember(self, **values: Any) -> None:
        """Save a few JSON-serializable values as state for the next batch."""
        self._carried.add_text(f"values-{self._number}", json.dumps(values))
        self._carried.discard(f"values-{self._number - 2}")

    def recall(self) -> dict[str, Any]:
        """Load the state values saved by the previous batch."""
        if self._number == 0:
            return {}
        return json.loads(self._carried.read_text(f"values-{self._number - 1}"))

    def compact(self) -> None:
        """Compact earlier commits in the partitions this batch wrote. Must run after all reads."""
        for table, partition in self._touched:
            table.compact(partition, before=self._version)

    def close(self) -> None:
        """Unpersist the DataFrames cached by this batch."""
        while self._cached:
            self._cached.pop().unpersist()

    @property
    def _version(self) -> int:
        # Version 0 is reserved for an initial load before the job's first batch.
        return self._number + 1


def foreach_batch(
    stream: DataFrame, run: Run, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Build a query that calls ``handler`` on each micro-batch. A job may have only one."""
    spark = stream.sparkSession
    job_id = run.job_id(spark)
    state_folder = Folder(spark, f"{run.checkpoint}/carried")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(rows, job_id, batch_id, state_folder)
        try:
            with scratch_scope(spark):
                handler(batch)
            batch.compact()
        finally:
            batch.close()

    return stream.writeStream.foreachBatch(process_batch)


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union several streams, wrapping each row in a struct column named after its feed."""
    wrapped_feeds = (
        feed.select(struct("*").alias(name)) for name, feed in feeds.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_feeds
    )
