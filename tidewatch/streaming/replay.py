"""Backfills that replay stored tables through the same jobs used for live streams."""

import time
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when, xxhash64

from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import read_output
from tidewatch.sources.storage import Folder, scratch_path
from tidewatch.sources.topics import FolderTopic, Topic
from tidewatch.streaming.run import Run, Until

DELIVERIES_CONF_KEY = "spark.tidewatch.replayDeliveries"


class Replay:
    """Replays tables unmodified in consecutive chunks, running a job after each delivery.

    The job resumes from its checkpoint after each delivery, and the last run signals end of feed.
    All data is kept in a scratch directory on shared storage. ``spark.tidewatch.replayDeliveries``
    overrides the number of deliveries.
    """

    def __init__(
        self, spark: SparkSession, deliveries: int = 2, max_files: int | None = None
    ) -> None:
        self._spark = spark
        self._root = scratch_path(spark)
        self._deliveries = int(spark.conf.get(DELIVERIES_CONF_KEY, str(deliveries)))
        self._max_files = max_files
        self._feeds: list[
            tuple[Sequence[DataFrame], Callable[[DataFrame, int], None]]
        ] = []
        self.output = f"{self._root}/output"

    def files(self, df: DataFrame, order_by: Column | str = "seq") -> Files:
        """Register ``df`` for replay as a Parquet source, chunked by the numeric ``order_by``."""
        landing_path = f"{self._root}/feed-{len(self._feeds)}"

        def write_chunk(chunk: DataFrame, index: int) -> None:
            chunk.write.parquet(f"{landing_path}/{index:06d}")

        self._feeds.append((self._split(df, order_by), write_chunk))
        return Files(landing_path)

    def shuffled_files(self, df: DataFrame) -> Files:
        """Like ``files``, but chunked by row hash, for tables with no arrival order."""
        return self.files(df, xxhash64(*df.columns))

    def text_files(self, df: DataFrame) -> Files:
        """Register the non-null lines of ``df`` for replay as a text source, in ``seq`` order."""
        folder = Folder(self._spark, f"{self._root}/feed-{len(self._feeds)}")
        modification_times = count(time.time_ns() // 10**6)

        def write_chunk(chunk: DataFrame, index: int) -> None:
            chunk.orderBy("seq").select("line").dropna().write.text(
                f"{folder.path}/{index:06d}"
            )
            # Files are ordered by modification time. Set it explicitly, as tasks finish in any order.
            for name in sorted(folder.names(f"{index:06d}/part-*")):
                folder.stamp(f"{index:06d}/{name}", next(modification_times))

        self._feeds.append((self._split(df, "seq"), write_chunk))
        return Files(folder.path, "text")

    def topic(self, df: DataFrame, order_by: Column | str = "seq") -> Topic:
        """Register the ``line`` column of ``df`` for replay to a topic, chunked by ``order_by``."""
        topic = FolderTopic(f"{self._root}/feed-{len(self._feeds)}")
        self._feeds.append(
            (self._split(df, order_by), lambda chunk, _: topic.publish(chunk, "line"))
        )
        return topic

    def run(
        self, job: Callable[..., None], *locations: object, **job_kwargs: object
    ) -> None:
        """Deliver the chunks, calling ``job(spark, *locations, run, **job_kwargs)`` per delivery."""
        for index in range(self._deliveries):
            for chunks, write_chunk in self._feeds:
                write_chunk(chunks[index], index)
            until = Until.END if index == self._deliveries - 1 else Until.CAUGHT_UP
            run = Run(f"{self._root}/checkpoint", until, max_files=self._max_files)
            job(self._spark, *locations, run, **job_kwargs)

    def read(self, *table_names: str) -> DataFrame:
        """Return the union of the current rows of the named tables under ``output``."""
        tables = (
            read_output(self._spark, f"{self.output}/{name}") for name in table_names
        )
        return reduce(DataFrame.unionByName, tables)

    def _split(self, df: DataFrame, order_by: Column | str) -> list[DataFrame]:
        """Split ``df`` into consecutive chunks of roughly equal size. Null sort keys come first."""
        sort_key = (col(order_by) if isinstance(order_by, str) else order_by).cast(
            "double"
        )
        quantiles = [index / self._deliveries for index in range(1, self._deliveries)]
        if not quantiles:
            return [df]
        [bounds] = df.agg(percentile_approx(sort_key, quantiles, 1_000)).first()
        chunk_index = sum(
            (when(sort_key >= bound, 1).otherwise(0) for bound in bounds or []), lit(0)
        )
        return [df.filter(chunk_index == index) for index in range(self._deliveries)]


def export_text_files(lines: DataFrame, *, keep_order: bool = False) -> Files:
    """Export the non-null lines of a stored feed as plain text, optionally in ``seq`` order."""
    path = f"{scratch_path(lines.sparkSession)}/lines"
    (lines.orderBy("seq") if keep_order else lines).select("line").dropna().write.text(
        path
    )
    return Files(path, "text")
