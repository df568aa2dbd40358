"""Streaming query execution and stop conditions."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewatch.functions.time import Duration, millis
from tidewatch.session import SHUFFLE_PARTITIONS, is_local, settings
from tidewatch.sources.storage import Folder

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Until(StrEnum):
    """Determines when a streaming job stops."""

    STOPPED = "stopped"
    """Run until interrupted."""
    CAUGHT_UP = "caught-up"
    """Process available data and stop. Open windows and pending events are kept for the next run."""
    END = "end"
    """The feed is complete: process available data, then flush all windows and pending events."""


@dataclass(frozen=True)
class Run:
    """A single run of a streaming job, resuming from the last run with the same checkpoint."""

    checkpoint: str
    until: Until = Until.STOPPED
    interval: Duration = "5 seconds"
    """Micro-batch trigger and checkpoint interval for jobs that run until stopped."""
    max_files: int | None = None
    """Maximum number of files per feed in a micro-batch, oldest first."""
    max_messages: int | None = None
    """Maximum number of messages per Kafka topic in a micro-batch."""

    def job_id(self, spark: SparkSession) -> str:
        """Return an ID that is unique to this checkpoint and stable across runs."""
        return Folder(spark, self.checkpoint).settle("job_id", uuid.uuid4().hex[:12])

    def end_signal(self, spark: SparkSession) -> DataFrame:
        """Return a stream that is empty until the feed ends, then emits a single ``_ended`` row."""
        signal_folder = self._signals(spark)
        signal_folder.create()
        return spark.readStream.text(signal_folder.path).select(
            isnotnull("value").alias("_ended")
        )

    def execute(self, spark: SparkSession, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently, blocking until they finish or one fails."""
        signal_folder = self._signals(spark)
        if self.until is Until.END:
            if self.max_files or self.max_messages:
                # Drain the rate-limited backlog first so the end signal is not processed before it.
                self._execute(spark, writers)
            signal_folder.add_text("end", "end")
        elif signal_folder.has("end"):
            raise ValueError(
                f"the feed of {self.checkpoint} has ended; use a new checkpoint"
            )
        self._execute(spark, writers)

    def _signals(self, spark: SparkSession) -> Folder:
        return Folder(spark, f"{self.checkpoint}/signals")

    def _execute(
        self, spark: SparkSession, writers: Mapping[str, DataStreamWriter]
    ) -> None:
        run_forever = self.until is Until.STOPPED
        interval_trigger = {"processingTime": f"{millis(self.interval)} milliseconds"}
        trigger = interval_trigger if run_forever else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            with settings(spark, _get_stream_defaults(spark)):
                for name, writer in writers.items():
                    checkpoint_path = f"{self.checkpoint}/queries/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            if run_forever:
                while not any(query.awaitTermination(1) for query in queries):
                    pass
            else:
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def write_to_table(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet table with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def _get_stream_defaults(spark: SparkSession) -> dict[str, object]:
    """Return defaults for unset configs: off-heap RocksDB state with changelog checkpointing."""
    defaults: dict[str, object] = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
    }
    if is_local(spark):
        # Each partition opens its own state store, and the default 200 is too many for one machine.
        defaults[SHUFFLE_PARTITIONS] = spark.sparkContext.defaultParallelism
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
