"""Topics of unkeyed UTF-8 messages, backed by Kafka or a directory."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tidewatch.sources.storage import AppendOnlyTable, Folder
from tidewatch.streaming.run import Run


class StartingOffset(StrEnum):
    """Where a consumer group starts reading when it has no stored offset."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(ABC):
    """A named message log. Reads return ``msg_key`` and ``msg_value`` as strings."""

    def publish(
        self, rows: DataFrame, column: str, commit_id: str | None = None
    ) -> None:
        """Publish each non-null value of a column as an unkeyed message.

        ``commit_id`` is an idempotency key that lets a topic ignore a duplicate write.
        """
        messages = rows.filter(col(column).isNotNull()).select(
            lit(None).cast("binary").alias("key"),
            col(column).cast("binary").alias("value"),
        )
        self._write(messages, commit_id or uuid.uuid4().hex)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic."""
        return _decode_messages(self._read(spark))

    def subscribe(
        self,
        spark: SparkSession,
        run: Run,
        starting_offset: StartingOffset = StartingOffset.LATEST,
    ) -> DataFrame:
        """Read the topic as a stream, adding a ``msg_id`` derived from each message's position.

        The job's offsets are stored in its checkpoint; ``starting_offset`` applies only until one
        exists. The run's rate limits cap each micro-batch, so a backlog is processed incrementally.
        """
        return _decode_messages(self._subscribe(spark, run, starting_offset), "msg_id")

    @abstractmethod
    def _write(self, messages: DataFrame, commit_id: str) -> None: ...

    @abstractmethod
    def _read(self, spark: SparkSession) -> DataFrame: ...

    @abstractmethod
    def _subscribe(
        self, spark: SparkSession, run: Run, starting_offset: StartingOffset
    ) -> DataFrame: ...


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    servers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Kafka client properties, such as ``group.id`` or ``security.protocol``."""

    def _options(self, **options: str) -> dict[str, str]:
        client_config = {**self.client, "bootstrap.servers": self.servers}
        return {f"kafka.{key}": value for key, value in client_config.items()} | options

    def _write(self, messages: DataFrame, commit_id: str) -> None:
        messages.write.save(format="kafka", **self._options(topic=self.name))

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(format="kafka", **self._options(subscribe=self.name))

    def _subscribe(
        self, spark: SparkSession, run: Run, starting_offset: StartingOffset
    ) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets=starting_offset.value
        )
        rate_limit = (
            {"maxOffsetsPerTrigger": run.max_messages} if run.max_messages else {}
        )
        messages = spark.readStream.load(format="kafka", **options, **rate_limit)
        return messages.withColumn(
            "msg_id", concat_ws("-", "topic", "partition", "offset")
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic on shared storage. Each commit adds a numbered Parquet partition exactly once."""

    path: str

    _SCHEMA = "key binary, value binary, delivery string"

    def register(
        self, spark: SparkSession, group_path: str, starting_offset: StartingOffset
    ) -> int:
        """Persist a new consumer group's starting offset and return how many commits it skips."""
        backlog = (
            AppendOnlyTable(spark, self.path).last_number()
            if starting_offset is StartingOffset.LATEST
            else 0
        )
        return int(Folder(spark, group_path).settle("skipped_deliveries", str(backlog)))

    def _write(self, messages: DataFrame, commit_id: str) -> None:
        AppendOnlyTable(messages.sparkSession, self.path).add(messages, commit_id)

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._SCHEMA).parquet(self.path)

    def _subscribe(
        self, spark: SparkSession, run: Run, starting_offset: StartingOffset
    ) -> DataFrame:
        Folder(spark, self.path).create()
        rate_limit = {"maxFilesPerTrigger": run.max_files} if run.max_files else {}
        messages = (
            spark.readStream.schema(self._SCHEMA)
            .options(**rate_limit)
            .parquet(self.path)
        )
        msg_id = concat_ws("-", "_metadata.file_name", "_metadata.row_index")
        is_after_start = AppendOnlyTable.number() > self.register(
            spark, run.checkpoint, starting_offset
        )
        return messages.withColumn("msg_id", msg_id).filter(is_after_start)


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,...]/name[?setting=value&...]`` or a directory."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(address)


def _decode_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    key, value = (col(column).cast("string") for column in ("key", "value"))
    return messages.select(
        key.alias("msg_key"), value.alias("msg_value"), *extra_columns
    )
