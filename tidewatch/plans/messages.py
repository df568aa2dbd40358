"""Queries on free-text messages, topic sources and sinks, and search index sinks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, unix_millis

from tidewatch.analytics import messages
from tidewatch.jobs import messages as jobs
from tidewatch.operators.routing import select_labels
from tidewatch.plans import sql
from tidewatch.sources.feeds import BEHAVIOR_LINES, TEXT_LINES
from tidewatch.sources.search import FolderIndex
from tidewatch.sources.storage import scratch_path
from tidewatch.sources.topics import FolderTopic, StartingOffset
from tidewatch.streaming.replay import Replay, export_text_files
from tidewatch.streaming.run import Run, Until

# When the consumer groups of ``topic_source`` first connect.
GROUPS_CONNECT_AT = datetime(2025, 3, 15, tzinfo=UTC)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into tokens, returning one row per token."""
    return messages.tokenize(TEXT_LINES.table(spark, data_dir))


TOKENIZE_SQL = """
    SELECT seq, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token
    FROM (SELECT seq, string_split(rtrim(line, ' '), ' ') AS tokens FROM text_lines
          WHERE NOT regexp_full_match(line, ' +'))"""


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in five-second arrival-time windows."""
    return messages.word_counts(TEXT_LINES.table(spark, data_dir))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``window_word_count`` with the streaming job."""
    replay = Replay(spark)
    source = replay.files(TEXT_LINES.table(spark, data_dir), unix_millis("arrived_at"))
    replay.run(jobs.count_words, source, replay.output)
    return replay.read("counts")


_TIMED_LINES = f"(SELECT *, {sql.ARRIVAL_MS} AS ts_ms FROM text_lines)"
WORD_COUNT_SQL = f"""
    SELECT window_end_ms, token AS word, count(*) AS cnt
    FROM {sql.windowed(_TIMED_LINES, 5)} JOIN ({TOKENIZE_SQL}) USING (seq) GROUP BY ALL"""


def split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines labelled large (more than four words)."""
    labelled = messages.label_by_size(TEXT_LINES.table(spark, data_dir))
    return select_labels(labelled, messages.SizeLabel.LARGE.value)


SPLIT_SELECT_SQL = """
    SELECT seq, line, len(regexp_extract_all(line, '[^ ]+')) AS n_words, 'large' AS label
    FROM text_lines WHERE n_words > 4"""


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's character count and first line per 10s arrival-time window."""
    return messages.compute_volume(TEXT_LINES.table(spark, data_dir))


def stream_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``window_sum`` with the streaming job."""
    replay = Replay(spark)
    replay.run(
        jobs.sum_volumes, replay.files(TEXT_LINES.table(spark, data_dir)), replay.output
    )
    return replay.read("volumes")


WINDOW_SUM_SQL = f"""
    SELECT conn_id, window_end_ms, CAST(sum(length(line)) AS BIGINT) AS total_chars,
           min(seq) AS first_seq, arg_min(line, seq) AS first_line
    FROM {sql.windowed(_TIMED_LINES, 10)}
    WHERE conn_id IS NOT NULL AND line IS NOT NULL GROUP BY ALL"""


def running_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative word list per connection after each line."""
    return messages.transcripts(
        messages.tokenize_messages(TEXT_LINES.table(spark, data_dir))
    )


def stream_running_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``running_concat`` with the streaming job."""
    replay = Replay(spark)
    source = replay.files(TEXT_LINES.table(spark, data_dir))
    replay.run(jobs.keep_transcripts, source, replay.output)
    return replay.read("transcripts")


RUNNING_CONCAT_SQL = """
    SELECT seq, conn_id, regexp_extract_all(
        string_agg(coalesce(line, ''), ' ') OVER (PARTITION BY conn_id ORDER BY seq),
        '[^ ]+') AS words
    FROM text_lines WHERE conn_id IS NOT NULL"""


def file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behaviour file to a topic and return the topic's messages."""
    topic = FolderTopic(f"{scratch_path(spark)}/behavior")
    jobs.publish_file(
        spark, export_text_files(BEHAVIOR_LINES.table(spark, data_dir)), topic
    )
    return topic.read(spark)


FILE_TO_TOPIC_SQL = """
    SELECT CAST(NULL AS VARCHAR) AS msg_key, line AS msg_value
    FROM behavior_lines WHERE line IS NOT NULL"""


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines to a topic and return the topic's messages."""
    replay = Replay(spark)
    topic = FolderTopic(f"{replay.output}/messages")
    replay.run(
        jobs.forward_to_topic, replay.files(TEXT_LINES.table(spark, data_dir)), topic
    )
    return topic.read(spark)


TOPIC_SINK_SQL = """
    SELECT CAST(NULL AS VARCHAR) AS msg_key, line AS msg_value
    FROM text_lines WHERE line IS NOT NULL"""


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages read by two consumer groups that subscribe mid-stream, stop and resume.

    Group ``known`` is registered at the earliest offset; ``fresh`` has no stored offset.
    """
    root = scratch_path(spark)
    lines = TEXT_LINES.table(spark, data_dir)
    topic = FolderTopic(f"{root}/messages")
    groups = {
        name: Run(f"{root}/groups/{name}", Until.CAUGHT_UP)
        for name in ("known", "fresh")
    }
    topic.register(spark, groups["known"].checkpoint, StartingOffset.EARLIEST)
    is_backlog = col("arrived_at") < GROUPS_CONNECT_AT
    for publish_filter in (is_backlog, ~is_backlog):
        topic.publish(lines.filter(publish_filter), "line")
        for group, run in groups.items():
            jobs.consume_topic(spark, topic, f"{root}/{group}", run)
    known_df, fresh_df = (
        spark.read.parquet(f"{root}/{group}/messages").withColumn(
            "consumer_group", lit(group)
        )
        for group in groups
    )
    return known_df.union(fresh_df).select("consumer_group", "msg_value")


TOPIC_SOURCE_SQL = """
    SELECT consumer_group, line AS msg_value
    FROM text_lines, (VALUES ('known'), ('fresh')) groups(consumer_group)
    WHERE line IS NOT NULL
      AND (consumer_group = 'known' OR arrived_at >= TIMESTAMPTZ '2025-03-15 00:00:00+00')"""


def index_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines to a search index and return the indexed documents."""
    replay = Replay(spark)
    index = FolderIndex(replay.output, "my-index")
    replay.run(jobs.index_lines, replay.files(TEXT_LINES.table(spark, data_dir)), index)
    data = from_json("body", "data string")["data"]
    return index.read(spark).select("index_name", "body", data.alias("data"))


INDEX_SINK_SQL = """
    SELECT 'my-index' AS index_name, CAST(json_object('data', line) AS VARCHAR) AS body,
           line AS data
    FROM text_lines WHERE line IS NOT NULL"""
