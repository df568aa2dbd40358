"""Free-text message analytics. Each row has ``seq``, ``conn_id``, ``line`` and ``arrived_at``."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    length,
    min_by,
    posexplode,
    struct,
    to_json,
    unix_millis,
)

from tidewatch.functions.text import tokens, words
from tidewatch.operators.routing import label_rows, filter_not_null
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import Windows

WORD_WINDOWS = Windows("5 seconds")
VOLUME_WINDOWS = Windows("10 seconds")
MAX_SMALL_WORDS = 4


class SizeLabel(StrEnum):
    """Size category of a line, based on its word count."""

    LARGE = "large"
    SMALL = "small"


def tokenize(messages: DataFrame) -> DataFrame:
    """Explode each line into one row per ``token``, with the message ``seq`` and token ``pos``."""
    return messages.select("seq", posexplode(tokens(col("line"))).alias("pos", "token"))


def word_counts(messages: DataFrame, windows: Windows = WORD_WINDOWS) -> DataFrame:
    """Count occurrences of each token per arrival-time window, including empty tokens."""
    word = explode(tokens(col("line"))).alias("word")
    occurrences = _with_arrival_timestamp(messages).select("ts_ms", word)
    return windows.count(occurrences, ["word"]).select("window_end_ms", "word", "cnt")


def label_by_size(
    messages: DataFrame, max_small_words: int = MAX_SMALL_WORDS
) -> DataFrame:
    """Return non-null lines labelled ``large`` or ``small`` by word count."""
    is_large = col("n_words") > max_small_words
    line_sizes = messages.select(
        "seq", "line", array_size(words(col("line"))).cast("bigint").alias("n_words")
    )
    return label_rows(
        line_sizes, {SizeLabel.LARGE.value: is_large, SizeLabel.SMALL.value: ~is_large}
    )


def compute_volume(messages: DataFrame, windows: Windows = VOLUME_WINDOWS) -> DataFrame:
    """Return the total character count and first line per connection and window."""
    return windows.aggregate(
        _with_arrival_timestamp(filter_not_null(messages, "conn_id", "line")),
        ["conn_id"],
        F.sum(length("line")).alias("total_chars"),
        F.min("seq").alias("first_seq"),
        min_by("line", "seq").alias("first_line"),
    )


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """Split messages with a non-null ``conn_id`` into ``words``; null lines yield empty arrays."""
    line_words = coalesce(words(col("line")), array()).alias("words")
    return filter_not_null(messages, "conn_id").select("seq", "conn_id", line_words)


def transcripts(message_words: DataFrame) -> DataFrame:
    """Concatenate ``words`` cumulatively per connection. Output size grows quadratically."""
    timeline = Timeline.of(message_words, ["conn_id"], ["seq"])
    return timeline.running_concat(words=col("words")).rows.select(
        message_words.columns
    )


def documents(lines: DataFrame) -> DataFrame:
    """Build a search document per non-null line, with an ``id`` and single-field JSON ``body``."""
    body = to_json(struct(col("line").alias("data"))).alias("body")
    return filter_not_null(lines, "line").select("id", body)


def _with_arrival_timestamp(messages: DataFrame) -> DataFrame:
    return messages.withColumn("ts_ms", unix_millis("arrived_at"))
