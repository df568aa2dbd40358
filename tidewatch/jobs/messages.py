"""Jobs that aggregate and label free-text lines and transfer them between systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by

from tidewatch.analytics import messages
from tidewatch.functions.time import Duration
from tidewatch.operators.routing import select_labels
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import TEXT_LINES
from tidewatch.sources.files import Files, LineFiles
from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.sources.search import SearchIndex
from tidewatch.sources.topics import StartingOffset, Topic
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.revisions import merge_partial_aggregates
from tidewatch.streaming.run import Run, write_to_table
from tidewatch.streaming.windows import DEFAULT_WATERMARK_DELAY, StreamingWindows


def count_words(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    windows: Windows = messages.WORD_WINDOWS,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Count words per arrival-time window and write them to ``counts`` when the window closes."""
    counts = messages.word_counts(
        _lines(spark, source, run), StreamingWindows.of(windows, run, delay)
    )
    run.execute(spark, counts=write_to_table(counts, f"{output}/counts"))


def sum_volumes(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    windows: Windows = messages.VOLUME_WINDOWS,
) -> None:
    """Maintain the character count and first line per connection and window in the keyed table ``volumes``.

    Late messages are always included.
    """
    table = KeyedTable(
        spark, f"{output}/volumes", ["conn_id", "window_end_ms"], "window_end_ms"
    )

    def update_volumes(batch: MicroBatch) -> None:
        merge_exprs = (
            F.sum("total_chars").alias("total_chars"),
            F.min("first_seq").alias("first_seq"),
            min_by("first_line", "first_seq").alias("first_line"),
        )
        merge_partial_aggregates(
            batch, table, messages.compute_volume(batch.rows, windows), merge_exprs
        )

    run.execute(
        spark, volumes=foreach_batch(_lines(spark, source, run), run, update_volumes)
    )


def keep_transcripts(spark: SparkSession, source: Files, output: str, run: Run) -> None:
    """For each message, write all words received so far on its connection to ``transcripts``.

    The feed must be delivered in ``seq`` order. The keyed table ``latest`` stores each connection's
    latest transcript, which the next batch extends.
    """
    latest_table = KeyedTable(spark, f"{output}/latest", ["conn_id"])

    def update_transcripts(batch: MicroBatch) -> None:
        segments = batch.cache(batch.rows).withColumn("is_new", lit(True))
        if not batch.finds_empty(latest_table):
            previous_transcripts = batch.cache(
                batch.matching(latest_table, segments.select("conn_id").distinct())
            )
            segments = segments.unionByName(
                previous_transcripts, allowMissingColumns=True
            )
        new_transcripts = messages.transcripts(segments).filter("is_new").drop("is_new")
        written_transcripts = batch.write(new_transcripts, f"{output}/transcripts")
        latest_exprs = F.max("seq").alias("seq"), max_by("words", "seq").alias("words")
        batch.upsert(
            latest_table, written_transcripts.groupBy("conn_id").agg(*latest_exprs)
        )

    words = messages.tokenize_messages(_lines(spark, source, run))
    run.execute(spark, transcripts=foreach_batch(words, run, update_transcripts))


def select_by_size(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    *,
    label: messages.SizeLabel = messages.SizeLabel.LARGE,
    small_up_to: int = messages.MAX_SMALL_WORDS,
) -> None:
    """Label lines as large or small by word count, and write those matching ``label`` to ``selected``."""
    labelled = messages.label_by_size(source.read(spark, TEXT_LINES), small_up_to)
    select_labels(labelled, label.value).write.parquet(f"{output}/selected")


def publish_file(spark: SparkSession, source: LineFiles, topic: Topic) -> None:
    """Publish every raw line of the source files to a topic as a batch job."""
    topic.publish(source.read(spark, TEXT_LINES), "line")


def forward_to_topic(
    spark: SparkSession, source: LineFiles, topic: Topic, run: Run
) -> None:
    """Publish lines to a topic as they arrive."""

    def publish_batch(batch: MicroBatch) -> None:
        topic.publish(batch.rows, "line", batch.name)

    run.execute(
        spark,
        messages=foreach_batch(
            _lines(spark, source, run).select("line"), run, publish_batch
        ),
    )


def consume_topic(
    spark: SparkSession,
    source: Topic,
    output: str,
    run: Run,
    *,
    start: StartingOffset = StartingOffset.LATEST,
) -> None:
    """Append a topic's messages to the ``messages`` table. Consumer offsets are stored in the checkpoint."""
    records = source.subscribe(spark, run, start).drop("msg_id")
    run.execute(spark, messages=write_to_table(records, f"{output}/messages"))


def index_lines(
    spark: SparkSession, source: LineFiles, index: SearchIndex, run: Run
) -> None:
    """Index each line as a single-field JSON document as it arrives."""

    def index_batch(batch: MicroBatch) -> None:
        index.send(messages.documents(source.identify(batch.rows)), batch.name)

    lines = _lines(spark, source, run).select("seq", "line")
    run.execute(spark, documents=foreach_batch(lines, run, index_batch))


def _lines(spark: SparkSession, source: Files, run: Run) -> DataFrame:
    return source.stream(spark, TEXT_LINES, run.max_files)
