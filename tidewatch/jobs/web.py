"""Jobs for web server access logs."""

from pyspark.sql import SparkSession

from tidewatch.analytics import web
from tidewatch.functions.time import Duration
from tidewatch.jobs import ingest
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import ACCESS_LOG
from tidewatch.sources.files import LineFiles, write_reports
from tidewatch.sources.search import SearchIndex
from tidewatch.sources.topics import StartingOffset, Topic
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.ranking import StreamingRanking
from tidewatch.streaming.run import Run


def report_top_urls(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    *,
    windows: Windows = web.SLIDING_MINUTE_WINDOWS,
    top: int = web.TOP_ENTRIES,
    delay: Duration = "5 seconds",
) -> None:
    """Report the most requested URLs per window, allowing events to be out of order by up to ``delay``.

    Writes the ``reports`` table, a ``text`` version of it, and the parsed ``lines``.
    """
    requests = ingest.load_events(source.read(spark, ACCESS_LOG), ACCESS_LOG, output)
    ranking = web.rank_by_requests_with_watermark(requests, "url", windows, top, delay)
    write_reports(web.URL_REPORT.render(ranking, "url"), output)


def rank_urls_live(
    spark: SparkSession,
    source: LineFiles,
    output: str,
    run: Run,
    *,
    windows: Windows = web.SLIDING_MINUTE_WINDOWS,
    top: int = web.TOP_ENTRIES,
) -> None:
    """Maintain the most requested URLs per window in the keyed table ``rankings`` as log files arrive.

    Late requests are always included. Malformed lines go to ``quarantine``.
    """
    ranking = StreamingRanking(spark, output, run.checkpoint, "url", windows, top)

    def update_rankings(batch: MicroBatch) -> None:
        ranking.update(batch, ingest.sort_out(batch, batch.rows, ACCESS_LOG, output))

    lines = source.stream(spark, ACCESS_LOG, run.max_files)
    run.execute(spark, rankings=foreach_batch(lines, run, update_rankings))


def index_requests(
    spark: SparkSession,
    source: Topic,
    index: SearchIndex,
    output: str,
    run: Run,
    *,
    start: StartingOffset = StartingOffset.EARLIEST,
) -> None:
    """Index each request from a topic of log lines. Malformed lines go to ``quarantine``.

    Document IDs are derived from message offsets, so resending a document overwrites it.
    """

    def index_batch(batch: MicroBatch) -> None:
        requests = ingest.sort_out(batch, batch.rows, ACCESS_LOG, output)
        index.send(web.documents(requests), batch.name)

    lines = source.subscribe(spark, run, start).selectExpr(
        "msg_id AS id", "msg_value AS line"
    )
    run.execute(spark, documents=foreach_batch(lines, run, index_batch))
