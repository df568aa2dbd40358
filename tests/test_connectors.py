"""Test the connectors for topics, search indexes and shared storage.

No test connects to a server. All messages and malformed lines are synthetic.
"""

import io
import json
import urllib.error
import urllib.request
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, max_by, split

from tests.support import assert_matches_sql, assert_rows
from tidewatch.jobs import messages, shop, web
from tidewatch.plans import sql
from tidewatch.plans.items import HOT_ITEMS_REPORT_SQL
from tidewatch.plans.web import stream_log_indexing
from tidewatch.session import settings
from tidewatch.sources import search
from tidewatch.sources.feeds import BEHAVIOR_LINES
from tidewatch.sources.search import FolderIndex, HttpIndex, open_index
from tidewatch.sources.storage import Folder, scratch_scope, shared_root
from tidewatch.sources.topics import FolderTopic, KafkaTopic, StartingOffset, open_topic
from tidewatch.streaming.replay import Replay
from tidewatch.streaming.run import Run, Until

EDGE_CASE_STRINGS = ["", " a ", "two\nlines", '"q"\\\t', "心态 🧊", "same", "same"]


def test_uri_scheme_selects_connector():
    assert open_topic("kafka://one:9092,two:9092/items") == KafkaTopic(
        "one:9092,two:9092", "items"
    )
    assert open_topic("hdfs://cluster/topics/items") == FolderTopic(
        "hdfs://cluster/topics/items"
    )
    assert open_index("http://search:9200/lines") == HttpIndex(
        "http://search:9200", "lines"
    )
    assert open_index("/indexes/lines") == FolderIndex("/indexes", "lines")


def test_folder_topic_preserves_messages_and_publishes_idempotently(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    lines = spark.createDataFrame(
        [(line,) for line in [*EDGE_CASE_STRINGS, None]], "line string"
    )
    topic.publish(lines, "line", "first")
    topic.publish(lines, "line", "first")
    assert_rows(topic.read(spark), [(None, line) for line in EDGE_CASE_STRINGS])


def test_kafka_topic_passes_unkeyed_messages_to_connector(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    topic = open_topic("kafka://broker:9092/items?group.id=shop&security.protocol=SSL")
    client_conf = {
        "bootstrap.servers": "broker:9092",
        "group.id": "shop",
        "security.protocol": "SSL",
    }
    client_conf = {f"kafka.{name}": value for name, value in client_conf.items()}
    topic.publish(spark.createDataFrame([("é",)], ["line"]), "line")
    [(sent_df, options)] = calls
    assert options == {"format": "kafka", "topic": "items", **client_conf}
    assert_rows(sent_df, [(None, "é".encode())])

    session = MagicMock()
    metadata = {"topic": lit("items"), "partition": lit(2), "offset": lit(7)}
    session.readStream.load.return_value = sent_df.withColumns(metadata)
    assert_rows(
        topic.subscribe(session, Run("job", max_messages=50)),
        [(None, "é", "items-2-7")],
    )
    session.readStream.load.assert_called_with(
        format="kafka",
        subscribe="items",
        startingOffsets="latest",
        maxOffsetsPerTrigger=50,
        **client_conf,
    )


def test_folder_index_limits_bulk_request_size(spark, tmp_path):
    bodies = [
        (str(doc_id), json.dumps({"data": line}))
        for doc_id, line in enumerate(EDGE_CASE_STRINGS)
    ]
    index = FolderIndex(str(tmp_path), "lines", bulk_size=3)
    index.send(spark.createDataFrame(bodies, ["id", "body"]).coalesce(1), "first")
    requests = [
        row.actions for row in spark.read.parquet(str(tmp_path / "lines")).collect()
    ]
    assert [len(actions) for actions in requests] == [3, 3, 1]
    assert requests[0][0] == '{"index":{"_index":"lines","_id":"0"}}\n{"data": ""}'
    assert_rows(index.read(spark), [("lines", *document) for document in bodies])


def test_http_index_posts_bulk_requests_per_partition(spark, tmp_path):
    class RecordingIndex(HttpIndex):
        def post(self, actions):
            first_id = json.loads(actions[0].partition("\n")[0])["index"]["_id"]
            (tmp_path / first_id).write_text(str(len(actions)))

    documents = spark.range(10, numPartitions=2).select(
        col("id").cast("string"), lit("{}").alias("body")
    )
    RecordingIndex("http://search", "lines", bulk_size=3).send(documents, "first")
    sizes = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert sizes == {"0": "3", "3": "2", "5": "3", "8": "2"}


def test_http_index_retries_only_throttled_actions(monkeypatch):
    mapping_error = {"status": 400, "error": "bad mapping"}
    responses = [
        None,
        [{"status": 201}, {"status": 429}],
        [{"status": 201}],
        [mapping_error],
    ]
    bodies = []

    def fake_urlopen(request, timeout):
        bodies.append(request.data)
        if (results := responses.pop(0)) is None:
            raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, None)
        return io.StringIO(
            json.dumps({"items": [{"index": result} for result in results]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(search, "_BACKOFF_SECONDS", (0, 0, 0))
    index = HttpIndex("http://search", "lines")
    index.post(["a", "b"])
    assert bodies == [b"a\nb\n", b"a\nb\n", b"b\n"]
    with pytest.raises(OSError, match="bad mapping"):
        index.post(["c"])


@pytest.mark.parametrize("status", [502, 503, 504])
def test_http_index_fails_over_to_healthy_host(monkeypatch, status):
    attempted_hosts = []

    def fake_urlopen(request, timeout):
        attempted_hosts.append(request.host)
        if request.host == "down":
            raise urllib.error.URLError("connection refused")
        if request.host == "sick" or attempted_hosts.count("well") == 1:
            raise urllib.error.HTTPError(request.full_url, status, "later", {}, None)
        return io.StringIO(json.dumps({"items": [{"index": {"status": 201}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(search, "_BACKOFF_SECONDS", (0, 0))
    open_index("http://down,sick,well/lines").post(["a"])
    assert attempted_hosts[-1] == "well" and set(attempted_hosts) == {
        "down",
        "sick",
        "well",
    }
    with pytest.raises(OSError, match="no host"):
        open_index("http://down,sick/lines").post(["a"])


def test_document_ids_are_independent_of_file_splits(spark, site):
    source = site.land_lines(*["same"] * 30, *map(str, range(30)))
    index = FolderIndex(site.output, "lines")
    for split_bytes in (16, 2**20):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            run = Run(f"{site.root}/{split_bytes}", Until.CAUGHT_UP)
            messages.index_lines(spark, source, index, run)
        assert index.read(spark).count() == 60


def test_backlog_indexing_is_rate_limited_and_idempotent_on_replay(spark, site):
    topic = FolderTopic(f"{site.root}/topic")
    index = FolderIndex(site.output, "requests")
    request = "192.0.2.1 - - 01/01/1970:00:00:01 +0000 GET /"
    for _ in range(3):
        lines = spark.createDataFrame([(request,), (request,), ("broken",)], ["line"])
        topic.publish(lines.coalesce(1), "line")
    run = Run(site.end.checkpoint, Until.CAUGHT_UP, max_files=1)
    web.index_requests(spark, topic, index, site.output, run)
    site.lose_last_commit("documents")
    web.index_requests(spark, topic, index, site.output, run)
    body = '{"ip":"192.0.2.1","user_id":"-","ts_ms":1000,"method":"GET","url":"/"}'
    assert_rows(index.read(spark).select("body"), [(body,)] * 6)
    assert len([*site.root.glob("output/requests/delivery=*")]) == 3
    assert site.table("quarantine").count() == 3


def test_log_indexing_creates_one_document_per_valid_line(spark, odd_dir):
    documents = stream_log_indexing(spark, odd_dir)
    expected = f"SELECT ip, user_id, ts_ms, method, url FROM {sql.REQUESTS}"
    assert_matches_sql(documents.drop("doc_id"), expected, odd_dir)


def test_latest_published_reports_match_batch_sql(spark, sample_dir):
    replay = Replay(spark, deliveries=3)
    source = replay.topic(BEHAVIOR_LINES.table(spark, sample_dir))
    reports_dir = f"{replay.output}/topic"
    topics = source, FolderTopic(reports_dir)
    replay.run(
        shop.publish_hot_items, *topics, replay.output, start=StartingOffset.EARLIEST
    )
    published = spark.read.parquet(reports_dir).withColumn(
        "report", col("value").cast("string")
    )
    latest = published.groupBy(split("report", "\n")[1]).agg(
        max_by("report", "delivery")
    )
    expected = f"SELECT report FROM ({HOT_ITEMS_REPORT_SQL})"
    assert_matches_sql(latest.toDF("time", "report").drop("time"), expected, sample_dir)


def test_folder_discards_only_files_it_created(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    assert [folder.settle(name, "new") for name in ("theirs", "ours")] == [
        "kept",
        "new",
    ]
    folder.discard("theirs")
    folder.discard("ours")
    assert [*folder.names("*")] == ["theirs"]


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    existing = Folder.scratch(spark)
    with scratch_scope(spark):
        scoped = Folder.scratch(spark)
        assert scoped.has(".")
    assert existing.has(".") and Folder.scratch(spark).has(".") and not scoped.has(".")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster = MagicMock()
    cluster.sparkContext.master = "yarn"
    cluster.sparkContext.getCheckpointDir.return_value = None
    cluster.conf.get.return_value = "hdfs:///shared"
    assert shared_root(cluster) == "hdfs:///shared"
    cluster.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster)
