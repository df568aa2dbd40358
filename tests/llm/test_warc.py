"""Test WARC reading, writing and deduplication. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import with_clashes
from tests.support import assert_rows
from tidewatch.llm import warc
from tidewatch.llm.warc_files import Record, read_file, write_files

SCHEMA = "page_id bigint, url string, html string"
LARGE = "é" * 500
FAKE_WARC_RECORDS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    * 20_000
)
PAGES = [
    (1, "http://a.example/1", LARGE),
    (9, "http://a.example/9", LARGE),
    (9, "http://a.example/9", LARGE),
    (None, None, LARGE),
    (2, "http://a.example/ü x\r\nWARC-Type: evil", "x" * 999),
    (3, "", "x" * 999),
    (4, None, None),
    (5, None, ""),
    (-6, None, FAKE_WARC_RECORDS),
    (-7, None, FAKE_WARC_RECORDS),
]


@pytest.fixture
def crawled(spark, tmp_path):
    pages = with_clashes(spark.createDataFrame(PAGES, SCHEMA)).coalesce(3)
    return warc.write_pages(pages, f"{tmp_path}/a crawl", file_bytes=700)


def test_round_trip_preserves_page_bytes(crawled):
    records = warc.read_records(crawled, payloads=True)
    expected = [
        (page_id, "response", (html or "").encode()) for page_id, _, html in PAGES
    ]
    assert_rows(records.select("page_id", "record_type", "payload"), expected)
    assert records.select("record_id").distinct().count() == len(PAGES)
    assert (
        records.filter("page_id = 2")
        .first()
        .url.endswith("/%C3%BC%20x%0D%0AWARC-Type:%20evil")
    )
    assert 3 < crawled.count() < len(PAGES)


def test_large_duplicates_become_revisits_of_max_page_id(crawled, tmp_path, any_join):
    archives = warc.deduplicate(crawled, f"file://{tmp_path}/deduplicated")
    records = warc.resolve_revisits(archives)
    expected = [
        *((page_id, "revisit", 9, 1000) for page_id in (1, 9, None)),
        (-7, "revisit", -6, len(FAKE_WARC_RECORDS)),
        (-6, "response", None, len(FAKE_WARC_RECORDS)),
        *(
            (n, "response", None, size)
            for n, size in {9: 1000, 2: 999, 3: 999, 4: 0, 5: 0}.items()
        ),
    ]
    assert_rows(
        records.select("page_id", "record_type", "refers_to", "payload_bytes"), expected
    )

    row = records.filter("page_id = 1").first()
    revisit = list(read_file(row.archive))[row.position]
    original = list(read_file(row.original_archive))[row.original_position]
    assert row.payload_digest == hashlib.sha1(LARGE.encode()).hexdigest()
    assert original.split_block() == (revisit.block, LARGE.encode())
    assert revisit.fields["WARC-Refers-To"] == original.fields["WARC-Record-ID"]
    assert revisit.fields["WARC-Refers-To-Target-URI"] == "http://a.example/9"
    assert revisit.fields["WARC-Block-Digest"] != original.fields["WARC-Block-Digest"]


def test_reads_third_party_archives_and_resolves_revisits(spark, tmp_path):
    digest = hashlib.sha1(b"hi").hexdigest()
    response = b"WARC/1.0\r\nwarc-type: response\r\nX: a\r\n b\r\ncontent-length: 2\r\n\r\nhi\r\n"
    revisits = (
        Record(
            {"WARC-Type": "revisit", "WARC-Payload-Digest": f"sha1:{value}"}, b""
        ).encode()
        for value in (digest, "0" * 40)
    )
    (tmp_path / "plain one.warc").write_bytes(response)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(revisits)))
    records = warc.resolve_revisits(warc.list_archives(spark, str(tmp_path)))
    expected = [
        ("response", digest, 2),
        ("revisit", digest, 2),
        ("revisit", "0" * 40, None),
    ]
    assert_rows(
        records.select("record_type", "payload_digest", "payload_bytes"), expected
    )


def test_empty_input_yields_no_records_and_output_is_not_overwritten(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    archives = warc.deduplicate(
        warc.write_pages(empty_df, f"{tmp_path}/a"), f"{tmp_path}/b"
    )
    assert warc.resolve_revisits(archives).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_pages(empty_df, f"{tmp_path}/a")


def test_write_files_is_idempotent_and_writes_one_gzip_member_per_record(tmp_path):
    records = [Record({"WARC-Type": "resource"}, block) for block in (b"one", b"two")]
    first, retry = (
        list(write_files(records, str(tmp_path), 2**20, 1)) for _ in range(2)
    )
    [path] = tmp_path.iterdir()
    assert first == retry == [(str(path), 2)]
    assert zlib.decompressobj(31).decompress(path.read_bytes()) == records[0].encode()


def test_capture_time_is_written_in_utc(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:1], SCHEMA)
    captured_at = datetime(2025, 3, 1, 12, tzinfo=UTC)
    archives = warc.write_pages(pages, str(tmp_path), captured_at=captured_at)
    assert warc.read_records(archives).first().date == "2025-03-01T12:00:00Z"


@pytest.mark.parametrize("name", ["cut.warc", "cut.warc.gz"])
def test_truncated_archive_raises(tmp_path: Path, name):
    content = Record({"WARC-Type": "resource"}, bytes(range(200))).encode()
    (tmp_path / name).write_bytes(
        (gzip.compress(content) if "gz" in name else content)[:-30]
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_file(str(tmp_path / name)))
