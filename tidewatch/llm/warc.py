"""Read, write and deduplicate WARC files, replacing duplicate payloads with revisit records.

A *manifest* is a DataFrame whose ``archive`` column holds WARC file paths. Only headers are
shuffled: each payload is copied from its source file to its output file within a single task. The
files can be on any filesystem that PyArrow can access from the executors.
"""

import base64
import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidewatch.llm.rows import materialize_lookup
from tidewatch.llm.warc_files import Record, read_file, write_files
from tidewatch.session import shuffle_partitions
from tidewatch.sources.storage import Folder, store

_MANIFEST_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_HEADERS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 256


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    file_bytes: int = 2**28,
    level: int = 3,
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``html``) row as a response record and return the manifest.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id is omitted.
    Spaces, control and non-ASCII characters in URLs are percent-encoded. Duplicate rows become
    separate records, other columns are ignored, and empty input writes no archives. ``level`` is the
    gzip compression level. The manifest is also saved as Parquet to ``<output_dir>/manifest``, which
    must not already exist.
    """
    output_dir = Folder(pages.sparkSession, output_dir).uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            _build_response_record(page, output_dir, date)
            for page in _iter_rows(batches)
        )
        return _to_arrow_batches(
            write_files(responses, output_dir, file_bytes, level), _MANIFEST_SCHEMA
        )

    indexed_df = pages.select(
        monotonically_increasing_id().alias("number"),
        "page_id",
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    return store(
        indexed_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        f"{output_dir}/manifest",
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a directory that has no manifest."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(input_dir, "binaryFile", **options).select(
        col("path").alias("archive")
    )


def read_records(archives: DataFrame, *, payloads: bool = False) -> DataFrame:
    """Read one row of headers per WARC record, optionally including its ``payload``.

    ``payload_digest`` is the payload's SHA-1 in lowercase hex. For revisit records it is read from
    the header, and ``payload`` and ``payload_bytes`` are null.
    """
    schema = (
        _HEADERS_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _HEADERS_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            records = enumerate(read_file(row["archive"]))
            record_rows = (
                (row["archive"], position, *_record_to_row(record))
                for position, record in records
            )
            yield from _to_arrow_batches(record_rows, schema)

    paths_df = _repartition_files(archives.select("archive").dropna()).distinct()
    return paths_df.mapInArrow(read_partition, from_arrow_schema(schema))


def deduplicate(
    archives: DataFrame, output_dir: str, *, min_bytes: int = 1000, level: int = 3
) -> DataFrame:
    """Rewrite archives with duplicate payloads as revisit records, and return the new manifest.

    Among responses with identical payloads of at least ``min_bytes``, the one with the largest page
    id is kept; null ids rank last, and ties go to the later record. The rest become revisits of it
    and retain their HTTP headers. Record ids are preserved so existing revisits still resolve, while
    digests and lengths are recomputed. Source files are unchanged, and empty input writes no archives.
    """
    output_dir = Folder(archives.sparkSession, output_dir).uri
    is_large_response = (col("record_type") == "response") & (
        col("payload_bytes") >= min_bytes
    )
    responses_df = store(read_records(archives).where(is_large_response))
    record_key = struct("page_id", "date", "archive", "position", "record_id", "url")
    originals_df = (
        responses_df.groupBy("payload_digest", "payload_bytes")
        .agg(F.max(record_key).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    revisit = struct("position", "original.record_id", "original.url", "original.date")
    revisits_df = (
        responses_df.join(
            materialize_lookup(originals_df), ["payload_digest", "payload_bytes"]
        )
        .where(record_key != col("original"))
        .select("archive", revisit.alias("revisit"))
    )

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            originals_by_position = {
                revisit["position"]: revisit for revisit in row["revisits"]
            }
            records = enumerate(read_file(row["archive"]))
            rebuilt = (
                _rebuild_record(record, originals_by_position.get(position))
                for position, record in records
            )
            yield from _to_arrow_batches(
                write_files(rebuilt, output_dir, sys.maxsize, level), _MANIFEST_SCHEMA
            )

    # Grouping by file bounds the group size, however often a payload repeats across files.
    combined_df = (
        archives.select("archive")
        .dropna()
        .unionByName(revisits_df, allowMissingColumns=True)
    )
    files_df = (
        _repartition_files(combined_df)
        .groupBy("archive")
        .agg(collect_list("revisit").alias("revisits"))
    )
    return store(
        files_df.mapInArrow(rewrite_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        f"{output_dir}/manifest",
    )


def resolve_revisits(archives: DataFrame) -> DataFrame:
    """Return all record headers, joining each revisit to its original response on payload digest.

    A revisit gets that response's ``payload_bytes``, its page id as ``refers_to``, and its location
    as ``original_archive`` and ``original_position``. All four are null if no response matches. If
    several match, the one with the largest page id is used.
    """
    headers_df = store(read_records(archives))
    is_revisit = col("record_type") == "revisit"
    revisit_digests_df = (
        headers_df.where(is_revisit).select("payload_digest").distinct()
    )
    originals_df = (
        headers_df.where(col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(
            F.max(struct("page_id", "archive", "position", "payload_bytes")).alias(
                "original"
            )
        )
        .join(revisit_digests_df, "payload_digest", "left_semi")
    )
    resolved_df = headers_df.where(is_revisit).join(
        materialize_lookup(originals_df), "payload_digest", "left"
    )
    resolved_df = resolved_df.withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "refers_to": col("original.page_id"),
            "original_archive": col("original.archive"),
            "original_position": col("original.position"),
        }
    )
    non_revisits_df = headers_df.where(~is_revisit.eqNullSafe(True))
    return non_revisits_df.unionByName(
        resolved_df.drop("original"), allowMissingColumns=True
    )


def _build_response_record(page: dict, output_dir: str, date: str) -> Record:
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{output_dir}#{page['number']}")
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = str(page["page_id"])
    return _rebuild_record(
        Record(fields, _HTTP_HEADER_TEMPLATE % len(page["payload"]) + page["payload"])
    )


def _rebuild_record(record: Record, original: dict | None = None) -> Record:
    """Recompute a record's digests, converting a response to a revisit of ``original`` if given."""
    updates, block = {}, record.block
    if record.field("WARC-Type") == "response":
        http_headers, payload = record.split_block()
        updates["WARC-Payload-Digest"] = _compute_digest(payload)
        if original:
            block = http_headers
            updates |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
            }
    updates["WARC-Block-Digest"] = _compute_digest(block)
    updated_names = {name.lower() for name in updates}
    unchanged_fields = {
        name: value
        for name, value in record.fields.items()
        if name.lower() not in updated_names
    }
    return Record(
        unchanged_fields | {name: value for name, value in updates.items() if value},
        block,
    )


def _record_to_row(record: Record) -> tuple:
    """Convert a record to the ``read_records`` column values, starting at ``record_id``."""
    record_type = record.field("WARC-Type")
    page_id = record.field("WARC-Page-ID") or ""
    if record_type == "revisit":
        payload_fields = (
            record.field("WARC-Refers-To"),
            _parse_payload_digest(record),
            None,
            None,
        )
    else:
        payload = record.split_block()[1]
        payload_fields = None, hashlib.sha1(payload).hexdigest(), len(payload), payload
    return (
        record.field("WARC-Record-ID"),
        record_type,
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        record.field("WARC-Target-URI"),
        record.field("WARC-Date"),
        *payload_fields,
    )


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _parse_payload_digest(record: Record) -> str | None:
    """Return the payload's declared SHA-1 as hex. Archives encode it in either base32 or base16."""
    algorithm, _, value = (
        (record.field("WARC-Payload-Digest") or "").lower().partition(":")
    )
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _repartition_files(df: DataFrame) -> DataFrame:
    """Repartition by file. Rows are small but costly to process, so the partition count is fixed."""
    return df.repartition(shuffle_partitions(df.sparkSession), "archive")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches, dropping trailing values that are not in the schema."""
    for chunk in batched((row[: len(schema)] for row in rows), _RECORDS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
