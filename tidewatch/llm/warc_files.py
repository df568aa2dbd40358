"""Read and write WARC 1.1 (ISO 28500) records within a Spark task."""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs

_RECORD_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: its header fields (excluding ``Content-Length``) and content block."""

    fields: dict[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        if name in self.fields:
            return self.fields[name]
        return {key.lower(): value for key, value in self.fields.items()}.get(
            name.lower()
        )

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into the HTTP status line and headers (if any) and the payload."""
        if not (self.field("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        header, blank_line, payload = self.block.partition(_RECORD_TERMINATOR)
        return header + blank_line, payload

    def encode(self) -> bytes:
        """Serialize the record to uncompressed WARC bytes."""
        fields = (f"{name}: {value}" for name, value in self.fields.items())
        header = "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(self.block)}"]
        )
        return b"".join(
            [header.encode(), _RECORD_TERMINATOR, self.block, _RECORD_TERMINATOR]
        )


def read_file(path: str) -> Iterator[Record]:
    """Stream records from a plain or gzipped archive. Raise ``ValueError`` if it is corrupt."""
    filesystem, fs_path = _resolve_path(path)
    with filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            for line in stream:
                if line.startswith(b"WARC/"):
                    yield _read_record(stream)
                elif line.strip():
                    raise ValueError("text between records")
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def write_files(
    records: Iterable[Record],
    output_dir: str,
    target_file_bytes: int,
    compression_level: int,
) -> Iterator[tuple[str, int]]:
    """Write one gzip member per record, and yield each finished file's path and record count.

    Output rolls over to a new file after the record that reaches ``target_file_bytes``. Each file
    is written to a temporary path and renamed to its content hash once complete. Task retries are
    therefore idempotent, and a failed task leaves partial output only in a hidden temporary file.
    """
    filesystem, fs_path = _resolve_path(output_dir)
    filesystem.create_dir(fs_path)
    remaining = iter(records)
    for first in remaining:
        temp_path = f"{fs_path}/_draft-{uuid.uuid4().hex}"
        content_hash = hashlib.sha1()
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for count, record in enumerate(chain([first], remaining), 1):
                member = zlib.compress(record.encode(), compression_level, wbits=31)
                content_hash.update(member)
                stream.write(member)
                if stream.tell() >= target_file_bytes:
                    break
        filename = f"{content_hash.hexdigest()}.warc.gz"
        filesystem.move(temp_path, f"{fs_path}/{filename}")
        yield f"{output_dir}/{filename}", count


def _read_record(stream: io.BufferedIOBase) -> Record:
    fields: dict[str, str] = {}
    name, length = "", -1
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name in fields:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        if name.lower() == "content-length":
            length = int(value)
        else:
            fields[name] = value.strip()
    if length < 0 or len(block := stream.read(length)) < length:
        raise ValueError("a record is cut off")
    return Record(fields, block)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Spark path, which is a URI without percent-encoding."""
    uri = f"file://{path}" if path.startswith("/") else path
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
