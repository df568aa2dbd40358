"""Search index sinks that write JSON documents in bulk requests.

Writes are idempotent: documents have IDs, so a retried task or batch overwrites them.
"""

import json
import random
import time
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    max_by,
    split,
    struct,
    to_json,
)

from tidewatch.sources.storage import AppendOnlyTable

_REQUESTS = "actions array<string>"
_BACKOFF_SECONDS = (0, 1, 2, 4, 8, 16)
_TIMEOUT_SECONDS = 60
_PASSING_FAILURES = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)


@dataclass(frozen=True)
class SearchIndex(ABC):
    """Base class for a search index identified by ``location`` and ``name``."""

    location: str
    name: str
    bulk_size: int = 1_000
    """Maximum number of documents per bulk request."""

    def send(self, documents: DataFrame, commit_id: str) -> None:
        """Index rows of ``id`` and single-line JSON ``body``. Each task sends its own requests."""
        metadata = struct(lit(self.name).alias("_index"), col("id").alias("_id"))
        action = concat_ws("\n", to_json(struct(metadata.alias("index"))), "body")
        actions = documents.select(action.alias("action"))
        self._deliver(
            actions.mapInArrow(partial(_chunk_actions, self.bulk_size), _REQUESTS),
            commit_id,
        )

    @abstractmethod
    def _deliver(self, requests: DataFrame, commit_id: str) -> None: ...


class HttpIndex(SearchIndex):
    """An Elasticsearch or OpenSearch index written through the ``_bulk`` endpoint.

    The location may list several hosts, as in ``https://one:9200,two:9200``.
    """

    @property
    def hosts(self) -> list[str]:
        """The base URL of each host."""
        parts = urlsplit(self.location)
        return [
            parts._replace(netloc=host).geturl() for host in parts.netloc.split(",")
        ]

    def post(self, actions: Sequence[str]) -> None:
        """Send one bulk request, starting with a random host.

        Transient failures are retried on the next host, with exponential backoff once all hosts
        have been tried. Any other failure raises an error.
        """
        hosts = random.sample(self.hosts, len(self.hosts))
        for backoff_seconds in _BACKOFF_SECONDS:
            time.sleep(backoff_seconds)
            for host in hosts:
                actions = self._try_post(host, actions)
                if not actions:
                    return
        raise OSError(
            f"no host of {self.location} took the last {len(actions)} documents"
        )

    def _try_post(self, host: str, actions: Sequence[str]) -> Sequence[str]:
        body = "".join(f"{action}\n" for action in actions).encode()
        headers = {"Content-Type": "application/x-ndjson"}
        request = urllib.request.Request(f"{host}/_bulk", body, headers)
        try:
            with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
                results = [item["index"] for item in json.load(response)["items"]]
        except urllib.error.HTTPError as error:
            if error.code in _PASSING_FAILURES:
                return actions
            raise
        except (OSError, HTTPException):
            return actions
        retry_actions = []
        for action, result in zip(actions, results, strict=True):
            if result["status"] in _PASSING_FAILURES:
                retry_actions.append(action)
            elif "error" in result:
                raise OSError(f"{self.location} refused a document: {result['error']}")
        return retry_actions

    def _deliver(self, requests: DataFrame, commit_id: str) -> None:
        requests.foreach(lambda request: self.post(request.actions))


class FolderIndex(SearchIndex):
    """An index backed by a table on shared storage, with one row per bulk request."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the ``index_name``, ``id`` and latest ``body`` of each document."""
        reader = spark.read.schema(f"{_REQUESTS}, delivery string")
        requests = reader.parquet(f"{self.location}/{self.name}")
        lines = split("action", "\n")
        metadata = from_json(lines[0], "index struct<_index: string, _id: string>")[
            "index"
        ]
        return (
            requests.withColumn("action", explode("actions"))
            .groupBy(
                metadata["_index"].alias("index_name"), metadata["_id"].alias("id")
            )
            .agg(max_by(lines[1], AppendOnlyTable.number()).alias("body"))
        )

    def _deliver(self, requests: DataFrame, commit_id: str) -> None:
        AppendOnlyTable(requests.sparkSession, f"{self.location}/{self.name}").add(
            requests, commit_id
        )


def open_index(address: str) -> SearchIndex:
    """Open the index at ``http(s)://host:port/name`` or ``folder/name``."""
    location, _, name = address.rstrip("/").rpartition("/")
    is_remote = address.startswith(("http://", "https://"))
    return (HttpIndex if is_remote else FolderIndex)(location or ".", name)


def _chunk_actions(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a column of bulk actions into lists of at most ``size`` items."""
    for batch in batches:
        offsets = [*range(0, batch.num_rows, size), batch.num_rows]
        yield pa.record_batch(
            {"actions": pa.ListArray.from_arrays(offsets, batch.column(0))}
        )
