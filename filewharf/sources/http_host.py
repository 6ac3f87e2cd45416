"""A live repository host, accessed over HTTP from the executors."""

from __future__ import annotations

import hashlib
import string
import time
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, IncompleteRead
from typing import TypeVar
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filewharf.functions.paths import normalize_path
from filewharf.functions.responses import PERMANENT_STATUSES
from filewharf.operators.common import (
    repartition_across_cores,
    to_record_batches,
    salted_lookup,
)
from filewharf.operators.listings import decode_listings
from filewharf.session import materialize, ship_package
from filewharf.sources.files import copy_files
from filewharf.sources.filesystem import (
    iter_chunks,
    open_filesystem,
    partial_file,
    qualify_path,
    write_raw,
)
from filewharf.sources.host import Host

# Default limit on concurrent requests to a host.
MAX_CONCURRENT_TRANSFERS = 10

_RESPONSES_PER_BATCH = 100
_LISTING_RESPONSE_SCHEMA = pa.schema(
    {"listing_url": pa.string(), "http_status": pa.int32(), "body": pa.string()}
)
_DOWNLOAD_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "http_status": pa.int32(),
        "length": pa.int64(),
        "sha256": pa.string(),
    }
)

Result = TypeVar("Result")


def web_opener() -> urllib.request.OpenerDirector:
    """Build an opener restricted to HTTP and HTTPS, so that URLs in a listing cannot access local files."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler(),
        urllib.request.HTTPHandler(),
        urllib.request.HTTPSHandler(),
        urllib.request.UnknownHandler(),
        urllib.request.HTTPRedirectHandler(),
        urllib.request.HTTPDefaultErrorHandler(),
        urllib.request.HTTPErrorProcessor(),
    ):
        opener.add_handler(handler)
    return opener


def encode_url(url: str) -> str:
    """Percent-encode characters such as spaces and non-ASCII text, preserving existing escapes."""
    return quote(url, safe=string.punctuation)


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with timeouts and retries. ``build_opener`` runs on the executors; use it to configure credentials."""

    timeout_seconds: float = 60.0
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    build_opener: Callable[[], urllib.request.OpenerDirector] = web_opener

    def get(
        self,
        opener: urllib.request.OpenerDirector,
        url: str,
        body_handler: Callable[[Iterator[bytes]], Result],
        read_refusals: bool = False,
    ) -> tuple[int | None, Result | None]:
        """Return the last HTTP status and the result of ``body_handler``, if a complete body was received.

        Error response bodies are read only if ``read_refusals`` is set. Transient failures are
        retried with exponential backoff. Errors from ``body_handler`` itself, such as a full disk,
        are not host failures and are propagated.
        """
        result = None, None
        for attempt in range(self.max_attempts):
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1) if attempt else 0)
            try:
                response = opener.open(encode_url(url), timeout=self.timeout_seconds)
            except HTTPError as http_error:
                result = http_error.code, None
                with http_error, suppress(_TransferError):
                    if read_refusals:
                        result = http_error.code, body_handler(
                            _stream_response_body(http_error)
                        )
                if http_error.code in PERMANENT_STATUSES:
                    break
            except (OSError, HTTPException, ValueError):
                result = None, None
            else:
                result = response.status, None
                with response, suppress(_TransferError):
                    return response.status, body_handler(
                        _stream_response_body(response)
                    )
        return result


class _TransferError(Exception):
    pass


def _stream_response_body(response) -> Iterator[bytes]:
    try:
        yield from iter_chunks(response)
        # Partial reads do not raise if the server closes the connection before Content-Length is reached.
        if getattr(response, "length", None):
            raise IncompleteRead(b"", response.length)
    except (OSError, HTTPException) as error:
        raise _TransferError from error


@dataclass(frozen=True)
class HttpHost(Host):
    """Requests each distinct URL once and streams files to ``staging``, a directory on shared storage.

    ``max_transfers`` tasks each make one request at a time, which limits the load on the host as long
    as speculative execution is disabled. Responses are materialized, so later steps do not repeat
    requests. Staged files are copied rather than moved, so that retried tasks can still read them.
    """

    api_url: str
    staging: str
    max_transfers: int = MAX_CONCURRENT_TRANSFERS
    client: HttpClient = HttpClient()

    def deliver(self, selected_df: DataFrame, root: str) -> None:
        staged_df = repartition_across_cores(selected_df, "dest_path").withColumn(
            "source_path", F.concat(F.lit("/"), "sha256")
        )
        copy_files(staged_df, self.staging, root, normalize_path("dest_path"))

    def _answer_listings(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self._request_all(
            requests_df, _LISTING_RESPONSE_SCHEMA, self._get_listings
        )
        return salted_lookup(
            requests_df, decode_listings(responses_df), ["listing_url"], ["request_id"]
        )

    def _answer_downloads(self, downloads_df: DataFrame) -> DataFrame:
        get_files = partial(
            self._get_files,
            staging=qualify_path(downloads_df.sparkSession, self.staging),
        )
        responses_df = self._request_all(
            downloads_df.where("has_usable_name"), _DOWNLOAD_RESPONSE_SCHEMA, get_files
        )
        is_downloaded = F.when(F.isnotnull("http_status"), F.isnotnull("sha256"))
        responses_df = responses_df.withColumns(
            {"is_good": is_downloaded, "blob_sha": F.lit(None).cast("string")}
        )
        return salted_lookup(downloads_df, responses_df, ["url"], ["request_id", "pos"])

    def _request_all(
        self, df: DataFrame, schema: pa.Schema, fetch_urls: Callable
    ) -> DataFrame:
        """Fetch each distinct HTTP(S) URL with ``fetch_urls``. The first field of ``schema`` is the URL column."""
        ship_package(df.sparkSession)
        url_column = schema.names[0]

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            urls = (url for batch in batches for url in batch[url_column].to_pylist())
            return to_record_batches(fetch_urls(urls), schema, _RESPONSES_PER_BATCH)

        urls_df = (
            df.select(url_column)
            .where(F.col(url_column).rlike(r"(?i)\Ahttps?://"))
            .distinct()
        )
        partitioned_df = urls_df.repartition(self.max_transfers, url_column)
        return materialize(
            partitioned_df.mapInArrow(fetch_batches, from_arrow_schema(schema))
        )

    def _get_listings(self, urls: Iterator[str]) -> Iterator[tuple]:
        opener = self.client.build_opener()
        for url in urls:
            status, body = self.client.get(opener, url, b"".join, read_refusals=True)
            yield url, status, (
                None if body is None else body.decode("utf-8-sig", "replace")
            )

    def _get_files(self, urls: Iterator[str], staging: str) -> Iterator[tuple]:
        opener = self.client.build_opener()
        filesystem, folder = open_filesystem(staging)
        filesystem.create_dir(folder)
        for url in urls:
            status, file_metadata = self.client.get(
                opener, url, partial(_stage_body, filesystem, folder)
            )
            yield url, status, *(file_metadata or (None, None))


def _stage_body(
    filesystem: fs.FileSystem, folder: str, body: Iterator[bytes]
) -> tuple[int, str]:
    """Stream a response body to a file named after its SHA-256 digest, and return its length and digest."""
    digest = hashlib.sha256()

    def iter_and_hash_chunks() -> Iterator[bytes]:
        for chunk in body:
            digest.update(chunk)
            yield chunk

    with partial_file(filesystem, folder) as temp_path:
        length = write_raw(filesystem, temp_path, iter_and_hash_chunks())
        filesystem.move(temp_path, f"{folder}/{digest.hexdigest()}")
    return length, digest.hexdigest()
