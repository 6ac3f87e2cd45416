"""Write WARC 1.1 archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially. ``normalise_archives``
decompresses it once and rewrites each record as a separate gzip member. The ``{archive}.idx`` sidecar
holds one JSON line per record with the member's offset and length, which allows random access.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.llm.task_files import (
    repartition_by_file_split,
    get_index_uri,
    new_file,
    read_export,
    read_ranges,
    roll_files,
    write_export,
)
from filewharf.llm.tasks import Batches, map_partitions, iter_rows
from filewharf.operators.common import (
    broadcast_if_small,
    repartition_across_cores,
    salted_lookup,
)
from filewharf.session import materialize
from filewharf.sources.filesystem import CHUNK_BYTES, open_filesystem, open_raw

WRITE_RESULT_SCHEMA = "archive STRING, n_records BIGINT"
NORMALISE_RESULT_SCHEMA = (
    "source STRING, archive STRING, n_records BIGINT, n_bytes BIGINT, error STRING"
)
INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, url STRING"
RECORD_SCHEMA = """
    record_id STRING, record_type STRING, url STRING, refers_to STRING,
    payload_digest STRING, payload_bytes BIGINT, payload BINARY"""

_PAGE_URN = "urn:page:"
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Returns null for any other id."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to single-stream gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page_id is written as a response
    and the rest as revisit records referring to it. Returns the folder's new manifest, one row per ``archive``.

    Null html becomes an empty payload, and long html is never split across records. A null url becomes
    ``about:blank``; spaces and control characters in a url are percent-encoded. Duplicate rows are all
    written. A row with a null id is always a response and is never referenced by a revisit. Other columns
    are dropped regardless of name, and empty input produces no archives.
    """
    spark = pages.sparkSession
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )

    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialize(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    canonical = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n_copies")
    )
    duplicates = salted_lookup(
        digests, canonical.filter("n_copies > 1"), ["digest"], ["page_id"], "inner"
    )
    revisits = (
        duplicates.filter("page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )

    def write_partition(export_dir: str, batches: Batches) -> Iterator[tuple]:
        records = (_build_page_record(*row, captured_at) for row in iter_rows(batches))
        for uri, file_records in roll_files(
            records, len, file_bytes, export_dir, ".warc.gz"
        ):
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            n_records = 0
            with new_file(uri) as sink:
                for record in file_records:
                    sink.write(compressor.compress(record))
                    n_records += 1
                sink.write(compressor.flush())
            yield uri, n_records

    records_df = (
        pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
        .join(broadcast_if_small(revisits, 500_000), ["page_id", "digest"], "left")
        .select("page_id", "url", "payload", "digest", "refers_to")
    )
    return write_export(
        spark,
        folder,
        "archive",
        lambda export_dir: map_partitions(
            records_df, partial(write_partition, export_dir), WRITE_RESULT_SCHEMA
        ),
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the last completed ``write_archives`` or ``normalise_archives`` to ``folder``, from any session."""
    return read_export(spark, folder, "archive")


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    refers_to: int | None,
    captured_at: str,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<urn:sha256:{digest.hex()}>"
            if page_id is None
            else f"<{_PAGE_URN}{page_id}>"
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_PAGE_URN}{refers_to}>"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the files listed in the ``archive`` column to ``folder`` with one gzip member per record and an index.

    A source may be single-stream gzip, multi-member gzip or uncompressed. Each is streamed by one task
    in bounded memory, and record bytes are preserved. Returns the folder's new manifest: one row per
    distinct ``source`` with its new ``archive``. A missing, corrupt or truncated source gets an
    ``error`` and no archive. Null paths are skipped, and empty input produces an empty manifest.
    """
    spark = archives.sparkSession

    def normalise_partition(export_dir: str, batches: Batches) -> Iterator[tuple]:
        for (source,) in iter_rows(batches):
            # Append a hash of the URI, since sources in different folders may share a file name.
            stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
            target = f"{export_dir}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            try:
                yield source, target, *_normalise_archive(source, target, level), None
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield source, None, 0, 0, str(error)

    sources = repartition_across_cores(
        archives.select("archive").dropna(), "archive"
    ).distinct()
    return write_export(
        spark,
        folder,
        "archive",
        lambda export_dir: map_partitions(
            sources, partial(normalise_partition, export_dir), NORMALISE_RESULT_SCHEMA
        ),
    )


def _open_buffered(uri: str) -> io.BufferedReader:
    return io.BufferedReader(open_raw(*open_filesystem(uri)), CHUNK_BYTES)


def _normalise_archive(source: str, target: str, level: int) -> tuple[int, int]:
    filesystem, path = open_filesystem(source)
    if not filesystem.get_file_info(path).is_file:
        raise ValueError("There is no such file")
    n_records = offset = 0
    with _open_buffered(source) as source_file, new_file(
        get_index_uri(target)
    ) as index_file, new_file(target) as sink:
        stream = (
            gzip.GzipFile(fileobj=source_file, mode="rb")
            if source_file.peek(2).startswith(_GZIP_MAGIC)
            else source_file
        )
        while header := _read_header(stream):
            fields, compressor = _parse_header_fields(header), zlib.compressobj(
                level, wbits=_GZIP_WBITS
            )
            chunks = chain(
                [header],
                _read_block(stream, fields.get("content-length", "")),
                [_BLANK_LINE],
            )
            length = sum(
                sink.write(compressor.compress(chunk)) for chunk in chunks
            ) + sink.write(compressor.flush())
            index_fields = {
                key: fields.get(name) for key, name in _INDEXED_FIELDS.items()
            }
            index_file.write(
                json.dumps(
                    {"offset": offset, "length": length, **index_fields}
                ).encode()
                + b"\n"
            )
            n_records, offset = n_records + 1, offset + length
    return n_records, offset


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Returns empty bytes at EOF."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("A record does not begin with a WARC version")
    lines = [line]
    while line.strip(b"\r\n"):
        if not (line := stream.readline()):
            raise EOFError("The archive ends within a header")
        lines.append(line)
    return b"".join(lines)


def _read_block(stream: BinaryIO, content_length: str) -> Iterator[bytes]:
    if not content_length.isdecimal():
        raise ValueError("A record has no valid Content-Length")
    remaining = int(content_length)
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise EOFError("The archive ends within a record")
        remaining -= len(chunk)
        yield chunk


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    parts = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per record of the normalised ``archives``, reading only their sidecar index files."""
    archive_uris = repartition_across_cores(
        archives.select("archive").dropna(), "archive"
    )
    return repartition_by_file_split(
        map_partitions(archive_uris, _read_index_entries, INDEX_SCHEMA), "archive"
    )


def _read_index_entries(batches: Batches) -> Iterator[tuple]:
    for (uri,) in iter_rows(batches):
        with _open_buffered(get_index_uri(uri)) as index_file:
            yield from (
                (
                    uri,
                    *map(json.loads(line).get, ["offset", "length", *_INDEXED_FIELDS]),
                )
                for line in index_file
            )


def fetch_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows, reading and decompressing only their gzip members.

    ``payload`` is the block without its HTTP header, and ``payload_digest`` is the digest the record
    declares. A revisit has no payload; its ``payload_bytes`` is the Content-Length in its HTTP header.
    """
    return map_partitions(
        entries.select("archive", "offset", "length"), _records, RECORD_SCHEMA
    )


def _records(batches: Batches) -> Iterator[tuple]:
    return (
        _parse_record(zlib.decompress(member, _GZIP_WBITS))
        for _, member in read_ranges(iter_rows(batches))
    )


def _parse_record(record: bytes) -> tuple:
    header = _read_header(io.BytesIO(record))
    fields = _parse_header_fields(header)
    http_header = b""
    payload = record[len(header) : -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    n_bytes = len(payload)
    if fields.get("warc-type") == "revisit":
        content_length = _parse_header_fields(http_header).get("content-length", "")
        n_bytes = int(content_length) if content_length.isdecimal() else None
        payload = None
    return (
        *map(
            fields.get,
            [*_INDEXED_FIELDS.values(), "warc-refers-to", "warc-payload-digest"],
        ),
        n_bytes,
        payload,
    )
