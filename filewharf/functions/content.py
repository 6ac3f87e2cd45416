"""Size, checksum and format detection helpers for file contents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic bytes and end-of-file markers for each format.
PDF_HEADER = b"%PDF-"
PDF_EOF_MARKER = b"%%EOF"
PDF_EOF_SEARCH_BYTES = 1024
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_IEND_CHUNK = b"\x00\x00\x00\x00IEND\xae\x42\x60\x82"
JPEG_SIGNATURE = b"\xff\xd8\xff"
JPEG_EOI_MARKER = b"\xff\xd9"
HTML_PREFIXES = ("<!doctype html", "<html")


def byte_length(content: Column | str) -> Column:
    return F.octet_length(content).cast("bigint")


def sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)


def length_and_sha256(content: Column | str) -> tuple[Column, Column]:
    """Return the ``length`` and ``sha256`` columns that describe a file in receipts and logs."""
    return byte_length(content).alias("length"), sha256(content).alias("sha256")


def blob_sha(content: Column | str) -> Column:
    """Compute the blob hash reported by Git hosts: SHA-1 of ``blob {size}``, a NUL byte and the content."""
    header = F.concat(
        F.lit("blob "), F.octet_length(content).cast("string"), F.lit("\0")
    )
    return F.sha1(F.concat(header.cast("binary"), content))


def starts_with(content: Column | str, prefix: bytes) -> Column:
    return F.startswith(content, F.lit(prefix))


def detect_file_format(content: Column | str) -> Column:
    """Classify content as ``empty``, ``pdf``, ``png``, ``jpeg``, ``html`` or ``other`` from its magic bytes."""
    prefix = F.decode(
        F.substring(content, 1, max(map(len, HTML_PREFIXES))), "ISO-8859-1"
    )
    return (
        F.when(F.octet_length(content) == 0, "empty")
        .when(starts_with(content, PDF_HEADER), "pdf")
        .when(starts_with(content, PNG_SIGNATURE), "png")
        .when(starts_with(content, JPEG_SIGNATURE), "jpeg")
        .when(prefix.rlike(rf"(?i)\A(?:{'|'.join(HTML_PREFIXES)})"), "html")
        .otherwise("other")
    )


def is_truncated(content: Column | str, file_format: Column) -> Column:
    """Check whether the content is missing its format's end-of-file marker. False for formats without one."""
    tail = F.substring(content, -PDF_EOF_SEARCH_BYTES, PDF_EOF_SEARCH_BYTES)
    return ~(
        F.when(file_format == "pdf", F.contains(tail, F.lit(PDF_EOF_MARKER)))
        .when(file_format == "png", F.endswith(content, F.lit(PNG_IEND_CHUNK)))
        .when(file_format == "jpeg", F.endswith(content, F.lit(JPEG_EOI_MARKER)))
        .otherwise(True)
    )


def decompress_chunks(compressed: bytes, chunk_bytes: int = 1 << 16) -> Iterator[bytes]:
    """Decompress a zlib stream in bounded-size chunks. Raises ``zlib.error`` if it is corrupt or truncated."""
    decompressor = zlib.decompressobj()
    for start in range(0, len(compressed), chunk_bytes):
        unconsumed = compressed[start : start + chunk_bytes]
        while chunk := decompressor.decompress(unconsumed, chunk_bytes):
            unconsumed = decompressor.unconsumed_tail
            yield chunk
        if decompressor.eof:
            return
    raise zlib.error("The stream is cut off")


def read_uint_be(content: Column | str, offset: Column | int, size: int) -> Column:
    """Read a big-endian unsigned integer at a zero-based offset; null if it is missing or overflows an INT."""
    return F.conv(F.hex(F.substring(content, offset + 1, size)), 16, 10).try_cast("int")
