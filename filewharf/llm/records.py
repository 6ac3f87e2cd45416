"""Read and write token ids as length-delimited record files, each with an offset index for random access.

Records use the public TFRecord framing, with all integers little-endian::

    length (8 bytes) | masked CRC-32C of the length (4) | payload | masked CRC-32C of the payload (4)

Each payload is one document: its ``doc_id`` (8 bytes), a not-null flag for that id (1), the bytes per
token id (1), and the token ids. The index ``{file}.idx`` has three 8-byte integers per record: its byte
offset, its framed length, and the number of tokens that precede it in the file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filewharf.llm.tables import select_texts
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
from filewharf.llm.tokenizing import ID_TYPE, broadcast_encoder
from filewharf.operators.common import repartition_across_cores
from filewharf.sources.filesystem import read_bytes

MANIFEST_SCHEMA = "file STRING, n_records BIGINT, n_tokens BIGINT, n_bytes BIGINT"
INDEX_SCHEMA = "file STRING, offset BIGINT, length BIGINT, start BIGINT"
RECORD_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

# The reflected CRC-32C polynomial, and the constant that TFRecord adds to the rotated checksum.
_POLYNOMIAL, _MASK_DELTA = 0x82F63B78, 0xA282EAD8
_UINT32_MASK = 0xFFFFFFFF
_CRC_BLOCK_BYTES = 2048

_FRAME_HEADER = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_HEADER = struct.Struct("<q?B")
_INDEX_ENTRY = struct.Struct("<qqq")


@cache
def _build_crc_table() -> tuple[np.ndarray, np.ndarray]:
    """Return a flat lookup table of CRC contributions by block position and byte value, and its row offsets."""
    base_row = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        base_row = (base_row >> 1) ^ ((base_row & 1) * np.uint32(_POLYNOMIAL))
    rows = [base_row]
    while len(rows) < _CRC_BLOCK_BYTES:
        rows.append((rows[-1] >> 8) ^ base_row[rows[-1] & 0xFF])
    return np.concatenate(rows[::-1]), np.arange(_CRC_BLOCK_BYTES) * 256


def crc32c(data: bytes) -> int:
    """Compute the CRC-32C of ``data``. CRCs are linear, so each block takes a single vectorised lookup."""
    table, row_offsets = _build_crc_table()
    state = _UINT32_MASK
    for offset in range(0, len(data), _CRC_BLOCK_BYTES):
        block = data[offset : offset + _CRC_BLOCK_BYTES]
        # Carry the running CRC state forward by XORing it into the block's first four bytes.
        head = (int.from_bytes(block[:4], "little") ^ state).to_bytes(4, "little")
        indices = row_offsets[-len(block) :] + np.frombuffer(
            head + block[4:], np.uint8, len(block)
        )
        state = (state >> 8 * len(block)) ^ int(
            np.bitwise_xor.reduce(table.take(indices))
        )
    return state ^ _UINT32_MASK


def masked_crc(data: bytes) -> int:
    """Compute the masked CRC-32C. Rotating and adding a constant keeps it effective on data with embedded CRCs."""
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & _UINT32_MASK


@lru_cache(maxsize=1 << 14)
def _encode_frame_header(length: int) -> bytes:
    return _FRAME_HEADER.pack(length, masked_crc(length.to_bytes(8, "little")))


def encode_frame(payload: bytes) -> bytes:
    return (
        _encode_frame_header(len(payload))
        + payload
        + _CHECKSUM.pack(masked_crc(payload))
    )


def decode_frame(record: bytes) -> bytes:
    """Return the payload of a framed record. Raises ``ValueError`` if the length or either checksum is invalid."""
    payload = record[_FRAME_HEADER.size : -_CHECKSUM.size]
    if encode_frame(payload) != record:
        raise ValueError("The record's length or checksum is wrong")
    return payload


def _encode_payload(
    doc_id: int | None, ids: np.ndarray, end_id: int, bytes_per_token: int
) -> bytes:
    header = _DOCUMENT_HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_token)
    return (
        header
        + ids.astype(f"<u{bytes_per_token}").tobytes()
        + end_id.to_bytes(bytes_per_token, "little")
    )


def _decode_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, bytes_per_token = _DOCUMENT_HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_DOCUMENT_HEADER.size
    )


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each and write them to ``folder`` in ascending ``doc_id`` order.

    Returns the new export's manifest (see :func:`read_manifest`). Previous exports to the folder are left
    unchanged. Token ids use two bytes if the vocabulary fits, otherwise four.

    A null or empty text is encoded as just ``end_id``. Every row produces one record, regardless of text
    length. Null ids sort first, and ties on ``doc_id`` are broken by text. All other columns are dropped
    regardless of name, and empty input produces no files.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_records(batches: Batches) -> Iterator[tuple[bytes, int]]:
        bytes_per_token = (
            2 if max(encoder().vocabulary_size, end_id + 1) <= 1 << 16 else 4
        )
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder().encode(batch["text"])
            ):
                yield encode_frame(
                    _encode_payload(doc_id, ids, end_id, bytes_per_token)
                ), len(ids) + 1

    def write_partition(export_dir: str, batches: Batches) -> Iterator[tuple]:
        files = roll_files(
            encode_records(batches),
            lambda record: len(record[0]),
            file_bytes,
            export_dir,
            ".rec",
        )
        return (_write_file(uri, file_records) for uri, file_records in files)

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_export(
        docs.sparkSession,
        folder,
        "file",
        lambda export_dir: map_partitions(
            sorted_docs, partial(write_partition, export_dir), MANIFEST_SCHEMA
        ),
    )
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the latest complete export to ``folder``. Any session can read it from the folder alone.

    Each row has a ``file`` with its ``n_records``, ``n_tokens``, ``n_bytes`` and ``start`` (total tokens in preceding files).
    """
    manifest = read_export(spark, folder, "file")
    # An unpartitioned window is fine here: the manifest has one row per file, not per record.
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
    )


def _write_file(uri: str, records: Iterator[tuple[bytes, int]]) -> tuple:
    n_records = n_tokens = n_bytes = 0
    with new_file(get_index_uri(uri)) as index_file, new_file(uri) as data_file:
        for record, record_tokens in records:
            index_file.write(_INDEX_ENTRY.pack(n_bytes, len(record), n_tokens))
            data_file.write(record)
            n_records, n_tokens, n_bytes = (
                n_records + 1,
                n_tokens + record_tokens,
                n_bytes + len(record),
            )
    return uri, n_records, n_tokens, n_bytes


def read_index(manifest: DataFrame) -> DataFrame:
    """Return one row per record of the files in ``manifest``, with its location and global token offset."""
    return repartition_by_file_split(
        map_partitions(
            repartition_across_cores(manifest.select("file", "start"), "file"),
            _read_index_entries,
            INDEX_SCHEMA,
        ),
        "file",
    )


def _read_index_entries(batches: Batches) -> Iterator[tuple]:
    for uri, start in iter_rows(batches):
        for offset, length, token_offset in _INDEX_ENTRY.iter_unpack(
            read_bytes(get_index_uri(uri))
        ):
            yield uri, offset, length, start + token_offset


def fetch_records(entries: DataFrame) -> DataFrame:
    """Read the documents referenced by ``read_index`` rows, which may be filtered or shuffled first.

    ``ids`` holds little-endian uint32 token ids. A corrupt record fails the job, reporting its file and byte offset.
    """
    return map_partitions(
        entries.select("file", "offset", "length", "start"),
        _read_documents,
        RECORD_SCHEMA,
    )


def _read_documents(batches: Batches) -> Iterator[tuple]:
    for (uri, offset, _, start), record in read_ranges(iter_rows(batches)):
        try:
            doc_id, ids = _decode_payload(decode_frame(record))
        except ValueError as error:
            raise ValueError(f"{error}: {uri} at byte {offset}") from None
        yield doc_id, start, len(ids), ids.astype(ID_TYPE).tobytes()
