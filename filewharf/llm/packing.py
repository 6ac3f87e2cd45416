"""Pack tokenized documents into fixed-length sequences using the minimum bin slack heuristic.

Each sequence starts with the longest buffered chunk. A bitset subset-sum over the remaining chunk
lengths then selects the chunks that fill it closest to capacity. Each task packs its own rows from
a bounded pool, so token ids are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filewharf.llm.tables import select_texts
from filewharf.llm.tasks import Batches, map_partitions
from filewharf.llm.tokenizing import ID_TYPE, broadcast_encoder

SEQUENCE_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, ids BINARY,
    pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"""


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Return how many chunks of each length to use to get closest to ``target`` without exceeding it.

    ``length_counts`` yields (length, count) in order of preference and is consumed only until an exact
    fit is found. Each count is split into groups of 1, 2, 4, ... chunks, which can sum to any smaller count.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, target // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & target_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, previous_reachable in reversed(steps):
        if not previous_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _ChunkPool:
    """A buffer of chunks that have not been packed yet, indexed by length."""

    def __init__(self):
        self.n_tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[DocumentChunk]] = {}

    def add(self, chunk: DocumentChunk) -> None:
        length = len(chunk.ids)
        if length not in self._pieces:
            insort(self._lengths, length)
        self._pieces.setdefault(length, []).append(chunk)
        self.n_tokens += length

    def fill(self, capacity: int, max_padding: int) -> list[DocumentChunk]:
        """Remove and return the chunks for one sequence."""
        chunks = [self._take(self._lengths[-1])]
        remaining = capacity - len(chunks[0].ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, remaining)]
        )
        for length in solve_subset_sum(
            ((length, len(self._pieces[length])) for length in candidate_lengths),
            remaining,
        ).elements():
            chunks.append(self._take(length))
            remaining -= length
        if remaining > max_padding and self._lengths:
            head, tail = self._take(self._lengths[-1]).cut(remaining)
            chunks.append(head)
            self.add(tail)
        return chunks

    def _take(self, length: int) -> DocumentChunk:
        chunk = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.n_tokens -= length
        return chunk


def fill_sequences(
    documents: Iterable[DocumentChunk],
    capacity: int,
    max_padding: int,
    pool_tokens: int,
) -> Iterator[list[DocumentChunk]]:
    """Yield the chunks of each sequence. Only the last sequence may need more than ``max_padding`` padding."""
    pool = _ChunkPool()
    for chunk in documents:
        while len(chunk.ids) > capacity:
            head, chunk = chunk.cut(capacity)
            yield [head]
        # Copy the remainder so that buffering it does not keep the whole document in memory.
        pool.add(chunk._replace(ids=chunk.ids.copy()) if chunk.start else chunk)
        while pool.n_tokens > max(pool_tokens, capacity):
            yield pool.fill(capacity, max_padding)
    while pool.n_tokens:
        yield pool.fill(capacity, max_padding)


def _build_sequence_row(
    sequence_id: int, chunks: list[DocumentChunk], capacity: int, pad_id: int
) -> tuple:
    ids = np.full(capacity, pad_id, ID_TYPE)
    chunk_metadata = []
    offset = 0
    for chunk in chunks:
        ids[offset : offset + len(chunk.ids)] = chunk.ids
        chunk_metadata.append(
            (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
        )
        offset += len(chunk.ids)
    is_power_of_two = offset.bit_count() == 1
    return (
        sequence_id,
        offset,
        ids[: offset if is_power_of_two else capacity].tobytes(),
        chunk_metadata,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    max_padding: int = 16,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each and pack them. Returns one row per sequence.

    ``ids`` holds little-endian uint32 token ids: ``n_tokens`` real tokens, padded with ``pad_id`` to
    ``capacity`` unless ``n_tokens`` is a power of two. ``pieces`` records the source of each chunk.
    Sequence ids are unique but not consecutive.

    A document is split if it is longer than a sequence, or to close a gap of more than ``max_padding``
    that no buffered chunks can fill. ``pool_tokens`` limits the number of tokens buffered per task.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Chunks of equal length are used in LIFO order. All other columns are dropped
    regardless of name, and empty input produces no sequences.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_documents(batches: Batches) -> Iterator[DocumentChunk]:
        end_token = np.array([end_id], ID_TYPE)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder().encode(batch["text"])
            ):
                yield DocumentChunk(
                    doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token])
                )

    def pack_partitions(batches: Batches) -> Iterator[tuple]:
        for partition_id, partition_batches in groupby(
            filter(len, batches), lambda batch: batch["partition"][0].as_py()
        ):
            sequences = fill_sequences(
                tokenize_documents(partition_batches),
                capacity,
                max_padding,
                pool_tokens,
            )
            for sequence_id, chunks in enumerate(sequences, partition_id << 32):
                yield _build_sequence_row(sequence_id, chunks, capacity, pad_id)

    # Derive sequence ids from the input partition, not the task: one task packs several if the result is coalesced.
    return map_partitions(
        select_texts(docs).withColumn("partition", F.spark_partition_id()),
        pack_partitions,
        SEQUENCE_SCHEMA,
    )


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per chunk, with the CRC-32 of its token ids as stored."""
    ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
