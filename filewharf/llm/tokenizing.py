"""Encode texts to token ids using a tokenizer file in the ``tokenizers`` library format.

The library spends most of its time re-encoding repeated words. Texts are therefore split at
boundaries that no token spans, only uncached words are tokenized, and the ids are reassembled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from filewharf.session import ship_package
from filewharf.sources.filesystem import read_bytes

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 8 << 20
# Encoding a text uses about 20x its size in memory.
_ENCODE_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20
_WORDS_PER_BATCH = 8192
_WORDS_PER_CALL = 128
_SEPARATOR = " ~"
_END_OF_WORD = -1

# Final UTF-8 bytes of the non-ASCII characters that are, or used to be, classified as whitespace.
_WHITESPACE_FINAL_BYTES = {*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary_file(path: str) -> bytes:
    """Read a file from a URI, or from a local path on the machine that submits the job."""
    return read_bytes(path if ":/" in path else f"file:{os.path.abspath(path)}")


def get_special_tokens(tokenizer_file: str) -> list[str]:
    """Return the strings that the tokenizer encodes as control tokens wherever they appear in a text."""
    added_tokens = json.loads(read_vocabulary_file(tokenizer_file))["added_tokens"]
    return [token["content"] for token in added_tokens if token["special"]]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a function that tasks call to get their worker's cached encoder."""
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_vocabulary_file(tokenizer_file))
    return lambda: _load_encoder(definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> Encoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_buffer(definition))


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield contiguous, similarly sized slices of up to roughly ``max_bytes``, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    if len(end_offsets):
        n_slices = int(end_offsets[-1]) // max_bytes + 1
        split_points = np.searchsorted(
            end_offsets, np.arange(1, n_slices) * (end_offsets[-1] // n_slices)
        )
        bounds = np.unique([0, *split_points, len(end_offsets)])
        yield from (texts[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table that marks which pairs of adjacent bytes have a word boundary between them."""
    is_boundary = np.zeros((256, 256), bool)
    visible_bytes = [
        *range(0x21, 0x7F),
        *(set(range(0x80, 0xC0)) - _WHITESPACE_FINAL_BYTES),
    ]
    letter_bytes = [byte for byte in range(0x80) if chr(byte).isalpha()]
    is_boundary[np.ix_(visible_bytes, list(b" \n"))] = True
    is_boundary[np.ix_(letter_bytes, list(b'!"#$%&)*,.:;?'))] = True
    return is_boundary


def _get_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and each text's offsets into that view."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, using a word cache.

    Falls back to encoding whole texts if a probe shows that tokens can span word boundaries.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._breaks = _build_word_boundary_table()
        self._id_lists = pa.large_list(
            pa.uint16()
            if max(tokenizer.get_vocab().values()) < 1 << 16
            else pa.uint32()
        )
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], self._id_lists
        )
        self._separator_ids = self._library_ids(_SEPARATOR)
        boundary_pairs = (
            chr(before) + chr(after)
            for before, after in np.argwhere(self._breaks[:0x80])
        )
        probe_text = " ".join(
            f"the{pair}com {pair}{pair[1]}" for pair in boundary_pairs
        )
        probe_ids = next(self.encode(pa.array([probe_text]))).tolist()
        if probe_ids != self._library_ids(probe_text) or self._ids != self._one_by_one(
            self._words.to_pylist()
        ):
            self._breaks[:] = False
            self._words, self._ids = self._words[:0], self._ids[:0]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        for batch in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            words, first_word_indices = self._split(batch.cast(pa.large_string()))
            dict_encoded = words.dictionary_encode()
            id_lists = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            ids = id_lists.values.to_numpy().astype(ID_TYPE)
            yield from np.split(
                ids, id_lists.offsets.to_numpy()[first_word_indices[1:]]
            )
        pa.default_memory_pool().release_unused()

    def _split(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, with leading whitespace, and the index of each text's first word."""
        data, offsets = _get_bytes_and_offsets(texts)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._breaks.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return words, np.searchsorted(starts, offsets[:-1])

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Arrow rehashes the second argument on every call, so it has to be the smaller array.
        query_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            query_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        is_joinable = self._are_joinable(words)
        joinable = np.flatnonzero(is_miss & is_joinable)
        unjoinable = np.flatnonzero(is_miss & ~is_joinable)
        new_ids = [
            tokenize(words.take(indices[start : start + _WORDS_PER_BATCH]).to_pylist())
            for indices, tokenize in (
                (joinable, self._joined),
                (unjoinable, self._one_by_one),
            )
            for start in range(0, len(indices), _WORDS_PER_BATCH)
        ]
        misses = np.concatenate([joinable, unjoinable])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words.take(misses)]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _are_joinable(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return a mask of the ``words`` that have a word boundary on both sides when placed between separators."""
        data, offsets = _get_bytes_and_offsets(words)
        joinable = (offsets[:-1] < offsets[1:]) & (len(self._separator_ids) == 1)
        first = data[offsets[:-1][joinable]]
        last = data[offsets[1:][joinable] - 1]
        joinable[joinable.copy()] = (
            self._breaks[ord(_SEPARATOR[-1]), first]
            & self._breaks[last, ord(_SEPARATOR[0])]
        )
        return joinable

    def _joined(self, words: list[str]) -> pa.Array:
        """Tokenize ``words`` in joined batches to amortize call overhead, then split the ids on the separator id."""
        delimited_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = np.fromiter(
                self._library_ids(_SEPARATOR.join(batch) + _SEPARATOR), np.int64
            )
            is_separator = batch_ids == self._separator_ids[0]
            if np.count_nonzero(is_separator) == len(batch):
                delimited_ids.append(np.where(is_separator, _END_OF_WORD, batch_ids))
            else:
                # A word's own ids include the separator id, so tokenize each word separately.
                delimited_ids += (
                    [*self._library_ids(word), _END_OF_WORD] for word in batch
                )
        ids = np.concatenate(delimited_ids)
        offsets = np.append(
            0, np.flatnonzero(ids == _END_OF_WORD) - np.arange(len(words))
        )
        return pa.LargeListArray.from_arrays(offsets, ids[ids != _END_OF_WORD]).cast(
            self._id_lists
        )

    def _one_by_one(self, words: list[str]) -> pa.Array:
        return pa.array(list(map(self._library_ids, words)), self._id_lists)

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
