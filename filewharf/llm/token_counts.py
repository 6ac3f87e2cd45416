"""Count greedy WordPiece tokens in linear time, without materializing them.

The vocabulary is stored in a trie. On a mismatch, greedy matching would emit some pieces and continue
with the remaining suffix. Each node precomputes the number of emitted pieces and a failure link to the
node for that suffix, so no character is read twice. See Song et al., "Fast WordPiece Tokenization" (2021).
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from filewharf.llm.tables import select_texts
from filewharf.llm.tokenizing import read_vocabulary_file, slice_by_bytes
from filewharf.session import ship_package

CONTINUATION_PREFIX = "##"
TOKEN_COUNTS_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT"

# WordPiece models treat each Unicode punctuation mark and ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e"
_WORD = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _WITHIN_WORD, _NO_MATCH = 0, 1, -1
_SENTENCEPIECE_SPACE = "▁"


def read_word_pieces(path: str) -> list[str]:
    """Read the pieces from a vocabulary file, with continuation pieces prefixed by ``##``.

    A ``*.json`` file is a WordPiece model from the ``tokenizers`` library. In a SentencePiece ``*.model``,
    pieces with a leading space start a word, and single characters may appear in any position. Any other
    file has one piece per line.
    """
    content = read_vocabulary_file(path)
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(
                f"{path} does not mark continuing pieces with {CONTINUATION_PREFIX}"
            )
        return list(model["vocab"])
    if not path.endswith(".model"):
        return content.decode().split()
    model = SentencePieceProcessor(model_proto=content)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            stripped = piece.removeprefix(_SENTENCEPIECE_SPACE)
            if stripped != piece or len(stripped) == 1:
                pieces.add(stripped)
            if stripped == piece or len(stripped) == 1:
                pieces.add(CONTINUATION_PREFIX + stripped)
    return sorted(pieces - {""})


class WordPieceMatcher:
    """A WordPiece trie with failure links and the number of pieces emitted by each link (failure pops)."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._fail, self._pops = [_NO_MATCH] * len(self._edges), [0] * len(self._edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure_link = (
                    (_WITHIN_WORD, 1)
                    if node in terminal_nodes
                    else self._link_through(parent, character)
                )
                self._fail[node], self._pops[node] = failure_link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node, characters = (
            (_WITHIN_WORD, piece[len(CONTINUATION_PREFIX) :])
            if is_continuation
            else (_WORD_START, piece)
        )
        for character in characters:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link_through(self, parent: int, character: str) -> tuple[int, int]:
        """Follow the parent's failure links until a node has a transition for ``character``."""
        node = self._fail[parent]
        pops = self._pops[parent]
        while node != _NO_MATCH and character not in self._edges[node]:
            node, pops = self._fail[node], pops + self._pops[node]
        return (
            (_NO_MATCH, 0)
            if node == _NO_MATCH
            else (self._edges[node][character], pops)
        )

    def count(self, word: str) -> int | None:
        """Return the number of pieces in ``word``, or None if greedy matching cannot tokenize it."""
        edges = self._edges
        fail = self._fail
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, n_pieces = fail[node], n_pieces + pops[node]
                if node == _NO_MATCH:
                    return None
            node = next_node
        while node > _WITHIN_WORD:
            node, n_pieces = fail[node], n_pieces + pops[node]
        return None if node == _NO_MATCH else n_pieces

    def tally(self, text: str) -> tuple[int, int, int]:
        """Return the word, token and unknown word counts for ``text``. An unknown word counts as one token."""
        counts = [self.count(word) for word in _WORD.findall(text)]
        n_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + n_unknown, n_unknown


def _count_text_tokens(matcher: WordPieceMatcher, texts: pa.Array) -> np.ndarray:
    """Return ``tally`` for each text as a (3, n) array, matching each distinct whitespace-delimited segment once."""
    segments = pc.ascii_split_whitespace(texts)
    encoded = segments.values.dictionary_encode()
    segment_counts = np.fromiter(
        map(matcher.tally, encoded.dictionary.to_pylist()), np.dtype((np.int64, 3))
    )
    # Even an empty text has one empty segment, so reduceat never receives an empty range.
    starts = segments.offsets.to_numpy()[:-1]
    indices = encoded.indices.to_numpy()
    return np.array(
        [np.add.reduceat(column.take(indices), starts) for column in segment_counts.T]
    )


def count_word_pieces(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``n_words``, ``n_tokens`` and ``n_unknown`` for each row of ``docs``, using the vocabulary ``pieces``.

    Words are split on whitespace and punctuation. Matching is case-sensitive and word length is unlimited.
    A word that cannot be tokenized with the vocabulary counts as one unknown token.

    A null or empty text produces zero counts. Duplicate rows and rows with a null id are counted normally.
    Input columns other than ``doc_id`` are dropped regardless of name, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        WordPieceMatcher(pieces)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = np.hstack(
                [
                    _count_text_tokens(broadcast_matcher.value, texts)
                    for texts in slice_by_bytes(batch["text"])
                ]
            )
            yield pa.record_batch(
                [batch["doc_id"], *counts],
                ["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    return select_texts(docs).mapInArrow(count_partition, TOKEN_COUNTS_SCHEMA)
