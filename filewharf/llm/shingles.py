"""Task-local parts of the Jaccard similarity join: shingle sets, signatures and pair matching within a tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

BAND_MASK = 63

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their ``n_words``-word shingle sets is at least ``threshold``."""

    n_words: int
    threshold: Fraction

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def shingle_set(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles. A text shorter than ``n_words`` is one shingle."""
        # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
        )
        width = min(self.n_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def holds(self, n_shared, total_size):
        """Return whether two sets with combined size ``total_size`` and ``n_shared`` shared shingles match."""
        return (
            n_shared * self.threshold.denominator
            >= (total_size - n_shared) * self.threshold.numerator
        )

    def max_difference(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of ``size`` and any matching set."""
        return size * self.threshold.denominator // self.threshold.numerator - size

    def n_spare(self, band: int) -> int:
        """Return how many extra keys matching sets share in their size band, beyond the one needed to pair them."""
        return (self.max_difference(1 << band) + 3) // 6

    def tile_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys, of which matching sets share more than ``n_spare``. The low bits encode the size band.

        Band b covers pairs whose larger set has a size of bit length b. It partitions the hash range
        into more buckets than such sets can differ in, and each key summarizes all shingles in one
        bucket. If two sets differ in at most d shingles, the k largest buckets on which they agree
        are among the d + k largest buckets of both.
        """
        size, keys = len(shingles), []
        if not size:
            return np.empty(0, np.int64)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
        for band in range(
            size.bit_length(), (size + self.max_difference(size)).bit_length() + 1
        ):
            n_keys = self.max_difference(size) + self.n_spare(band) + 1
            n_buckets = self.max_difference(1 << band) + 2 * self.n_spare(band) + 2
            bounds = np.searchsorted(
                (shingles >> 32) * n_buckets >> 32,
                np.arange(n_buckets + 1, dtype=np.uint64),
            )
            top_buckets = np.argsort(bounds[:-1] - bounds[1:], kind="stable")[:n_keys]
            bucket_hashes = (
                prefix_sums[bounds[top_buckets + 1]]
                - prefix_sums[bounds[top_buckets]]
                + top_buckets.astype(np.uint64) * _HASH_MULTIPLIER
            )
            keys.append(bucket_hashes.view(np.int64) & ~BAND_MASK | band)
        return np.concatenate(keys)


def build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a parity bitmap. Each shingle flips one bit, so Hamming distance lower-bounds the symmetric difference."""
    flip_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    return int(
        np.count_nonzero(
            larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
        )
    )


class Tile:
    """A bounded group of texts to compare pairwise, given as (doc_id, label, side, text) tuples.

    Side 0 is self-joined, and side 1 is compared with side -1. Texts with the same label are
    already in the same connected component and are not compared.
    """

    def __init__(self, members: Iterable[tuple], similarity: JaccardSimilarity):
        shingled = [
            (similarity.shingle_set(text), *metadata)
            for *metadata, text in dict.fromkeys(members)
        ]
        self._sets, self._doc_ids, labels, sides = zip(
            *sorted(shingled, key=lambda member: len(member[0]))
        )
        self._similarity = similarity
        self._labels = np.array(labels)
        self._sides = np.array(sides)
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        n_bits = 64 * (int(self._sizes[-1]) // 32 + 2)
        self._bitmaps = np.array(
            [build_bitmap(shingles, n_bits) for shingles in self._sets]
        )

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matching pair as (smaller id, larger id, intersection size, union size)."""
        for probe, candidate, n_shared in self._verified():
            doc_ids = sorted([self._doc_ids[probe], self._doc_ids[candidate]])
            yield *doc_ids, n_shared, int(
                self._sizes[probe] + self._sizes[candidate]
            ) - n_shared

    def merged_labels(self) -> set[tuple[int, int]]:
        """Merge connected labels into their minimum and return (old, new) for each label that changed.

        Already connected pairs are skipped, so few set intersections are needed.
        """
        original_labels = self._labels.tolist()
        for probe, candidate, _ in self._verified():
            min_label, max_label = sorted(self._labels[[probe, candidate]])
            self._labels[self._labels == max_label] = min_label
        return {
            (old, new)
            for old, new in zip(original_labels, self._labels.tolist())
            if old != new
        }

    def _verified(self) -> Iterator[tuple[int, int, int]]:
        sizes = self._sizes
        labels = self._labels
        sides = self._sides
        meets_threshold = self._similarity.holds
        threshold = self._similarity.threshold
        candidate_starts = np.searchsorted(
            sizes * threshold.denominator, np.maximum(sizes * threshold.numerator, 1)
        )
        for probe in np.flatnonzero(candidate_starts < np.arange(len(sizes))):
            window = slice(candidate_starts[probe], probe)
            candidates = window.start + np.flatnonzero(
                (labels[window] != labels[probe]) & (sides[window] == -sides[probe])
            )
            total_sizes = sizes[candidates] + sizes[probe]
            hamming_distances = np.bitwise_count(
                self._bitmaps[candidates] ^ self._bitmaps[probe]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                meets_threshold((total_sizes - hamming_distances) // 2, total_sizes)
            ]
            while len(candidates):
                candidate = candidates[-1]
                candidates = candidates[:-1]
                n_shared = intersection_size(self._sets[candidate], self._sets[probe])
                if meets_threshold(n_shared, sizes[candidate] + sizes[probe]):
                    yield probe, candidate, n_shared
                    candidates = candidates[labels[candidates] != labels[probe]]
