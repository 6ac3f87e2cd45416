"""Estimate password strength as the guesses needed by an attacker who tries the likeliest patterns first.

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Guess
counts multiply across segments, so their logarithms (bits) add up, and dynamic programming finds the
minimum-cost segmentation in linear time. See Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf, log2
from typing import NamedTuple

SEGMENT_KINDS = ("word", "date", "repeat", "walk", "brute")
# Per-segment overhead, because the attacker must also guess each segment's kind.
SEGMENT_BITS = log2(len(SEGMENT_KINDS))
# Length bounds for a word or walk, and the maximum length of a repeated unit. Longer matches span several segments.
MIN_LENGTH, MAX_LENGTH, MAX_UNIT = 3, 32, 16

# Unshifted and shifted rows of a US keyboard, plus the alphabet modeled as a single-row keyboard.
KEYBOARD_LAYOUTS = [
    (
        ["`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"],
        ["~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?"],
    ),
    ([string.ascii_lowercase], [string.ascii_uppercase]),
]
# (row, column) offsets from a key to its adjacent keys.
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Leetspeak translation tables. There are two because 1 and ! can mean either "i" or "l".
LEET_TRANSLATIONS = [
    str.maketrans("4@3105$7!", f"aae{letter}osst{letter}") for letter in "il"
]

_N_KEYS = 47
_N_YEARS = 150
_N_DAYS = 366
_N_SEPARATORS = 4
_YEAR = "(?:19[0-9]{2}|20[0-4][0-9])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_ANY_YEAR = f"(?:{_YEAR}|[0-9]{{2}})"
_SEPARATOR = "[./_-]?"
_DATE_ORDERS = [
    (_DAY, _MONTH, _ANY_YEAR),
    (_MONTH, _DAY, _ANY_YEAR),
    (_ANY_YEAR, _MONTH, _DAY),
]
_DATE = re.compile("|".join([f"({_YEAR})", *map(_SEPARATOR.join, _DATE_ORDERS)]))
_DATE_LIKE = re.compile("[0-9][0-9./_-]{3,9}")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_KEY_POSITIONS = [
    {
        key: (row, column, is_shifted)
        for is_shifted, rows in enumerate(keyboard)
        for row, keys in enumerate(rows)
        for column, key in enumerate(keys)
        if key != " "
    }
    for keyboard in KEYBOARD_LAYOUTS
]


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def total_bits(segments: Iterable[Segment]) -> float:
    return sum(SEGMENT_BITS + segment.bits for segment in segments)


def character_bits(character: str) -> float:
    """Return the bits needed to brute-force the character's class: digit, single-case letter, symbol or non-ASCII."""
    return log2(
        100
        if not character.isascii()
        else 10 if character.isdigit() else 26 if character.isalpha() else 33
    )


class PasswordStrengthEstimator:
    """Estimate password strength against a dictionary of lowercase ``words``, ordered most likely first."""

    def __init__(self, words: Iterable[str]):
        self._ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
        self._sorted = sorted(self._ranks)

    def cheapest(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``. Ties go to the first one found."""
        lowercased = value.translate(_LOWER)
        variants = list(
            dict.fromkeys([lowercased, *map(lowercased.translate, LEET_TRANSLATIONS)])
        )
        min_bits = [0.0] + [inf] * len(value)
        backpointers = [None] * (len(value) + 1)
        run_ends = [0] * (MAX_UNIT + 1)
        unit_bits_cache = {}
        brute_force = Segment("brute", 0, 0, 0.0)
        for start, character in enumerate(value):
            # A character costs the same in any brute-force span, so only the cheapest open span needs tracking.
            if min_bits[start] < min_bits[brute_force.start] + brute_force.bits:
                brute_force = Segment("brute", start, start, 0.0)
            brute_force = Segment(
                "brute",
                brute_force.start,
                start + 1,
                brute_force.bits + character_bits(character),
            )
            words = (
                word
                for variant in variants
                for word in self._words(value, variant, start)
            )
            repeats = self._repeats(value, start, run_ends, unit_bits_cache)
            for segment in chain(
                [brute_force],
                words,
                _match_dates(value, start),
                _match_keyboard_walks(value, start),
                repeats,
            ):
                if (
                    bits := min_bits[segment.start] + SEGMENT_BITS + segment.bits
                ) < min_bits[segment.end]:
                    min_bits[segment.end], backpointers[segment.end] = bits, segment

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def _words(self, value: str, variant: str, start: int) -> Iterator[Segment]:
        """Yield dictionary matches at ``start``.

        A match costs log2 of its rank, plus one bit per leetspeak substitution and one per uppercase
        letter. An all-uppercase word adds a single bit for case.
        """
        for end in range(start + MIN_LENGTH, min(start + MAX_LENGTH, len(value)) + 1):
            word, original = variant[start:end], value[start:end]
            index = bisect_left(self._sorted, word)
            if index == len(self._sorted) or not self._sorted[index].startswith(word):
                return
            if word in self._ranks:
                n_uppercase = sum(
                    character in string.ascii_uppercase for character in original
                )
                n_substitutions = sum(map(str.__ne__, original, word)) - n_uppercase
                case_bits = min(n_uppercase, 1) if original.isupper() else n_uppercase
                yield Segment(
                    "word",
                    start,
                    end,
                    log2(self._ranks[word]) + n_substitutions + case_bits,
                )

    def _repeats(
        self,
        value: str,
        start: int,
        run_ends: list[int],
        unit_bits_cache: dict[str, float],
    ) -> Iterator[Segment]:
        """Yield repeat matches at ``start``, each costing the bits of its unit plus log2 of its count.

        ``run_ends`` caches the end offset of the last run found for each period.
        """
        for period in range(1, min(MAX_UNIT, (len(value) - start) // 2) + 1):
            unit = value[start : start + period]
            if (
                not value.startswith(unit, start + period)
                or (unit + unit).find(unit, 1) < period
            ):
                continue
            end = max(run_ends[period], start + 2 * period)
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            run_ends[period] = end
            if unit not in unit_bits_cache:
                unit_bits_cache[unit] = total_bits(self.cheapest(unit)) - SEGMENT_BITS
            # Ending a repeat early only lowers the cost if the next segment extends past the end of the run.
            max_count = (end - start) // period
            for count in range(max(2, max_count - MAX_LENGTH // period), max_count + 1):
                yield Segment(
                    "repeat",
                    start,
                    start + count * period,
                    unit_bits_cache[unit] + log2(count),
                )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    """Yield date matches at ``start``: either a year alone or a full date."""
    if candidate := _DATE_LIKE.match(value, start):
        for end in range(start + 4, candidate.end() + 1):
            if date_match := _DATE.fullmatch(value, start, end):
                n_days = 1 if date_match[1] else _N_DAYS
                yield Segment(
                    "date",
                    start,
                    end,
                    log2(
                        _N_YEARS
                        * n_days
                        * (1 if date_match[0].isdigit() else _N_SEPARATORS)
                    ),
                )


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walk matches at ``start``.

    The cost covers the first key, the length, the direction and position of each turn, and each shift toggle.
    """
    for key_positions in _KEY_POSITIONS:
        if not (position := key_positions.get(value[start])):
            continue
        bits = log2(_N_KEYS) + position[2]
        direction = None
        for length, key in enumerate(value[start + 1 : start + MAX_LENGTH], 2):
            next_position = key_positions.get(key, position)
            if (
                offset := (
                    next_position[0] - position[0],
                    next_position[1] - position[1],
                )
            ) not in ADJACENT_KEY_OFFSETS:
                break
            bits += (offset != direction) * log2(2 * len(ADJACENT_KEY_OFFSETS)) + (
                next_position[2] != position[2]
            )
            position, direction = next_position, offset
            if length >= MIN_LENGTH:
                yield Segment("walk", start, start + length, bits + log2(length))
