"""Tests for password strength estimation. All passwords are synthetic."""

import time
from functools import cache
from math import inf, log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filewharf.llm.guesses import (
    KEYBOARD_LAYOUTS,
    SEGMENT_BITS,
    PasswordStrengthEstimator,
    character_bits,
    total_bits,
)

WORDS = ["pass", "apple", "password", "word", "sail", "été"]
GUESSER = PasswordStrengthEstimator(WORDS)
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}


def word_bits(piece):
    lowered = "".join(char.lower() if char.isascii() else char for char in piece)
    n_uppercase = sum(a != b for a, b in zip(piece, lowered))
    for replacement in "il":
        decoded = "".join(
            {**LEET_SUBSTITUTIONS, "1": replacement, "!": replacement}.get(char, char)
            for char in lowered
        )
        if decoded in WORDS:
            n_substitutions = sum(a != b for a, b in zip(lowered, decoded))
            yield log2(WORDS.index(decoded) + 1) + n_substitutions + (
                min(n_uppercase, 1) if piece.isupper() else n_uppercase
            )


def date_bits(piece):
    years = {*map(str, range(1900, 2050))}
    days, months = (
        {f"{n:0{width}}" for n in range(1, max_value + 1) for width in (1, 2)}
        for max_value in (31, 12)
    )
    all_years = years | {f"{n:02}" for n in range(100)}
    if piece in years:
        yield log2(150)
    for i in range(1, len(piece)):
        for j in range(i + 1, len(piece)):
            trailing_fields = [
                field[1:] if field[0] in "./_-" else field
                for field in (piece[i:j], piece[j:])
            ]
            for order in [
                (days, months, all_years),
                (months, days, all_years),
                (all_years, months, days),
            ]:
                if all(
                    field in allowed
                    for field, allowed in zip([piece[:i], *trailing_fields], order)
                ):
                    yield log2(150 * 366) + (0 if piece.isdigit() else 2)


def walk_bits(piece):
    for layout in KEYBOARD_LAYOUTS:
        keys = [
            (y, row.index(key), shift)
            for key in piece
            for shift in (0, 1)
            for y, row in enumerate(layout[shift])
            if key in row.strip()
        ]
        steps = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(keys, keys[1:])]
        if len(keys) == len(piece) >= 3 and all(
            max(abs(y), abs(x), abs(x + y)) == 1 for y, x in steps
        ):
            shifts = [key[2] for key in keys]
            n_turns, n_shifts = (
                sum(a != b for a, b in zip([0, *sequence], sequence))
                for sequence in (steps, shifts)
            )
            yield log2(47 * len(piece) * 12**n_turns) + n_shifts


def repeat_bits(piece):
    period = next(
        size
        for size in range(1, len(piece) + 1)
        if piece[:size] * (len(piece) // size) == piece
    )
    if period < len(piece) and period <= 16:
        yield least_bits(piece[:period]) - SEGMENT_BITS + log2(len(piece) // period)


@cache
def least_bits(value):
    """Return the minimum cost in bits over all segmentations, scoring each segment with every pattern it matches."""
    costs = []
    for end in range(1, len(value) + 1):
        piece = value[:end]
        pattern_bits = (
            bits
            for scorer in (word_bits, date_bits, walk_bits, repeat_bits)
            for bits in scorer(piece)
        )
        min_bits = min(sum(map(character_bits, piece)), min(pattern_bits, default=inf))
        costs.append(SEGMENT_BITS + min_bits + least_bits(value[end:]))
    return min(costs, default=0)


PASSWORD_FRAGMENTS = [
    *WORDS,
    "P@55",
    "WORD",
    "5a11",
    "qwer",
    "ZAQ!",
    "cde",
    "1987",
    "3.12.",
    "04",
    "aa",
    "abab",
    "é",
    *"a1_x!",
]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=5).map("".join))
def test_cheapest_segmentation_matches_exhaustive_search(value):
    segments = GUESSER.cheapest(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert total_bits(segments) == pytest.approx(least_bits(value))


@pytest.mark.parametrize(
    "pieces",
    [
        {"P@ssw0rd": "word", "24.12.1987": "date", "zxcvbn": "walk"},
        {"aaaaaaa": "repeat", "apple": "word"},
        {"k9#Tq": "brute", "sailsailsail": "repeat"},
        {"klmnopq": "walk", "2024": "date"},
    ],
)
def test_detects_each_pattern_kind(pieces):
    value = "".join(pieces)
    assert {
        value[start:end]: kind for kind, start, end, _ in GUESSER.cheapest(value)
    } == pieces


def test_very_long_values_are_fully_segmented_in_linear_time():
    start_time = time.process_time()
    assert [segment[:3] for segment in GUESSER.cheapest("x" * 30_000 + "apple")] == [
        ("repeat", 0, 30_000),
        ("word", 30_000, 30_005),
    ]
    assert time.process_time() - start_time < 20
