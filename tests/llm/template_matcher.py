"""Synthetic tokenized questions and a brute-force reference matcher that checks every item at every text offset."""

from collections import Counter

PERSON_NAMES = ["Tom", "Li", "Éva", "Mary Ann", "Jean-Luc", "Bo", "Ana Maria Cruz"]
NUMBERS = ["1", "2", "3", "40", "1,200.5", "seven", "twenty-one", "two hundred"]
UNITS = [["mile", "miles"], ["km", "kilometres"], ["hour", "hours"], ["foot", "feet"]]
FILLER_WORDS = "buys sells has gives walks more than red pens plums each and to of with how many left".split()

WINDOW, MIN_WORDS, MAX_SHARING = 8, 13, 2


def generate_template(rng, length):
    """Generate a random template of literal words and non-adjacent (kind, variable index) slots."""
    template = []
    while len(template) < length:
        is_slot = rng.random() < 0.5 and (not template or isinstance(template[-1], str))
        kind = rng.choice(["name", "number", "unit"])
        template.append(
            (kind, rng.randrange(2)) if is_slot else rng.choice(FILLER_WORDS)
        )
    return template


def fill(rng, template, slips=0.0):
    """Fill the slots with random values. Each slot takes the other variable's value with probability ``slips``."""
    values = {
        "name": [[name] for name in rng.sample(PERSON_NAMES, 2)],
        "number": [[number] for number in rng.choices(NUMBERS, k=2)],
        "unit": rng.sample(UNITS, 2),
    }
    return [
        (
            token
            if isinstance(token, str)
            else rng.choice(values[token[0]][token[1] ^ (rng.random() < slips)])
        )
        for token in template
    ]


def _read(tokens, as_template):
    """Parse tokens into one (symbol, value, word indices) tuple per position."""
    positions, n_words = [], 0
    for token in tokens:
        words = token.lower().replace("-", " ").split()
        unit = next((spellings[0] for spellings in UNITS if token in spellings), None)
        kind = (
            "<name>"
            if token in PERSON_NAMES
            else "<number>" if token in NUMBERS else "<unit>" if unit else token
        )
        if as_template:
            positions.append(
                (kind, unit or token, range(n_words, n_words + len(words)))
            )
        else:
            positions += [(word, word, [n]) for n, word in enumerate(words, n_words)]
        n_words += len(words)
    return positions


def _symbol_ngrams(positions, length):
    return [
        tuple(symbol for symbol, *_ in positions[i : i + length])
        for i in range(len(positions) - length + 1)
    ]


def _match_passage(item, text, offset, starts, length):
    """Return the word indices a passage covers and those it matches, or two empty sets if it is rejected."""
    indices = sorted({start + n for start in starts for n in range(length)})
    bindings = {"<name>": {}, "<unit>": {}}
    last_numbers = {}
    mismatched = set()
    for i in indices:
        (kind, item_value, item_words), (_, text_value, text_words) = (
            item[i],
            text[i + offset],
        )
        if kind == "<number>":
            mismatched |= (
                {item_words[0]}
                if last_numbers.get(item_value, text_value) != text_value
                else set()
            )
            last_numbers[item_value] = text_value
        elif kind in bindings and not (i in (0, len(item) - 1) and len(text_words) > 1):
            if bindings[kind].setdefault(item_value, text_value) != text_value:
                return set(), set()
    n_literals = sum(not item[i][0].startswith("<") for i in indices)
    if (
        len(set(bindings["<name>"].values())) < len(bindings["<name>"])
        or 2 * (n_literals + 1) < length
    ):
        return set(), set()
    covered = {word for i in indices for word in item[i][2]}
    return covered, covered - mismatched


def find_leaks_brute_force(texts, items):
    """Return (text index, item index, matched word count, reparameterised) rows. Items need at least six tokens."""
    parsed = {
        (n, mode): _read(item, mode)
        for n, item in enumerate(items)
        if items.index(item) == n
        for mode in (0, 1)
    }
    windows = {
        key: _symbol_ngrams(positions, min(WINDOW, len(positions)))
        for key, positions in parsed.items()
    }
    distinct_forms = {(mode, tuple(ngrams)) for (_, mode), ngrams in windows.items()}
    n_sharing = Counter(
        (mode, window) for mode, ngrams in distinct_forms for window in set(ngrams)
    )
    representatives, shared_words = {}, {}
    for (n, mode), ngrams in windows.items():
        values = [
            value for kind, value, _ in parsed[n, mode] if kind in ("<name>", "<unit>")
        ]
        representatives.setdefault(
            (mode, tuple(ngrams), tuple(map(values.index, values))), (n, mode)
        )
        spans = [
            parsed[n, mode][i : i + len(ngram)]
            for i, ngram in enumerate(ngrams)
            if n_sharing[mode, ngram] > MAX_SHARING
        ]
        shared_words[n, mode] = {
            word for span in spans for *_, words in span for word in words
        }

    def match_item(text, text_windows, n, mode):
        item_ngrams = windows[n, mode]
        covered = set()
        matched = set()
        counts = [n_sharing[mode, window] for window in item_ngrams]
        text_ngrams = text_windows[len(item_ngrams[0])]
        for offset in (
            range(-len(item_ngrams), len(text))
            if (n, mode) in representatives.values()
            else ()
        ):
            starts = [
                i
                for i, window in enumerate(item_ngrams)
                if text_ngrams.get(i + offset) == window
            ]
            if any(
                counts[i] <= MAX_SHARING or i == counts.index(min(counts))
                for i in starts
            ):
                passage_match = _match_passage(
                    parsed[n, mode], text, offset, starts, len(item_ngrams[0])
                )
                covered = covered | passage_match[0]
                matched = matched | passage_match[1]
        return covered, matched

    def is_specific(words, specific_words, all_words):
        return (
            len(words & specific_words) >= min(len(specific_words), WINDOW)
            if specific_words
            else words == all_words
        )

    leaks = []
    for text_index, tokens in enumerate(texts):
        text_by_mode = [_read(tokens, mode) for mode in (0, 1)]
        windows_by_mode = [
            {
                length: dict(enumerate(_symbol_ngrams(text, length)))
                for length in (6, 7, 8)
            }
            for text in text_by_mode
        ]
        for n in {n for n, _ in parsed}:
            (verbatim, _), (covered, matched) = (
                match_item(text_by_mode[mode], windows_by_mode[mode], n, mode)
                for mode in (0, 1)
            )
            covered, matched, all_words = (
                covered | verbatim,
                matched | verbatim,
                set(range(len(parsed[n, 0]))),
            )
            specific_words = all_words - shared_words[n, 0]
            if len(matched) >= MIN_WORDS or covered == all_words:
                if is_specific(verbatim, specific_words, all_words) or is_specific(
                    covered, specific_words - shared_words[n, 1], all_words
                ):
                    leaks.append((text_index, n, len(matched), verbatim != covered))
    return leaks
