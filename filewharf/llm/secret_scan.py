"""Detect secrets in documents using regex patterns and strength estimates for values in credential contexts.

The text after ``password:`` is usually an ordinary word, a mask or a placeholder. These are trivial to
guess, so a value is reported as a credential only if its minimum-cost segmentation has enough entropy.
The attack dictionary is ranked by corpus frequency, so it covers whichever languages the corpus contains.
Texts are scanned within their input partitions; only word counts are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filewharf.llm.guesses import (
    MAX_LENGTH,
    MIN_LENGTH,
    PasswordStrengthEstimator,
    Segment,
    total_bits,
)
from filewharf.llm.tables import select_texts
from filewharf.llm.tasks import Batches, map_partitions, iter_rows
from filewharf.llm.terms import count_terms
from filewharf.session import materialize

# Secrets with a recognizable format: kind -> (regex that captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]{14,})", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
CREDENTIAL = "credential"
SECRET_KINDS = [*SECRET_PATTERNS, CREDENTIAL]

# Placeholder words used in place of real secrets, followed by passwords that attackers try first.
PLACEHOLDER_WORDS = """
    password secret token key api your here example sample test dummy fake changeme change replace insert enter the
    this with new value none null true false required optional redacted hidden placeholder todo string access user
""".split()
COMMON_PASSWORDS = """
    admin root pass login welcome letmein guest default master hello love iloveyou monkey dragon sunshine princess
    football baseball shadow superman hunter trustno freedom whatever spring summer autumn winter
""".split()

# Credential key names, plus suffixes that still refer to the secret itself (unlike ``_file`` or ``_url``).
_CREDENTIAL_NAMES = """
    pass(?:word|wd|phrase|code) _pass pwd secret token credentials? (?:api|access|auth|private|secret)[_-]?key
    passwort kennwort contraseña mot.de.passe パスワード
""".split()
_CREDENTIAL_NAME_PATTERN = f"(?i:(?:{'|'.join(_CREDENTIAL_NAMES)})(?:[_-]?(?:[0-9]|base|prod|dev|live|old|new|value))?)"
_QUOTED_VALUE_PATTERN = r"""\\"([^"\n]+)\\"|"([^"\n]+)"|'([^'\n]+)'"""
_VALUE_PATTERN = rf"""(?:{_QUOTED_VALUE_PATTERN}|([^\s"',;]*[^\s"',;.)\]}}]))"""
_ASSIGNMENT_PATTERN = rf"""(?:\\?["']\]?)?(?:: *(?i:str|string))?[ \t]*(?:=>|:=|[:：]|=+)[ \t]*{_VALUE_PATTERN}"""
# Contexts in which credentials appear. The last matched group captures the value.
CREDENTIAL_CONTEXT_PATTERNS = [
    rf"""{_CREDENTIAL_NAME_PATTERN}(?:{_ASSIGNMENT_PATTERN}|["'] +value=(?:{_QUOTED_VALUE_PATTERN})|>([^<>\n]+)</[\w:.-]*{_CREDENTIAL_NAME_PATTERN}>)""",
    rf"(?i:pass(?:word|phrase) is|--password|identified by|authorization: ?(?:bearer|basic)) +{_VALUE_PATTERN}",
    rf"""define\( *["']\w*{_CREDENTIAL_NAME_PATTERN}["'], *(?:{_QUOTED_VALUE_PATTERN})""",
    rf"curl +(?:-[A-Za-z]+ +)*(?:-u|--user) +[^\s:]+:{_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
]
# Code expressions and template variables reference a secret without containing it.
_VARIABLE_REFERENCE = re.compile(
    r"\$[{(]|\$[A-Z_]+\Z|\{|%\(|<[^>]*>?\Z|[A-Za-z_.]+[(\[]|[a-z_]+(?:\.[A-Za-z_]+)+\Z"
)

_SPAN_FIELDS = "kind: STRING, start: BIGINT, end: BIGINT, value: STRING"
_SCORED_SPAN_FIELDS = f"{_SPAN_FIELDS}, bits: DOUBLE, segments: ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, bits: DOUBLE>>"
_RULES = [
    *((kind, *rule) for kind, rule in SECRET_PATTERNS.items()),
    *((CREDENTIAL, pattern, 1) for pattern in CREDENTIAL_CONTEXT_PATTERNS),
]
_ANY_RULE_PATTERN = "|".join(pattern for _, pattern, _ in _RULES)
_COMPILED_RULES = [
    (SECRET_KINDS.index(kind), re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in _RULES
]
# A common word occurs at least three times and at least once per million characters, so there are fewer than 334,000.
_MIN_OCCURRENCES = 3
_CHARS_PER_OCCURRENCE = 1_000_000


def _find_spans(text: str) -> list[tuple]:
    spans = set()
    for kind_index, pattern, min_length in _COMPILED_RULES:
        for match in pattern.finditer(text):
            if len(value := match[match.lastindex]) >= min_length:
                start, end = match.span(
                    match.lastindex if SECRET_KINDS[kind_index] == CREDENTIAL else 0
                )
                spans.add((start, kind_index, end, value))
    return [
        (SECRET_KINDS[kind_index], start, end, value)
        for start, kind_index, end, value in sorted(spans)
    ]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars`` and the ``spans`` matching a secret pattern or credential context."""

    def scan_partition(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            # Prefilter with Arrow's regex matcher: it returns no positions, but rules out most texts in one fast pass.
            texts = batch["text"]
            columns = (
                batch["doc_id"],
                pc.utf8_length(texts),
                pc.match_substring_regex(texts, _ANY_RULE_PATTERN),
            )
            for row_index, (doc_id, n_chars, has_match) in enumerate(
                zip(*(column.to_pylist() for column in columns))
            ):
                yield doc_id, n_chars, (
                    _find_spans(texts[row_index].as_py()) if has_match else []
                )

    return map_partitions(
        select_texts(docs),
        scan_partition,
        f"doc_id BIGINT, n_chars BIGINT, spans ARRAY<STRUCT<{_SPAN_FIELDS}>>",
    )


def collect_common_words(docs: DataFrame, candidates: DataFrame) -> list[str]:
    """Return the common words in ``docs`` by descending frequency, breaking ties by byte order.

    Occurrences inside credential ``candidates`` are excluded, so a password copied into many
    documents does not become a dictionary word.
    """
    n_chars = candidates.agg(F.sum("n_chars")).first()[0] or 0
    credential_values = (
        candidates.select(F.inline("spans"))
        .filter(F.col("kind") == CREDENTIAL)
        .selectExpr("value AS text")
    )
    term_counts = count_terms(docs).union(
        count_terms(credential_values).withColumn("n", -F.col("n"))
    )
    word_counts = (
        term_counts.filter(F.length("term").between(MIN_LENGTH, MAX_LENGTH))
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    common_words = word_counts.filter(
        F.col("n") >= max(_MIN_OCCURRENCES, n_chars / _CHARS_PER_OCCURRENCE)
    )
    return [
        row.term
        for row in sorted(common_words.collect(), key=lambda row: (-row.n, row.term))
    ]


def _is_placeholder(value: str, segments: Sequence[Segment]) -> bool:
    """Return whether a value is a variable reference or has only placeholder words, masks (``xxxx``) and separators."""

    def is_placeholder_segment(segment: Segment) -> bool:
        text = value[segment.start : segment.end].lower()
        return text in PLACEHOLDER_WORDS or len(set(text) - set(" ._-")) <= (
            1 if segment.kind == "repeat" else 0
        )

    return bool(_VARIABLE_REFERENCE.match(value)) or all(
        map(is_placeholder_segment, segments)
    )


def find_secrets(
    docs: DataFrame, words: Sequence[str] | None = None, min_bits: float = 24.0
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then in ``SECRET_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``value``.
    Spans from ``SECRET_PATTERNS`` cover the full match, and are leftmost and non-overlapping within a kind.
    An ``assign`` span therefore starts at its keyword, and its ``value`` is the trailing secret.

    A ``credential`` is a value captured by ``CREDENTIAL_CONTEXT_PATTERNS`` that is not a placeholder and has
    an estimated entropy of at least ``min_bits``. Its span also includes that estimate (``bits``) and the
    value's ``segments``. The attack dictionary lists placeholder words and a few common passwords,
    followed by ``words``, which defaults to the common words in ``docs``.

    Texts and values of any length are scanned in full, in linear time. A null or empty text has no spans.
    Duplicate rows and rows with a null id each produce an output row. All other columns are dropped
    regardless of name, and empty input produces empty output.
    """
    candidates = materialize(find_candidates(docs))
    dictionary = [
        *PLACEHOLDER_WORDS,
        *COMMON_PASSWORDS,
        *(collect_common_words(docs, candidates) if words is None else words),
    ]
    broadcast_estimator = docs.sparkSession.sparkContext.broadcast(
        PasswordStrengthEstimator(dictionary)
    )

    def score_partition(batches: Batches) -> Iterator[tuple]:
        segment_value = lru_cache(maxsize=256)(broadcast_estimator.value.cheapest)

        def score_span(span: dict) -> dict | None:
            if span["kind"] != CREDENTIAL:
                return span
            segments = segment_value(span["value"])
            is_secret = total_bits(segments) >= min_bits and not _is_placeholder(
                span["value"], segments
            )
            return (
                {**span, "bits": total_bits(segments), "segments": segments}
                if is_secret
                else None
            )

        return (
            (doc_id, list(filter(None, map(score_span, spans))))
            for doc_id, spans in iter_rows(batches)
        )

    return map_partitions(
        candidates.drop("n_chars"),
        score_partition,
        f"doc_id BIGINT, spans ARRAY<STRUCT<{_SCORED_SPAN_FIELDS}>>",
    )
