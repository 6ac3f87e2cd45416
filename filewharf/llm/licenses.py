"""Detect license statements in documents with ordered signature rules, using only Spark expressions.

Each document's words are intersected once with the keywords of all rules, and a rule's regex runs
only if the document contains its keywords. Matches become narrow rows, so the text is never shuffled.
A word is a run of characters other than ASCII punctuation, whitespace and control characters.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.llm.license_rules import SIGNATURES, WORD_CHARACTERS, Priority, Signature
from filewharf.llm.tables import select_texts

# Confidence that a document states a license, by match priority.
CONFIDENCE = {
    Priority.PHRASE: 0.5,
    Priority.NAME: 0.7,
    Priority.VERSION: 0.9,
    Priority.WORDING: 1.0,
}

# Use named character classes: Java checks them in one step, but checks explicit ranges one by one.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_NON_ASCII_SEPARATOR = rf"[\P{{ASCII}}&&[^{WORD_CHARACTERS}]]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = """
    ARRAY<STRUCT<rule: INT, label: STRING, priority: INT, keywords: ARRAY<STRING>, loose: STRING, regex: STRING>>"""
_ROW_KEY = ["doc_id", "row_id"]


def _nested_literal(value: list, sql_type: str) -> Column:
    """Build a nested literal column. Spark parses the JSON once, during plan optimisation."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much cheaper, but would also change non-ASCII uppercase letters."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _span_size(span: Column) -> Column:
    """Count the ``bytes`` and ``spaces`` in a span of the joined text, where one space precedes each word."""
    n_spaces = F.octet_length(span) - F.octet_length(F.replace(span, F.lit(" ")))
    return F.struct(F.octet_length(span).alias("bytes"), n_spaces.alias("spaces"))


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return one row per match, with its size (``found``) and the ``gap`` since the rule's previous match."""
    rules = [
        {
            "rule": rule_id,
            **rule._asdict(),
            "keywords": rule.keywords(),
            "loose": rule.loose(),
            "regex": rule.regex(),
        }
        for rule_id, rule in enumerate(signatures)
    ]
    keywords = {word for rule in rules for word in rule["keywords"]}
    keywords |= {word.replace("license", "licence") for word in keywords}
    joined = F.col("joined")
    ascii_words = F.when(
        joined.rlike(_NON_ASCII_SEPARATOR),
        F.regexp_extract_all(joined, F.lit(r"\p{Alnum}+"), 0),
    )
    present_keywords = F.array_intersect(
        ascii_words.otherwise(F.col("words")),
        _nested_literal(sorted(keywords), "ARRAY<STRING>"),
    )

    def passes_prefilter(rule: Column) -> Column:
        has_keywords = F.forall(
            rule.keywords, lambda keyword: F.array_contains("present", keyword)
        )
        return has_keywords & F.regexp_like(joined, rule.loose)

    def extract_matches(rule: Column) -> Column:
        def build_match(matched_text: Column, gap: Column) -> Column:
            rule_metadata = rule.dropFields("keywords", "loose", "regex").alias("by")
            return F.struct(
                rule_metadata,
                _span_size(matched_text).alias("found"),
                _span_size(gap).alias("gap"),
            )

        pairs = F.zip_with(
            F.regexp_extract_all(joined, rule.regex, 0),
            F.split(joined, rule.regex),
            build_match,
        )
        return F.filter(pairs, lambda pair: pair.found.bytes.isNotNull())

    words = F.regexp_extract_all(_lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0)
    precomputed = F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.transform(
            present_keywords,
            lambda word: F.replace(word, F.lit("licence"), F.lit("license")),
        ).alias("present"),
        joined,
    )
    df = select_texts(docs).withColumn("words", words)
    df = df.withColumn(
        "joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    )
    # Emit these columns from a generator so Spark cannot inline them into the lambdas and recompute them per rule.
    df = df.select("doc_id", F.inline(F.array(precomputed)))
    matches = F.flatten(
        F.transform(
            F.filter(_nested_literal(rules, _RULES_SCHEMA), passes_prefilter),
            extract_matches,
        )
    )
    df = df.withColumn("row_id", F.monotonically_increasing_id())
    df = df.select(
        *_ROW_KEY, "n_words", F.posexplode_outer(matches).alias("number", "match")
    )
    return df.select(
        *_ROW_KEY, "n_words", "number", "match.by.*", "match.found", "match.gap"
    )


def _is_suppressed() -> Column:
    """Flag suppressed matches, using a forward and a backward window to find overlaps at each priority."""
    preceding_rows = (Window.unboundedPreceding, -1)
    start = F.col("from_byte")
    end = F.col("to_byte")
    priority = F.col("priority")
    conditions = []
    forward_window = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy(start, end.desc(), "rule")
        .rowsBetween(*preceding_rows)
    )
    backward_window = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy(start.desc(), end, F.desc("rule"))
        .rowsBetween(*preceding_rows)
    )
    for level in map(int, Priority):
        max_previous_end = F.max(F.when(priority == level, end)).over(forward_window)
        next_start = F.min(F.when(priority == level, start)).over(backward_window)
        conditions.append(
            (priority < level) & ((max_previous_end > start) | (next_start < end))
        )
        conditions.append((priority == level) & (max_previous_end >= end))
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def detect_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return one row per match, with its ``rule``, ``label``, ``priority`` and word range ``[start, end)``.

    A match is ``suppressed`` if it overlaps a higher-priority match or is contained in one of equal
    priority; for identical spans, the earlier rule wins. Each row also has its document's ``n_words``.

    A document with no matches, including a null or empty one, yields one row with a null rule.
    ``row_id`` distinguishes duplicate rows and rows with a null id. Texts are never truncated.
    All other columns are dropped regardless of name, and empty input produces empty output.
    """
    cumulative_window = (
        Window.partitionBy(*_ROW_KEY, "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # All windows share one shuffle. Partition by doc_id alone, since it is stable across task retries.
    matches = _find_matches(docs, signatures).repartition("doc_id")
    end_increments = {
        "end": "gap.spaces + found.spaces",
        "to_byte": "gap.bytes + found.bytes",
    }
    spans = matches.withColumns(
        {
            name: F.sum(F.expr(expr)).over(cumulative_window)
            for name, expr in end_increments.items()
        }
    )
    spans = spans.withColumns(
        {
            "start": F.expr("end - found.spaces - 1"),
            "from_byte": F.expr("to_byte - found.bytes"),
        }
    )
    spans = spans.withColumn("suppressed", _is_suppressed())
    return spans.select(
        *_ROW_KEY, "n_words", "rule", "label", "priority", "start", "end", "suppressed"
    )


def summarise_licenses(detections: DataFrame) -> DataFrame:
    """Aggregate the output of ``detect_licenses`` to one row per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the phrase-priority matches,
    including suppressed ones. ``labels`` adds the labels of all other unsuppressed matches. ``score`` is
    the highest confidence of any unsuppressed match, or 0. Labels are sorted and comma-separated.
    """
    is_base = F.col("priority") == int(Priority.PHRASE)
    is_unsuppressed = ~F.col("suppressed")
    confidence = F.coalesce(
        *(
            F.when(F.col("priority") == int(level), value)
            for level, value in CONFIDENCE.items()
        )
    )

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    summary = detections.groupBy(*_ROW_KEY, "n_words").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | is_unsuppressed).alias("labels"),
        F.zeroifnull(F.max(F.when(is_unsuppressed, confidence))).alias("score"),
    )
    return summary.drop("row_id")
