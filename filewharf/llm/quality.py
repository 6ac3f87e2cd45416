"""Evaluate document quality with two fixed rules and a decision list learned from labels.

Statistics and filter decisions are row-level Spark expressions, so evaluation is a single scan
with no shuffle. A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filewharf.llm.decision_list import DecisionList, learn_decision_list
from filewharf.operators.common import with_expensive_column

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 31


def _filter_repeated(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Keep the elements of the sorted array column ``sorted_col`` that share a ``key`` with an adjacent element."""

    def equals_neighbour(element: Column, index: Column) -> Column:
        return (key(element) == key(F.get(sorted_col, index - 1))) | (
            key(element) == key(F.get(sorted_col, index + 1))
        )

    return F.filter(sorted_col, equals_neighbour)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, along with statistics on its full ``text``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines``
    the non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any word trigram that occurs more than once. A null text is treated as empty.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, words[position + 1], words[position + 2]), _POSITION_BITS
        ).bitwiseOR(position)

    def lookup_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, position + 1, 3)).alias("text"),
            position.alias("at"),
        )

    # Integers sort much faster than strings, so only trigrams with a duplicate hash are compared by text.
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        pack_hash_and_position,
    )
    candidates = F.transform(
        _filter_repeated("hashes", lambda packed: F.shiftright(packed, _POSITION_BITS)),
        lookup_trigram,
    )
    repeated_trigrams = _filter_repeated("suspects", lambda trigram: trigram.text)
    repeated_positions = F.transform(
        repeated_trigrams, lambda trigram: F.sequence(trigram.at, trigram.at + 2)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
    }
    # Arrays indexed inside a lambda need their own columns, or Spark would recompute them for every element.
    df = (
        docs.select(
            F.struct("*").alias("doc"), F.coalesce(text, F.lit("")).alias("text")
        )
        .withColumn("words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .withColumn("hashes", F.sort_array(hashes))
        .withColumn("suspects", F.sort_array(candidates))
    )
    statistics = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    return with_expensive_column(df, "statistics", statistics).select(
        "doc", "statistics.*"
    )


def feature_columns() -> dict[str, Column]:
    """Return the features available to learned rules, derived from the output of ``add_text_statistics``."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
    }


def _fails_fixed_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn a decision list that predicts ``quality`` 0 in ``labels`` for documents that pass the fixed rules.

    At most ``max_examples`` labelled rows are sampled by ``doc_id`` hash, and their features are collected
    to the driver. Labels with a null id or quality are ignored, and duplicate rows count once per
    occurrence. Unless both classes are present, the list is empty and rejects nothing.
    """
    sample_order = F.xxhash64(F.lit(seed), "doc_id").alias("order")
    labelled = labels.select(
        "doc_id", (F.col("quality") == 0).alias("is_bad"), sample_order
    ).dropna()
    sampled_labels = F.broadcast(
        labelled.orderBy("order", "is_bad").limit(max_examples)
    )
    stats_df = add_text_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    ).filter(~_fails_fixed_rules())
    examples = stats_df.select(
        "doc.order",
        "doc.is_bad",
        *(feature.alias(name) for name, feature in feature_columns().items()),
    )
    rows = examples.orderBy(*examples.columns).limit(max_examples).collect()
    features = {
        name: np.array([row[name] for row in rows]) for name in feature_columns()
    }
    return learn_decision_list(
        features, np.array([row.is_bad for row in rows], bool), min_precision, seed
    )


def _apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    df = add_text_statistics(docs).withColumn("base_failed", _fails_fixed_rules())
    df = df.withColumn(
        "rejected_by",
        F.when(~F.col("base_failed"), rules.first_match(feature_columns())),
    )
    return df.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``rejected_by`` (a learned rule) and ``kept``.

    The fixed rules reject texts with fewer than 50 words, including null and empty ones, or with more than
    half of their words in repeated trigrams. A value equal to a learned threshold does not exceed it.
    Duplicate rows and rows with a null id are evaluated normally, and empty input produces empty output.
    """
    return (
        _apply_quality_rules(docs.select("doc_id", "text"), rules)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their original columns."""
    return _apply_quality_rules(docs, rules).filter("kept").select("doc.*")
