import random
import re

from filewharf.llm.license_rules import SIGNATURES, Priority, Signature
from filewharf.llm.licenses import detect_licenses, summarise_licenses
from filewharf.llm.queries import scan_licenses
from filewharf.llm.queries_sql import LICENSE_PHRASES
from tests.llm.corpus import (
    assert_matches_sql_columns,
    assert_native,
    create_df,
    edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

# Synthetic license statements mapped to their expected labels.
LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa-3.0",
    "see https://creativecommons.org/licenses/by-sa/2.5/": "cc-by-sa-2.5",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Lesser General Public License as published by the Free Software Foundation; either version 2.1": "gpl,lgpl-2.1",
    "GNU Affero General Public Licence v3": "agpl-3.0",
    "GPLv2 or the MIT Licence": "gpl-2.0,mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Apache License, Version 2.0": "apache-2.0",
    "the 3-Clause BSD License. ALL RIGHTS\nRESERVED": "bsd-3-clause,reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Tous droits réservés": "reserved",
    "“MIT License”": "mit",
    "MIT\u00a0License": "mit",
    "CC\u2011BY\u2011SA 4.0": "cc-by-sa-4.0",
    "本ソフトウェアはMIT LicenseまたはLGPL 2.1で提供されます": "lgpl-2.1,mit",
    "MIT License、GPL": "gpl,mit",
    "This is not licensed under the GPL.": "",
    "Er kam mit dem Zug, acc by noon; an Apache took artistic license with all rights reservedé": "",
}


def match_licenses_brute_force(text):
    """Run every rule on the full text with no keyword prefilter, and compare matches pairwise for suppression."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    normalized = f" {' '.join(words)} "
    spans = [
        (rule_id, rule.priority, *match.span())
        for rule_id, rule in enumerate(SIGNATURES)
        for match in re.finditer(rule.regex(), normalized)
    ]
    for rule_id, priority, start, end in spans:
        overlaps_higher_priority = any(
            p > priority and s < end and e > start for _, p, s, e in spans
        )
        enclosing = [
            (s - e, n)
            for n, p, s, e in spans
            if p == priority and s <= start and e >= end
        ]
        words = normalized.count(" ", 0, start) - 1, normalized.count(" ", 0, end)
        yield rule_id, *words, overlaps_higher_priority or min(enclosing) != (
            start - end,
            rule_id,
        )


def test_rules_are_unique_and_have_prefilter_keywords():
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 300
    assert [rule.pattern for rule in SIGNATURES if not rule.keywords()] == []


def test_keywords_include_only_required_words():
    def get_keywords(pattern):
        return set(Signature("x", Priority.NAME, pattern).keywords())

    assert get_keywords(
        "(?:the (?:very )?long )?prefix must colou?r be(?: there)?"
    ) == {"must"}
    assert get_keywords("noncommercial ?licensing use") == {"use"}
    assert get_keywords("either this|or that") == set()


def test_assigns_most_specific_labels(spark):
    summary_df = summarise_licenses(
        detect_licenses(create_df(spark, list(enumerate(LICENSE_STATEMENTS))))
    )
    expected = [
        (n, labels, bool(labels))
        for n, labels in enumerate(LICENSE_STATEMENTS.values())
    ]
    assert_rows_equal(
        summary_df.selectExpr("doc_id", "labels", "score > 0 AND score <= 1"), expected
    )


def test_prefiltered_detection_and_suppression_match_brute_force(spark):
    rng = random.Random(0)
    plain_patterns = [rule.pattern for rule in SIGNATURES if "(" not in rule.pattern]
    phrases = [
        *LICENSE_STATEMENTS,
        *plain_patterns,
        *["2.0", "v3", "not covered by"] * 30,
    ]
    texts = [" ".join(rng.choices(phrases, k=25)) for _ in range(60)]
    matches_df = detect_licenses(create_df(spark, list(enumerate(texts)))).select(
        "doc_id", "rule", "start", "end", "suppressed"
    )
    assert_rows_equal(
        matches_df,
        [
            (n, *match)
            for n, text in enumerate(texts)
            for match in match_licenses_brute_force(text)
        ],
    )


def test_returns_one_summary_per_edge_case_row(spark):
    licensed_rows = [
        (100, "a CC-BY"),
        (100, "a CC-BY"),
        (None, "cc by cc by"),
        (101, "all rights reserved. " * 30_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, edge_case_documents() + licensed_rows)
    )
    summary = summarise_licenses(detect_licenses(docs_df)).collect()
    assert len(summary) == len(edge_case_documents()) + 4
    assert [tuple(row) for row in summary if row.doc_id == 0] == [
        (0, 0, 0, None, None, "", "", 0.0)
    ]
    match_stats = sorted(row[1:6] for row in summary if row.n_base)
    assert match_stats == [
        *[(3, 1, 1, 1, "cc-by")] * 2,
        (4, 2, 0, 2, "cc-by"),
        (90_000, 30_000, 0, 89_997, "reserved"),
    ]


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    characters = [
        chr(code)
        for code in (
            *range(0x100),
            0x130,
            0x2028,
            0x212A,
            0x3000,
            0xFFFD,
            0x1F600,
            0x10FFFF,
        )
    ]
    texts = [f"a{c}CC{c}BY {c}MIT License{c} GPL" for c in characters]
    texts += [
        "TOUS DROITS RÉSERVÉS GPL",
        "TOUS DROITS RéSERVéS",
        "Blue Oa\u212a Model License GPL",
    ]
    matches_df = detect_licenses(create_df(spark, list(enumerate(texts)))).select(
        "doc_id", "rule", "start", "end", "suppressed"
    )
    assert_rows_equal(
        matches_df,
        [
            (n, *match)
            for n, text in enumerate(texts)
            for match in match_licenses_brute_force(text)
        ],
    )


def test_invalid_bytes_count_as_letters(spark):
    # Synthetic texts containing invalid UTF-8.
    docs_df = create_df(
        spark,
        [(1, b"\x80 CC BY \xff"), (2, b"CC BY\xc3"), (3, None)],
        "doc_id BIGINT, text BINARY",
    )
    summary_df = summarise_licenses(
        detect_licenses(docs_df.selectExpr("doc_id", "string(text) AS text"))
    )
    assert_rows_equal(
        summary_df.select("doc_id", "n_words", "first_word"),
        [(1, 4, 1), (2, 2, None), (3, 0, None)],
    )


def test_plan_uses_named_character_classes_and_skips_translate_for_ascii(
    spark, sample_tables
):
    plan = get_executed_plan(scan_licenses(spark, sample_tables))
    assert (
        "THEN lower(" in plan
        and plan.count("translate(") == plan.count("ELSE translate(") == 1
    )
    assert plan.count(r"[\p{Alnum}\P{ASCII}]+") == 1 and r"[\P{ASCII}&&" in plan


def test_skips_word_boundary_regex_when_pattern_is_absent(spark, monkeypatch):
    # This regex is invalid, so evaluating it would raise an error.
    monkeypatch.setattr(Signature, "regex", lambda rule: "(")
    docs_df = create_df(spark, [(1, "a license is not from MIT")])
    assert_rows_equal(detect_licenses(docs_df).select("n_words", "rule"), [(6, None)])


def test_empty_input_returns_no_rows(spark):
    assert summarise_licenses(detect_licenses(create_df(spark, []))).isEmpty()


def test_corpus_scan_runs_natively_with_one_shuffle(spark, sample_tables):
    result = scan_licenses(spark, sample_tables)
    assert_native(result)
    assert get_executed_plan(result).count("Exchange") == 1
    assert_matches_sql_columns(result, LICENSE_PHRASES, sample_tables)
