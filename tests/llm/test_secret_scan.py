"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from filewharf.llm.queries import scan_secrets
from filewharf.llm.queries_sql import SECRETS_BY_SHAPE
from filewharf.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    assert_matches_sql_columns,
    create_df,
    edge_case_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_credentials(spark, texts, **options):
    spans_df = find_secrets(create_df(spark, list(enumerate(texts))), **options).select(
        "doc_id", F.inline("spans")
    )
    return spans_df.filter("kind = 'credential'")


def test_pattern_spans_match_reference_regex_search(spark):
    fragments = [
        *(
            "token",
            "API_KEY",
            "ApiKey",
            "pa\u017f\u017fword",
            "to\u212aen",
            "secret",
            "=",
            ": ",
            " ",
            '"',
            "'",
            "\n",
        ),
        *("AKIA", "QRST5678", "0123abcd", "0123abc", "x_y-z.", "🙂", "é"),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "token=secret: abcdefghijklm",
        f"🙂{generate_text(1, 30_000)} token={'f' * 20_000}",
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(texts, 1_000),
        (1_000, texts[0]),
        (None, texts[-1]),
    ]
    result_rows = find_secrets(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    pattern_spans = [
        (
            row.doc_id,
            [tuple(span[:3]) for span in row.spans if span.kind != "credential"],
        )
        for row in result_rows
    ]
    assert sorted(pattern_spans, key=str) == sorted(
        ((doc_id, find_pattern_spans(text)) for doc_id, text in rows), key=str
    )
    assert {span[0] for _, spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        "🙂 Token: '0123456789abcdef'",
        "password = 'elevenchars'",
        "my_API_KEY=twelve_chars",
    ]
    docs_df = create_df(spark, list(enumerate(texts)))
    assignments_df = (
        find_secrets(docs_df)
        .select("doc_id", F.inline("spans"))
        .filter("kind = 'assign'")
    )
    expected = [(0, 2, 26, "0123456789abcdef"), (2, 3, 23, "twelve_chars")]
    assert_rows_equal(
        assignments_df.select("doc_id", "start", "end", "value"), expected
    )

    docs_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = enumerate([b"assign:2:26,hex:10:26", b"", b"assign:3:23"])
    digests = [
        (doc_id, hashlib.sha256(spans).hexdigest())
        for doc_id, spans in serialized_spans
    ]
    assert_rows_equal(
        scan_secrets(spark, str(tmp_path)).select("doc_id", "base_sha256"), digests
    )


def test_flags_only_hard_to_guess_values_in_credential_contexts(spark):
    secrets = {
        "db_pwd = {};": "k9#Tq!7v",
        "🙂 The password is {}.": "Summer1987!x",
        '{{"passphrase": "{}"}}': "lilac kettle 9 moss",
        "postgres://app:{}@db.example/main": "Zr8mPq2x",
        "Authorization: Bearer {}": "eyJ0.bWFkZS.11cA",
        "Contraseña:\t{}": "ñu7$Bqz4",
    }
    weak_passwords = [
        "changeme",
        "P@ssw0rd",
        "qwertyuiop",
        "1234567890",
        "24.12.1987",
        "*" * 40,
        "abcabcabcabcabc",
    ]
    placeholders = [
        "your_api_key_here",
        "xxxx-xxxx-xxxx-xxxx",
        "${DB_PASS}",
        "<zq9 here>",
        "getpass()",
        "cfg.db.pw",
    ]
    texts = [context.format(value) for context, value in secrets.items()]
    clean_texts = [
        *(f"password: {value}" for value in weak_passwords + placeholders),
        "Zr8mPq2x has no context",
    ]
    expected = [
        (n, text.index(value), text.index(value) + len(value), value)
        for n, (text, value) in enumerate(zip(texts, secrets.values()))
    ]
    credentials_df = scan_credentials(spark, texts + clean_texts)
    assert_rows_equal(
        credentials_df.select("doc_id", "start", "end", "value"), expected
    )
    assert credentials_df.filter("doc_id = 1").select("segments.kind").first()[0] == [
        "word",
        "date",
        "brute",
    ]


def test_detects_passwords_in_code_markup_and_commands_but_ignores_related_settings(
    spark,
):
    contexts = [
        "<db-password>%s</db-password>",
        '<add key="ApiKey" value="%s"/>',
        "config['password'] = '%s'",
        r'"{\"password\": \"%s\"}"',
        'password: str = "%s"',
        "define('DB_PASSWORD', '%s');",
        "curl -s -u admin:%s https://host.example",
        *("DB_PASS=%s", "SECRET_KEY_BASE=%s", "password2: %s"),
    ]
    secret = "k9#Tq!7v"
    clean_texts = [
        context % value
        for context in contexts
        for value in ("changeme", "${DB_PASS}", "12345678")
    ]
    clean_texts += [
        f"{name}={secret}" for name in ("password_file", "token_url", "compass")
    ]
    clean_texts += [f"['token', '{secret}']", f"<p>Send <token> to {secret}</p>"]
    credentials_df = scan_credentials(
        spark, [context % secret for context in contexts] + clean_texts
    )
    expected = [(n, context.index("%s"), secret) for n, context in enumerate(contexts)]
    assert_rows_equal(credentials_df.select("doc_id", "start", "value"), expected)


def test_ignores_repeated_unterminated_contexts(spark):
    prefixes = ["token>", "define('", "curl -s ", "curl -u ", "://", "secret' "]
    texts = [prefix * 100_000 for prefix in prefixes] + [
        prefix + "token" * 100_000 for prefix in prefixes
    ]
    assert_rows_equal(
        scan_credentials(spark, [f"{text}\npwd=k9#Tq!7v" for text in texts]).select(
            "value"
        ),
        [("k9#Tq!7v",)] * 12,
    )


def test_ignores_corpus_vocabulary_but_flags_frequently_duplicated_password(spark):
    texts = (
        ["Ein Name ist erforderlich."] * 3
        + ["Passwort: erforderlich"]
        + ["Passwort: zqxjvkwpfmb"] * 200
    )
    assert_rows_equal(
        scan_credentials(spark, texts).select("doc_id"), [(n,) for n in range(4, 204)]
    )
    assert scan_credentials(spark, texts, words=["zqxjvkwpfmb"]).select(
        "doc_id"
    ).collect() == [(3,)]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_df(spark, [])).isEmpty()


def test_corpus_scan_matches_sql_and_scores_tokens_as_hard_to_guess(
    spark, sample_tables
):
    result = scan_secrets(spark, sample_tables)
    assert "Exchange" not in get_executed_plan(result)
    assert_matches_sql_columns(result, SECRETS_BY_SHAPE, sample_tables)
    rows_with_tokens = result.filter("n_assign > 0").collect()
    assert rows_with_tokens and all(
        row.max_guess_bits > 100 and "credential:" in row.spans
        for row in rows_with_tokens
    )
