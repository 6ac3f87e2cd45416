import random
import re
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from filewharf.functions.paths import decode_url_filename
from filewharf.operators.listings import (
    decode_listings,
    decode_responses,
    explode_entries,
    filter_downloadable,
)
from filewharf.plans.ingest_steps import derive_file_name
from filewharf.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.tables import file_entry, make_listing_row, make_response_row


def decode_listing_bodies(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "number INT, body STRING")
    return decode_listings(df.withColumn("listing_url", F.lit("any")))


def test_listing_must_be_a_single_complete_json_array(spark):
    bodies_by_outcome = {
        "ok": ["[]", " \n[1, {}]\r\n", '[{"name": "a", "name": "b"}]'],
        "not_array": ['{"download_url": "u"}', "null", "3", '"[]"'],
        "not_json": [
            "",
            " ",
            "<html>",
            "[{",
            "[1] x",
            "[1]]",
            "[1],[2]",
            "[1,]",
            "[{'a': 1}]",
            "[NaN]",
            "1], [2",
        ],
        "no_answer": [None],
    }
    cases = [
        (body, outcome)
        for outcome, bodies in bodies_by_outcome.items()
        for body in bodies
    ]
    actual_df = decode_listing_bodies(spark, [body for body, _ in cases]).select(
        "number", "outcome"
    )
    assert_rows_equal(
        actual_df, [(index, outcome) for index, (_, outcome) in enumerate(cases)]
    )


@pytest.mark.parametrize(
    "repeated_key",
    ["", '"download_url": 1, '],
    ids=["parsed by the JVM", "parsed again"],
)
def test_malformed_elements_do_not_affect_other_entries(spark, repeated_key):
    cases = {
        r'{"name": "\u3042\/", "download_url": "u", "size": 5}': ("あ/", "u", 5, None),
        '{%s"download_url": "", "size": -9223372036854775808}'
        % repeated_key: (None, "", -(2**63), None),
        '{"name": 7, "download_url": null, "size": 5.0}': (None, None, None, "no_url"),
        '{"name": ["a"], "download_url": {"a": "u"}, "size": "5"}': (
            None,
            None,
            None,
            "no_url",
        ),
        '{"name": "a", "Download_URL": "u", "size": 9223372036854775808}': (
            "a",
            None,
            None,
            "no_key",
        ),
        r'"{\"download_url\": \"u\"}"': (None, None, None, "not_object"),
        '[{"download_url": "u"}]': (None, None, None, "not_object"),
        "null": (None, None, None, "not_object"),
    }
    entries_df = explode_entries(
        decode_listing_bodies(spark, [f"[{', '.join(cases)}]"])
    )
    expected = [(pos, *values) for pos, values in enumerate(cases.values())]
    assert_rows_equal(
        entries_df.select("pos", "name", "download_url", "size", "skip_reason"),
        expected,
    )
    assert [df.count() for df in filter_downloadable(entries_df)] == [2, 6]


def test_no_entries_are_lost_when_an_element_exceeds_jvm_parser_limits(spark):
    oversized_values = [
        "9" * 5_000,
        "[" * 50_000 + "]" * 50_000,
        '{"%s": 1}' % ("k" * 60_000),
        '"%s"' % ("s" * 21_000_000),
    ]
    bodies = [
        '[{"download_url": "a", "size": %s}, {"download_url": "b]\\""}]' % value
        for value in oversized_values
    ]
    listings_df = decode_listing_bodies(
        spark, [*bodies, bodies[1].replace("[]", "[,]")]
    )
    actual_df = listings_df.selectExpr(
        "number", "outcome", "array_join(entries.download_url, ' ')"
    )
    assert_rows_equal(
        actual_df,
        [*((index, "ok", 'a b]"') for index in range(4)), (4, "not_json", None)],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_only_bodies_rejected_by_jvm_parser_fall_back_to_python(spark, capsys):
    listings_df = decode_listing_bodies(
        spark, ["[]", "<html>", '[{"a": 1}', None, '[{"a": 1, "a": 2}]']
    )
    listings_df.explain()
    jvm_plan, fallback_plan = capsys.readouterr().out.split("\n+- ")
    assert "Python" not in jvm_plan and re.search(
        r"(?s)ArrowEvalPython.*PushedFilters: \[IsNull\(outcome\)", fallback_plan
    )
    assert_rows_equal(
        listings_df.select("number", "outcome"),
        enumerate(["ok", "not_json", "not_json", "no_answer", "ok"]),
    )


def test_single_split_log_is_deduplicated_and_parsed_on_all_cores(spark, make_tables):
    n_cores = spark.sparkContext.defaultParallelism
    listing_rows = [
        make_listing_row(1, f"/{n}", [file_entry("f")]) for n in range(50 * n_cores)
    ]
    responses_df = read_table(
        spark, make_tables(listing_responses=listing_rows * 2), "listing_responses"
    )
    actual = (
        decode_responses(responses_df)
        .select("outcome", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.outcome for row in actual] == ["ok"] * len(listing_rows)
    assert len({row.task for row in actual}) == n_cores


def test_derives_raw_and_decoded_file_names(spark, make_tables):
    cases = {
        "a%20b+c.pdf?t=1": ("a%20b+c.pdf?t=1", "a b+c.pdf", True),
        "a.pdf?t=x/y": ("y", "a.pdf", True),
        "%2541#/x": ("x", "%41", True),
        "d/": ("", "", False),
        "..%2Fx": ("..%2Fx", "../x", False),
        "%2e%2E": ("%2e%2E", "..", False),
        "a%0A": ("a%0A", "a\n", False),
        "100%.pdf": ("100%.pdf", None, False),
    }
    tables = make_tables(
        download_responses=[make_response_row(1, name) for name in cases]
    )
    assert_rows_equal(derive_file_name(spark, tables).drop("url"), cases.values())


def test_url_decoding_matches_standard_library(spark):
    def decode_with_stdlib(url):
        segment = re.split("[?#]", url)[0].rpartition("/")[2]
        try:
            return (
                None
                if re.search("%(?![0-9a-fA-F]{2})", segment)
                else unquote_to_bytes(segment).decode()
            )
        except UnicodeDecodeError:
            return None

    tokens = [
        *"a+ /?#%\n\ufffdあ\U0001f600",
        *"%E3 %81 %82 %ef%bf%BD %EF %BF %ED%A0%80 %C0%AF %25 %2B %-0 %00".split(),
    ]
    rng = random.Random(3)
    urls = {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(5000)}
    actual_df = spark.createDataFrame([(url,) for url in urls], "url STRING").select(
        "url", decode_url_filename("url")
    )
    assert_rows_equal(actual_df, [(url, decode_with_stdlib(url)) for url in urls])
