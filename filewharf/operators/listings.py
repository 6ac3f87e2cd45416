"""Build folder listing URLs and parse the JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filewharf.functions.listing_json import TEXT_KEYS, read_listing
from filewharf.operators.common import (
    make_file_udf,
    repartition_small_scan,
    with_expensive_column,
)
from filewharf.session import materialize

# Deduplication key for listing responses.
LISTING_KEY = ["batch_id", "listing_url"]

_ENTRY_SCHEMA = f"struct<{', '.join(f'{key}: string' for key in TEXT_KEYS)}, size: bigint, skip_reason: string>"
# Only JSON strings can be cast to binary. A variant costs a copy, but distinguishes a null from a missing key.
_RAW_ENTRY_SCHEMA = "struct<name: binary, type: binary, sha: binary, url: binary, download_url: variant, size: variant>"
# Only arrays, objects, strings and numbers can exceed the JVM parser's limits. Excludes error pages and most truncated bodies.
_JSON_CANDIDATE_PATTERN = r'(?s)\A\s*+(?:\[.*\]|\{.*\}|".*"|[-0-9].*)\s*+\z'


def listing_url(api_url: str) -> Column:
    """Build the listing URL from a request's ``owner``, ``repo`` and ``path``; null if any of them is null."""
    path = F.col("path")
    slash = F.when(path.startswith("/"), "").otherwise("/")
    return F.concat(
        F.lit(f"{api_url}/repos/"),
        "owner",
        F.lit("/"),
        "repo",
        F.lit("/contents"),
        slash,
        path,
    )


def decode_listings(listings: DataFrame) -> DataFrame:
    """Parse each row's ``body`` into ``entries`` and add the parse ``outcome``.

    The outcome is ``no_answer``, ``not_json``, ``not_array`` or ``ok``. The HTTP status is ignored, since
    hosts send error pages with status 200 and vice versa. ``body`` is retained only for bad listings.

    An entry's text fields are set only for JSON strings, and its ``size`` only for a 64-bit integer.
    Its ``skip_reason`` is ``not_object`` if it is not a JSON object, ``no_key`` if download_url is
    missing, or ``no_url`` if download_url is not a string.

    Bodies are parsed in the JVM. Only those that it rejects but that could still be valid JSON fall
    back to a Python UDF. A batch DataFrame is parsed eagerly, so that its plan includes the fallback
    branch only if some body needs it.
    """
    parsed = _parse_in_jvm(listings)
    needs_fallback = F.isnull("outcome")
    if not listings.isStreaming:
        parsed = materialize(parsed)
        if parsed.filter(needs_fallback).isEmpty():
            return parsed
    return parsed.filter(~needs_fallback).union(
        _parse_with_fallback(parsed.filter(needs_fallback))
    )


def _parse_in_jvm(listings: DataFrame) -> DataFrame:
    # The parser ignores text after the first value. Wrapping the body in an array with a sentinel makes that an error.
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel, F.lit("]"))
    )
    is_parsed = F.try_variant_get("_json", "$[1]", "string").eqNullSafe(sentinel)
    entries = F.when(
        is_parsed,
        F.transform(
            F.try_variant_get("_json", "$[0]", f"array<{_RAW_ENTRY_SCHEMA}>"),
            _parse_entry,
        ),
    )
    is_json = F.when(is_parsed, True).when(
        ~F.col("body").rlike(_JSON_CANDIDATE_PATTERN), False
    )
    return _with_outcome(
        with_expensive_column(listings, "_json", wrapped), is_json, entries
    ).drop("_json")


def _parse_with_fallback(listings: DataFrame) -> DataFrame:
    read_listing_udf = make_file_udf(
        listings.sparkSession,
        read_listing,
        f"struct<is_json: boolean, entries: array<{_ENTRY_SCHEMA}>>",
    )
    parsed = listings.drop("entries", "outcome").withColumn(
        "_json", read_listing_udf("body")
    )
    return _with_outcome(parsed, F.col("_json.is_json"), F.col("_json.entries")).drop(
        "_json"
    )


def _with_outcome(listings: DataFrame, is_json: Column, entries: Column) -> DataFrame:
    """Add ``entries`` and ``outcome``. The outcome is null for a body whose ``is_json`` is null."""
    outcome = (
        F.when(F.isnull("body"), "no_answer")
        .when(F.isnotnull("entries"), "ok")
        .when(is_json, "not_array")
        .when(~is_json, "not_json")
    )
    bad_body = F.when(F.isnull("entries"), F.col("body"))
    return with_expensive_column(listings, "entries", entries).withColumns(
        {"outcome": outcome, "body": bad_body}
    )


def _parse_entry(element: Column) -> Column:
    text_fields = {
        key: element[key].try_cast("binary").cast("string") for key in TEXT_KEYS
    }
    size = F.when(
        F.schema_of_variant(element["size"]) == "BIGINT", element["size"].cast("bigint")
    )
    skip_reason = (
        F.when(element.isNull(), "not_object")
        .when(element["download_url"].isNull(), "no_key")
        .when(text_fields["download_url"].isNull(), "no_url")
    )
    fields = {**text_fields, "size": size, "skip_reason": skip_reason}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate a log of listing responses and apply ``decode_listings``, keeping ``http_status``."""
    repartitioned = repartition_small_scan(
        responses.select(*LISTING_KEY, "http_status", "body"), *LISTING_KEY
    )
    return decode_listings(repartitioned.dropDuplicates(LISTING_KEY))


def readable_listings(responses: DataFrame) -> DataFrame:
    """Return one row, with its ``entries``, per listing response whose body is a JSON array."""
    return (
        decode_responses(responses)
        .filter("entries IS NOT NULL")
        .select(*LISTING_KEY, "entries")
    )


def bad_listings(listings: DataFrame) -> DataFrame:
    """Return the decoded listings that are not JSON arrays and would silently load nothing."""
    return listings.filter("outcome != 'ok'").drop("entries")


def explode_entries(listings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per entry, with ``keep_cols``, its zero-based ``pos``, its fields and its ``skip_reason``."""
    return listings.select(
        *keep_cols, F.posexplode("entries").alias("pos", "entry")
    ).select(*keep_cols, "pos", "entry.*")


def filter_downloadable(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into those with a download URL and those that are skipped."""
    return entries.filter("download_url IS NOT NULL"), entries.filter(
        "download_url IS NULL"
    )
