"""Standalone jobs for inspecting or rerunning each ingestion step without storing any files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import sha256
from filewharf.functions.paths import decode_url_filename, is_safe_name, last_segment
from filewharf.functions.responses import is_good, is_permanent
from filewharf.operators import downloads, listings
from filewharf.operators.listings import LISTING_KEY
from filewharf.session import materialize
from filewharf.sources.host import RecordedHost
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table


def read_requested_listings(
    spark: SparkSession, tables_dir: str, merge_repeats: bool = False
) -> DataFrame:
    """Return each request with the decoded listing response for its batch.

    Jobs that work on paths rather than requests can set ``merge_repeats`` to deduplicate requests
    with the same batch, source and target before their entries are exploded.
    """
    requests = read_table(spark, tables_dir, "load_requests")
    if merge_repeats:
        grouped_requests = requests.groupBy(
            "batch_id", "volume_path", "kind", "owner", "repo", "path"
        )
        requests = grouped_requests.agg(F.max("request_id").alias("request_id"))
    return RecordedHost.from_tables(spark, tables_dir).list_folders(requests)


def read_fetched_downloads(
    spark: SparkSession,
    tables_dir: str,
    merge_repeats: bool = False,
    check_targets: bool = True,
) -> DataFrame:
    """Return the downloads for all requests, each with the result of its first attempt."""
    routed = downloads.route_files(
        read_requested_listings(spark, tables_dir, merge_repeats)
    )
    return RecordedHost.from_tables(spark, tables_dir).fetch(routed, check_targets)


def list_sources(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each requested folder and report which requests would silently load nothing, and why.

    Those requests are written to the ``bad_listings`` table with their response body.
    """
    responses = read_requested_listings(spark, tables_dir).withColumn(
        "n_entries", F.array_size("entries")
    )
    outcomes = responses.select(
        "request_id", "listing_url", "http_status", "outcome", "n_entries", "body"
    )
    Output(spark, out_dir).table("bad_listings").write(
        listings.bad_listings(outcomes).drop("n_entries")
    )
    return outcomes.drop("body")


def parse_listing(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every listing response, requested or not, into one row per entry.

    Writes the ``entries`` table, partitioned into ``downloadable`` and ``skipped``. Responses
    whose body is not a JSON array are written to ``bad_listings``.
    """
    output = Output(spark, out_dir)
    decoded = listings.decode_responses(
        read_table(spark, tables_dir, "listing_responses")
    )
    output.table("bad_listings").write(listings.bad_listings(decoded))

    status = (
        F.when(F.isnull("skip_reason"), "downloadable")
        .otherwise("skipped")
        .alias("status")
    )
    entries = listings.explode_entries(decoded, *LISTING_KEY)
    entries = entries.select(
        *LISTING_KEY, "pos", "name", "download_url", "skip_reason", status
    )
    return (
        output.table("entries", partition_by=["status"]).write(entries).drop("status")
    )


def filter_downloadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the entries in the requested folders that have a download URL."""
    entries = listings.explode_entries(
        read_requested_listings(spark, tables_dir), "request_id"
    )
    downloadable, _ = listings.filter_downloadable(entries)
    return downloadable.select("request_id", "pos", "name", "size", "download_url")


def derive_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the raw file name used by the load and the URL-decoded name for each download URL."""
    urls = read_table(spark, tables_dir, "download_responses").select("url").distinct()
    file_names = urls.withColumns(
        {"raw_name": last_segment("url"), "decoded_name": decode_url_filename("url")}
    )
    return file_names.withColumn("is_safe", is_safe_name(F.col("decoded_name")))


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the load, returning each listed file's target path and whether its name is usable."""
    routed = downloads.route_files(read_requested_listings(spark, tables_dir))
    return routed.select("request_id", "pos", "url", "dest_path", "has_usable_name")


def fetch_files(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch each listed file once and record the result as a row, without writing to any volume.

    The results are written to the ``downloads`` table, partitioned into ``ok`` and ``failed``.
    """
    fetched = read_fetched_downloads(spark, tables_dir, check_targets=False).select(
        downloads.FETCH_LOG_COLUMNS
    )
    return (
        Output(spark, out_dir)
        .table("downloads", partition_by=["status"])
        .write(fetched)
        .drop("batch_id", "kind")
    )


def split_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the downloads that a load rejects before opening the target file, with the failure reason."""
    _, failed = downloads.split_failures(read_fetched_downloads(spark, tables_dir))
    return failed.select(
        "request_id", "pos", "url", "dest_path", "reason", "http_status"
    )


def latest_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest successful download for each target path, without writing any files."""
    return downloads.latest_by_path(
        read_fetched_downloads(spark, tables_dir, merge_repeats=True)
    ).drop("blob_sha")


def retry_failed_fetches(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Retry transient failures, up to ``max_attempts`` attempts in total, and return each download's outcome.

    The outcome is ``ok``, ``recovered``, ``permanent`` or ``gave_up``. Downloads with either of the
    last two are written to the ``still_failing`` table for a later run.
    """
    response = F.struct(
        "attempt",
        "http_status",
        is_permanent().alias("is_permanent"),
        F.when(is_good(), sha256("content")).alias("sha256"),
    )
    attempt_numbers = range(1, max_attempts + 1)
    attempts = (
        read_table(spark, tables_dir, "download_responses")
        .filter(F.col("attempt").between(1, max_attempts))
        .select("batch_id", "url", response.alias("answer"))
        .groupBy("batch_id", "url")
        .agg(
            F.array(
                *(
                    F.max(F.when(F.col("answer.attempt") == n, F.col("answer")))
                    for n in attempt_numbers
                )
            ).alias("all")
        )
    )

    def is_final_attempt(attempt, index):
        return (
            attempt.sha256.isNotNull()
            | attempt.is_permanent
            | F.get("all", index + 1).isNull()
        )

    final_attempts = attempts.filter(F.get("all", 0).isNotNull()).withColumn(
        "last", F.get(F.filter("all", is_final_attempt), 0)
    )
    outcome = (
        F.when(
            F.isnotnull("last.sha256"),
            F.when(F.col("last.attempt") == 1, "ok").otherwise("recovered"),
        )
        .when(F.col("last.is_permanent"), "permanent")
        .otherwise("gave_up")
    )
    results = final_attempts.withColumns(
        {"outcome": outcome, "n_attempts": F.col("last.attempt")}
    )
    outcomes = materialize(
        results.select(
            "batch_id",
            "url",
            "outcome",
            "n_attempts",
            "last.http_status",
            "last.sha256",
        )
    )
    Output(spark, out_dir).table("still_failing").write(
        outcomes.filter("sha256 IS NULL").drop("sha256")
    )
    return outcomes
