"""End-to-end jobs that ingest files from remote folders into volumes."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import blob_sha, length_and_sha256
from filewharf.functions.paths import (
    is_safe_absolute_path,
    is_writable_target,
    normalize_path,
)
from filewharf.operators.common import repartition_small_scan
from filewharf.operators.downloads import PRECEDENCE_COLUMNS, route_files
from filewharf.operators.loader import REQUESTS_PER_WAVE, Loader
from filewharf.plans.load_audits import compare_with_stored
from filewharf.sources.files import write_files
from filewharf.sources.host import RecordedHost
from filewharf.sources.http_host import MAX_CONCURRENT_TRANSFERS, HttpClient, HttpHost
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table

STORED_FILE_COLUMNS = ["dest_path", "batch_id", "url", "length", "sha256"]


def ingest_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    decode_names: bool = False,
) -> DataFrame:
    """Download the files in each requested folder and store them by kind, overwriting files of the same name.

    Returns the receipt of each stored file. Failed listings and downloads are recorded as rows
    in ``out_dir`` and do not block the rest of the load.
    """
    loader = Loader(Output(spark, out_dir), root, decode_names)
    loader.load(
        read_table(spark, tables_dir, "load_requests"),
        RecordedHost.from_tables(spark, tables_dir),
    )
    return loader.receipts.read().select(STORED_FILE_COLUMNS)


def ingest_from_live_host(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    decode_names: bool = False,
    *,
    api_url: str,
    max_transfers: int = MAX_CONCURRENT_TRANSFERS,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Ingest files from the HTTP host at ``api_url``, with at most ``max_transfers`` concurrent transfers."""
    output = Output(spark, out_dir)
    loader = Loader(output, root, decode_names)
    host = HttpHost(api_url, output.path("staging"), max_transfers, client)
    loader.load(read_table(spark, tables_dir, "load_requests"), host)
    return loader.receipts.read().select(STORED_FILE_COLUMNS)


def load_folder(
    spark: SparkSession,
    destination: str,
    owner: str,
    repo: str,
    path: str,
    out_dir: str | None = None,
    root: str | None = None,
    decode_names: bool = False,
    *,
    api_url: str,
    max_transfers: int = MAX_CONCURRENT_TRANSFERS,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Load one folder from a live host into ``destination`` (e.g. ``/Volumes/main/docs/raw/pdf``) under ``root``.

    No input table is required. The current timestamp is used as the batch ID, so a later call
    overwrites files of the same name. Returns the receipts of the files stored by this call.
    """
    volume_path, _, kind = destination.rstrip("/").rpartition("/")
    run_id = time.time_ns() // 1000
    request = dict(
        request_id=run_id,
        batch_id=run_id,
        volume_path=volume_path,
        kind=kind,
        owner=owner,
        repo=repo,
        path=path,
    )
    requests = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in request.items())
    )
    loader = Loader(Output(spark, out_dir), root, decode_names)
    loader.load(
        requests,
        HttpHost(api_url, loader.output.path("staging"), max_transfers, client),
        f"run{run_id}",
    )
    return (
        loader.receipts.read()
        .filter(F.col("batch_id") == run_id)
        .select(STORED_FILE_COLUMNS)
    )


def ingest_changed_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Incrementally load only the files whose listed checksum differs from the stored checksum.

    The stored state comes from the receipts of previous runs in ``out_dir``, falling back to
    ``volume_files``. Each path is downloaded at most once, from its latest listing, and entries
    that were already stored are not fetched again. Returns the status of each download.
    """
    loader = Loader(Output(spark, out_dir), root)
    candidates = compare_with_stored(spark, tables_dir)
    is_changed = F.col("action") != "skip"
    if loader.receipts.exists():
        candidates = candidates.withColumns(
            {
                "file": normalize_path("dest_path"),
                "version": F.struct(*PRECEDENCE_COLUMNS),
            }
        )
        receipts = loader.receipts.read().filter("displaced_by IS NULL")
        stored_versions = receipts.select(
            normalize_path("dest_path"), F.struct(*PRECEDENCE_COLUMNS), "blob_sha"
        ).toDF("file", "own", "own_sha")
        candidates = candidates.join(stored_versions, "file", "left")
        is_changed_since_receipt = F.expr(
            "version > own AND (own_sha = listed_sha) IS NOT TRUE"
        )
        is_changed = F.when(F.isnull("own"), is_changed).otherwise(
            is_changed_since_receipt
        )
    loader.load_manifest(
        candidates.filter(is_changed), RecordedHost.from_tables(spark, tables_dir)
    )
    return loader.downloads.read().select(*STORED_FILE_COLUMNS, "status", "reason")


def upsert_volume_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Upsert files by path into volumes that already contain files, without deleting any.

    The first run writes ``volume_files`` as the initial state. Returns every file with the
    ``action`` taken: ``added``, ``replaced``, ``unchanged`` or ``kept``.
    """
    loader = Loader(Output(spark, out_dir), root)
    bootstrap_from_stored_files(loader, read_table(spark, tables_dir, "volume_files"))
    loader.load(
        read_table(spark, tables_dir, "load_requests"),
        RecordedHost.from_tables(spark, tables_dir),
    )
    return loader.receipts.read().select(
        "dest_path", "action", "batch_id", "length", "sha256"
    )


def bootstrap_from_stored_files(loader: Loader, files: DataFrame) -> None:
    """Write ``files`` (path, content) and record their receipts, unless receipts already exist."""
    if loader.receipts.exists():
        return
    metadata_columns = *length_and_sha256("content"), blob_sha("content").alias(
        "blob_sha"
    )
    stored = files.select(
        F.col("path").alias("dest_path"), *metadata_columns, "content"
    )
    is_valid_path = is_safe_absolute_path(F.col("dest_path")) & is_writable_target(
        F.col("dest_path")
    )
    written = write_files(
        repartition_small_scan(stored.filter(is_valid_path), "dest_path"),
        loader.root,
        "dest_path",
    )
    loader.adopt(written.unionByName(stored.filter(~is_valid_path).drop("content")))


def resume_stopped_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    stop_at: datetime = datetime(2025, 4, 15, tzinfo=timezone.utc),
    requests_per_wave: int = REQUESTS_PER_WAVE,
) -> DataFrame:
    """Load the requests made before ``stop_at``, then resume from the checkpoint in a second run.

    The runs share state only through ``out_dir``. ``run_no`` identifies the run that stored each file.
    """
    output = Output(spark, out_dir)
    requests = read_table(spark, tables_dir, "load_requests")
    first_run_requests = requests.filter(F.col("requested_at") < stop_at)
    Loader(output, root).resume(
        first_run_requests,
        RecordedHost.from_tables(spark, tables_dir),
        requests_per_wave,
    )
    return ingest_new_requests(spark, tables_dir, output.uri, root, requests_per_wave)


def ingest_new_requests(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    requests_per_wave: int = REQUESTS_PER_WAVE,
) -> DataFrame:
    """Load only the requests not completed by a previous run with this ``out_dir``. Use this for scheduled runs.

    Progress is checkpointed every ``requests_per_wave`` requests or every eighth of the number already
    completed, whichever is larger. Increase ``requests_per_wave`` to keep a large cluster busy.
    """
    loader = Loader(Output(spark, out_dir), root)
    requests = read_table(spark, tables_dir, "load_requests")
    loader.resume(
        requests, RecordedHost.from_tables(spark, tables_dir), requests_per_wave
    )
    return loader.receipts.read().select(*STORED_FILE_COLUMNS, "run_no")


def ingest_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the listed, skipped, failed and fetched entry counts and the bytes fetched per file kind.

    Writes the ``downloads`` table, whose ``ok`` partition has the target path of each successful download.
    """
    host = RecordedHost.from_tables(spark, tables_dir)
    listings = host.list_folders(read_table(spark, tables_dir, "load_requests"))
    fetched = host.fetch(route_files(listings))
    log_table = Output(spark, out_dir).table("downloads", partition_by=["status"])
    download_log = log_table.write(
        fetched.select(
            "request_id",
            "kind",
            "pos",
            "url",
            "dest_path",
            "status",
            "reason",
            "length",
        )
    )

    skipped_entries = F.filter("entries", lambda entry: entry["download_url"].isNull())
    listing_stats = listings.groupBy("kind").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("outcome") != "ok").alias("n_bad_listings"),
        F.sum(F.array_size("entries")).alias("n_listed"),
        F.sum(F.array_size(skipped_entries)).alias("n_skipped"),
    )
    download_stats = download_log.groupBy("kind").agg(
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.sum("length").alias("bytes_ok"),
    )
    return listing_stats.join(download_stats, "kind", "left").fillna(0)
