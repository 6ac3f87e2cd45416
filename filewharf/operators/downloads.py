"""Map listing entries to destination paths, and deduplicate downloads to the latest one per path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filewharf.functions.paths import (
    decode_url_filename,
    is_safe_name,
    is_usable_name,
    is_writable_target,
    last_segment,
)
from filewharf.functions.responses import FIRST_ERROR_STATUS
from filewharf.operators.common import max_row_per_key
from filewharf.operators.listings import explode_entries, filter_downloadable

# Among downloads for the same path, the latest batch takes precedence, then the latest position in its listing.
PRECEDENCE_COLUMNS = ["batch_id", "pos", "url"]

# Content metadata that a host reports for a successful download.
CONTENT_METADATA_COLUMNS = ["length", "sha256", "blob_sha"]

FETCH_LOG_COLUMNS = [
    "request_id",
    "batch_id",
    "kind",
    "pos",
    "url",
    "dest_path",
    "status",
    "reason",
    "http_status",
    "length",
    "sha256",
]


def route_files(listings: DataFrame, decode_names: bool = False) -> DataFrame:
    """Build the manifest from decoded request listings: one row per downloadable entry, with its ``dest_path``.

    The file name is the last segment of the URL, decoded if ``decode_names`` is set. The folder is
    determined by the request's kind, never by the file extension.
    """
    request_cols = ["request_id", "batch_id", "volume_path", "kind", "listing_url"]
    downloadable, _ = filter_downloadable(explode_entries(listings, *request_cols))
    filename = (
        decode_url_filename("download_url")
        if decode_names
        else last_segment("download_url")
    )
    is_usable = is_safe_name(filename) if decode_names else is_usable_name(filename)
    return downloadable.select(
        *request_cols,
        "pos",
        F.col("download_url").alias("url"),
        F.concat("volume_path", F.lit("/"), "kind", F.lit("/"), filename).alias(
            "dest_path"
        ),
        is_usable.alias("has_usable_name"),
        F.col("size").alias("listed_size"),
        F.col("sha").alias("listed_sha"),
    )


def with_status(downloads: DataFrame, check_targets: bool = True) -> DataFrame:
    """Add ``status`` and ``reason`` to downloads joined with their responses.

    ``is_good`` must be null where there was no response. Content metadata is nulled for failed downloads.
    Jobs that only report on transfers can disable ``check_targets`` to skip validating destination paths.
    """
    reason = (
        F.when(~F.col("has_usable_name"), "bad_name")
        .when(
            F.lit(check_targets) & ~is_writable_target(F.col("dest_path")), "bad_target"
        )
        .when(F.col("is_good").isNull(), "no_response")
        .when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(~F.col("is_good"), "transfer_error")
    )
    succeeded = F.col("reason").isNull()
    content_metadata = {
        name: F.when(succeeded, F.col(name)) for name in CONTENT_METADATA_COLUMNS
    }
    status = F.when(succeeded, "ok").otherwise("failed")
    return (
        downloads.withColumn("reason", reason)
        .withColumns({"status": status, **content_metadata})
        .drop("is_good")
    )


def split_failures(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate the successful downloads from the failed ones."""
    return downloads.filter("status = 'ok'"), downloads.filter("status = 'failed'")


def latest_by_path(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download per ``dest_path``, so that a failure never replaces a good file."""
    succeeded, _ = split_failures(downloads)
    return max_row_per_key(
        succeeded.select("dest_path", *PRECEDENCE_COLUMNS, *CONTENT_METADATA_COLUMNS),
        ["dest_path"],
        PRECEDENCE_COLUMNS,
    )
