"""The repository host interface used by the load, and an implementation that replays response logs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import blob_sha, length_and_sha256
from filewharf.functions.paths import normalize_path
from filewharf.functions.responses import is_good
from filewharf.operators.common import (
    lookup,
    force_shuffle_join,
    split_by_range,
    build_range_filter,
    deduplicate_by_key,
)
from filewharf.operators.downloads import with_status
from filewharf.operators.listings import LISTING_KEY, decode_responses, listing_url
from filewharf.sources.files import write_files
from filewharf.sources.tables import read_table

DEFAULT_API_URL = "https://api.git.example"

# Target number of files per write batch. Their key hashes are broadcast to filter out other content before the shuffle.
FILES_PER_DELIVERY = 5_000_000
# Spark uses few tasks for inputs this small, but write cost is per file, so they are repartitioned across all cores.
MAX_RESHUFFLED_BYTES = 64 << 20

_DOWNLOAD_KEY = ["batch_id", "url"]


class Host(ABC):
    """Lists remote directories and writes their files to storage.

    Fetching and delivery are separate steps, so that files can be selected by metadata and only
    the selected content is transferred.
    """

    api_url: str

    def list_folders(self, requests_df: DataFrame) -> DataFrame:
        """Add ``listing_url``, ``http_status``, ``body``, ``outcome`` and ``entries`` to the requests.

        Parsed responses are materialized, so reusing the result does not repeat requests or parsing.
        """
        responses_df = self._answer_listings(
            requests_df.withColumn("listing_url", listing_url(self.api_url))
        )
        fallback_outcome = F.when(F.isnull("listing_url"), "bad_request").otherwise(
            "no_answer"
        )
        return responses_df.withColumn(
            "outcome", F.coalesce("outcome", fallback_outcome)
        )

    def fetch(self, downloads_df: DataFrame, check_targets: bool = True) -> DataFrame:
        """Add ``status``, ``reason``, ``http_status``, content length and checksums to the routed downloads."""
        return with_status(self._answer_downloads(downloads_df), check_targets)

    def narrowed_to(self, requests_df: DataFrame) -> Host:
        """Return a host that gives the same responses for ``requests_df``, more cheaply if it is a small subset."""
        return self

    @abstractmethod
    def deliver(self, selected_df: DataFrame, root: str) -> None:
        """Write each fetched file to its ``dest_path`` under ``root``. ``selected_df`` may be evaluated more than once."""

    @abstractmethod
    def _answer_listings(self, requests_df: DataFrame) -> DataFrame:
        """Add ``http_status`` and the decoded response. Each listing is decoded once, even if requests share it."""

    @abstractmethod
    def _answer_downloads(self, downloads_df: DataFrame) -> DataFrame:
        """Add ``http_status``, ``is_good``, ``length``, ``sha256`` and ``blob_sha``."""


@dataclass(frozen=True)
class RecordedHost(Host):
    """Replays the logged responses for each run. Downloads use the response from the first attempt."""

    listing_responses: DataFrame
    download_responses: DataFrame
    api_url: str = DEFAULT_API_URL

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> RecordedHost:
        return cls(
            *(
                read_table(spark, tables_dir, name)
                for name in ("listing_responses", "download_responses")
            )
        )

    def narrowed_to(self, requests_df: DataFrame) -> RecordedHost:
        """Filter the logs to the requests' ``batch_id`` range. Logs are in arrival order, so this skips most row groups."""
        range_filter = build_range_filter(requests_df, "batch_id")
        return replace(
            self,
            listing_responses=self.listing_responses.filter(range_filter),
            download_responses=self.download_responses.filter(range_filter),
        )

    def deliver(self, selected_df: DataFrame, root: str) -> None:
        for files_df in self.deliveries(selected_df):
            write_files(files_df, root, normalize_path("dest_path"))

    def deliveries(self, selected_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the selected files' ``dest_path`` and ``content`` in batches that each scan one ``batch_id`` range of the log."""
        key_hash = F.xxhash64(*_DOWNLOAD_KEY)
        n_cores = selected_df.sparkSession.sparkContext.defaultParallelism
        agg_exprs = (
            F.count("*").alias("n_files"),
            F.sum("length"),
            F.min("batch_id"),
            F.max("batch_id"),
        )
        totals = selected_df.agg(*agg_exprs).first()
        for range_df in split_by_range(
            selected_df,
            "batch_id",
            [1] * math.ceil(totals.n_files / FILES_PER_DELIVERY),
        ):
            n_files, n_bytes, min_id, max_id = (
                totals if range_df is selected_df else range_df.agg(*agg_exprs).first()
            )
            responses_df = self._first_attempts().filter(
                is_good() & F.col("batch_id").between(min_id, max_id)
            )
            # A single run can exceed FILES_PER_DELIVERY, so split each range into hash buckets.
            n_buckets = math.ceil(n_files / FILES_PER_DELIVERY)
            for bucket_id in range(n_buckets):
                bucket_df = range_df.filter(
                    F.pmod(key_hash, F.lit(n_buckets)) == bucket_id
                )
                key_hashes_df = F.broadcast(bucket_df.select(key_hash.alias("wanted")))
                contents_df = responses_df.join(
                    key_hashes_df, key_hash == F.col("wanted"), "left_semi"
                )
                # The join reuses the deduplication shuffle, so content is shuffled only once. The join key
                # is not skewed: each (batch_id, url) is selected at most once per target directory.
                contents_df = force_shuffle_join(
                    deduplicate_by_key(contents_df, _DOWNLOAD_KEY)
                )
                files_df = bucket_df.join(contents_df, _DOWNLOAD_KEY).select(
                    "dest_path", "content"
                )
                yield (
                    files_df.repartition(n_cores, "dest_path")
                    if n_bytes <= MAX_RESHUFFLED_BYTES
                    else files_df
                )

    def _first_attempts(self) -> DataFrame:
        return self.download_responses.filter("attempt = 1")

    def _answer_listings(self, requests_df: DataFrame) -> DataFrame:
        return lookup(
            requests_df,
            force_shuffle_join(decode_responses(self.listing_responses)),
            LISTING_KEY,
        )

    def _answer_downloads(self, downloads_df: DataFrame) -> DataFrame:
        # Compute length and checksums during the scan to avoid shuffling content. Spark prunes unused checksums.
        responses_df = self._first_attempts().select(
            *_DOWNLOAD_KEY,
            "http_status",
            is_good().alias("is_good"),
            *length_and_sha256("content"),
            blob_sha("content").alias("blob_sha"),
        )
        return lookup(
            downloads_df,
            force_shuffle_join(responses_df.dropDuplicates(_DOWNLOAD_KEY)),
            _DOWNLOAD_KEY,
        )
