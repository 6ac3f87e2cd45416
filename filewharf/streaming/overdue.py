"""Flag listed files with no successful download started by their deadline.

A stream-stream outer join emits unmatched rows only after the watermark passes, and drops later data.
Instead, a listed file is flagged as overdue until a matching response is found, regardless of which
side arrives first or how late. Live monitors should read only rows whose ``due_at`` has passed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.functions.responses import is_good
from filewharf.functions.times import epoch_day, shift_timestamp
from filewharf.operators.common import lookup, build_range_filter
from filewharf.operators.listings import (
    LISTING_KEY,
    decode_listings,
    explode_entries,
    filter_downloadable,
    listing_url,
)
from filewharf.session import materialize, scratch_space
from filewharf.sources.host import DEFAULT_API_URL
from filewharf.sources.output import Output
from filewharf.sources.state import DailyLog, KeyedTable
from filewharf.sources.tables import read_table
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay

_LISTED_COLUMNS = [*LISTING_KEY, "url", "received_at", "due_at"]


def overdue_table(output: Output) -> KeyedTable:
    """Return the table of all files ever flagged as overdue.

    A late-arriving response for a download that started on time clears ``is_overdue``.
    """
    schema_ddl = """
        batch_id BIGINT, listing_url STRING, url STRING, received_at TIMESTAMP_LTZ, due_at TIMESTAMP_LTZ,
        is_overdue BOOLEAN, batch_no BIGINT"""
    return KeyedTable(
        output,
        "overdue",
        schema_ddl,
        [*LISTING_KEY, "url"],
        ["batch_no"],
        route=["batch_id", "url"],
    )


def listed_files(
    listings: DataFrame, deadline: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Extract downloadable files from listing responses, setting ``due_at`` to ``received_at`` plus ``deadline``."""
    files, _ = filter_downloadable(
        explode_entries(decode_listings(listings), *LISTING_KEY, "received_at")
    )
    files = files.withColumns(
        {"url": files.download_url, "due_at": shift_timestamp("received_at", deadline)}
    )
    return files.select(_LISTED_COLUMNS)


def deliveries_of(responses: DataFrame) -> DataFrame:
    """Select successful download attempts with their start times."""
    return responses.filter(is_good()).select(
        "batch_id", "url", "started_at", epoch_day("started_at").alias("day")
    )


def overdue_writer(
    files: DataFrame, downloads: DataFrame, requests: DataFrame, output: Output
) -> DataStreamWriter:
    """Build a writer that matches listed files to successful downloads and upserts their overdue status.

    ``requests`` is a static DataFrame containing the keys of the listings to monitor.
    """
    download_log = DailyLog(output, "deliveries", downloads.schema)
    overdue = overdue_table(output)

    @scratch_space()
    def upsert_overdue(batch_df: DataFrame, batch_no: int) -> None:
        incoming = materialize(batch_df.distinct())
        new_downloads = incoming.filter("started_at IS NOT NULL").select(
            downloads.columns
        )
        download_log.append(new_downloads)
        in_id_range = build_range_filter(incoming, "batch_id")
        keys = requests.filter(in_id_range).select(LISTING_KEY).distinct()
        new_files = lookup(
            incoming.filter("due_at IS NOT NULL"), keys, LISTING_KEY, "left_semi"
        ).select(_LISTED_COLUMNS)
        days = incoming.select(
            F.explode(F.sequence(epoch_day("received_at"), epoch_day("due_at"))).alias(
                "day"
            )
        )
        unmatched = _join_deliveries(
            new_files, download_log.read_days_of(days).filter(in_id_range), "left_anti"
        )
        flagged = overdue.lookup(
            new_downloads, among=in_id_range & (F.col("batch_no") < batch_no)
        ).filter("is_overdue")
        cleared = _join_deliveries(
            flagged.select(_LISTED_COLUMNS), new_downloads, "left_semi"
        )
        updates = unmatched.withColumn("is_overdue", F.lit(True)).union(
            cleared.withColumn("is_overdue", F.lit(False))
        )
        overdue.upsert(updates.withColumn("batch_no", F.lit(batch_no)))

    events = files.unionByName(downloads, allowMissingColumns=True)
    return events.writeStream.foreachBatch(upsert_overdue).option(
        "checkpointLocation", output.path("progress")
    )


def stream_overdue_downloads(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Match the listing and download streams and return the files that missed the ten-minute deadline."""
    output = Output(spark, out_dir)
    requests = read_table(spark, tables_dir, "load_requests").withColumn(
        "listing_url", listing_url(DEFAULT_API_URL)
    )
    replay = Replay(output, tables_dir, n_portions, bytes_per_batch)
    files = replay.stream("listing_responses", listed_files)
    replay.run(
        overdue_writer(
            files, replay.stream("download_responses", deliveries_of), requests, output
        )
    )
    return (
        overdue_table(output)
        .read()
        .filter("is_overdue")
        .select(*LISTING_KEY, "url", "due_at")
    )


def _join_deliveries(files: DataFrame, downloads: DataFrame, how: str) -> DataFrame:
    downloads = downloads.selectExpr(
        "batch_id AS run", "url AS delivered_url", "started_at"
    )
    is_on_time = F.expr(
        "batch_id = run AND url = delivered_url AND started_at BETWEEN received_at AND due_at"
    )
    return files.join(downloads, is_on_time, how)
