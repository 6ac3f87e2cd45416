"""Incrementally update a table of PDF pages as new versions are downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.functions.content import PDF_HEADER, starts_with
from filewharf.functions.responses import is_good
from filewharf.operators.common import (
    broadcast_if_small,
    max_row_per_key,
    deduplicate_by_key,
)
from filewharf.operators.pdfs import explode_pages, read_pdfs
from filewharf.session import materialize, scratch_space
from filewharf.sources.output import Output
from filewharf.sources.state import KeyedTable
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay

_VERSION_COLUMNS = ["batch_id", "attempt"]


def versions_table(output: Output) -> KeyedTable:
    """Return the PDF versions table. Each row holds all pages of a version, so they are replaced atomically."""
    schema_ddl = (
        "url STRING, batch_id BIGINT, attempt INT, pages ARRAY<STRING>, error STRING"
    )
    return KeyedTable(output, "pdf_pages", schema_ddl, ["url"], _VERSION_COLUMNS)


def read_pages(output: Output) -> DataFrame:
    """Read the pages of each URL's latest version."""
    return explode_pages(versions_table(output).read(), "url", *_VERSION_COLUMNS)


def pdfs_of(responses: DataFrame) -> DataFrame:
    """Select successful responses whose content starts with the PDF header."""
    return responses.filter(is_good() & starts_with("content", PDF_HEADER)).select(
        "url", *_VERSION_COLUMNS, "content"
    )


def pdf_pages_writer(pdfs: DataFrame, output: Output) -> DataStreamWriter:
    """Build a writer that atomically replaces a URL's pages when a newer version arrives.

    Versions are selected using only the version columns. Only the selected files are parsed, in the scan stage.
    """
    table = versions_table(output)
    key_cols = ["url", *_VERSION_COLUMNS]

    @scratch_space()
    def upsert_pages(batch_df: DataFrame, _: int) -> None:
        incoming = materialize(
            max_row_per_key(batch_df.select(key_cols), ["url"], _VERSION_COLUMNS)
        )
        existing = table.lookup(incoming).select(
            "url", F.struct(*_VERSION_COLUMNS).alias("stored")
        )
        is_newer = F.isnull("stored") | (F.struct(*_VERSION_COLUMNS) > F.col("stored"))
        new_versions = materialize(
            incoming.join(existing, "url", "left").filter(is_newer).select(key_cols)
        )
        key_hashes = broadcast_if_small(
            new_versions.select(F.xxhash64(*key_cols).alias("wanted"))
        )
        parsed = materialize(
            read_pdfs(
                batch_df.join(
                    key_hashes, F.xxhash64(*key_cols) == F.col("wanted"), "left_semi"
                )
            )
        )
        table.upsert(
            deduplicate_by_key(parsed, key_cols).join(
                new_versions, key_cols, "left_semi"
            )
        )

    return pdfs.writeStream.foreachBatch(upsert_pages).option(
        "checkpointLocation", output.path("progress")
    )


def stream_pdf_pages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Parse PDFs from the download stream and return the pages of each URL's latest version."""
    output = Output(spark, out_dir)
    replay = Replay(output, tables_dir, n_portions, bytes_per_batch)
    replay.run(pdf_pages_writer(replay.stream("download_responses", pdfs_of), output))
    return read_pages(output).select("url", "page_no", "batch_id", "text", "error")
