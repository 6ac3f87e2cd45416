"""Build tables from the files in the volumes' csv folders."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import byte_length
from filewharf.functions.values import BIGINT, DATE, MONEY
from filewharf.operators.common import max_row_per_key, repartition_small_scan
from filewharf.operators.csv_files import (
    ORDER_LINES,
    accepted_records,
    decode_files,
    profile_columns,
    quarantined_records,
)
from filewharf.operators.csv_ranges import RANGE_BYTES, read_parts
from filewharf.session import new_scratch_folder, materialize
from filewharf.sources.files import list_files, write_files
from filewharf.sources.output import Output
from filewharf.sources.state import KeyedTable
from filewharf.sources.tables import read_stored_files

LINE_KEY = ["order_no", "line_no"]
# Deduplication order for an order line: prefer the latest file, then the latest record within it.
RECENCY_COLUMNS = ["modified_at", "path", "record_no"]
_ORDER_RECORD_SCHEMA = (
    "path STRING, modified_at TIMESTAMP_LTZ, record_no BIGINT, "
    + ", ".join(
        f"{name} {value_type.sql_type}"
        for name, value_type in ORDER_LINES.columns.items()
    )
)

CSV_EXTENSION_PATTERN = r"(?i)\.csv\z"
# Candidate column types for schema inference, narrowest first.
CANDIDATE_TYPES = {"bigint": BIGINT, "decimal": MONEY, "date": DATE}


def load_csv(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Load the order files into one typed table, quarantining malformed records and files with other layouts.

    Writes the ``order_records`` table in one pass and returns its ``accepted`` partition. The
    ``rejected`` and ``refused`` partitions hold quarantined records and files, respectively.
    Files larger than ``range_bytes`` are split across tasks.
    """
    return _load_order_lines(
        read_stored_csv_parts(read_stored_csvs(spark, tables_dir), range_bytes),
        Output(spark, out_dir),
    )


def load_csv_folders(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    below: str = "",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Load order files of any size directly from the csv folders on storage.

    Writes and returns the same output as ``load_csv``, but needs no input table. Each task reads about
    ``range_bytes`` of a file at a time. ``below`` restricts the job to one path under the root.
    """
    files = list_files(spark, root, kinds=["csv"], below=below)
    return _load_order_lines(
        read_parts(files, root, "path", range_bytes), Output(spark, out_dir)
    )


def _load_order_lines(parts: DataFrame, output: Output) -> DataFrame:
    table = output.table("order_records", partition_by=["status"])
    return accepted_records(table.write(ORDER_LINES.check_parts(parts, "path")))


def csv_rejects(
    spark: SparkSession, tables_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """List every file and record that the typed load quarantines, with the reason."""
    parts = read_stored_csv_parts(read_stored_csvs(spark, tables_dir), range_bytes)
    return quarantined_records(ORDER_LINES.check_parts(parts, "path"), "path").drop(
        "raw"
    )


def infer_csv_schemas(
    spark: SparkSession, tables_dir: str, min_fit_percent: int = 95
) -> DataFrame:
    """Infer a schema for each distinct header in the ``*.csv`` files, using all records.

    Each column gets the narrowest type that parses at least ``min_fit_percent`` of its values, else ``string``.
    """
    files = read_stored_csvs(spark, tables_dir).filter(
        F.col("path").rlike(CSV_EXTENSION_PATTERN)
    )
    return infer_columns(read_stored_csv_parts(files), min_fit_percent)


def infer_columns(parts: DataFrame, min_fit_percent: int = 95) -> DataFrame:
    """Infer column types as ``infer_csv_schemas`` does, from already decoded file parts."""
    column_stats = profile_columns(parts, CANDIDATE_TYPES)
    threshold = F.greatest(F.col("n_values") * min_fit_percent, F.lit(1))
    matching_types = (
        F.when(F.col(f"n_{name}") * 100 >= threshold, name) for name in CANDIDATE_TYPES
    )
    return column_stats.select(
        "header",
        (F.col("index") + 1).alias("column_no"),
        F.get(F.split("header", ","), "index").alias("column_name"),
        "n_files",
        "n_values",
        "n_empty",
        F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
    )


def merge_csv_rows(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    arrived_since: datetime = datetime(2025, 2, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Upsert files modified at or after ``arrived_since`` into ``order_lines``, keeping the latest row per order line.

    If the table does not exist, it is first backfilled from the older files. ``action`` records whether a row was
    ``kept``, ``inserted`` or ``updated``. A record only replaces an older one, so the merge is
    idempotent. Records with a null key are written to the ``keyless_records`` table.
    """
    output = Output(spark, out_dir)
    table = KeyedTable(
        output,
        "order_lines",
        f"{_ORDER_RECORD_SCHEMA}, action STRING",
        LINE_KEY,
        RECENCY_COLUMNS,
    )
    is_new = F.col("modified_at") >= arrived_since
    files = read_stored_csvs(spark, tables_dir)
    records = materialize(
        order_records(files.filter(is_new) if table.exists() else files)
    )
    keyless_records_table(output).upsert(
        records.filter("order_no IS NULL OR line_no IS NULL")
    )
    if not table.exists():
        table.upsert(
            latest_order_lines(records.filter(~is_new)).withColumn(
                "action", F.lit("kept")
            )
        )

    incoming_df = materialize(latest_order_lines(records.filter(is_new)))
    existing_df = table.lookup(incoming_df).select(
        *LINE_KEY, F.struct(*RECENCY_COLUMNS).alias("stored")
    )
    changes = (
        incoming_df.join(existing_df, LINE_KEY, "left")
        .filter(F.isnull("stored") | (F.struct(*RECENCY_COLUMNS) > F.col("stored")))
        .withColumn(
            "action", F.when(F.isnull("stored"), "inserted").otherwise("updated")
        )
    )
    table.upsert(changes)
    return table.read().select(*ORDER_LINES.columns, "path", "action")


def keyless_records_table(output: Output) -> KeyedTable:
    """Return the quarantine table for null-key records, which keeps the latest version per path and record number."""
    return KeyedTable(
        output,
        "keyless_records",
        _ORDER_RECORD_SCHEMA,
        ["path", "record_no"],
        ["modified_at"],
    )


def order_records(files: DataFrame) -> DataFrame:
    """Parse the order files and return the accepted records with their recency columns."""
    return accepted_records(
        ORDER_LINES.check_parts(read_stored_csv_parts(files), "path", "modified_at")
    )


def latest_order_lines(records: DataFrame) -> DataFrame:
    """Return the latest record for each order line, dropping records with a null key."""
    return max_row_per_key(records.dropna(subset=LINE_KEY), LINE_KEY, RECENCY_COLUMNS)


def read_stored_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every stored file in a csv folder, regardless of extension."""
    return read_stored_files(spark, tables_dir, "csv")


def read_stored_csv_parts(
    files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Decode files stored as (path, length, content) rows into parts. Small files are decoded within the scan.

    A row cannot be split across tasks, so files larger than ``range_bytes`` are first staged on
    shared storage, where tasks can read byte ranges in parallel.
    """
    is_large = F.col("length") > range_bytes
    small_file_parts = decode_files(
        repartition_small_scan(files.filter(~is_large), "path")
    )
    if files.filter(is_large).isEmpty():
        return small_file_parts
    scratch_dir = new_scratch_folder(files.sparkSession, "csv")
    staging_columns = {
        "_file": F.concat(F.lit("/"), F.sha2("path", 256)),
        "length": byte_length("content"),
    }
    staged_files = write_files(
        files.filter(is_large).withColumns(staging_columns), scratch_dir, "_file"
    )
    return small_file_parts.union(
        read_parts(staged_files, scratch_dir, "_file", range_bytes).to(
            small_file_parts.schema.toNullable()
        )
    )
