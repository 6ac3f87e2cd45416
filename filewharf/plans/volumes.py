"""Write, scan, catalog and audit the files stored in volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import (
    detect_file_format,
    is_truncated,
    length_and_sha256,
    sha256,
)
from filewharf.functions.paths import (
    folder_and_ancestors,
    dirname,
    is_safe_absolute_path,
    last_segment,
)
from filewharf.operators.common import repartition_across_cores, repartition_small_scan
from filewharf.operators.loader import storage_root
from filewharf.sources import catalog as named_tables
from filewharf.sources import files
from filewharf.sources.output import Output
from filewharf.sources.tables import read_stored_files, read_table

# Expected file formats by folder kind. CSV has no magic bytes, so it is detected as "other".
EXPECTED_FORMATS = {"csv": ["other"], "pdf": ["pdf"], "image": ["png", "jpeg"]}

# Prefix that the load logs before each path it is about to write.
SAVE_LOG_PREFIX = "Saving "


def write_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write ``volume_files`` to storage, then read each file back to record its length and checksum.

    Paths that could escape the root or are invalid on a filesystem are marked ``refused``. Any write
    error fails the job before the ``write_receipts`` table is saved.
    """
    output = Output(spark, out_dir)
    root = storage_root(output, root)
    stored_files = read_table(spark, tables_dir, "volume_files")
    read_back = files.read_files(
        repartition_across_cores(write_stored_files(stored_files, root), "path"),
        root,
        "path",
    )
    written = read_back.select(
        "path", F.lit("written").alias("status"), *length_and_sha256("content")
    )
    rejected = stored_files.filter(~is_safe_absolute_path(stored_files.path)).select(
        "path", F.lit("refused").alias("status")
    )
    receipts = written.unionByName(
        rejected, allowMissingColumns=True
    ).withColumnRenamed("path", "dest_path")
    return output.table("write_receipts").write(receipts)


def scan_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write ``volume_files`` to storage, then scan the pdf and image folders for PDFs and images."""
    root = storage_root(Output(spark, out_dir), root)
    write_stored_files(read_table(spark, tables_dir, "volume_files"), root)
    scanned_files = files.scan_volumes(
        spark, root, ["pdf", "image"], [".pdf", ".png", ".jpg"]
    )
    return scanned_files.select(
        "path", "kind", "file_name", *length_and_sha256("content")
    )


def take_stock(spark: SparkSession, root: str, below: str = "") -> DataFrame:
    """Count files and bytes on storage by folder and file extension, without opening any file.

    Files that ``scan_files`` would skip are included, and also counted in ``n_empty`` or ``n_hidden``.
    ``below`` restricts the job to one path under the root, such as ``/Volumes/main``.
    """
    file_name = last_segment("path")
    extension = F.regexp_extract(file_name, r"(?s).(\.[A-Za-z0-9]+)\z", 1)
    return (
        files.list_files(spark, root, below=below)
        .groupBy(dirname("path").alias("folder"), extension.alias("ending"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.max("length").alias("max_length"),
            F.count_if(F.col("length") == 0).alias("n_empty"),
            F.count_if(file_name.startswith("_") | file_name.startswith(".")).alias(
                "n_hidden"
            ),
        )
    )


def save_table(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    schema: str | None = None,
    refresh_kind: str = "pdf",
    catalog: str | None = None,
) -> DataFrame:
    """Save the volume files as the catalog table ``{schema}.files``, partitioned by kind.

    The ``refresh_kind`` partition is then overwritten, leaving the other partitions unchanged.
    If ``catalog`` is given, the table goes in the schema that setup created for that workspace.
    """
    table_name = f"{named_tables.ensure_output_schema(Output(spark, out_dir), schema, catalog)}.files"
    stored_files = read_stored_files(spark, tables_dir, *EXPECTED_FORMATS)
    named_tables.save_table(stored_files, table_name, partition_by="kind")
    named_tables.replace_partition(stored_files, table_name, "kind", refresh_kind)
    return spark.table(table_name).select(
        "path", "kind", "modified_at", "length", sha256("content").alias("sha256")
    )


def audit_file_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored files that are empty, error pages, in the wrong folder or truncated, ignoring file names."""
    stored_files = read_stored_files(spark, tables_dir, *EXPECTED_FORMATS).withColumn(
        "format", detect_file_format("content")
    )
    expected_pairs = [
        f"{kind}/{fmt}" for kind, formats in EXPECTED_FORMATS.items() for fmt in formats
    ]
    problem = (
        F.when(F.col("format") == "empty", "empty")
        .when(F.col("format") == "html", "error_page")
        .when(
            ~F.concat_ws("/", "kind", "format").isin(expected_pairs),
            "unexpected_format",
        )
        .when(is_truncated("content", F.col("format")), "truncated")
    )
    return stored_files.select(
        "path", "kind", "format", problem.alias("problem")
    ).filter("problem IS NOT NULL")


def identical_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate non-empty files by content hash and report the bytes wasted per group."""
    digests = read_table(spark, tables_dir, "volume_files").select(
        "path", "modified_at", *length_and_sha256("content")
    )
    return (
        digests.filter("length > 0")
        .groupBy("sha256", "length")
        .agg(
            F.count("*").alias("n_paths"),
            F.min(F.struct("modified_at", "path"))["path"].alias("first_path"),
        )
        .filter("n_paths > 1")
        .withColumn("wasted_bytes", F.col("length") * (F.col("n_paths") - 1))
    )


def volume_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up file and byte counts to every storage level: catalog, schema, volume and folder."""
    # Pre-aggregate by parent folder so that the ancestor explode multiplies folders rather than files.
    folder_totals = (
        read_table(spark, tables_dir, "volume_files")
        .groupBy(dirname("path").alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.max("length").alias("max_length"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    return (
        folder_totals.withColumn("folder", F.explode(folder_and_ancestors("folder")))
        .groupBy("folder", F.regexp_count("folder", F.lit("/")).alias("depth"))
        .agg(
            *(F.sum(name).alias(name) for name in ("n_files", "n_bytes")),
            *(F.max(name).alias(name) for name in ("max_length", "last_modified_at")),
        )
    )


def reconcile_save_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile earlier load logs with the stored files, since a log line does not guarantee a write.

    Each path's ``state`` is ``missing``, ``unannounced``, ``stale`` or ``saved``. Thread output can
    interleave, so one line may contain several paths. Modification times have one-second precision,
    so a file is stale only if it is more than a second older than its latest log entry.
    """
    log_lines = (
        read_table(spark, tables_dir, "save_log")
        .filter(F.col("line").contains(f"{SAVE_LOG_PREFIX}/"))
        .distinct()
    )
    logged_paths = (
        log_lines.select(
            "printed_at",
            F.posexplode(F.split("line", f"{SAVE_LOG_PREFIX}(?=/)")).alias(
                "pos", "path"
            ),
        )
        .filter("pos > 0")
        .groupBy("path")
        .agg(
            F.count("*").alias("n_announced"),
            F.max("printed_at").alias("last_printed_at"),
        )
    )
    stored_files = read_table(spark, tables_dir, "volume_files").select(
        "path", "modified_at"
    )
    state = (
        F.when(F.isnull("modified_at"), "missing")
        .when(F.isnull("n_announced"), "unannounced")
        .when(F.expr("modified_at < last_printed_at - INTERVAL 1 SECOND"), "stale")
        .otherwise("saved")
    )
    return logged_paths.join(stored_files, "path", "full").select(
        "path",
        F.zeroifnull("n_announced").alias("n_announced"),
        "last_printed_at",
        state.alias("state"),
    )


def write_stored_files(stored_files: DataFrame, root: str) -> DataFrame:
    """Write the (path, content) rows that have safe paths as files under ``root``, and return their paths."""
    valid_files = stored_files.filter(is_safe_absolute_path(stored_files.path)).select(
        "path", "content"
    )
    return files.write_files(repartition_small_scan(valid_files, "path"), root, "path")
