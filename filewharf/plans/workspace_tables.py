"""End-to-end job that builds tables in each workspace's schema from the workspace settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.paths import dirname, is_safe_absolute_path, is_writable_target
from filewharf.operators.common import salted_lookup
from filewharf.operators.csv_files import (
    ORDER_LINES,
    accepted_records,
    decode_files,
    quarantined_records,
)
from filewharf.operators.csv_ranges import read_parts
from filewharf.operators.images import describe_images
from filewharf.operators.loader import Loader
from filewharf.operators.pdfs import describe_documents, read_pdfs_adaptively
from filewharf.plans.ingest import bootstrap_from_stored_files
from filewharf.plans.workspaces import prepare_workload_folders, schema_key
from filewharf.session import materialize
from filewharf.sources.catalog import register_external_table, workspace_schema
from filewharf.sources.filesystem import qualify_path
from filewharf.sources.host import RecordedHost
from filewharf.sources.many import for_each_row, union_tables
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table

# Target table for each source folder.
FOLDER_TABLES = {"csv": "order_lines", "pdf": "pdf_documents", "image": "images"}

# SQL expression for each table's row-level amount, which is summed per file.
_AMOUNT_EXPRS = {
    "order_lines": "quantity * unit_price",
    "pdf_documents": "total",
    "images": "NULL",
}
_FILE_KEY = ["path", "owner"]
_FILE_COLUMNS = [*_FILE_KEY, "folder", "length", "content"]


def build_workspace_tables(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Prepare each document workspace, load its folders and publish their contents as tables in its schema.

    The tables are ``order_lines``, ``pdf_documents`` and ``images``, shared by all volumes in a schema.
    Returns one row per file in those folders, with its row count and amount read back from its table.
    Rejected inputs, from workspaces to individual records, are written to tables in ``out_dir``.

    All schemas are extracted and written together, so query plan size does not grow with the schema count.
    """
    loader = Loader(Output(spark, out_dir), root)
    host = RecordedHost.from_tables(spark, tables_dir)
    output = loader.output
    folders = prepare_workload_folders(
        tables_dir, "documents", loader.root, output
    ).withColumn("owner", schema_key())

    requests = read_table(spark, tables_dir, "load_requests")
    targets = folders.select(
        dirname("folder_path").alias("volume_path"), F.col("folder").alias("kind")
    )
    matched_requests, unmatched_requests = _split_requests(requests, targets)
    output.table("other_requests").write(unmatched_requests)
    stored_files = read_table(spark, tables_dir, "volume_files").withColumn(
        "folder_path", dirname("path")
    )
    bootstrap_from_stored_files(
        loader, salted_lookup(stored_files, folders, ["folder_path"], ["path"], "semi")
    )
    loader.load(matched_requests, host)

    receipts = loader.receipts.read().withColumns(
        {"path": F.col("dest_path"), "folder_path": dirname("dest_path")}
    )
    files = salted_lookup(receipts, folders, ["folder_path"], ["path"], "inner")
    # Materialize the flag so that predicate pushdown can skip row groups when filtering for the rare false values.
    files = materialize(files.withColumn("is_on_disk", _is_on_disk()))
    is_read_in_ranges = (
        (F.col("folder") == "csv") & F.col("is_on_disk") & F.isnull("displaced_by")
    )
    on_disk_files = loader.with_contents(
        files.filter(F.col("is_on_disk") & ~is_read_in_ranges), host
    )
    whole_files = on_disk_files.select(_FILE_COLUMNS).union(
        _read_table_only_files(files, stored_files)
    )

    def filter_by_folder(folder: str) -> DataFrame:
        return whole_files.filter(F.col("folder") == folder).drop("folder")

    csv_parts = read_parts(
        files.filter(is_read_in_ranges).select(*_FILE_KEY, "length"),
        loader.root,
        "path",
    )
    csv_parts = csv_parts.drop("length").unionByName(
        decode_files(filter_by_folder("csv").drop("length"))
    )
    tables = _extract_tables(
        csv_parts, filter_by_folder("pdf"), filter_by_folder("image"), output
    )
    table_refs = materialize(
        folders.select("owner")
        .distinct()
        .withColumn("table", F.explode(F.lit(list(tables))))
    )
    _publish_tables(
        tables, table_refs, Output(spark, f"{qualify_path(spark, loader.root)}/Tables")
    )

    def read_amounts(table_ref: Row) -> DataFrame:
        df = read_workspace_table(spark, *table_ref.owner.split("."), table_ref.table)
        return df.selectExpr(
            "path", "1 AS n_rows", f"{_AMOUNT_EXPRS[table_ref.table]} AS amount"
        )

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        """Sum row counts and amounts per file. Each file belongs to one table, so sums per table group are final."""
        return df.groupBy("path").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount")
        )

    totals = union_tables(
        table_refs,
        read_amounts,
        "path STRING, n_rows BIGINT, amount DECIMAL(38,2)",
        combine=aggregate_by_file,
    )
    table_name = F.coalesce(
        *(
            F.when(F.col("folder") == folder, table)
            for folder, table in FOLDER_TABLES.items()
        )
    )
    return files.join(totals, "path", "left").select(
        "path",
        "catalog_name",
        "schema_name",
        table_name.alias("table_name"),
        "batch_id",
        F.zeroifnull("n_rows").alias("n_rows"),
        "amount",
    )


def read_workspace_table(
    spark: SparkSession, catalog_name: str, schema_name: str, table_name: str
) -> DataFrame:
    """Read a workspace table using the catalog and schema names from the workspace settings."""
    return spark.table(
        f"{workspace_schema(spark, catalog_name, schema_name)}.{table_name}"
    )


def _split_requests(
    requests: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split requests into (matched, unmatched) against distinct ``targets``, materializing the join for reuse."""
    flagged_targets = targets.withColumn("is_own", F.lit(True))
    joined = materialize(
        salted_lookup(requests, flagged_targets, targets.columns, ["request_id"])
    )
    return joined.filter("is_own").drop("is_own"), joined.filter("is_own IS NULL").drop(
        "is_own"
    )


def _is_on_disk() -> Column:
    return is_safe_absolute_path(F.col("path")) & is_writable_target(F.col("path"))


def _read_table_only_files(files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the ``files`` whose paths cannot be written to a filesystem, with content from ``stored_files``.

    ``stored_files`` is scanned once for all folders, and not at all if there are no such files.
    """
    table_only_files = files.filter("NOT is_on_disk")
    with_content = table_only_files.join(
        stored_files.filter(~_is_on_disk()).select("path", "content"), "path"
    ).select(_FILE_COLUMNS)
    return (
        with_content.limit(0)
        if table_only_files.isEmpty()
        else materialize(with_content)
    )


def _extract_tables(
    csv_parts: DataFrame, pdfs: DataFrame, images: DataFrame, output: Output
) -> dict[str, DataFrame]:
    """Extract the three tables for all schemas, writing unusable files and rejected records to ``output``."""
    records = materialize(ORDER_LINES.check_parts(csv_parts, *_FILE_KEY))
    documents = materialize(
        describe_documents(read_pdfs_adaptively(pdfs, "path"), *_FILE_KEY)
    )
    image_metadata = materialize(describe_images(images, *_FILE_KEY))
    output.table("csv_rejects").write(quarantined_records(records, "path"))
    invalid_images = image_metadata.filter("NOT is_valid").select(
        "path", F.lit("invalid")
    )
    output.table("unusable_files").write(
        documents.select("path", "error").dropna().union(invalid_images)
    )
    return {
        "order_lines": accepted_records(records),
        "pdf_documents": documents.filter("error IS NULL").drop("error"),
        "images": image_metadata.filter("is_valid").drop("is_valid"),
    }


def _publish_tables(
    tables: dict[str, DataFrame], table_refs: DataFrame, storage: Output
) -> None:
    """Write each table once, partitioned by owner, then create or replace an external table per ``table_refs`` row."""
    spark = storage.spark
    table_paths = {table: storage.new_path(table) for table in tables}
    table_schemas = {table: df.drop("owner").schema for table, df in tables.items()}
    for table, df in tables.items():
        df.hint("rebalance", "owner").write.parquet(
            table_paths[table], partitionBy="owner"
        )

    def register_table(table_ref: Row) -> None:
        qualified_name = (
            f"{workspace_schema(spark, *table_ref.owner.split('.'))}.{table_ref.table}"
        )
        register_external_table(
            spark,
            f"{table_paths[table_ref.table]}/owner={table_ref.owner}",
            table_schemas[table_ref.table],
            qualified_name,
        )

    for_each_row(table_refs, register_table)
