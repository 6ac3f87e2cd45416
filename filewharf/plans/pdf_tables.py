"""Jobs that build tables from the files in the volumes' pdf folders and validate the extracted data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.operators.common import salted_lookup, repartition_small_scan
from filewharf.operators.fields import with_fields
from filewharf.operators.loader import Loader
from filewharf.operators.pdfs import (
    PART_BYTES,
    describe_documents,
    document_text,
    extract_line_items,
    explode_pages,
    read_pdfs_adaptively,
)
from filewharf.plans.csv_tables import (
    latest_order_lines,
    order_records,
    read_stored_csvs,
)
from filewharf.session import materialize
from filewharf.sources.catalog import ensure_output_schema, save_table
from filewharf.sources.host import RecordedHost
from filewharf.sources.output import Output
from filewharf.sources.tables import read_stored_files, read_table


def read_stored_pdfs(
    spark: SparkSession, tables_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Parse every file in a pdf folder, regardless of its name, and return its ``pages`` or ``error``."""
    files = read_stored_files(spark, tables_dir, "pdf").select(
        "path", "length", "content"
    )
    return read_pdfs_adaptively(
        repartition_small_scan(files, "path"), "path", part_bytes
    ).drop("length")


def extract_pdf_text(
    spark: SparkSession, tables_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Extract the text of each stored PDF page, including Japanese, with one error row per unreadable file.

    The error is ``not_pdf``, ``truncated``, ``encrypted``, ``unsupported_font`` or ``unreadable``.
    Files larger than ``part_bytes`` have their pages split across multiple tasks.
    """
    return explode_pages(read_stored_pdfs(spark, tables_dir, part_bytes), "path")


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the order number, date and total from each labelled text. Missing or malformed values are null."""
    return with_fields(
        read_table(spark, tables_dir, "text_examples").select("example_id", "body"),
        "body",
    ).drop("body")


def extract_pdf_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract one row per line item from the stored PDFs, continuing across page breaks."""
    return extract_line_items(read_stored_pdfs(spark, tables_dir), "path")


def extract_pdf_documents(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ``pdf_pages``, ``unreadable_pdfs`` and ``pdf_documents`` tables from the pdf folders.

    Each file is read once. Returns the documents with their sizes and typed fields.
    """
    output = Output(spark, out_dir)
    pdfs = materialize(read_stored_pdfs(spark, tables_dir))
    output.table("pdf_pages").write(
        explode_pages(pdfs.filter("error IS NULL"), "path").drop("error")
    )
    output.table("unreadable_pdfs").write(
        pdfs.filter("error IS NOT NULL").select("path", "error")
    )
    return output.table("pdf_documents").write(describe_documents(pdfs, "path"))


def ingest_and_extract_pdfs(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    schema: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Load the requested PDF folders and extract the stored files into the ``{schema}.pdf_documents`` table.

    Each document keeps its batch ID and source URL for lineage. Only the stored version is read: if it
    is unreadable, it is also written to ``unreadable_pdfs``, with no fallback to an older version. If
    ``catalog`` is given, the schema that setup created for that workspace is used.
    """
    output = Output(spark, out_dir)
    table_name = f"{ensure_output_schema(output, schema, catalog)}.pdf_documents"
    loader = Loader(output, root)
    host = RecordedHost.from_tables(spark, tables_dir)
    requests = read_table(spark, tables_dir, "load_requests").filter("kind = 'pdf'")
    loader.load(requests, host)

    lineage_columns = ["dest_path", "batch_id", "url"]
    pdfs = read_pdfs_adaptively(
        loader.with_contents(materialize(loader.receipts.read()), host), "dest_path"
    )
    documents = pdfs.select(
        *lineage_columns,
        "error",
        F.array_size("pages").alias("n_pages"),
        document_text().alias("text"),
    )
    save_table(with_fields(documents, "text").drop("text"), table_name)
    output.table("unreadable_pdfs").write(
        spark.table(table_name)
        .filter("error IS NOT NULL")
        .select(*lineage_columns, "error")
    )
    return spark.table(table_name)


def score_pdf_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the rule-based extraction of totals against the labelled totals, by document type."""
    labels = read_table(spark, tables_dir, "pdf_labels").filter("total IS NOT NULL")
    extracted = _extract_order_fields(spark, tables_dir).selectExpr(
        "path", "total AS extracted", "true AS is_readable"
    )
    metrics = (
        labels.join(extracted, "path", "left")
        .groupBy(F.coalesce("doc_type", F.lit("unlabelled")).alias("doc_type"))
        .agg(
            F.count("*").alias("n_labels"),
            F.count_if(F.isnull("is_readable")).alias("n_unreadable"),
            F.count_if(F.col("is_readable") & F.isnull("extracted")).alias("n_missed"),
            F.count_if(F.col("extracted") == F.col("total")).alias("n_right"),
            F.count_if(F.col("extracted") != F.col("total")).alias("n_wrong"),
        )
    )
    return metrics.withColumn("accuracy", F.col("n_right") / F.col("n_labels"))


def reconcile_pdf_with_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each PDF's total with the latest CSV lines for its order, across all volumes.

    The ``verdict`` is ``no_lines``, ``incomplete`` (a line is missing its quantity or price), ``equal``
    or ``different``.
    """
    pdf_totals = materialize(
        _extract_order_fields(spark, tables_dir)
        .selectExpr("path", "order_no", "total AS pdf_total")
        .dropna()
    )
    order_lines = latest_order_lines(order_records(read_stored_csvs(spark, tables_dir)))
    amount = F.col("quantity") * F.col("unit_price")
    csv_totals = order_lines.groupBy("order_no").agg(
        F.count("*").alias("n_lines"),
        F.when(F.count(amount) == F.count("*"), F.sum(amount)).alias("csv_total"),
    )
    verdict = (
        F.when(F.isnull("n_lines"), "no_lines")
        .when(F.isnull("csv_total"), "incomplete")
        .when(F.col("csv_total") == F.col("pdf_total"), "equal")
        .otherwise("different")
    )
    return salted_lookup(pdf_totals, csv_totals, ["order_no"], ["path"]).select(
        "path",
        "order_no",
        "pdf_total",
        F.zeroifnull("n_lines").alias("n_lines"),
        "csv_total",
        verdict.alias("verdict"),
    )


def _extract_order_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable_pdfs = read_stored_pdfs(spark, tables_dir).filter("error IS NULL")
    return with_fields(readable_pdfs.withColumn("text", document_text()), "text")
