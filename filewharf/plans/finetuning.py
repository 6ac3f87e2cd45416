"""End-to-end job that builds train and eval datasets from workspace settings and labelled PDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.paths import dirname
from filewharf.operators.common import (
    broadcast_if_small,
    salted_lookup,
    repartition_small_scan,
)
from filewharf.operators.loader import storage_root
from filewharf.operators.pdfs import document_text, read_pdfs_adaptively
from filewharf.operators.splits import (
    SPLITS,
    read_splits,
    assign_split,
    write_volume_splits,
)
from filewharf.plans.workspaces import prepare_workload_folders
from filewharf.session import materialize
from filewharf.sources.many import union_tables
from filewharf.sources.output import Output
from filewharf.sources.tables import read_stored_files, read_table

_EXAMPLE_SCHEMA = "path STRING, body STRING, doc_type STRING, total DECIMAL(18,2)"


def build_finetuning_datasets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    eval_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Prepare each fine-tuning workspace and populate its train and eval folders from its catalog's labelled PDFs.

    An example is a PDF's text with its manually labelled document type and total. Splits are assigned by hashing
    the text, so duplicates never leak across them. Each PDF is parsed once, even if several volumes use it. A
    rerun replaces the previous run's examples and leaves other files in the folders untouched.

    Returns each volume's examples as read back, with their split as ``outcome``, plus the skipped PDFs, whose
    ``outcome`` is ``unreadable``, ``no_text`` or ``unlabelled``. Skipped PDFs are also written to the
    ``unused_sources`` table, and workspaces with invalid names to ``rejected_workspaces``.
    """
    output = Output(spark, out_dir)
    root = storage_root(output, root)
    folders = prepare_workload_folders(tables_dir, "finetuning", root, output)
    volumes = folders.filter(F.col("folder") == SPLITS[0])
    volumes = volumes.select(
        "catalog_name", dirname("folder_path").alias("volume_path")
    )

    source_pdfs = materialize(
        _read_source_pdfs(spark, tables_dir, volumes, eval_fraction, seed)
    )
    volume_pdfs = salted_lookup(
        source_pdfs, volumes, ["catalog_name"], ["path"], "inner"
    ).drop("catalog_name")
    is_example = F.col("outcome").isin(*SPLITS)
    unused_pdfs = output.table("unused_sources").write(
        volume_pdfs.filter(~is_example).select("volume_path", "path", "outcome")
    )
    write_volume_splits(
        volume_pdfs.filter(is_example).withColumnRenamed("outcome", "split"),
        volumes,
        root,
    )

    examples = union_tables(
        volumes,
        lambda volume: read_examples(spark, root, volume.volume_path).withColumnRenamed(
            "split", "outcome"
        ),
        f"volume_path STRING, outcome STRING, {_EXAMPLE_SCHEMA}",
    )
    return unused_pdfs.unionByName(examples, allowMissingColumns=True)


def read_examples(spark: SparkSession, root: str, volume_path: str) -> DataFrame:
    """Read the examples from a volume's last committed export, with their ``split`` and ``volume_path``."""
    return read_splits(spark, f"{root}{volume_path}", _EXAMPLE_SCHEMA).withColumn(
        "volume_path", F.lit(volume_path)
    )


def _read_source_pdfs(
    spark: SparkSession,
    tables_dir: str,
    volumes: DataFrame,
    eval_fraction: float,
    seed: int,
) -> DataFrame:
    """Read the PDFs in the catalogs of ``volumes``, each with its text, labels and ``outcome``."""
    catalog_name = F.regexp_extract("path", r"\A/Volumes/([^/]+)/", 1).alias(
        "catalog_name"
    )
    files = read_stored_files(spark, tables_dir, "pdf").select(
        catalog_name, "path", "length", "content"
    )
    files = files.join(
        broadcast_if_small(volumes.select("catalog_name").distinct()),
        "catalog_name",
        "left_semi",
    )
    outcome = (
        F.when(F.isnotnull("error"), "unreadable")
        .when(F.forall("pages", lambda page: page == ""), "no_text")
        .when(F.isnull("doc_type") & F.isnull("total"), "unlabelled")
        .otherwise(assign_split("body", eval_fraction, seed))
    )
    return (
        read_pdfs_adaptively(repartition_small_scan(files, "path"), "path")
        .join(read_table(spark, tables_dir, "pdf_labels"), "path", "left")
        .withColumn("body", document_text())
        .select(
            "catalog_name",
            "path",
            "body",
            "doc_type",
            "total",
            outcome.alias("outcome"),
        )
    )
