"""Schemas and helpers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.operators.common import broadcast_if_small
from filewharf.sources import tables

SCHEMAS = {
    "documents": tables.SCHEMAS["documents"],
    "conversations": tables.SCHEMAS["conversations"],
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``, using a null-safe anti join."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def as_comparable(df: DataFrame, column_name: str) -> Column:
    """Return the column in a sortable, hashable form. Types containing maps or variants must be cast to string."""
    sql_type = df.schema[column_name].dataType.simpleString()
    return (
        F.col(column_name).cast("string")
        if "map<" in sql_type or "variant" in sql_type
        else F.col(column_name)
    )
