"""Helpers for managing schemas and tables in Spark catalogs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filewharf.sources.filesystem import open_filesystem
from filewharf.sources.output import Output

_SESSION_CATALOG = "spark_catalog"


def quote_identifier(*parts: str) -> str:
    """Escape and backtick-quote each part, and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def workspace_schema(spark: SparkSession, catalog: str, schema: str) -> str:
    """Resolve ``catalog.schema`` to its qualified SQL identifier in this session.

    Spark can use configured catalogs but cannot create one, so a schema in an unconfigured catalog
    maps to ``{catalog}__{schema}`` in the session catalog. If the ``__`` separator would be ambiguous,
    the name is prefixed with the length of the catalog name to avoid collisions between workspaces.
    """
    if catalog.lower() == _SESSION_CATALOG:
        is_usable = "__" not in schema
    else:
        is_usable = spark.conf.get(f"spark.sql.catalog.{catalog}", None)
    if is_usable:
        return quote_identifier(catalog, schema)
    length_prefix = (
        f"{len(catalog)}_" if "__" in f"{catalog}_" or catalog[:1].isdigit() else ""
    )
    return quote_identifier(_SESSION_CATALOG, f"{length_prefix}{catalog}__{schema}")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create ``schema`` at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION {_quote_literal(location)}",
        {"schema": schema},
    )


def ensure_output_schema(
    output: Output, schema: str | None, catalog: str | None = None
) -> str:
    """Create the schema for a job's catalog tables if it does not exist, and return its identifier.

    If ``catalog`` is given, ``schema`` is resolved as a workspace schema; otherwise it is used as a
    SQL identifier. The default schema name is unique to the output directory.
    """
    schema = (
        schema or f"filewharf_{hashlib.sha256(output.uri.encode()).hexdigest()[:16]}"
    )
    if catalog:
        schema = workspace_schema(output.spark, catalog, schema)
    ensure_schema(output.spark, schema, output.path("warehouse"))
    return schema


def register_external_table(
    spark: SparkSession, location: str, schema: StructType, table: str
) -> None:
    """Register an external Parquet table at ``location``, creating the directory if needed. No data is copied or deleted."""
    filesystem, path = open_filesystem(location)
    filesystem.create_dir(path)
    if spark.catalog.tableExists(table):
        if spark.table(table).columns != schema.names:
            raise ValueError(f"The table {table} exists with other columns")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) SET LOCATION {_quote_literal(location)}",
            {"table": table},
        )
    else:
        spark.catalog.createTable(table, location, "parquet", schema)


def save_table(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Save ``df`` as a Parquet catalog table, overwriting any existing data."""
    df.write.saveAsTable(
        table, format="parquet", mode="overwrite", partitionBy=partition_by
    )


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Overwrite the ``column = value`` partition with the matching rows of ``df``, leaving other partitions unchanged."""
    spark = df.sparkSession
    data_columns = [name for name in spark.table(table).columns if name != column]
    spark.sql(
        f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({quote_identifier(column)} = :value) SELECT * FROM {{rows}}",
        {"table": table, "value": value},
        rows=df.filter(df[column] == value).select(data_columns),
    )
