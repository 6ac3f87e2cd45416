"""Upload CSV files of any layout, without a declared schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import detect_file_format
from filewharf.functions.values import TEXT
from filewharf.operators.common import salted_lookup
from filewharf.operators.csv_files import split_records
from filewharf.plans.csv_tables import (
    CANDIDATE_TYPES,
    CSV_EXTENSION_PATTERN,
    infer_columns,
    read_stored_csv_parts,
    read_stored_csvs,
)
from filewharf.session import materialize
from filewharf.sources.catalog import ensure_output_schema, save_table
from filewharf.sources.many import for_each_row, union_tables
from filewharf.sources.output import Output

_TYPES = {**CANDIDATE_TYPES, "string": TEXT}
_CELL_SCHEMA = """
    path STRING, record_no INT, column_no INT, column_name STRING, column_type STRING,
    bigint_value BIGINT, decimal_value DECIMAL(18,2), date_value DATE, string_value STRING"""


def upload_csv_tables(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    schema: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Create and populate one typed table per distinct header in the stored ``*.csv`` files.

    The ``uploaded_columns`` table in ``out_dir`` maps each header to its table and columns.
    ``files_not_taken`` and the ``rejected`` partition of ``records`` hold rejected files and records. A
    rerun overwrites the tables' rows. Returns one row per cell, read back from the tables by name.

    Each file is decoded once, and query plan size is independent of the number of headers.
    """
    output = Output(spark, out_dir)
    schema = ensure_output_schema(output, schema, catalog)
    parts = materialize(_validate_files(read_stored_csvs(spark, tables_dir)))
    rejected_files = parts.filter("refusal IS NOT NULL AND first_record_no = 0").select(
        "path", "refusal"
    )
    output.table("files_not_taken").write(rejected_files)
    valid_parts = parts.filter("refusal IS NULL").select(
        "path", _table_name(), "header", "body", "first_record_no"
    )

    inferred_columns = infer_columns(
        parts.filter("refusal IS DISTINCT FROM 'name'")
    ).select(
        _table_name(),
        "header",
        "column_no",
        "column_name",
        _stored_column_name(),
        F.col("inferred_type").alias("column_type"),
    )
    columns = inferred_columns.join(
        valid_parts.select("table_name").distinct(), "table_name", "left_semi"
    )
    columns = output.table("uploaded_columns").write(columns)
    column_spec = F.struct("column_no", "column_name", "stored_name", "column_type")
    layouts = columns.groupBy("table_name").agg(
        F.sort_array(F.collect_list(column_spec)).alias("columns")
    )
    layouts = materialize(layouts)

    column_types = layouts.select(
        "table_name", F.col("columns.column_type").alias("types")
    )
    records = _validate_records(
        salted_lookup(
            valid_parts,
            column_types,
            ["table_name"],
            ["path", "first_record_no"],
            "inner",
        )
    )
    # Partition the records by table in one pass, so that each table load scans only its own partition.
    records = output.table("records", partition_by=["status", "table_name"]).write(
        records
    )

    for_each_row(
        layouts, partial(_upload_table, records.filter("status = 'accepted'"), schema)
    )
    return union_tables(
        layouts, partial(_read_table_cells, spark, schema), _CELL_SCHEMA
    )


def _table_name() -> Column:
    return F.concat(F.lit("csv_"), F.substring(F.sha2("header", 256), 1, 32)).alias(
        "table_name"
    )


def _stored_column_name() -> Column:
    """Sanitize the column name, prefixing its position so empty, duplicate and non-ASCII names stay unique."""
    sanitized_name = F.substring(
        F.lower(F.regexp_replace("column_name", "[^A-Za-z0-9]+", "_")), 1, 60
    )
    return F.rtrim(
        F.concat(F.lit("c"), "column_no", F.lit("_"), sanitized_name), F.lit("_")
    ).alias("stored_name")


def _validate_files(files: DataFrame) -> DataFrame:
    """Decode files into parts, setting ``refusal`` for a wrong extension, a non-CSV format or an empty header."""
    parts = read_stored_csv_parts(
        files.select(
            "path", "length", "content", detect_file_format("content").alias("format")
        )
    )
    rejection_reason = (
        F.when(~F.col("path").rlike(CSV_EXTENSION_PATTERN), "name")
        .when(F.col("format") != "other", F.col("format"))
        .when(F.col("header") == "", "no_header")
    )
    return parts.select(
        "path", "header", "body", "first_record_no", rejection_reason.alias("refusal")
    )


def _validate_records(parts: DataFrame) -> DataFrame:
    """Validate records against ``types``, marking each ``accepted`` (with ``fields``) or ``rejected`` (with ``raw``)."""

    def matches_type(field: Column, type_name: Column) -> Column:
        type_checks = (
            F.when(type_name == name, value_type.parse(field).isNotNull())
            for name, value_type in _TYPES.items()
        )
        return (field == "") | F.coalesce(*type_checks)

    is_well_formed = F.col("is_closed") & (F.size("fields") == F.size("types"))
    reason = F.when(~is_well_formed, "shape").when(
        F.array_contains(F.zip_with("fields", "types", matches_type), False), "value"
    )
    records = split_records(parts).filter("record_no > 0").withColumn("reason", reason)
    is_valid = F.isnull("reason")
    return records.select(
        "path",
        "record_no",
        "reason",
        F.when(is_valid, F.col("fields")).alias("fields"),
        F.when(~is_valid, F.col("raw")).alias("raw"),
        F.when(is_valid, "accepted").otherwise("rejected").alias("status"),
        "table_name",
    )


def _upload_table(accepted: DataFrame, schema: str, layout: Row) -> None:
    """Create and populate the table for one layout."""
    typed_columns = (
        _TYPES[column.column_type]
        .parse(F.get("fields", column.column_no - 1))
        .alias(column.stored_name)
        for column in layout.columns
    )
    table_records = accepted.filter(F.col("table_name") == layout.table_name)
    save_table(
        table_records.select("path", "record_no", *typed_columns),
        f"{schema}.{layout.table_name}",
    )


def _read_table_cells(spark: SparkSession, schema: str, layout: Row) -> DataFrame:
    """Read the table for one layout, unpivoted to one row per cell."""

    def build_cell_expr(column: Row) -> str:
        exprs_by_type = {
            name: column.stored_name if name == column.column_type else "NULL"
            for name in _TYPES
        }
        cast_exprs = (
            f"CAST({expr} AS {_TYPES[name].sql_type}) AS {name}_value"
            for name, expr in exprs_by_type.items()
        )
        return f"struct({column.column_no} AS column_no, '{column.column_type}' AS column_type, {', '.join(cast_exprs)})"

    unpivot_expr = f"inline(array({', '.join(map(build_cell_expr, layout.columns))}))"
    column_names = F.split(
        F.lit(",".join(column.column_name for column in layout.columns)), ","
    )
    cells_df = spark.table(f"{schema}.{layout.table_name}").selectExpr(
        "path", "record_no", unpivot_expr
    )
    return cells_df.withColumn(
        "column_name", F.element_at(column_names, F.col("column_no"))
    )
