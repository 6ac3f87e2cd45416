"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filewharf.functions.paths import parent_folder_name

SCHEMAS = {
    "workspaces": """
        workspace_id BIGINT, catalog_name STRING, schema_name STRING, volume_name STRING, workload STRING""",
    "load_requests": """
        request_id BIGINT, batch_id BIGINT, volume_path STRING, kind STRING,
        owner STRING, repo STRING, path STRING, requested_at TIMESTAMP_LTZ""",
    "listing_responses": """
        batch_id BIGINT, listing_url STRING, http_status INT, body STRING, received_at TIMESTAMP_LTZ""",
    "download_responses": """
        batch_id BIGINT, url STRING, attempt INT, repo_slug STRING, http_status INT, error STRING,
        content BINARY, started_at TIMESTAMP_LTZ, elapsed_ms BIGINT, logged_at TIMESTAMP_LTZ""",
    "volume_files": "path STRING, modified_at TIMESTAMP_LTZ, length BIGINT, content BINARY",
    "save_log": "line_id BIGINT, printed_at TIMESTAMP_LTZ, line STRING",
    "pdf_labels": "path STRING, doc_type STRING, total DECIMAL(18,2)",
    "text_examples": """
        example_id BIGINT, doc_key STRING, lang STRING, category STRING, body STRING,
        created_at TIMESTAMP_LTZ""",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_stored_files(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    """Read the ``volume_files`` rows whose parent folder name is in ``kinds``, adding that name as ``kind``."""
    files = read_table(spark, tables_dir, "volume_files").withColumn(
        "kind", parent_folder_name("path")
    )
    return files.filter(files.kind.isin(*kinds))
