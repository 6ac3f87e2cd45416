"""Provision the schemas, volumes and folders that teams load data into."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filewharf.operators.loader import storage_root
from filewharf.session import materialize
from filewharf.sources.catalog import ensure_schema, workspace_schema
from filewharf.sources.files import make_folders
from filewharf.sources.filesystem import qualify_path
from filewharf.sources.many import for_each_row
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table

# Folders to create in each volume, by workload.
WORKLOAD_FOLDERS = {
    "documents": ["image", "pdf", "csv"],
    "finetuning": ["train", "eval"],
}

_VALID_NAME_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\z"


def setup_document_volumes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Create the schema and the image, pdf and csv folders for each document workspace."""
    return _set_up_workload(
        spark, tables_dir, "documents", storage_root(Output(spark, out_dir), root)
    )


def setup_finetuning_volumes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Create the schema and the train and eval folders for each fine-tuning workspace."""
    return _set_up_workload(
        spark, tables_dir, "finetuning", storage_root(Output(spark, out_dir), root)
    )


def prepare_workspaces(workspaces: DataFrame, workload: str, root: str) -> DataFrame:
    """Create any missing schemas and folders, and return one row per workspace and ``folder``.

    Names are user input and are interpolated into SQL and paths. A workspace with a name that is not
    a plain identifier is rejected: its ``folder_path`` is null and nothing is created for it.
    """
    name_parts = F.array("catalog_name", "schema_name", "volume_name")
    is_valid = F.forall(name_parts, lambda name: name.rlike(_VALID_NAME_PATTERN))
    folders = (
        workspaces.filter(F.col("workload") == workload)
        .withColumn("folder", F.explode(F.lit(WORKLOAD_FOLDERS[workload])))
        .withColumn(
            "folder_path",
            F.when(is_valid, F.concat_ws("/", F.lit("/Volumes"), name_parts, "folder")),
        )
    )
    _create_schemas_and_folders(
        folders.filter("folder_path IS NOT NULL"),
        qualify_path(workspaces.sparkSession, root),
    )
    return folders


def prepare_workload_folders(
    tables_dir: str, workload: str, root: str, output: Output
) -> DataFrame:
    """Prepare a workload's workspaces and return their distinct folders, writing rejects to ``rejected_workspaces``."""
    folders = prepare_workspaces(
        read_table(output.spark, tables_dir, "workspaces"), workload, root
    )
    rejected = (
        folders.filter("folder_path IS NULL").drop("folder", "folder_path").distinct()
    )
    output.table("rejected_workspaces").write(rejected)
    return materialize(
        folders.select("folder_path", "folder", "catalog_name", "schema_name")
        .dropna()
        .distinct()
    )


def schema_key() -> Column:
    """Return a valid workspace's ``{catalog_name}.{schema_name}``, lowercased because schemas are case-insensitive."""
    return F.translate(
        F.concat_ws(".", "catalog_name", "schema_name"),
        ascii_uppercase,
        ascii_lowercase,
    )


def _set_up_workload(
    spark: SparkSession, tables_dir: str, workload: str, root: str
) -> DataFrame:
    """Prepare a workload's workspaces and return the state and file count of each folder."""
    folders = prepare_workspaces(
        read_table(spark, tables_dir, "workspaces"), workload, root
    )
    volume_folder = F.regexp_extract("path", r"\A(/Volumes(?:/[^/]+){4})/", 1).alias(
        "folder_path"
    )
    file_counts = (
        read_table(spark, tables_dir, "volume_files").groupBy(volume_folder).count()
    )
    state = (
        F.when(F.isnull("folder_path"), "rejected")
        .when(F.isnull("count"), "empty")
        .otherwise("filled")
    )
    return folders.join(file_counts, "folder_path", "left").select(
        "workspace_id",
        "folder",
        "folder_path",
        state.alias("state"),
        F.zeroifnull("count").alias("n_files"),
    )


def _create_schemas_and_folders(folders: DataFrame, root: str) -> None:
    spark = folders.sparkSession
    created_folders = make_folders(
        folders.select("catalog_name", "schema_name", "folder_path"),
        root,
        "folder_path",
    )

    def create_schema(name_parts: Row) -> None:
        ensure_schema(
            spark,
            workspace_schema(spark, *name_parts),
            "/".join([root, "Tables", *name_parts]),
        )

    # Executors create the folders. DDL must run on the driver, one statement per distinct schema.
    schemas = created_folders.groupBy(schema_key()).agg(
        F.min(F.struct("catalog_name", "schema_name")).alias("names")
    )
    for_each_row(schemas.select("names.*"), create_schema)
