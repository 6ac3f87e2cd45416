"""Incrementally load CSV files into the typed table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.functions.paths import parent_folder_name
from filewharf.functions.times import utc_day
from filewharf.operators.csv_files import ORDER_LINES
from filewharf.sources.output import Output, Table
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay


def records_table(output: Output) -> Table:
    """Return the order records table, partitioned by ``status`` as in the batch load.

    The ``accepted`` partition is the typed table and ``rejected`` is the quarantine.
    """
    return output.table("order_records", partition_by=["status"])


def csv_files_of(files: DataFrame) -> DataFrame:
    """Select files whose parent folder is named ``csv``."""
    return files.filter(parent_folder_name("path") == "csv").select(
        "path", "modified_at", "content"
    )


def csv_records_writer(files: DataFrame, output: Output) -> DataStreamWriter:
    """Build a writer that validates each file once and commits its accepted and rejected records atomically."""
    table = records_table(output)

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.write(batch_df, f"batch{batch_no}")

    validated = ORDER_LINES.check(files, "path", "modified_at")
    return validated.writeStream.foreachBatch(append_batch).option(
        "checkpointLocation", output.path("progress")
    )


def stream_load_csv(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the order files and return control totals for the written records by arrival day."""
    output = Output(spark, out_dir)
    replay = Replay(output, tables_dir, n_portions, bytes_per_batch)
    replay.run(csv_records_writer(replay.stream("volume_files", csv_files_of), output))

    records = records_table(output).read().filter("status != 'refused'")
    return records.groupBy(utc_day("modified_at").alias("day")).agg(
        F.count_if(records.status == "taken").alias("n_files"),
        F.count_if(records.status == "accepted").alias("n_accepted"),
        F.count_if(records.status == "rejected").alias("n_rejected"),
        F.zeroifnull(F.sum(records.quantity * records.unit_price)).alias("amount"),
    )
