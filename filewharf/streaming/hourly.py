"""Aggregate attempts, failures, throttling and bytes per hour while loads are running.

A watermark would drop late data, and without one the state would grow unbounded. Instead,
attempts are logged by day and each micro-batch recomputes only the affected hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.functions.responses import (
    ATTEMPT_KEY,
    THROTTLED_STATUS,
    downloaded_bytes,
    is_good,
)
from filewharf.functions.times import epoch_day, utc_hour
from filewharf.operators.common import broadcast_if_small
from filewharf.session import materialize, scratch_space
from filewharf.sources.output import Output
from filewharf.sources.state import DailyLog, KeyedTable
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay


def hourly_table(output: Output) -> KeyedTable:
    """Return the table of hourly metrics, each row as of the last micro-batch that updated its hour."""
    schema_ddl = """
        hour_start TIMESTAMP_LTZ, n_attempts BIGINT, n_retries BIGINT, n_failed BIGINT, n_throttled BIGINT,
        bytes_ok BIGINT, batch_no BIGINT"""
    return KeyedTable(
        output,
        "hourly_downloads",
        schema_ddl,
        ["hour_start"],
        ["batch_no"],
        [epoch_day("hour_start")],
    )


def attempts_of(responses: DataFrame) -> DataFrame:
    """Project responses to the columns needed for the hourly metrics."""
    return responses.select(
        *ATTEMPT_KEY,
        "http_status",
        utc_hour("started_at").alias("hour_start"),
        is_good().alias("is_good"),
        downloaded_bytes().alias("bytes_ok"),
        epoch_day("started_at").alias("day"),
    )


def hourly_writer(attempts: DataFrame, output: Output) -> DataStreamWriter:
    """Build a writer that upserts the affected hours, counting each attempt once in its start hour even if late."""
    attempt_log = DailyLog(output, "attempts", attempts.schema)
    table = hourly_table(output)

    @scratch_space()
    def upsert_metrics(batch_df: DataFrame, batch_no: int) -> None:
        incoming = materialize(batch_df)
        attempt_log.append(incoming)
        hours = broadcast_if_small(incoming.select("day", "hour_start").distinct())
        affected_attempts = (
            attempt_log.read_days_of(hours)
            .join(hours, ["day", "hour_start"], "left_semi")
            .distinct()
        )
        metrics = affected_attempts.groupBy("hour_start").agg(
            F.count("*").alias("n_attempts"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
            F.count_if(~F.col("is_good")).alias("n_failed"),
            F.count_if(F.col("http_status") == THROTTLED_STATUS).alias("n_throttled"),
            F.sum("bytes_ok").alias("bytes_ok"),
        )
        table.upsert(metrics.withColumn("batch_no", F.lit(batch_no)))

    return attempts.writeStream.foreachBatch(upsert_metrics).option(
        "checkpointLocation", output.path("progress")
    )


def stream_hourly_downloads(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the download log, handling late and duplicate rows, and return the hourly metrics."""
    output = Output(spark, out_dir)
    replay = Replay(output, tables_dir, n_portions, bytes_per_batch)
    replay.run(hourly_writer(replay.stream("download_responses", attempts_of), output))
    return hourly_table(output).read().drop("batch_no")
