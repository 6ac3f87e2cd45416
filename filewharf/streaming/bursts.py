"""Sessionize download failures into bursts per repository while loads are running.

A session window would drop rows behind its watermark and keep all of a burst's URLs in one state
row. Instead, failures are logged by day and each micro-batch recomputes only the affected bursts.

Time is bucketed into slots the length of the gap. All failures in a slot belong to the same burst, so
bursts are built by merging slots, whose count is bounded by elapsed time rather than failure volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.functions.responses import ATTEMPT_KEY, is_good, repository
from filewharf.functions.times import epoch_day, period_index, shift_timestamp
from filewharf.operators.common import salted_lookup
from filewharf.session import materialize, scratch_space
from filewharf.sources.output import Output
from filewharf.sources.state import DailyLog, KeyedTable
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay

MAX_BURST_GAP = timedelta(minutes=5)


def bursts_table(output: Output) -> KeyedTable:
    """Return the table of all bursts, regardless of size.

    A burst that late data merges into an earlier one remains as a tombstone with zero failures.
    """
    schema_ddl = """
        repo_slug STRING, first_at TIMESTAMP_LTZ, last_at TIMESTAMP_LTZ, n_failures BIGINT, n_urls BIGINT,
        batch_no BIGINT"""
    return KeyedTable(
        output,
        "bursts",
        schema_ddl,
        ["repo_slug", "first_at"],
        ["batch_no"],
        route=["repo_slug"],
    )


def failures_of(responses: DataFrame) -> DataFrame:
    """Select failed attempts with the columns needed for burst detection."""
    return responses.filter(~is_good()).select(
        *ATTEMPT_KEY,
        repository().alias("repo_slug"),
        "started_at",
        epoch_day("started_at").alias("day"),
    )


def bursts_writer(
    failures: DataFrame, output: Output, gap: timedelta = MAX_BURST_GAP
) -> DataStreamWriter:
    """Build a writer that upserts bursts: sequences of a repository's failures at most ``gap`` apart."""
    failure_log = DailyLog(output, "failures", failures.schema)
    bursts = bursts_table(output)

    @scratch_space()
    def upsert_bursts(batch_df: DataFrame, batch_no: int) -> None:
        incoming = materialize(batch_df)
        failure_log.append(incoming)
        spans = incoming.groupBy(
            "repo_slug", period_index("started_at", gap).alias("slot")
        ).agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.lit(True).alias("is_new"),
        )
        spans = spans.drop("slot")
        # Read only earlier batches, so a retry starts from the same state even after a partial write.
        existing = bursts.lookup(
            incoming,
            among=(F.col("batch_no") < batch_no) & _nearby_bursts_filter(incoming, gap),
        )
        spans = spans.union(
            existing.filter("n_failures > 0")
            .withColumn("is_new", F.lit(False))
            .select(spans.columns)
        )
        affected_spans = materialize(_find_affected_spans(spans, gap))
        tombstones = affected_spans.filter(
            "NOT is_new AND first_at > burst_start"
        ).selectExpr(
            "repo_slug", "first_at", "last_at", "0L AS n_failures", "0L AS n_urls"
        )
        bursts.upsert(
            _recompute_bursts(affected_spans, failure_log, gap)
            .unionByName(tombstones)
            .withColumn("batch_no", F.lit(batch_no))
        )

    return failures.writeStream.foreachBatch(upsert_bursts).option(
        "checkpointLocation", output.path("progress")
    )


def stream_failure_bursts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
    min_failures: int = 3,
) -> DataFrame:
    """Stream the download log and return bursts with at least ``min_failures`` failures, including open ones."""
    output = Output(spark, out_dir)
    replay = Replay(output, tables_dir, n_portions, bytes_per_batch)
    replay.run(bursts_writer(replay.stream("download_responses", failures_of), output))
    return (
        bursts_table(output)
        .read()
        .filter(F.col("n_failures") >= min_failures)
        .drop("batch_no")
    )


def _nearby_bursts_filter(failures: DataFrame, gap: timedelta) -> Column:
    """Build a predicate for stored bursts within ``gap`` of the time range of ``failures``, skipping older history.

    A burst's end time never decreases, so its latest version matches whenever an earlier version does.
    """
    started_micros = F.unix_micros("started_at")
    bounds = failures.agg(F.min(started_micros), F.max(started_micros)).first()
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds
    )
    return (F.col("last_at") >= shift_timestamp(min_ts, -gap)) & (
        F.col("first_at") <= shift_timestamp(max_ts, gap)
    )


def _find_affected_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Group spans into bursts and return all spans of bursts with a new span, adding ``burst_start``."""
    repo_window = Window.partitionBy("repo_slug").orderBy("first_at", "is_new")
    prev_max_end = F.max("last_at").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        F.col("first_at") > shift_timestamp(prev_max_end, gap), F.lit(True)
    )
    return (
        spans.withColumn("opening", F.when(is_burst_start, F.col("first_at")))
        .withColumn("burst_start", F.max("opening").over(repo_window))
        .withColumn(
            "is_touched",
            F.max("is_new").over(Window.partitionBy("repo_slug", "burst_start")),
        )
        .filter("is_touched")
        .drop("opening", "is_touched")
    )


def _recompute_bursts(
    spans: DataFrame, failure_log: DailyLog, gap: timedelta
) -> DataFrame:
    slot_range = F.sequence(period_index("first_at", gap), period_index("last_at", gap))
    slots = spans.select(
        "repo_slug",
        F.explode(slot_range).alias("slot"),
        F.col("burst_start").alias("first_at"),
    )
    days = spans.select(
        F.explode(F.sequence(epoch_day("first_at"), epoch_day("last_at"))).alias("day")
    )
    failures = failure_log.read_days_of(days).withColumn(
        "slot", period_index("started_at", gap)
    )
    return (
        salted_lookup(
            failures, slots.distinct(), ["repo_slug", "slot"], ATTEMPT_KEY, "inner"
        )
        .groupBy("repo_slug", "first_at")
        .agg(
            F.max("started_at").alias("last_at"),
            F.count_distinct(*ATTEMPT_KEY).alias("n_failures"),
            F.count_distinct("url").alias("n_urls"),
        )
    )
