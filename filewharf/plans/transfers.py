"""Download log statistics. File contents are sized or hashed during the scan and never shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filewharf.functions.content import byte_length
from filewharf.functions.responses import (
    ATTEMPT_KEY,
    downloaded_bytes,
    is_good,
    repository,
)
from filewharf.functions.times import month_label, utc_day
from filewharf.operators.ordered import peak_overlap
from filewharf.session import materialize
from filewharf.sources.http_host import MAX_CONCURRENT_TRANSFERS
from filewharf.sources.tables import read_table

PERCENTILES = [50, 90, 99]
# URLs with at least HOT_SHARE of all requests are always reported; those below COLD_SHARE never are.
HOT_SHARE, COLD_SHARE = 0.005, 0.004

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / 1000.
_PERCENTILE_ACCURACY = 1000
# The count error is at most 3.5 / 8192 of the total row count.
_MAX_TRACKED_URLS = 6000
_URL_SKETCH_GROUPS = 256


def run_transfer_summary(
    spark: SparkSession, tables_dir: str, max_transfers: int = MAX_CONCURRENT_TRANSFERS
) -> DataFrame:
    """Summarize transfers per run and flag runs whose peak concurrency exceeded ``max_transfers``."""
    elapsed_micros = F.greatest("elapsed_ms", F.lit(0)) * 1000
    transfers = read_table(spark, tables_dir, "download_responses").select(
        *ATTEMPT_KEY,
        is_good().alias("is_good"),
        downloaded_bytes().alias("bytes_ok"),
        "started_at",
        F.timestamp_micros(F.unix_micros("started_at") + elapsed_micros).alias(
            "ended_at"
        ),
    )
    transfers = materialize(
        transfers.dropDuplicates(ATTEMPT_KEY).drop("url", "attempt")
    )
    totals = transfers.groupBy("batch_id").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(~F.col("is_good")).alias("n_failed"),
        F.sum("bytes_ok").alias("bytes_ok"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    peak_concurrency = peak_overlap(
        transfers, "batch_id", F.col("started_at"), F.col("ended_at")
    )
    return totals.join(peak_concurrency, "batch_id").select(
        *totals.columns,
        F.col("peak").cast("int").alias("peak_parallel"),
        (F.col("peak") > max_transfers).alias("over_limit"),
    )


def repo_failure_trend(
    spark: SparkSession, tables_dir: str, prior_days: int = 7
) -> DataFrame:
    """Compare each repository's daily failure rate with its trailing rate to detect degrading sources."""
    attempts = read_table(spark, tables_dir, "download_responses").select(
        *ATTEMPT_KEY,
        repository().alias("repo_slug"),
        utc_day("started_at").alias("day"),
        is_good().alias("is_good"),
    )
    daily_counts = (
        attempts.distinct()
        .groupBy("repo_slug", "day")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~F.col("is_good")).alias("n_failed"),
        )
    )
    trailing_window = (
        Window.partitionBy("repo_slug")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    return daily_counts.withColumns(
        {
            "failure_rate": F.col("n_failed") / F.col("n_attempts"),
            "prior_rate": F.sum("n_failed").over(trailing_window)
            / F.sum("n_attempts").over(trailing_window),
        }
    )


def approx_distinct_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct URLs and contents per day, per month and overall, to measure repeat downloads.

    Daily HyperLogLog sketches are built in one pass, then merged for the monthly and overall estimates.
    """
    metric_to_column = {"n_urls": "url", "n_contents": "content"}
    # Hash the values first because the sketch ignores empty values.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS).alias(name)
        for name, column in metric_to_column.items()
    )
    successful_downloads = read_table(spark, tables_dir, "download_responses").filter(
        is_good()
    )
    daily_sketches = successful_downloads.groupBy(
        utc_day("started_at").alias("day")
    ).agg(F.count("*").alias("n_rows"), *sketches)
    periods = F.array(F.col("day").cast("string"), month_label("day"), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in metric_to_column
    )
    by_period = daily_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_transfer_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of download time and file size."""
    successful_downloads = read_table(spark, tables_dir, "download_responses").filter(
        is_good()
    )
    metrics = successful_downloads.select(
        month_label(utc_day("started_at")).alias("month"),
        "elapsed_ms",
        byte_length("content").alias("bytes"),
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        metrics.unpivot("month", ["elapsed_ms", "bytes"], "metric", "value")
        .dropna()
        .groupBy("month", "metric")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(PERCENTILES), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "estimate"))
        .select("month", "metric", "pct", "n_values", "estimate")
    )


def approx_hot_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find URLs worth caching: every URL with at least 0.5% of requests, and none with less than 0.4%.

    A single pass builds a frequent-items sketch per task, so raw URLs are not shuffled. The sketches are
    merged in two stages. The threshold is midway between the two shares, a margin wider than the sketch error.
    """
    urls = read_table(spark, tables_dir, "download_responses").select(
        "url", (F.spark_partition_id() % _URL_SKETCH_GROUPS).alias("sketch_group")
    )
    sketches = urls.groupBy("sketch_group").agg(
        F.count("*").alias("n_all"),
        F.expr(f"approx_top_k_accumulate(url, {_MAX_TRACKED_URLS})").alias("sketch"),
    )
    # Group by a constant so that an empty log yields no rows instead of a row with no sketch to read.
    merged_sketch = sketches.groupBy(F.lit("all")).agg(
        F.sum("n_all").alias("n_all"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_URLS})").alias("sketch"),
    )
    top_k = math.ceil(1 / COLD_SHARE)
    top_urls = merged_sketch.selectExpr(
        "n_all", f"inline(approx_top_k_estimate(sketch, {top_k})) AS (url, n_rows)"
    )
    return top_urls.filter(
        F.col("n_rows") >= F.col("n_all") * (HOT_SHARE + COLD_SHARE) / 2
    ).drop("n_all")
