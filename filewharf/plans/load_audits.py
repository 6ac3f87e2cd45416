"""Audits for issues that go unnoticed because the load overwrites files by name and never deletes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.functions.content import blob_sha
from filewharf.functions.paths import dirname
from filewharf.operators.common import max_row_per_key, lookup, salted_lookup
from filewharf.operators.downloads import (
    PRECEDENCE_COLUMNS,
    route_files,
    split_failures,
)
from filewharf.operators.ordered import OrderedGroups
from filewharf.plans.ingest_steps import read_fetched_downloads, read_requested_listings
from filewharf.session import materialize
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table


def plan_changed_files(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan an incremental load by comparing each path's latest listed checksum with the stored file.

    The ``action`` is ``new``, ``refresh`` or ``skip``. Files that are not skipped are written to the
    ``manifest`` table. Nothing is fetched.
    """
    comparison = compare_with_stored(spark, tables_dir)
    plan = materialize(
        comparison.select(
            "dest_path", "batch_id", "url", "listed_sha", "stored_sha", "action"
        )
    )
    Output(spark, out_dir).table("manifest").write(plan.filter("action != 'skip'"))
    return plan


def compare_with_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest routed download for each path, with its ``stored_sha`` and the ``action`` to take."""
    listed = route_files(
        read_requested_listings(spark, tables_dir, merge_repeats=True)
    ).filter("has_usable_name")
    listed = listed.drop("volume_path", "listing_url", "listed_size")
    latest = max_row_per_key(listed, ["dest_path"], [*PRECEDENCE_COLUMNS, "request_id"])
    stored = read_table(spark, tables_dir, "volume_files").select(
        F.col("path").alias("dest_path"), blob_sha("content").alias("stored_sha")
    )
    action = (
        F.when(F.isnull("stored_sha"), "new")
        .when(F.col("stored_sha") == F.col("listed_sha"), "skip")
        .otherwise("refresh")
    )
    return latest.join(stored, "dest_path", "left").withColumn("action", action)


def verify_downloads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each successful download against the size and checksum in its listing.

    The ``verdict`` is ``wrong_size``, ``unchecked``, ``wrong_sha`` or ``verified``. Size and checksum
    mismatches are written to the ``corrupt_downloads`` table.
    """
    succeeded, _ = split_failures(read_fetched_downloads(spark, tables_dir))
    verdict = (
        F.when(F.col("listed_size") != F.col("length"), "wrong_size")
        .when(F.isnull("listed_sha"), "unchecked")
        .when(F.col("listed_sha") != F.col("blob_sha"), "wrong_sha")
        .otherwise("verified")
    )
    results = materialize(
        succeeded.select(
            "request_id",
            "pos",
            "batch_id",
            "url",
            "dest_path",
            "length",
            "listed_size",
            verdict.alias("verdict"),
        )
    )
    Output(spark, out_dir).table("corrupt_downloads").write(
        results.filter("verdict IN ('wrong_size', 'wrong_sha')")
    )
    return results.drop("batch_id", "url")


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find target paths where different URLs with the same last segment overwrite each other."""
    succeeded, _ = split_failures(
        read_fetched_downloads(spark, tables_dir, merge_repeats=True)
    )
    writes = materialize(succeeded.select("dest_path", *PRECEDENCE_COLUMNS, "sha256"))
    # Find the few colliding paths first, so the other distinct counts are computed only for them.
    colliding_paths = (
        writes.groupBy("dest_path")
        .agg(F.count_distinct("url").alias("n_urls"))
        .filter("n_urls > 1")
    )
    return (
        salted_lookup(
            writes, colliding_paths, ["dest_path"], PRECEDENCE_COLUMNS, "inner"
        )
        .groupBy("dest_path", "n_urls")
        .agg(
            F.count_distinct("sha256").alias("n_contents"),
            (F.count_distinct("batch_id", "url") > F.count_distinct("batch_id")).alias(
                "same_batch"
            ),
            F.max(F.struct(*PRECEDENCE_COLUMNS))["url"].alias("winner_url"),
        )
    )


def failed_file_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the target files whose latest batch failed, with the number of consecutive failed batches.

    The ``state`` is ``stale`` if an older copy exists, otherwise ``missing``.
    """
    fetched = read_fetched_downloads(spark, tables_dir, merge_repeats=True).filter(
        "has_usable_name"
    )
    batch_results = materialize(
        fetched.groupBy("dest_path", "batch_id").agg(
            F.bool_or(F.col("status") == "ok").alias("succeeded"),
            F.max(F.struct("pos", "url"))["url"].alias("url"),
        )
    )
    last_success = (
        batch_results.filter("succeeded")
        .groupBy("dest_path")
        .agg(F.max("batch_id").alias("last_ok_batch"))
    )
    backlog = (
        salted_lookup(
            batch_results.filter("NOT succeeded"),
            last_success,
            ["dest_path"],
            ["batch_id"],
        )
        .filter("last_ok_batch IS NULL OR batch_id > last_ok_batch")
        .groupBy("dest_path")
        .agg(
            F.max_by("url", "batch_id").alias("url"),
            F.max("batch_id").alias("last_batch"),
            F.max("last_ok_batch").alias("last_ok_batch"),
            F.count("*").alias("n_failed_batches"),
        )
    )
    stored = read_table(spark, tables_dir, "volume_files").select("path")
    state = F.when(
        F.isnotnull("last_ok_batch") | F.isnotnull("path"), "stale"
    ).otherwise("missing")
    return (
        backlog.join(stored, F.col("dest_path") == F.col("path"), "left")
        .withColumn("state", state)
        .drop("path")
    )


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each target path's content versions, with the batches that stored and replaced them (SCD Type 2).

    Reverting to earlier content creates a new version. A path may be loaded by any number of batches.
    """
    succeeded, _ = split_failures(
        read_fetched_downloads(spark, tables_dir, merge_repeats=True)
    )
    writes = succeeded.select("dest_path", *PRECEDENCE_COLUMNS, "length", "sha256")
    writes = max_row_per_key(writes, ["dest_path", "batch_id"], ["pos", "url"]).drop(
        "pos", "url"
    )

    path_groups = OrderedGroups("dest_path", "batch_id")
    writes = path_groups.with_next(
        path_groups.cut(writes), "next", F.struct("batch_id", "sha256")
    )
    writes = writes.withColumn(
        "to_batch",
        F.when(F.col("next.sha256") != F.col("sha256"), F.col("next.batch_id")),
    )
    writes = path_groups.with_total_before(
        writes, "n_replaced", F.isnotnull("to_batch").cast("int")
    )
    return writes.groupBy(
        "dest_path", (F.col("n_replaced") + 1).cast("int").alias("version_no")
    ).agg(
        F.min("batch_id").alias("from_batch"),
        F.max("to_batch").alias("to_batch"),
        F.count("*").alias("n_batches"),
        F.max("length").alias("length"),
        F.max("sha256").alias("sha256"),
    )


def unlisted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orphaned files: those in a loaded folder that are not in the current listing of any of its sources.

    ``was_listed`` indicates whether the file appeared in an earlier listing. Nothing is deleted.
    """
    source_key = ["volume_path", "kind", "listing_url"]
    listings = materialize(
        read_requested_listings(spark, tables_dir, merge_repeats=True).filter(
            "outcome = 'ok'"
        )
    )
    current_batches = listings.groupBy(source_key).agg(
        F.max("batch_id").alias("current_batch")
    )
    last_listed = (
        route_files(listings)
        .groupBy(*source_key, "dest_path")
        .agg(F.max("batch_id").alias("last_batch"))
    )
    listing_status = (
        lookup(last_listed, current_batches, source_key)
        .groupBy(F.col("dest_path").alias("path"))
        .agg(
            F.bool_or(F.col("last_batch") == F.col("current_batch")).alias("is_listed")
        )
    )

    folders = listings.select(
        F.concat_ws("/", "volume_path", "kind").alias("folder")
    ).distinct()
    stored = read_table(spark, tables_dir, "volume_files").withColumn(
        "folder", dirname("path")
    )
    return (
        salted_lookup(stored, folders, ["folder"], ["path"], "left_semi")
        .join(listing_status, "path", "left")
        .filter("is_listed IS NOT TRUE")
        .select(
            "path",
            "length",
            "modified_at",
            F.isnotnull("is_listed").alias("was_listed"),
        )
    )
