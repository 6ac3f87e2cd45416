"""Analyze remote folder listings: change detection, recursive crawling and folder sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.operators.folder_graph import reachable_totals, shortest_paths
from filewharf.operators.listings import LISTING_KEY, listing_url, readable_listings
from filewharf.operators.ordered import OrderedGroups
from filewharf.session import materialize
from filewharf.sources.host import DEFAULT_API_URL
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a change feed of files ``added``, ``removed`` or ``modified`` between consecutive folder listings.

    Unreadable listings are skipped rather than treated as empty. If a listing contains duplicate
    names, the last entry is used.
    """
    files = F.filter(
        F.transform(_entries_of_type("file"), _name_and_sha),
        lambda file: file["name"].isNotNull(),
    )
    listings = readable_listings(read_table(spark, tables_dir, "listing_responses"))
    listings = materialize(listings.select(*LISTING_KEY, files.alias("files")))

    # Most listings are unchanged, so compare digests first to avoid exploding their file arrays.
    history = OrderedGroups("listing_url", "batch_id")
    digests = history.cut(
        listings.select(*LISTING_KEY, F.sha2(F.to_json("files"), 256).alias("digest"))
    )
    batch_pairs = history.with_next(
        digests, "next", F.struct("batch_id", "digest")
    ).filter("digest != next.digest")
    batch_pairs = batch_pairs.selectExpr(
        "listing_url", "batch_id AS old_batch", "next.batch_id AS new_batch"
    )

    snapshots = batch_pairs.withColumn(
        "batch_id", F.explode(F.array("old_batch", "new_batch"))
    ).join(listings, LISTING_KEY)
    last_entry = F.struct("pos", "file.sha")
    file_versions = (
        snapshots.select("*", F.posexplode("files").alias("pos", "file"))
        .groupBy("listing_url", "old_batch", "new_batch", "file.name")
        .agg(
            F.max(F.when(F.col("batch_id") == F.col("old_batch"), last_entry)).alias(
                "old"
            ),
            F.max(F.when(F.col("batch_id") == F.col("new_batch"), last_entry)).alias(
                "new"
            ),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old.sha") != F.col("new.sha"), "modified")
    )
    changes = file_versions.withColumn("change_type", change_type).filter(
        "change_type IS NOT NULL"
    )
    return changes.selectExpr(
        "listing_url",
        "new_batch AS batch_id",
        "name",
        "old_batch AS previous_batch",
        "change_type",
        "old.sha AS old_sha",
        "new.sha AS new_sha",
    )


def crawl_subfolders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recursively crawl each request's subfolders and return every file at its minimum depth.

    The non-recursive load fetches only the files at depth 0. Also writes the tables
    ``reached_folders`` and ``unreadable_folders`` (reached folders with no readable listing).
    """
    requests = read_table(spark, tables_dir, "load_requests")
    requests = requests.select(
        "request_id", "batch_id", listing_url(DEFAULT_API_URL).alias("start")
    ).dropna()
    listings = readable_listings(read_table(spark, tables_dir, "listing_responses"))
    urls = _distinct_values(F.col("entries"), "download_url")
    listings = materialize(
        listings.select(
            *LISTING_KEY, _subfolder_urls().alias("subfolders"), urls.alias("urls")
        )
    )

    # Requests with the same start folder share a single traversal.
    start_nodes = requests.selectExpr("batch_id", "start AS node")
    edges = listings.selectExpr(
        "batch_id", "listing_url AS node", "explode(subfolders) AS target"
    )
    paths = shortest_paths(start_nodes, edges)
    output = Output(spark, out_dir)
    reached_folders = output.table("reached_folders").write(
        paths.withColumnRenamed("node", "listing_url")
    )
    output.table("unreadable_folders").write(
        reached_folders.join(listings, LISTING_KEY, "left_anti")
    )

    files = listings.select(*LISTING_KEY, F.explode("urls").alias("url"))
    min_depth_files = (
        reached_folders.join(files, LISTING_KEY)
        .groupBy("batch_id", "start", "url")
        .agg(F.min(F.struct("depth", "listing_url")).alias("holder"))
    )
    return requests.join(min_depth_files, ["batch_id", "start"]).select(
        "request_id", "url", "holder.*"
    )


def folder_tree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute folder, file and byte totals under every listed folder, for sizing a recursive load.

    A folder reachable by multiple paths is counted once.
    """
    files = _entries_of_type("file")
    # Host-reported sizes are untrusted, so sum them as decimals to avoid overflow.
    zero = F.lit(0).cast("decimal(38,0)")
    folders = materialize(
        readable_listings(read_table(spark, tables_dir, "listing_responses")).select(
            "batch_id",
            F.col("listing_url").alias("node"),
            _subfolder_urls().alias("subfolders"),
            F.lit(1).alias("n_folders"),
            F.size(files).alias("n_files"),
            F.aggregate(
                files, zero, lambda acc, file: acc + F.coalesce(file["size"], zero)
            ).alias("n_bytes"),
        )
    )
    candidate_edges = folders.selectExpr(
        "batch_id", "node", "explode(subfolders) AS target"
    )
    readable_targets = folders.selectExpr("batch_id", "node AS target")
    edges = materialize(
        candidate_edges.join(readable_targets, ["batch_id", "target"], "left_semi")
    )
    metric_cols = ["n_folders", "n_files", "n_bytes"]
    totals = reachable_totals(
        folders.drop("subfolders"), edges, metric_cols
    ).withColumnRenamed("node", "listing_url")
    return totals.withColumns(
        {name: F.col(name).try_cast("bigint") for name in metric_cols}
    )


def _entries_of_type(entry_type: str) -> Column:
    return F.filter("entries", lambda entry: entry["type"] == entry_type)


def _distinct_values(entries: Column, key: str) -> Column:
    return F.array_distinct(F.array_compact(entries[key]))


def _subfolder_urls() -> Column:
    """Return a listing's distinct subfolder URLs, excluding self-references."""
    return F.array_remove(
        _distinct_values(_entries_of_type("dir"), "url"), F.col("listing_url")
    )


def _name_and_sha(entry: Column) -> Column:
    return F.struct(entry["name"].alias("name"), entry["sha"].alias("sha"))
