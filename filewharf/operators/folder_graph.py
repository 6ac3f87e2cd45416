"""Traverse the graph of links between remote folders, which may contain cycles.

Links never cross batches, so a node's key always includes its ``batch_id``. A batch's links are
replicated to as many tasks as its workload needs, and each task traverses from its shard of the start
nodes. Only batches whose links do not fit in a task's memory fall back to a join-based BFS.
Totals need no traversal where the folders form a tree (see ``folder_trees``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filewharf.operators.common import (
    repartition_across_cores,
    to_record_batches,
    lookup,
    salted_lookup,
)
from filewharf.operators.folder_trees import collapse_subtrees
from filewharf.session import new_scratch_folder, materialize, ship_package
from filewharf.sources.output import Table

# The maximum number of edges a task holds in memory, and the approximate number it should traverse.
MAX_EDGES_PER_TASK = 500_000
STEPS_PER_TASK = 2_000_000
# Minimum start nodes per task, since replicating a batch's links costs as much as several traversals.
STARTS_PER_TASK = 500

_NODE_KEY = ["batch_id", "node"]
_PATH_KEY = ["batch_id", "start", "node"]
_PATHS_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "start": pa.string(),
        "node": pa.string(),
        "depth": pa.int32(),
    }
)
_REACH_FIELDS = dict(
    batch_id=pa.int64(),
    twin_class=pa.string(),
    includes_start=pa.bool_(),
    max_depth=pa.int32(),
)

AdjacencyList = dict[str, list[str]]


def shortest_paths(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``start``, itself included, with its shortest distance as ``depth``.

    ``links`` are directed edges from ``node`` to ``target``. There is no depth limit.
    """

    def find_paths_local(
        start: str, adjacency: AdjacencyList, _: dict
    ) -> Iterator[tuple]:
        return (
            (start, node, depth)
            for depth, level in enumerate(_bfs_levels([start], adjacency))
            for node in level
        )

    def find_paths_distributed(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
        return _distributed_bfs(start_nodes, links).where("depth = 0 OR node != start")

    return _traverse(
        start_nodes.select(_NODE_KEY).distinct(),
        links,
        find_paths_local,
        find_paths_distributed,
        _PATHS_SCHEMA,
    )


def reachable_totals(
    nodes: DataFrame, links: DataFrame, weight_cols: list[str]
) -> DataFrame:
    """Sum ``weight_cols`` over each node and all nodes reachable from it, and compute their ``max_depth``.

    ``links`` must be distinct and connect two different rows of ``nodes``. Trees are aggregated bottom-up;
    only the residual graph, which has cycles or multiple paths to a node, is traversed.
    """
    resolved_nodes, residual_nodes, residual_links = collapse_subtrees(
        nodes, links, weight_cols
    )
    return _compute_totals_by_traversal(
        residual_nodes, residual_links, weight_cols
    ).union(resolved_nodes)


def _compute_totals_by_traversal(
    nodes: DataFrame, links: DataFrame, weight_cols: list[str]
) -> DataFrame:
    """Compute ``reachable_totals`` for nodes that each represent a collapsed subtree of a given ``height``.

    Nodes with the same height and the same incoming and outgoing links are traversed as one equivalence
    class, so a folder whose many subfolders all link back to it costs a few nodes rather than every pair.
    """
    nodes = materialize(_with_equivalence_class(nodes, links))
    classes = nodes.groupBy(
        "batch_id", F.col("twin_class").alias("node"), "height"
    ).agg(
        F.count("*").alias("n_twins"),
        *(F.sum(name).alias(name) for name in weight_cols),
    )
    class_links = (
        links.join(nodes.selectExpr(*_NODE_KEY, "twin_class AS from_class"), _NODE_KEY)
        .join(
            nodes.selectExpr("batch_id", "node AS target", "twin_class AS to_class"),
            ["batch_id", "target"],
        )
        .selectExpr("batch_id", "from_class AS node", "to_class AS target")
    )

    # A path back to the start's own class reaches the start itself and any other members of that class.
    def compute_totals_local(
        start: str, adjacency: AdjacencyList, classes: dict[str, dict]
    ) -> Iterator[tuple]:
        visited, max_depth = set(), 0
        for depth, level in enumerate(_bfs_levels(adjacency[start], adjacency), 1):
            visited |= level
            for node in level:
                if node != start or classes[start]["n_twins"] > 1:
                    max_depth = max(max_depth, depth + classes[node]["height"])
        visited_rows = [classes[node] for node in visited]
        yield start, start in visited, max_depth, *(
            sum(map(int, map(itemgetter(name), visited_rows))) for name in weight_cols
        )

    def compute_totals_distributed(classes: DataFrame, links: DataFrame) -> DataFrame:
        is_start = F.col("node") == F.col("start")
        paths = lookup(
            _distributed_bfs(classes, links).where("depth > 0"), classes, _NODE_KEY
        )
        depth = F.when(
            ~is_start | (F.col("n_twins") > 1), F.col("depth") + F.col("height")
        )
        return paths.groupBy("batch_id", "start").agg(
            F.bool_or(is_start), F.max(depth), *map(F.sum, weight_cols)
        )

    schema = pa.schema(
        {
            **_REACH_FIELDS,
            **{f"reached_{name}": pa.decimal128(38) for name in weight_cols},
        }
    )
    class_totals = _traverse(
        classes,
        class_links.distinct(),
        compute_totals_local,
        compute_totals_distributed,
        schema,
    )
    totals = (
        (
            F.zeroifnull(f"reached_{name}")
            + F.when(F.col("includes_start"), 0).otherwise(F.col(name))
        ).alias(name)
        for name in weight_cols
    )
    joined = salted_lookup(nodes, class_totals, ["batch_id", "twin_class"], ["node"])
    return joined.select(
        *_NODE_KEY, *totals, F.greatest("max_depth", "height").alias("max_depth")
    )


def _with_equivalence_class(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``twin_class``: the node's height combined with an order-independent 128-bit fingerprint of its links."""
    endpoints = links.selectExpr(
        "batch_id",
        "stack(2, node, 'to', target, target, 'from', node) AS (node, way, other)",
    )
    hashes = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "way", "other"))) for seed in range(2)
    )
    fingerprints = endpoints.groupBy(_NODE_KEY).agg(
        F.concat_ws("-", *hashes).alias("twin_class")
    )
    return nodes.join(fingerprints, _NODE_KEY, "left").withColumn(
        "twin_class", F.concat_ws("-", "height", "twin_class")
    )


def _traverse(
    start_nodes: DataFrame,
    links: DataFrame,
    local_fn: Callable[[str, AdjacencyList, dict[str, dict]], Iterator[tuple]],
    distributed_fn: Callable[[DataFrame, DataFrame], DataFrame],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``local_fn`` with each start node and its batch's links and start nodes, prefixing rows with ``batch_id``.

    ``distributed_fn`` handles the batches that do not fit in a task's memory and must produce the same rows.
    """
    ship_package(start_nodes.sparkSession)
    edges = materialize(start_nodes.unionByName(links, allowMissingColumns=True))
    n_starts = F.count_if(F.isnull("target"))
    n_links = F.count("target")
    n_shards = F.least(
        F.ceil(n_starts / STARTS_PER_TASK),
        F.floor(n_starts * (n_links / STEPS_PER_TASK)) + 1,
    )
    batch_stats = edges.groupBy("batch_id").agg(
        n_shards.alias("n_shares"), (F.count("*") <= MAX_EDGES_PER_TASK).alias("fits")
    )
    batch_stats = materialize(batch_stats.where("n_shares > 0"))
    edges = salted_lookup(edges, batch_stats, ["batch_id"], ["node", "target"], "inner")

    def traverse_shards(record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row for record_batch in record_batches for row in record_batch.to_pylist()
        )
        for (batch_id, _), shard in groupby(rows, itemgetter("batch_id", "share")):
            start_rows, adjacency = {}, defaultdict(list)
            for row in shard:
                if row["target"] is None:
                    start_rows[row["node"]] = row
                else:
                    adjacency[row["node"]].append(row["target"])
            for start in (node for node, row in start_rows.items() if row["is_own"]):
                yield from (
                    (batch_id, *result)
                    for result in local_fn(start, adjacency, start_rows)
                )

    shards = edges.where("fits").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    shards = shards.withColumn(
        "is_own", F.pmod(F.xxhash64("node"), "n_shares") == F.col("share")
    )
    shards = repartition_across_cores(shards, "batch_id", "share").sortWithinPartitions(
        "batch_id", "share"
    )
    local_results = shards.mapInArrow(
        lambda batches: to_record_batches(traverse_shards(batches), schema),
        from_arrow_schema(schema),
    )
    if batch_stats.where("NOT fits").isEmpty():
        return local_results
    oversized = materialize(edges.where("NOT fits"))
    oversized_links = oversized.where("target IS NOT NULL").select(*_NODE_KEY, "target")
    return local_results.union(
        distributed_fn(
            oversized.where("target IS NULL").select(start_nodes.columns),
            oversized_links,
        )
    )


def _bfs_levels(
    start_nodes: Iterable[str], adjacency: AdjacencyList
) -> Iterator[set[str]]:
    """Yield the newly visited nodes at each BFS level, beginning with ``start_nodes``."""
    visited, frontier = set(), set(start_nodes)
    while frontier:
        yield frontier
        visited |= frontier
        frontier = {
            target
            for node in frontier
            for target in adjacency[node]
            if target not in visited
        }


def _distributed_bfs(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each (``start``, ``node``) at its minimum ``depth``, plus a row for the shortest cycle back to a start.

    Every level is written to shared storage. Only a junction (a node with in-degree above one) can be
    visited twice, so only the pairs at junctions are read back for deduplication. A tree has none.
    """
    spark = links.sparkSession
    target_key = ["batch_id", "target"]
    junction_flags = links.groupBy(target_key).agg(
        (F.count("*") > 1).alias("is_junction")
    )
    links = materialize(lookup(links, junction_flags, target_key))
    visited = Table(
        spark, new_scratch_folder(spark, "reached"), partition_by=["is_junction"]
    )
    initial_level = start_nodes.selectExpr(
        "batch_id", "node AS start", "node", "0 AS depth", "false AS is_junction"
    )
    frontier = visited.write(initial_level, "depth0")
    for depth in count(1):
        neighbours = frontier.select(_PATH_KEY).join(links, _NODE_KEY)
        neighbours = neighbours.selectExpr(
            "batch_id", "start", "target AS node", f"{depth} AS depth", "is_junction"
        )
        new_junctions = (
            neighbours.where("is_junction")
            .distinct()
            .join(visited.read().where("is_junction"), _PATH_KEY, "anti")
        )
        level = visited.write(
            neighbours.where("NOT is_junction").union(new_junctions), f"depth{depth}"
        )
        if (frontier := level.where("node != start")).isEmpty():
            return visited.read().drop("is_junction")
