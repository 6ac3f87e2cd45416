"""Aggregate the subtrees of a folder graph bottom-up, using one row per folder regardless of size or depth.

Uses pointer jumping. A node with exactly one incoming link has a parent. At step k, every node holds its
sums over 2**k levels and a pointer to its ancestor 2**k levels up. It propagates the sums to that ancestor
and copies the ancestor's pointer, doubling both distances: seven levels take three steps, a million twenty.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filewharf.operators.common import lookup, salted_lookup
from filewharf.session import materialize

_NODE_KEY = ["batch_id", "node"]


def collapse_subtrees(
    nodes: DataFrame, links: DataFrame, weight_cols: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a graph into resolved nodes, and the residual nodes and links that still need to be traversed.

    A node is resolved if it has at most one incoming link and its descendants form a tree with no links
    from outside. Its ``weight_cols`` become the sums over that tree, and its ``height`` is the tree's height.
    A residual node likewise aggregates itself and the resolved subtrees attached to it.
    """
    in_degrees = links.groupBy("batch_id", "target").agg(
        F.count("*").alias("n_links"), F.min("node").alias("parent")
    )
    in_degrees = materialize(
        in_degrees.withColumn("parent", F.when(F.col("n_links") == 1, F.col("parent")))
    )
    junction_links = lookup(
        links, in_degrees.filter("n_links > 1"), ["batch_id", "target"], "left_semi"
    )
    base_nodes = materialize(
        nodes.join(
            in_degrees.selectExpr("batch_id", "target AS node", "n_links", "parent"),
            _NODE_KEY,
            "left",
        )
        .join(
            junction_links.select(
                *_NODE_KEY, F.lit(True).alias("is_tangled")
            ).distinct(),
            _NODE_KEY,
            "left",
        )
        .fillna({"is_tangled": False, "n_links": 0})
        .withColumn("height", F.lit(0))
    )

    totals = _sum_descendants(base_nodes, weight_cols)
    value_cols = [*weight_cols, "height"]
    is_tree = ~F.col("is_tangled")
    is_junction = F.col("n_links") > 1
    non_tree_keys = totals.filter("is_tangled").select(_NODE_KEY)
    child_totals = totals.filter(is_tree).withColumns(
        {"node": F.col("parent"), "height": F.col("height") + 1}
    )
    collapsed = _aggregate_by_node(
        base_nodes.select(*_NODE_KEY, *value_cols).union(
            child_totals.select(*_NODE_KEY, *value_cols)
        ),
        weight_cols,
    )
    residual_nodes = collapsed.join(non_tree_keys, _NODE_KEY, "left_semi").union(
        totals.filter(is_tree & is_junction).select(*_NODE_KEY, *value_cols)
    )
    parent_links = totals.filter("is_tangled AND parent IS NOT NULL").select(
        "batch_id", "parent", "node"
    )
    residual_links = junction_links.select(*_NODE_KEY, "target").union(parent_links)
    return (
        totals.filter(is_tree & ~is_junction).select(*_NODE_KEY, *value_cols),
        residual_nodes,
        materialize(residual_links),
    )


def _aggregate_by_node(
    df: DataFrame, weight_cols: list[str], *max_cols: str
) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("height", *max_cols))
    return df.groupBy(_NODE_KEY).agg(
        *(F.sum(name).alias(name) for name in weight_cols), *max_exprs
    )


def _sum_descendants(nodes: DataFrame, weight_cols: list[str]) -> DataFrame:
    """Sum ``weight_cols`` over each node's subtree. ``is_tangled`` propagates to ancestors and is set on cycles."""
    state = nodes.withColumn("ancestor", F.col("parent"))
    prev_n_ancestors = None
    for step in count():
        ancestors = (
            state.filter("ancestor IS NOT NULL")
            .selectExpr("batch_id", "ancestor AS node")
            .distinct()
        )
        # The ancestor count drops at every step until all trees are done. Any remaining ancestors are on cycles.
        if (n_ancestors := ancestors.count()) in (0, prev_n_ancestors):
            cycle_nodes = ancestors.withColumn("on_ring", F.lit(True))
            return state.join(cycle_nodes, _NODE_KEY, "left").withColumn(
                "is_tangled", F.coalesce("on_ring", "is_tangled")
            )
        prev_n_ancestors = n_ancestors

        next_ancestors = state.selectExpr(
            "batch_id", "node AS ancestor", "ancestor AS further"
        )
        advanced = salted_lookup(
            state, next_ancestors, ["batch_id", "ancestor"], ["node"]
        )
        advanced = advanced.withColumn("ancestor", F.col("further"))
        propagated = state.filter("ancestor IS NOT NULL").selectExpr(
            "batch_id",
            "ancestor AS node",
            *weight_cols,
            f"height + {2**step} AS height",
            "is_tangled",
        )
        combined = advanced.unionByName(propagated, allowMissingColumns=True)
        state = materialize(
            _aggregate_by_node(
                combined, weight_cols, "is_tangled", "ancestor", "parent", "n_links"
            )
        )
