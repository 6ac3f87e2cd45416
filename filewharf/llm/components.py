"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filewharf.operators.common import lookup, salted_lookup
from filewharf.session import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``pairs`` (two id columns) to its component's minimum id, ``parent``."""
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    ).filter("node > parent")
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_lookup(edges, grandparents, ["parent"], ["node"])
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup(edges, _get_min_parents(edges), ["node"], "inner")
        .select(node, "smallest")
        .toDF("node", "parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_edges")
    )
    return degrees.filter("is_child = 1 AND n_edges > 1").isEmpty()
