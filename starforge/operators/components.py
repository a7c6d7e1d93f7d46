"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
minimum and a join, so a high-degree node's neighbours are never collected in one task, and a
chain of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup, materialize_with_stats

# Maximum edge count for broadcasting each node's minimum parent. Safe as neither step adds edges.
_BROADCAST_LINKS = 500_000


def _get_min_parents(edges: DataFrame, join_key: str, broadcast: bool) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return F.broadcast(min_parents) if broadcast else min_parents


def _large_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    return lookup(edges, _get_min_parents(edges, "parent", broadcast), "parent").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, broadcast: bool) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup(edges, _get_min_parents(edges, "node", broadcast), "node", "inner")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edges.columns
    graph = materialize_with_stats(
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    while not _has_converged(graph):
        broadcast = graph.count() <= _BROADCAST_LINKS
        graph = materialize_with_stats(
            _small_star(_large_star(graph, broadcast), broadcast)
        )
    return graph.withColumnRenamed("parent", "root")
