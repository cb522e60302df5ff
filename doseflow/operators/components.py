"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter, the edge list never
grows, and no step collects all of a node's neighbours in a single task.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from doseflow.operators.joins import lookup_join
from doseflow.storage.scratch import discard, materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `node`, `root` and `size` for every node that `links` connects to a different node.

    `root` is the minimum node of the component and `size` is its node count.
    """
    edges = stars(links, src_col, dst_col)
    sizes = edges.groupBy("root").agg((count("*") + 1).alias("size"))
    leaves = lookup_join(edges, sizes, "root", spread_by="node", how="inner")
    nodes = leaves.unionByName(sizes.withColumn("node", col("root")))
    return nodes.select("node", "root", "size")


def stars(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected non-root `node` to its `root`, the minimum node of its component."""
    oriented_edges = links.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(next(steps)(edges).distinct(), "edges")
        discard(previous_edges)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", spread_by="high").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return lookup_join(edges, _min_neighbours(edges), "high", spread_by="low").select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lower")
    )
    return nodes.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
