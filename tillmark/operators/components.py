"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of steps grows logarithmically with path length, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillmark.operators.joins import left_join_lookup
from tillmark.sources.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. The result and each step's input are materialized in ``scratch``.
    """
    src, dst = edges.columns
    current_edges = edges.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    current_edges = scratch.save(current_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = scratch.save(_small_star(current_edges))
        current_edges = scratch.save(_large_star(current_edges))
    return current_edges.selectExpr("high AS node", "low AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = left_join_lookup(edges, min_neighbours_df, "high", "low")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    min_neighbours_df = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = left_join_lookup(edges, min_neighbours_df, "low", "high")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either has a single edge, to a smaller node, or has only larger neighbours."""
    endpoints_df = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("links")
    )
    return degrees_df.filter("down > 0 AND links > 1").count() == 0
