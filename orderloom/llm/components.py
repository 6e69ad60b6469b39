"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import join_skewed, stored


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest reachable node.

    Root nodes get no row of their own. No step increases the edge count, and the number of
    iterations is logarithmic in the length of the longest path.
    """
    pairs = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        bidirectional = edges.union(edges.select("root", "node"))
        large_star = _with_min_neighbour(bidirectional).filter(
            F.col("root") > F.col("node")
        )
        edges = stored(large_star.select("root", "smallest").toDF("node", "root"))

        small_star = _with_min_neighbour(edges).select(
            F.explode(F.array("node", "root")), "smallest"
        )
        edges = stored(
            small_star.toDF("node", "root")
            .filter(F.col("node") > F.col("root"))
            .distinct()
        )
    return edges


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component``: the root of each ``node`` in ``roots``, defaulting to the node itself."""
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its node and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "root")).alias("smallest")
    )
    return join_skewed(edges, min_neighbours, ["node"], ["root"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return not degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).count()
