"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.session import stored


def _contract(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and itself.

    ``edges`` are (a, b) with a > b. With ``smaller_only`` a node passes on its
    smaller neighbours and itself, else its larger ones.
    """
    sides = edges if smaller_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = sides.join(least, "a")
    if smaller_only:
        out = moved.select(F.col("b").alias("x"), "m").unionByName(least.select(F.col("a").alias("x"), "m"))
    else:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("x"), "m")
    return out.where(F.col("x") != F.col("m")).select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the smallest node it can reach.

    Loops and repeated edges are allowed. Each pass is a few joins on all
    edges; the number of passes grows with the logarithm of the longest path.
    """
    links = stored(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark, before = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).alias("mark"), None
    now = links.agg(mark).first()["mark"]
    while now[0] and now != before:
        links = stored(_contract(_contract(links, False), True), "links")
        before, now = now, links.agg(mark).first()["mark"]
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def thinned(edges: DataFrame) -> DataFrame:
    """Fewer edges (a, b) with the same components, for graphs with many more edges than nodes.

    Every node keeps the edge to its smallest neighbour. Of the others only those
    between groups that these do not connect are needed, once for each two groups.
    """
    sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = stored(sides.groupBy("a").agg(F.min("b").alias("b")), "nearest")
    roots = stored(components(nearest), "roots")
    between = edges
    for s in "ab":
        between = between.join(roots.select(F.col("node").alias(s), F.col("root").alias(f"root_{s}")), s)
    between = between.where("root_a != root_b").select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b"))
    return nearest.unionByName(between.distinct())
