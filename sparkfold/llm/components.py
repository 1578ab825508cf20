"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node around it. The number
    of steps grows with the logarithm of the longest chain. Each step aggregates
    a minimum per node and joins it back, so no node's neighbours are gathered.
    Nodes without edges do not appear. Self-loops are ignored.
    """
    stars = stored(_oriented(edges.select("a", "b")), "components")
    before = None
    while True:
        stars = _hand_over(stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                           F.col("b") > F.col("a"))
        stars = stored(_hand_over(stars, F.lit(True)), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return (edges.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hand_over(edges: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours b of each node a to the smallest of a and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return _oriented(moved.unionByName(own))
