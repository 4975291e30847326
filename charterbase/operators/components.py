"""Connected groups of a large link table, with aggregates and joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.sources.sinks import stored


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``); the root is the smallest node it reaches.

    Each round hangs the larger neighbours of every node on its smallest neighbour, and then the smaller ones.  Long
    chains shrink by a factor per round.  Each step is a minimum per node, which is combined before the shuffle, and a
    join, so a node with very many links is never gathered in one place.  Rounds are written to the shared folder.
    """
    def hung(edges: DataFrame, both: bool) -> DataFrame:
        """Every neighbour on the node's smallest one: all larger neighbours, or (not ``both``) all smaller ones."""
        sides = edges.union(edges.select("b", "a")) if both else edges
        least = sides.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = sides.join(least, "a").filter(F.col("b") > F.col("a") if both else F.col("b") > F.col("least"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not both:
            moved = moved.union(least)
        return stored(moved.filter("a > b").distinct(), "links")

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        edges = hung(hung(edges, True), False)
        if edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            break
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
