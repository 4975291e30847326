"""Connected components of a large link table with joins and aggregates only."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import stored


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches by the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        # hook the roots of both ends, then shorten the paths
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while True:
            shorter = root[root]
            if np.array_equal(shorter, root):
                break
            root = shorter
        if np.array_equal(before, root):
            break
    return root


def spanning(n: int, links: Iterable[tuple[np.ndarray, np.ndarray]], held: int = 1 << 18) -> np.ndarray:
    """``forest`` over link arrays that come one after the other, of which about ``held`` links are kept at once."""
    root, parts, count = np.arange(n), [], 0

    def joined() -> np.ndarray:
        own = np.flatnonzero(root != np.arange(n))
        return forest(n, np.concatenate([own, *(a for a, _ in parts)]), np.concatenate([root[own], *(b for _, b in parts)]))

    for a, b in links:
        parts.append((a, b))
        count += len(a)
        if count > held:
            root, parts, count = joined(), [], 0
    return joined()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); the component is its smallest node.

    Rounds of two steps: every larger neighbour of a node moves to the node's smallest neighbour, then every smaller
    one does.  Both steps are a minimum per node and a join, so a node with very many links is never gathered in one
    place.  Each round is written to the shared folder; it ends when every node hangs from its component's smallest.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        large = stored(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = stored(small, "links")
        inner = links.select(F.col("b").alias("a")).distinct()
        if links.join(inner, "a", "left_semi").isEmpty():
            break
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(links.select("b", "b").distinct().toDF("node", "component"))
