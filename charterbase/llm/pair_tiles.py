"""Comparing all members of a group with each other in tasks of bounded size.

A large group is dealt into tiles, and every two tiles of a group meet in one task.  A task returns counts and a
spanning forest of the links that it finds, never the pairs themselves, so the rows stay in proportion to the members
however many of them are linked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOTH = -1  # side of members whose whole group is one tile


def tiled(members: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """``members`` (with a unique ``at``) once per task, with ``task`` and ``side``.

    Tiles hold about ``limit`` of ``weight``.  Within a task two members are to be compared if their sides differ or
    are ``BOTH``; each pair of a group meets in exactly one such way.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum(weight) / limit).alias("tiles"))
    tile = F.pmod(F.xxhash64("at"), F.col("tiles"))
    dealt = members.join(sizes.filter("n > 1"), group).withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return dealt.withColumn("task", F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other"))).withColumn(
        "side", F.when(F.col("tile") == F.col("other"), BOTH).when(F.col("tile") < F.col("other"), 0).otherwise(1)
    ).drop("n", "tiles", "tile", "other")


def neighbours(task: np.ndarray, side: np.ndarray):
    """Index pairs to compare, some at a time: all of equal ``task`` (sorted) whose sides call for it."""
    for step in range(1, len(task)):
        a = np.flatnonzero(task[:-step] == task[step:])
        if not len(a):
            return
        b = a + step
        wanted = (side[a] != side[b]) | (side[a] == BOTH)
        yield a[wanted], b[wanted]
