"""Vectors whose cosine reaches a threshold, compared in tiles along their principal components.

Vectors are scaled to length one and turned so that their leading dimensions carry most of the variance.  Unit vectors
with cosine t or more differ by at most sqrt(2 - 2t) along any direction, so only tiles in equal or adjacent slices of
the first dimension meet.  Two tiles are multiplied over their leading dimensions; the norms of what follows bound the
rest, and only pairs that can still reach the threshold are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import binary_rows, keyed, map_batches, prepare, stored
from charterbase.llm.graph import components, forest

THRESHOLD = 0.95
LEADING = 0.25           # part of the dimensions that is multiplied first
TILE_VALUES = 1 << 19    # numbers in one tile
BLOCK = 1024             # rows multiplied at once
SLACK = 1e-12            # rounding of sums in double precision


def unit_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of ``width`` finite components that are not all zero, and those at length one."""
    lengths = np.array([-1 if v is None else v for v in pc.list_value_length(vectors).to_pylist()])
    at = np.flatnonzero(lengths == width)
    flat = vectors.take(pa.array(at)).flatten().cast(pa.float64())
    rows = np.asarray(flat.fill_null(np.nan)).reshape(-1, width)
    good = np.isfinite(rows).all(1) & (rows != 0).any(1)
    rows = rows[good]
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return at[good], rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes by falling variance over all vectors; one width x width matrix reaches the caller."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            _, rows = unit_rows(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())],
                                         names=["cell", "value"])

    total = np.zeros(width * width)
    for cell, value in vectors.select("embedding").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(
            F.sum("value")).collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def linked_rows(left: np.ndarray, right: np.ndarray, threshold: float, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows whose product reaches the threshold."""
    rest_left = np.linalg.norm(left[:, leading:], axis=1)
    rest_right = np.linalg.norm(right[:, leading:], axis=1)
    possible = left[:, :leading] @ right[:, :leading].T + np.outer(rest_left, rest_right) >= threshold - SLACK
    if possible.mean() > 0.02:  # then one product of all is less work than many of single pairs
        a, b = np.nonzero(possible & (left @ right.T >= threshold - SLACK))
    else:
        a, b = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 65536]], right[b[i:i + 65536]])
                            for i in range(0, len(a), 65536)] or [np.zeros(0)])
    return a[exact >= threshold], b[exact >= threshold]


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    vectors: ``vec_id, embedding`` and any other columns, which are ignored.  ``n_links`` counts the other rows with a
    cosine of at least ``threshold``, in double precision; ``component_id`` is the smallest vec_id that links reach.
    Vectors that are null, zero, or hold a null or non-finite component link with nothing; the others link with vectors
    of their own width only.  Repeated rows are vectors of their own.  An empty table gives no rows.
    """
    prepare(vectors.sparkSession)
    given = stored(keyed(vectors.select("vec_id", "embedding"), "at"), "vectors")
    size = F.size("embedding")
    widths = sorted(r[0] for r in given.filter(size > 0).groupBy(size.alias("width")).count().filter("count > 1").collect())
    found = [stored(_links(given.filter(size == width), width, threshold), "links") for width in widths]
    links = reduce(DataFrame.unionByName, found) if found else None
    if links is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    counts = links.groupBy("at").agg(F.sum("links").alias("n_links"))
    groups = components(links.select(F.col("at").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "at")
    linked = given.select("at", "vec_id").join(groups, "at")
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = linked.join(smallest, "component").select("at", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return given.select("at", "vec_id").join(counts, "at", "left").join(named, "at", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _links(given: DataFrame, width: int, threshold: float) -> DataFrame:
    """``at, links, root`` per task for the rows with links."""
    axes = given.sparkSession.sparkContext.broadcast(principal_axes(given, width))  # width x width
    leading = max(1, int(width * LEADING))

    def turn(batch: pa.RecordBatch) -> pa.RecordBatch:
        good, rows = unit_rows(batch.column("embedding"), width)
        rows = rows @ axes.value
        return pa.RecordBatch.from_arrays(
            [batch.column("at").take(pa.array(good)), pa.array(rows[:, 0].copy()),
             pa.array([r.tobytes() for r in rows], pa.binary())], names=["at", "first", "turned"])

    turned = stored(map_batches(given.select("at", "embedding"), turn, "at long, first double, turned binary"), "turned")
    # slices are as wide as linked vectors can differ; a slice is dealt into tiles of bounded size
    slice_ = F.floor(F.col("first") / (sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9)).alias("slice")
    sizes = turned.groupBy(slice_).agg(F.ceil(F.count(F.lit(1)) * width / TILE_VALUES).alias("tiles"))
    after = sizes.select((F.col("slice") - 1).alias("slice"), F.col("tiles").alias("after"))
    before = sizes.select((F.col("slice") + 1).alias("slice"), F.col("tiles").alias("before"))
    sizes = sizes.join(after, "slice", "left").join(before, "slice", "left")
    tile = F.pmod(F.xxhash64("at"), F.col("tiles"))
    # a task is named by its two tiles, the lower slice first; a tile meets those of its own slice and of both beside
    own = F.expr("transform(sequence(0L, tiles - 1), t -> struct(slice as low, least(tile, t) as a, slice as high, "
                 "greatest(tile, t) as b, tile > t as second))")
    up = F.expr("if(after is null, array(), transform(sequence(0L, after - 1), t -> struct(slice as low, tile as a, "
                "slice + 1 as high, t as b, false as second)))")
    down = F.expr("if(before is null, array(), transform(sequence(0L, before - 1), t -> struct(slice - 1 as low, t as a, "
                  "slice as high, tile as b, true as second)))")
    dealt = (turned.select("at", "turned", slice_).join(sizes, "slice").withColumn("tile", tile)
             .select("at", "turned", F.inline(F.concat(own, up, down))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("second", "ascending"), ("at", "ascending")])
        at, second = table.column("at").to_numpy(), table.column("second").to_numpy()
        rows = binary_rows(table.column("turned"), "<f8")
        half = int((~second).sum())
        same = table.column("low")[0] == table.column("high")[0] and table.column("a")[0] == table.column("b")[0]
        links, root = np.zeros(len(at), np.int64), np.arange(len(at))
        for i in range(0, half, BLOCK):
            for j in range(i if same else half, len(at), BLOCK):
                a, b = linked_rows(rows[i:min(i + BLOCK, half)], rows[j:j + BLOCK], threshold, leading)
                a, b = a + i, b + j
                if same:
                    a, b = a[a < b], b[a < b]
                links += np.bincount(a, minlength=len(at)) + np.bincount(b, minlength=len(at))
                # only a spanning forest of the links is kept
                held = np.flatnonzero(root != np.arange(len(at)))
                root = forest(len(at), np.r_[a, held], np.r_[b, root[held]])
        found = np.flatnonzero(links)
        return pa.table({"at": at[found], "links": links[found], "root": at[root[found]]})

    return dealt.groupBy("low", "a", "high", "b").applyInArrow(compare, "at long, links long, root long")
