"""Hard negatives: vectors of another label that score almost as high for an anchor as one of its own label.

Scores are exact integers.  Components are scaled to integers, and a block of anchors is multiplied with a block of
vectors modulo a few small primes, in float32 without rounding; the Chinese remainder theorem gives the signed scores
back.  All anchors meet all vectors block by block, so no task holds more than two blocks and one slice of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charterbase.llm.common import keyed, prepare, stored

SCALE = 256
LONGEST = float(2 ** 26)  # scaled length from which scores may not fit the arithmetic
BLOCK_VALUES = 1 << 21  # components in a block of vectors, 8 MB
ANCHOR_VALUES = 1 << 18
SLICE_SCORES = 1 << 21  # scores held at once, 16 MB
DEPTH = 64  # dimensions summed up before the next reduction
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)  # a remainder and 64 products of residues up to 510 stay below 2**24
NONE = np.iinfo(np.int64).min


def residue_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two integer matrices, exactly, for rows no longer than ``LONGEST``."""
    longest = [float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)) for m in (a, b)]
    bound, modulus, primes = int(longest[0] * longest[1]) + 2, 1, []
    while modulus <= 2 * bound:
        primes.append(PRIMES[len(primes)])
        modulus *= primes[-1]
    total = np.zeros((len(a), len(b)), np.int64)
    step = 1
    for p in primes:
        half = p // 2
        left, right = (((m + half) % p - half).astype(np.float32) for m in (a, b))
        rest = np.zeros(total.shape, np.float32)
        for i in range(0, a.shape[1], DEPTH):
            rest = np.fmod(rest + left[:, i:i + DEPTH] @ right[:, i:i + DEPTH].T, p)
        # the digit that brings the total to this remainder without changing the earlier ones
        total += (rest.astype(np.int64) - total) % p * pow(step, -1, p) % p * step
        step *= p
    return np.where(total > modulus // 2, total - modulus, total)


def best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest scores of each row that aren't ``NONE``; the first column wins ties."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        rows, columns = np.nonzero((scores >= least) & (scores != NONE))
    else:
        rows, columns = np.nonzero(scores != NONE)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[kept], columns[kept]


def _blocks(vectors: DataFrame, values: int, extra: str = "") -> DataFrame:
    """Rows packed into blocks of equally wide vectors, about ``values`` components each, sorted by id."""
    names = ["at", "id", "label", *extra.split()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Table]] = {}

        def row(width: int) -> pa.RecordBatch:
            table = pa.concat_tables(held.pop(width)).combine_chunks().sort_by([("id", "ascending"), ("at", "ascending")])
            matrix = table.column("vector").combine_chunks().flatten().to_numpy()
            lists = [pa.array([table.column(n).to_pylist()], pa.list_(table.schema.field(n).type)) for n in names]
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), *lists, pa.array([matrix.astype(np.int32).tobytes()], pa.binary())],
                names=["width", *names, "matrix"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            widths = table.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                held.setdefault(width, []).append(table.filter(pa.array(widths == width)))
                if sum(map(len, held[width])) * width >= values:
                    yield row(width)
        for width in list(held):
            yield row(width)

    kinds = {"at": "long", "id": "long", "label": "string", "limits": "array<long>"}
    lists = ", ".join(f"{n} array<{kinds[n]}>" for n in names)
    return vectors.select(*names, "width", "vector").mapInArrow(run, f"width int, {lists}, matrix binary")


def _met(anchors: DataFrame, vectors: DataFrame, blocks: int) -> DataFrame:
    """Each block of anchors beside each of the ``blocks`` stored blocks of vectors of its width."""
    copies = anchors.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    left = copies.select("width", "turn", *[F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "width"])
    return left.join(vectors, ["width", "turn"]).drop("width", "turn")


def _scored(row: dict, pick) -> Iterator[tuple]:
    """What ``pick`` takes from the scores of one block of anchors, some anchors at a time."""
    ids, own = np.array(row["id"], np.int64), np.array(row["a_id"], np.int64)
    labels = np.unique(np.array(row["label"] + row["a_label"]), return_inverse=True)[1]
    labels, own_labels = labels[:len(ids)], labels[len(ids):]
    a = np.frombuffer(row["a_matrix"], np.int32).reshape(len(own), -1)
    b = np.frombuffer(row["matrix"], np.int32).reshape(len(ids), -1)
    step = max(1, SLICE_SCORES // len(ids))
    for i in range(0, len(own), step):
        part = slice(i, i + step)
        same = own_labels[part, None] == labels[None, :]
        yield from pick(i, residue_products(a[part], b), same, own[part, None] == ids[None, :], ids)


def _rows(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def mined(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every row that ``anchor`` marks.

    vectors: ``vec_id, embedding, label`` and any other columns, which only ``anchor`` may read.  Scores are inner
    products of the components times 256, rounded down; higher ones come first, equal ones by smaller vec_id.  An
    anchor's positives are its best other vectors of the same label.  For each of them the best vectors of other labels
    that score at least 80% of it and no more than it are returned, ranked from 1.

    Rows with a null id, label, vector or component take no part, nor do those with a component that isn't finite, or
    empty vectors, or vectors whose scaled length reaches 2**26.  Vectors of different width never meet.  Repeated
    rows are rows of their own, each anchor among them with its own result; no row is a positive of its own vec_id.
    """
    spark = vectors.sparkSession
    prepare(spark)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    used = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string"), "embedding",
                          F.coalesce(anchor, F.lit(False)).alias("anchor"))
    used = used.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    used = used.select("id", "label", "anchor", F.size("embedding").alias("width"), scaled.alias("vector"))
    used = stored(keyed(used.filter(length < LONGEST ** 2), "at"), "scaled-vectors")

    rows = stored(_blocks(used, BLOCK_VALUES).withColumn("number", F.monotonically_increasing_id()), "vector-blocks")
    blocks = rows.count()
    rows = rows.withColumn("turn", F.pmod(F.xxhash64("number"), F.lit(blocks or 1)).cast("int")).drop("number", "at")
    anchors = used.filter("anchor")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                def pick(first, scores, same, itself, ids, at=np.array(row["a_at"], np.int64)):
                    i, j = best(np.where(same & ~itself, scores, NONE), positives)
                    yield _rows([at[first + i], ids[j], scores[i, j]], ["at", "positive_id", "positive_score"])
                yield from _scored(row, pick)

    found = _met(_blocks(anchors, ANCHOR_VALUES), rows, blocks).mapInArrow(
        nearest, "at long, positive_id long, positive_score long")
    order = Window.partitionBy("at").orderBy(F.desc("positive_score"), "positive_id")
    found = stored(found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives), "positives")

    limits = found.groupBy("at").agg(F.array_sort(F.collect_set("positive_score")).alias("limits"))

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                def pick(first, scores, same, itself, ids, at=np.array(row["a_at"], np.int64), listed=row["a_limits"]):
                    for k in range(positives):
                        tops = np.array([v[k] if k < len(v) else NONE for v in listed[first:first + len(scores)]])[:, None]
                        fits = ~same & (tops != NONE) & (scores <= tops) & (5 * scores >= 4 * np.where(tops == NONE, 0, tops))
                        i, j = best(np.where(fits, scores, NONE), negatives)
                        yield _rows([at[first + i], tops[i, 0], ids[j], scores[i, j]],
                                    ["at", "positive_score", "negative_id", "negative_score"])
                yield from _scored(row, pick)

    near = _met(_blocks(anchors.join(limits, "at"), ANCHOR_VALUES, "limits"), rows, blocks).mapInArrow(
        below, "at long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("at", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    pairs = found.drop("place").join(near, ["at", "positive_score"]).join(anchors.select("at", "id"), "at")
    return pairs.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score",
                        "negative_score")
