"""Documents whose word 5-grams overlap by a Jaccard similarity of 0.8 or more.

Texts of equal words form one class from the start.  The others get MinHash values; those that agree in a band of
three are candidates.  Candidates are compared a few values at a time and dropped once the posterior probability that
they reach the threshold falls below a tolerance.  What is left is verified on the exact sets of 5-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import MIX, WordHashes, binary_rows, keyed, prepare, stored, utf8, whole_groups, word_grams
from charterbase.llm.graph import components, forest, spanning
from charterbase.llm.pair_tiles import neighbours, tiled

WORDS = 5
THRESHOLD = 0.8
ROWS, BANDS = 3, 22  # a pair at the threshold shares no band once in four million times
TOLERANCE = 1e-7
COMPARED = 11        # MinHash values looked at before each decision
TILE_MEMBERS = 512
TILE_SHINGLES = 1_000_000
LEAST_SHINGLES = 2000  # that a text counts in its tile, so that tables of all pairs in a task stay small too

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 1 << 63, ROWS * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct 5-grams of hashed words, sorted; a shorter text is one gram, no words give none."""
    return np.unique(word_grams(words, min(WORDS, len(words)))) if len(words) else words


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of a non-empty set of 5-grams."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 4096):
        np.minimum(low, (grams[at:at + 4096, None] * FACTORS).min(0), out=low)
    return (low >> np.uint64(32)).astype("<u4")


def needed_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values of ``seen`` with which a pair may still reach the threshold.

    With a uniform prior the similarity's posterior after m equal values is Beta(m + 1, seen - m + 1), whose upper
    tail is a binomial sum.
    """
    tail = 0.0
    for m in range(seen + 1):
        tail += comb(seen + 1, m) * threshold ** m * (1 - threshold) ** (seen + 1 - m)
        if tail >= tolerance:
            return m
    return seen


NEEDED = [(n, needed_matches(n)) for n in range(COMPARED, ROWS * BANDS + 1, COMPARED)]


def likely(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that no look at a further part of their MinHash values rules out."""
    matches = np.zeros(len(a), np.int64)
    for seen, needed in NEEDED:
        part = slice(seen - COMPARED, seen)
        matches += (values[a, part] == values[b, part]).sum(1)
        kept = matches >= needed
        a, b, matches = a[kept], b[kept], matches[kept]
    return a, b


def sketched(docs: DataFrame) -> DataFrame:
    """``at, row, digest, grams, signature, bands`` of every document, stored; ``row`` is the document as given."""
    prepare(docs.sparkSession)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            digests, counts, signatures, bands = [], [], [], []
            for text in batch.column("row").field("text").to_pylist():
                words = known.of(utf8(text and text.lower()).split())
                grams = shingles(words)
                digests.append(xxhash.xxh3_128_digest(words.tobytes()))
                counts.append(len(grams))
                if not len(grams):
                    signatures.append(b"")
                    bands.append([])
                    continue
                values = signature(grams)
                signatures.append(values.tobytes())
                band = np.arange(BANDS, dtype=np.uint64)
                for part in values.reshape(BANDS, ROWS).T:
                    band = (band ^ part) * MIX
                    band ^= band >> np.uint64(31)
                bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(digests, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["row", "digest", "grams", "signature", "bands"])

    kind = row.schema["row"].dataType.simpleString()
    return stored(keyed(row.mapInArrow(
        run, f"row {kind}, digest binary, grams long, signature binary, bands array<long>"), "at"), "sketched")


def _candidates(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all candidates left after pruning (a spanning forest, not every pair)."""
    members = texts.select("at", F.explode("bands").alias("band"))
    dealt = tiled(members, "band", F.lit(1), TILE_MEMBERS).select("at", "task", "side")
    dealt = dealt.join(texts.select("at", "signature"), "at")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            at, task, side = (table.column(c).to_numpy() for c in ("at", "task", "side"))
            values = binary_rows(table.column("signature"), "<u4")
            root = spanning(len(at), (likely(values, a, b) for a, b in neighbours(task, side)))
            linked = np.flatnonzero(root != np.arange(len(at)))
            yield pa.RecordBatch.from_arrays([pa.array(at[linked]), pa.array(at[root[linked]])], names=["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float32)
    width = max(256, (1 << 22) // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _verified(texts: DataFrame, rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``at, links, root`` per task: linked documents of other texts, and the first text reached in the task."""
    members = texts.select("at", "grams", "copies").join(groups.select(F.col("node").alias("at"), "component"), "at")
    dealt = tiled(members, "component", F.greatest("grams", F.lit(LEAST_SHINGLES)), TILE_SHINGLES).select("at", "task", "side", "copies")
    dealt = dealt.join(rows.select("at", F.col("row.text").alias("text")), "at")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for table in whole_groups(batches, "task", 2000):
            at, task, side, copies = (table.column(c).to_numpy() for c in ("at", "task", "side", "copies"))
            sets = [shingles(known.of(utf8(t and t.lower()).split())) for t in table.column("text").to_pylist()]
            size = np.array([len(x) for x in sets])
            links, root = np.zeros(len(at), np.int64), at.copy()
            begins = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
            for low, high in zip(begins, np.r_[begins[1:], len(task)], strict=True):
                common = overlaps(sets[low:high])
                own = side[low:high]
                linked = common >= THRESHOLD * (size[low:high, None] + size[low:high] - common) - 1e-6
                linked &= (own[:, None] != own) | (own[0] < 0)
                np.fill_diagonal(linked, False)
                links[low:high] = linked @ copies[low:high]
                root[low:high] = at[low:high][forest(high - low, *np.nonzero(np.triu(linked)))]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(links), pa.array(root)],
                                             names=["at", "links", "root"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(verify, "at long, links long, root long")


def _classes(rows: DataFrame) -> DataFrame:
    """``digest, first, links, copies`` of every text with words: ``first`` is the ``at`` of the document that stays."""
    copies = rows.filter("grams > 0").groupBy("digest").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("copies"))
    texts = stored(rows.select("at", "grams", "signature", "bands").join(copies, "at"), "texts")
    found = stored(_verified(texts, rows, components(_candidates(texts))), "verified")
    links = found.groupBy("at").agg(F.sum("links").alias("links"))
    group = components(found.select(F.col("at").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "at")
    return texts.join(links, "at", "left").join(group, "at", "left").select(
        "digest", F.coalesce("component", "at").alias("first"), F.coalesce("links", F.lit(0)).alias("links"), "copies")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links, kept`` for every document.

    docs: ``doc_id, text`` and any other columns, which are ignored.  Words are compared without case.  ``n_links``
    counts the other documents at the threshold or above, exact copies included; ``class_id`` is the doc_id of the one
    document that stays (``kept``) of all that links connect.  Null and empty texts link with nothing.  Repeated rows
    are copies of each other, whatever their doc_id.  An empty table gives no rows.
    """
    rows = sketched(docs.select("doc_id", "text"))
    classes = _classes(rows)
    names = rows.select(F.col("at").alias("first"), F.col("row.doc_id").alias("class_id"))
    return rows.select("at", "row.doc_id", F.when(F.col("grams") > 0, F.col("digest")).alias("digest")).join(
        classes.join(names, "first"), "digest", "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce(F.col("first") == F.col("at"), F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class; documents without words all stay."""
    rows = sketched(docs)
    first = _classes(rows).select(F.col("first").alias("at")).distinct()
    single = rows.filter("grams > 0").join(first, "at", "left_semi")
    return single.select("row.*").union(rows.filter("grams = 0").select("row.*"))
