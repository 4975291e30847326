"""Ranked search: the best documents of each query text by its terms, found exactly without scoring every pair.

Documents become sparse vectors of what each term of the queries is worth in them.  Queries and documents are put in
hierarchies whose nodes hold the largest value of each coordinate below them, so the product of two nodes is a bound for
all pairs under them.  A pair of nodes is left out when that bound is under the weakest of the kept scores of every query
in the node.  Scores are integers that double precision holds exactly, so bounds and results have no rounding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charterbase.llm.common import keyed, prepare, stored

QUERY_BYTES = 4 << 20  # text of the queries that are searched together; they are broadcast
NODE_VALUES = 1 << 22  # coordinates of the documents held as a matrix at once, 32 MB
FAN = 16  # children of a node
FIRST = 16  # one document in so many is searched first, for scores that later ones have to reach
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def maxima(rows: np.ndarray) -> list[np.ndarray]:
    """A hierarchy over ``rows``: they themselves, then level by level the largest coordinates of ``FAN`` neighbours."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


class Best:
    """The highest scores of each query so far; equal scores go to the smaller document."""

    def __init__(self, queries: np.ndarray, count: int, least: np.ndarray):
        self.queries, self.count = maxima(queries), count
        self.scores = np.zeros((len(queries), count), np.int64)
        self.documents = np.full((len(queries), count), np.iinfo(np.int64).max)
        self.least = least
        self._weakest()

    def _weakest(self) -> None:
        """The score that a document must reach to matter for some query, per node of the queries."""
        self.weakest = [np.maximum(np.maximum(self.scores[:, -1], self.least), 1)]
        for _ in self.queries[1:]:
            self.weakest.append(np.minimum.reduceat(self.weakest[-1], np.arange(0, len(self.weakest[-1]), FAN)))

    def search(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents, given as rows of coordinates and their ids."""
        tree = maxima(documents)
        self._visit(len(self.queries) - 1, np.arange(1), tree, len(tree) - 1, 0, ids)

    def _visit(self, level: int, nodes: np.ndarray, tree: list[np.ndarray], height: int, at: int, ids: np.ndarray) -> None:
        """Compare nodes of the queries at ``level`` with one node of the documents, and go on where it may matter."""
        nodes = nodes[self.queries[level][nodes] @ tree[height][at] >= self.weakest[level][nodes]]
        if not len(nodes):
            return
        split = level > 0
        if split:
            nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            nodes = nodes[nodes < len(self.queries[level - 1])]
        if height > 1:
            for child in range(at * FAN, min(at * FAN + FAN, len(tree[height - 1]))):
                self._visit(level - split, nodes, tree, height - 1, child, ids)
        elif split:
            self._visit(level - 1, nodes, tree, height, at, ids)
        else:
            part = slice(at * FAN, at * FAN + FAN) if height else slice(at, at + 1)
            self._score(nodes, tree[0][part], ids[part])

    def _score(self, queries: np.ndarray, documents: np.ndarray, ids: np.ndarray) -> None:
        found = (self.queries[0][queries] @ documents.T).astype(np.int64)
        better = (found >= self.weakest[0][queries, None]).any(axis=1)
        queries, found = queries[better], found[better]
        if len(queries):
            scores = np.hstack([self.scores[queries], found])
            listed = np.hstack([self.documents[queries], np.broadcast_to(ids, found.shape)])
            order = np.lexsort((listed, -scores), axis=-1)[:, :self.count]
            self.scores[queries] = np.take_along_axis(scores, order, 1)
            self.documents[queries] = np.take_along_axis(listed, order, 1)
            self._weakest()


def _counted(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (all terms) and, of those in ``terms``, ``places`` and ``counts``, for every row of ``docs``."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                place, count = np.unique([i for i in map(known.value.get, found) if i is not None], return_counts=True)
                sizes.append(len(found))
                places.append(place.astype(np.int32))
                counts.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "places", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, places array<int>, counts array<long>")


def _searched(docs: DataFrame, queries: list[np.ndarray], weights: np.ndarray, totals: tuple[int, int], count: int,
              least: np.ndarray) -> DataFrame:
    """``query, doc_id, score`` of the best documents of each task that reach ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights, least))  # bounded by QUERY_BYTES
    documents, terms = totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, least = shared.value
        matrix = np.zeros((len(queries), len(weights)))
        for i, places in enumerate(queries):
            matrix[i, places] = 1
        best = Best(matrix, count, least)
        step = max(1, NODE_VALUES // len(weights))
        for batch in batches:
            ids, n = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
            lengths = np.diff(batch.column("places").offsets.to_numpy())
            places, counts = (batch.column(c).flatten().to_numpy() for c in ("places", "counts"))
            row = np.repeat(np.arange(len(ids)), lengths)
            m = 50 + 50 * n * documents // terms
            values = weights[places] * (1_000_000_000 * counts // (1000 * counts + 20 * m[row]))
            # neighbours share their most valuable term, which keeps the maxima of a node low
            order = np.lexsort((-values, row))
            main = np.full(len(ids), -1)
            firsts = order[np.searchsorted(row, np.flatnonzero(lengths))]
            main[row[firsts]] = places[firsts]
            place = np.argsort(np.argsort(main, kind="stable"), kind="stable")
            for start in range(0, len(ids), step):
                rows = place[row] - start
                held = (rows >= 0) & (rows < step)
                dense = np.zeros((min(step, len(ids) - start), len(weights)))
                dense[rows[held], places[held]] = values[held]
                best.search(dense, ids[np.argsort(place)[start:start + step]])
        query, at = np.nonzero(best.scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(best.documents[query, at]),
                                          pa.array(best.scores[query, at])], names=["query", "doc_id", "score"])

    found = docs.filter(F.size("places") > 0).mapInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def ranked(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``count`` best documents of each item with a score above 0.

    docs: ``doc_id, text``; items: ``item_id, text``; further columns of both are ignored.  Terms are runs of letters
    and digits.  A document scores for each distinct term of the item, more for rare terms and for those that
    fill much of it.  Equal scores are ranked by ascending doc_id.

    Null and empty texts have no terms; items without one give no rows.  Documents without an id take no part.
    Repeated rows are documents or items of their own.  Items are searched in groups of bounded size, so any number
    of them can be given.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter("doc_id is not null")
    kind = items.schema["item_id"].dataType.simpleString()
    asked = keyed(items.select("item_id", F.col("text").cast("binary")), "at")
    asked = stored(asked, "asked-items")
    size = asked.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 16)).first()[0] or 0
    parts = math.ceil(size / QUERY_BYTES)
    results = []
    for part in range(parts):
        rows = asked.filter(F.pmod(F.xxhash64("at"), F.lit(parts)) == part).collect()
        found = [set(terms_of(r.text)) for r in rows]
        terms = {term: i for i, term in enumerate(sorted(set().union(*found)))}
        if not terms:
            continue
        counted = stored(_counted(texts, terms), "counted-terms")
        documents, total = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(terms), np.int64)
        for place, n in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
            holding[place] = n
        weights = np.array([term_weight(documents, int(n)) for n in holding])
        # neighbours share their most common term, mostly one of their language
        order = sorted(range(len(rows)), key=lambda i: min(((weights[terms[t]], t) for t in found[i]), default=(0, b"")))
        rows, found = [rows[i] for i in order], [found[i] for i in order]
        queries = [np.array([terms[t] for t in f], np.int64) for f in found]
        arguments = (queries, weights, (documents, total), count)
        first = _searched(counted.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0), *arguments, np.zeros(len(rows)))
        least = np.zeros(len(rows), np.int64)
        for query, score in first.filter(F.col("rank") == count).select("query", "score").collect():
            least[query] = score
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {kind}")
        results.append(_searched(counted, *arguments, least).join(F.broadcast(names), "query"))
    if not results:
        results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole.select("item_id", "rank", "doc_id", "score")
