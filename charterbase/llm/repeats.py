"""Removing passages that occur elsewhere in the corpus.

Texts are cut into sentences, and every run of consecutive sentences that is just long enough is hashed.  Runs of all
documents are joined on their hashes; a run that already occurred earlier in the corpus marks its sentences, and
marked sentences are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import MIX, WordHashes, map_batches, prepare, stored, utf8, word_grams

MIN_WORDS = 25    # a repeated passage of twice as many words holds a whole run, save for rare ones that open with short sentences
SHORT, LONG = 7, 12
BLOCK_RUNS = 1_000_000  # runs that a task compares among themselves, some 20 MB of texts
MOST_SENT = 4_000_000  # 32 MB of stretches that are sent to every executor; more of them are joined by a shuffle
FACTOR = 0xD1342543DE82EF95
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE_END = "\x01"


class MarkedHashes(WordHashes):
    """Hashes of words whose lowest bit tells whether the word ends a sentence or a line."""

    def __missing__(self, word: bytes) -> int:
        plain = word.rstrip(LINE_END.encode())
        end = len(plain) < len(word) or plain.endswith((b".", b"!", b"?"))
        found = (xxhash.xxh3_64_intdigest(plain) | 1) - (not end) if plain else 1
        if len(self) < self.LIMIT:
            self[word] = found
        return found


KNOWN = MarkedHashes()  # of this process


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 ** 64, from 1."""
    return np.cumprod(np.r_[np.uint64(1), np.full(max(0, n - 1), base, np.uint64)])[:n]


def lowest(words: np.ndarray) -> np.ndarray:
    """Which words have the smallest hash of some eight words in a row; at least one of any eight has."""
    least = words
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    most = np.pad(least, 7)
    for step in (1, 2, 4):
        most = np.maximum(most[:-step], most[step:])
    return words == most


def sentences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of a text, and at which word each sentence begins (and the last one ends).

    An end that follows another one within ``SHORT`` words does not count, and sentences of more than ``LONG`` words
    are cut after the words with the smallest hash around, so that no part is longer.  Both depend on the words around alone, so that copies of a passage
    are cut alike wherever they stand.
    """
    words = KNOWN.of(utf8(text.lower().replace("\n", LINE_END + " ")).split())
    words = words[words != 1]  # line ends that stand alone
    ends = np.flatnonzero(words & np.uint64(1)) + 1
    words = words >> np.uint64(1)
    first = np.unique(np.r_[0, ends[np.diff(ends, prepend=0) >= SHORT], len(words)])
    if len(first) > 1 and (np.diff(first) > LONG).any():
        long = np.repeat(np.diff(first) > LONG, np.diff(first))
        first = np.union1d(first, np.flatnonzero(long & lowest(words)) + 1)
    return words, first


def runs(words: np.ndarray, first: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Place (begin << 32 | end) and hash of the shortest runs of sentences with ``least`` words, from each start and to each end."""
    n = len(first) - 1
    ends = np.searchsorted(first, first[:-1] + least)
    starts = np.searchsorted(first, first[1:] - least, "right") - 1
    begin = np.r_[np.arange(n)[ends <= n], starts[starts >= 0]]
    end = np.r_[ends[ends <= n], np.arange(1, n + 1)[starts >= 0]]
    both = np.unique(begin * (n + 1) + end)
    begin, end = np.divmod(both, n + 1)
    # sums of words times powers of an odd number, divided by the power at the run's begin: equal runs have equal hashes
    # wherever they stand
    total = np.r_[np.uint64(0), np.cumsum(word_grams(words, 1) * powers(FACTOR, len(words)))]
    part = (total[first[end]] - total[first[begin]]) * powers(pow(FACTOR, -1, 1 << 64), len(words) + 1)[first[begin]]
    part ^= part >> np.uint64(32)
    return begin << 32 | end, part * MIX + (first[end] - first[begin]).astype(np.uint64)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row, text, removed``: each document as given, its text without repeated passages, and sentences removed.

    docs: ``text`` and any other columns, which come back in the struct ``row``.  The first occurrence of a passage, in
    the order of the table's files and rows, stays; later ones go, also within one document, so of exact copies the
    first stays whole.  Words are compared without case.  Null texts stay null, and texts of fewer than ``MIN_WORDS``
    words stay as they are.  An empty table gives no rows.
    """
    prepare(docs.sparkSession)
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kind = given.schema["row"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40  # numbers all sentences; a document has its first one's
        held, ats, found = [], [], []

        def block() -> pa.RecordBatch:
            """The documents held, each with its runs; those that occurred before in the block are marked at once."""
            counts = [len(span) for span, _ in found]
            span, hashes = (np.concatenate(c) for c in zip(*found, strict=True))
            later = np.ones(len(hashes), bool)
            later[np.unique(hashes, return_index=True)[1]] = False
            owner = np.repeat(np.arange(len(counts)), counts)

            def lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
                ends = np.cumsum(np.bincount(owner[chosen], minlength=len(counts)))
                return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values[chosen].view(np.int64)))

            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(held), pa.array(ats, pa.int64()), lists(span, ~later), lists(hashes, ~later), lists(span, later)],
                names=["row", "at", "span", "hash", "known"])

        for batch in batches:
            held.append(batch.column("row"))
            for text in batch.column("row").field("text").to_pylist():
                words, first = sentences(text or "")
                found.append(runs(words, first) if len(words) >= MIN_WORDS else (np.zeros(0, np.int64), np.zeros(0, np.uint64)))
                ats.append(at)
                at += len(first)
            if sum(len(span) for span, _ in found) >= BLOCK_RUNS:
                yield block()
                held, ats, found = [], [], []
        if found:
            yield block()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs whose hash is that of the run before; runs come by hash and place."""
        last = None
        for batch in batches:
            hashes = batch.column("hash").to_numpy()
            if len(hashes):
                same = np.r_[hashes[0] == last, hashes[1:] == hashes[:-1]]
                last = hashes[-1]
                yield batch.select(["at", "span"]).filter(pa.array(same))

    def merged(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Stretches of sentences that the runs of each document cover together."""
        out = []
        for gone in batch.column("gone").to_pylist():
            begin, end = np.divmod(np.sort(np.array(gone, np.int64)), 1 << 32)
            end = np.maximum.accumulate(end)
            new = np.r_[True, begin[1:] > end[:-1]]
            out.append(begin[new] << 32 | end[np.r_[new[1:], True]])
        return pa.RecordBatch.from_arrays([batch.column("at"), pa.array(out, pa.list_(pa.int64()))], names=["at", "gone"])

    rows = stored(given.mapInArrow(
        hashed, f"row {kind}, at long, span array<long>, hash array<long>, known array<long>"), "sentences", compression="zstd")
    # a block has each run once, so even one that most documents hold makes no large task
    spans = rows.select("at", F.inline(F.arrays_zip("span", "hash"))).repartition("hash")
    later = spans.sortWithinPartitions("hash", "at", "span").mapInArrow(repeated, "at long, span long")
    later = later.union(rows.select("at", F.explode("known")))
    marked = stored(map_batches(later.groupBy("at").agg(F.collect_list("span").alias("gone")), merged,
                                "at long, gone array<long>"), "repeated-stretches")
    sent = marked.agg(F.coalesce(F.sum(F.size("gone") + 4), F.lit(0))).first()[0]  # in units of 8 bytes
    if sent <= MOST_SENT:
        marked = F.broadcast(marked)  # whole texts then stay where they are

    def strip(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, removed = [], []
        for text, gone in zip(batch.column("row").field("text").to_pylist(), batch.column("gone").to_pylist(),
                              strict=True):
            count = 0
            if gone:
                _, first = sentences(text)
                covered = np.zeros(len(first) - 1, bool)
                for span in gone:
                    covered[span >> 32:span & 0xFFFFFFFF] = True
                words = [found.start() for found in WORD.finditer(text)]
                starts = [0, *(words[i] for i in first[1:-1]), len(text)]
                text = "".join(text[starts[i]:starts[i + 1]] for i in np.flatnonzero(~covered))
                count = int(covered.sum())
            texts.append(text)
            removed.append(count)
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()),
                                           pa.array(removed, pa.int64())], names=["row", "text", "removed"])

    return map_batches(rows.select("at", "row").join(marked, "at", "left").select("row", "gone"), strip,
                       f"row {kind}, text string, removed long")
