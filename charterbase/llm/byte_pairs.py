"""Byte-level BPE over whole tables: each distinct word is encoded once, wherever it stands.

Texts are dealt into blocks.  A block keeps the words that the split pattern finds in it once, and each text as positions
in that list.  The lists go through one global shuffle by word, in which every distinct word is encoded a single time;
its ids return to the blocks, and the texts' ids are put together from them.  A word occurs at most once for each block,
so a very common one makes no task larger than others.  Decoding looks ids up in the table of token bytes, which is as
small as the vocabulary.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import keyed, prepare

BLOCK_CHARS = 16_000_000  # a block's words, positions and ids fit in some 300 MB
HELD_WORDS = 300_000  # encoded words that a task gathers before it sends them back
COPIED = 100_000  # words whose ids are copied at once
IDS = np.dtype("<u4")

# A space goes with the word after it, white space before that stays together, and a last other white-space character
# stands alone.  Every split pattern made of ` ?letters`, ` ?digits`, ` ?signs` and `\s+(?!\S)|\s+` also cuts there.
WORDS = r" ?\S+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s\s(?!\S)")
CUT = "\x00"


def ranked_tokens(file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def stretches(text: str, cut) -> list[str]:
    """A text cut at white space into stretches, which joined give the text again; some may be empty.

    ``cut`` is the compiled pattern ``WORDS``; it is only needed for texts with long white space.  In white space of
    up to two characters before a word, each place is a cut, so plain replacements find them all.
    """
    if CUT in text or LONG_SPACE.search(text):
        return cut.findall(text)
    return text.replace("\n", f"{CUT}\n{CUT}").replace(" ", f"{CUT} ").split(CUT)


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers compressed with equal bytes of all of them side by side."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, IDS.itemsize).T), "zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers in ``data``."""
    planes = np.frombuffer(pa.decompress(data, count * IDS.itemsize, "zstd"), np.uint8).reshape(IDS.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(IDS).ravel()


def spread(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``values``, whose ``lengths`` are given, in the order of ``chosen``, and where each begins and ends.

    They are copied some at a time, since the places of all values take many times the memory of the values.
    """
    starts = np.cumsum(lengths) - lengths
    ends = np.zeros(len(chosen) + 1, np.int64)
    np.cumsum(lengths[chosen], out=ends[1:])
    found = np.empty(ends[-1], values.dtype)
    for at in range(0, len(chosen), COPIED):
        part, bounds = chosen[at:at + COPIED], ends[at:at + COPIED + 1]
        places = np.repeat(starts[part] - bounds[:-1], lengths[part]) + np.arange(bounds[0], bounds[-1])
        found[bounds[0]:bounds[-1]] = values[places]
    return found, ends


class Block:
    """Distinct words of some texts, and the texts as positions among them."""

    def __init__(self):
        self.found: dict[str, int] = defaultdict(count().__next__)
        self.texts: list[np.ndarray] = []
        self.chars = 0

    def add(self, text: str, cut) -> None:
        """Take in one text."""
        parts = stretches(text, cut) if text else []
        self.texts.append(np.fromiter(map(self.found.__getitem__, parts), IDS, len(parts)))
        self.chars += len(text)

    def words(self, pattern) -> list[str]:
        """The distinct words that ``pattern`` finds."""
        return list(dict.fromkeys(chain.from_iterable(map(pattern.findall, self.found))))

    def split(self, pattern) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each text, and the positions of all in the list of ``words``."""
        words: dict[str, int] = defaultdict(count().__next__)
        flat, lengths = array("I"), array("I")
        for stretch in self.found:
            parts = pattern.findall(stretch)
            lengths.append(len(parts))
            flat.extend(map(words.__getitem__, parts))
        self.found.clear()
        words.clear()
        bounds = np.cumsum([0, *map(len, self.texts)])
        stretches = np.concatenate(self.texts)
        self.texts.clear()
        places, ends = spread(np.array(flat, IDS), np.array(lengths, np.int64), stretches)
        return np.diff(ends[bounds]), places


def encoded(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs``; ids are little-endian unsigned 32-bit integers.

    docs: ``doc_id, text`` and any other columns, which are ignored.  ``pattern`` splits a text into the pieces that are
    encoded separately; special tokens are ordinary text.  Null and empty texts have no tokens, and repeated rows are
    encoded as often as they occur.  An empty table gives no rows.  ``docs`` is read twice and must give the same rows in
    the same order both times, as a stored table does; storing the positions instead would take more disk than the texts.
    """
    spark = docs.sparkSession
    prepare(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    vocabulary = spark.sparkContext.broadcast(ranks)  # one vocabulary, a few MB
    rows = keyed(docs.select("doc_id", F.col("text").cast("string")), "at")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        import regex

        cut = regex.compile(WORDS)
        block = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if block is None:
                block, number, ids = Block(), batch.column("at")[:1], []
            ids.append(batch.column("doc_id"))
            for text in batch.column("text").to_pylist():
                block.add(text or "", cut)
            if block.chars >= BLOCK_CHARS:
                yield number, ids, block
                block = None
        if block is not None:
            yield number, ids, block

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pieces = regex.compile(pattern)
        for number, ids, block in blocks(batches):
            sizes, places = block.split(pieces)
            ids = pa.concat_arrays(ids)
            yield pa.RecordBatch.from_arrays(
                [number, pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([packed(places)], pa.binary())],
                names=["block", "doc_ids", "sizes", "places"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pieces = regex.compile(pattern)
        for number, _, block in blocks(batches):
            found = block.words(pieces)
            for i in range(0, len(found), 10_000):
                part = found[i:i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number.to_pylist() * len(part), pa.int64()), pa.array(range(i, i + len(part)), pa.int32()),
                     pa.array(part, pa.string())], names=["block", "place", "word"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoder = tiktoken.Encoding("word", pat_str="(?s:.+)", mergeable_ranks=vocabulary.value, special_tokens={})
        last, ids = "", np.zeros(0, IDS)

        def rows(held: list[pa.RecordBatch], out: list[np.ndarray]) -> pa.RecordBatch:
            """The encoded words of each block in one row: their places, numbers of ids, and ids."""
            table = pa.Table.from_batches(held)
            block, place = (table.column(c).to_numpy() for c in ("block", "place"))
            order = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[order], prepend=block[order[0]] - 1))
            parts = np.split(order, starts[1:])
            listed = [np.concatenate([place[p].astype(IDS), np.array([len(out[i]) for i in p], IDS), *[out[i] for i in p]])
                      for p in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(block[order[starts]]), pa.array([len(p) for p in parts], pa.int32()),
                 pa.array([len(v) for v in listed], pa.int32()), pa.array(map(packed, listed), pa.binary())],
                names=["block", "words", "size", "data"])

        held, out = [], []
        for batch in batches:
            for word in batch.column("word").to_pylist():  # sorted, so equal words are neighbours
                if word != last:
                    last, ids = word, np.array(encoder.encode_ordinary(word), IDS)
                out.append(ids)
            held.append(batch.select(["block", "place"]))
            if len(out) >= HELD_WORDS:
                yield rows(held, out)
                held, out = [], []
        if out:
            yield rows(held, out)

    def assemble(block: pa.Table, encoded_words: pa.Table) -> pa.Table:
        sizes = np.array(block.column("sizes")[0].as_py(), np.int64)
        parts = [(unpacked(r["data"], r["size"]), r["words"]) for r in encoded_words.to_pylist()]
        place, lengths, ids = (np.concatenate([v[a * n:b and b * n] for v, n in parts] or [np.zeros(0, IDS)])
                               for a, b in ((0, 1), (1, 2), (2, None)))
        at = np.empty(len(place), IDS)
        at[place] = np.arange(len(place), dtype=IDS)
        ids, ends = spread(ids, lengths.astype(np.int64), at[unpacked(block.column("places")[0].as_py(), int(sizes.sum()))])
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
        offsets = pa.array(bounds * IDS.itemsize, pa.int32())  # an error where a block's ids take over 2 GB
        return pa.table({"doc_id": block.column("doc_ids").combine_chunks().flatten(),
                         "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                         "ids": pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(ids)])})

    found = rows.mapInArrow(words, "block long, place int, word string").repartition("word")
    ids = found.sortWithinPartitions("word").mapInArrow(encode, "block long, words int, size int, data binary")
    places = rows.mapInArrow(texts, f"block long, doc_ids array<{kind}>, sizes array<long>, places binary")
    return places.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        assemble, f"doc_id {kind}, n_tokens long, ids binary")


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with the column ``bytes`` that its column ``ids`` stands for; null for null.

    Each batch of ids is joined with the broadcast table of token bytes.  Ids outside the vocabulary raise an error.
    """
    spark = tokens.sparkSession
    prepare(spark)
    known = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        known[rank] = token
    table = spark.sparkContext.broadcast(known)  # one vocabulary, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.array(table.value, pa.large_binary())
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            flat = listed.take(pa.array(np.frombuffer(b"".join(i or b"" for i in ids), IDS)))
            ends = np.cumsum([len(i or b"") // IDS.itemsize for i in ids], dtype=np.int64)
            offsets = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1, flat.offset * 8)
            cuts = offsets[np.concatenate([[0], ends]).astype(np.int64)]
            data = memoryview(flat.buffers()[2]) if cuts[-1] else b""
            texts = [None if i is None else bytes(data[a:b]) for i, a, b in zip(ids, cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "bytes"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{schema}, bytes binary")
