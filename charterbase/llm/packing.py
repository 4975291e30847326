"""Packing documents into training windows, each filled with lexically related text.

Documents are tokenised once.  Whole windows are cut from long documents as they stand; what is left of each document
is a unit shorter than a window.  Units are range-partitioned by a sketch of their less common tokens, so that units of
like wording meet in one shard.  A shard keeps a BM25 inverted index over token ids: for each seed unit it returns the unused
neighbours that score best, and these fill the seed's window; the last of them is cut where the window ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import map_batches, prepare, stored

WINDOW = 2048
SHARD_UNITS = 4096
QUERY_TERMS = 16
NEIGHBOURS = 64
K1, B = 1.2, 0.75
SKETCHES = 4   # smallest hashes that units are sorted by, in turn
COMMON = 0.1   # part of the units from which on a token says little about their wording

UNIT = "doc_id long, start long, length long, doc_tokens long, ids binary"
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


# Byte-level vocabularies write each byte as one letter: printable Latin-1 characters as themselves, the others in
# order from U+0100.
_unprinted = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_letters = {b: chr(0x100 + i) for i, b in enumerate(_unprinted)}
BYTE_LETTERS = [_letters.get(b, chr(b)) for b in range(256)]


class WordIds(dict):
    """Token ids of white-space separated words, as bytes; each distinct word is encoded once.

    Exact for tokenizers that lower-case, drop white space and split letters from punctuation before the merges: no
    token then crosses a space or the place between a letter and the signs after it, and a word of Latin letters needs
    the merges only.
    """

    LIMIT = 500_000  # some 90 MB; later words, by then rare ones, are encoded each time

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.merges = self.tokenizer.model
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.width = int(self.dtype[-1])

    def __missing__(self, word: str) -> bytes:
        plain, end = word, b""
        latin = word.isascii() or max(word) <= "\xff"
        if latin and "<|" not in word:
            plain = word.lower()
            bare = plain.rstrip(punctuation)
            if len(bare) < len(plain) and bare[-1:].isalpha():
                plain, end = bare, self[plain[len(bare):]]
        room = len(self) < self.LIMIT
        found = self.get(plain) if plain is not word else None
        if found is None:
            if latin and plain.isalpha():
                letters = plain if plain.isascii() else "".join([BYTE_LETTERS[b] for b in plain.encode()])
                ids = [token.id for token in self.merges.tokenize(letters)]
            else:
                ids = self.tokenizer.encode(plain, add_special_tokens=False).ids
            found = b"".join([i.to_bytes(self.width, "little") for i in ids])
            if room:
                self[plain] = found
        if plain is not word:
            found += end
            if room:
                self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@cache
def word_ids(spec: str) -> WordIds:
    """The words that this process has encoded so far, over all its tasks."""
    return WordIds(spec)


def terms(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each list: the list's number, the id, and how often it occurs there."""
    lists = np.repeat(np.arange(len(ids), dtype=np.uint64), [len(x) for x in ids])
    both = lists << np.uint64(32) | np.concatenate(ids)
    if len(ids) <= 1 << 16 and ids[0].itemsize == 2:  # half as wide, and much faster to sort
        both = (lists.astype(np.uint32) << np.uint32(16)) | np.concatenate(ids)
    both.sort()
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]])
    half = both.dtype.type(both.itemsize * 4)
    times = np.diff(np.r_[first, len(both)])
    both = both[first]
    return (both >> half).astype(np.int64), (both & ((both.dtype.type(1) << half) - both.dtype.type(1))).astype(np.int64), times


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """``docs`` cut into windows and one shorter rest each (``UNIT`` columns)."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(spec.value)
        end = np.array([end_id], words.dtype).tobytes()
        width = len(end)
        for batch in batches:
            rows: list[list] = [[] for _ in range(5)]
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = words.encode(text) + end
                total = len(ids) // width
                for at in range(0, total, window):
                    piece = ids[at * width:(at + window) * width]
                    n = len(piece) // width
                    for column, value in zip(rows, (doc_id, at, n, total, piece), strict=True):
                        column.append(value)
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)],
                                             names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, UNIT)


def unit_frequencies(units: DataFrame, dtype: str, vocabulary: int) -> np.ndarray:
    """In how many units each token id occurs; at most one row per vocabulary entry reaches the caller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # all words are encoded by now, and this process may live on
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            if batch.num_rows:
                _, token, _ = terms([np.frombuffer(ids, dtype) for ids in batch.column(0).to_pylist()])
                counts += np.bincount(token, minlength=vocabulary)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["token", "units"])

    counts = np.zeros(vocabulary, np.int64)
    for row in units.select("ids").mapInArrow(run, "token long, units long").groupBy("token").agg(
            F.sum("units")).collect():
        counts[row[0]] = row[1]
    return counts


def token_ranks(frequency: np.ndarray, held: int) -> np.ndarray:
    """``SKETCHES`` random orders of the vocabulary, each with the tokens that are in many of the ``held`` units last."""
    ranks = np.random.default_rng(1).integers(0, 1 << 31, (SKETCHES, len(frequency)), np.uint32)
    return ranks | (frequency > COMMON * held).astype(np.uint32) << np.uint32(31)


def sketches(ids: list[np.ndarray], ranks: np.ndarray) -> list[bytes]:
    """The smallest rank of each unit's tokens in every order, as bytes that sort like these numbers in turn."""
    tokens = np.concatenate(ids)
    first = np.cumsum([0] + [len(x) for x in ids[:-1]])
    least = np.stack([np.minimum.reduceat(order[tokens], first) for order in ranks], 1)
    return [row.tobytes() for row in least.astype(">u4")]


class Shard:
    """A BM25 inverted index over a few thousand units that hands out each unit's tokens once."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.ids, self.n = ids, len(ids)
        lengths = np.array([len(x) for x in ids])
        unit, token, times = terms(ids)
        norm = K1 * (1 - B + B * lengths[unit] / mean_length)
        weight = rarity[token] * times * (K1 + 1) / (times + norm)
        # a unit's terms that others hold too, heaviest first; positive floats sort like their bits
        shared = np.flatnonzero(np.bincount(token, minlength=len(rarity))[token] > 1)
        heavy = np.uint64(0xFFFFFFFF) - weight[shared].astype(np.float32).view(np.uint32)
        order = shared[np.argsort(unit[shared].astype(np.uint64) << np.uint64(32) | heavy)]
        self.terms = np.split(token[order], np.searchsorted(unit[order], np.arange(1, self.n)))
        order = np.argsort(token.astype(ids[0].dtype), kind="stable")
        self.first = np.r_[0, np.cumsum(np.bincount(token, minlength=len(rarity)))]
        self.unit, self.weight = unit[order], weight[order]
        self.free = np.ones(self.n, bool)

    def neighbours(self, seed: int) -> Iterator[list[int]]:
        """Unused units that share terms with the seed, some at a time and best first, until none is left.

        The heaviest terms are asked for first, and the others once no unused unit holds any of those.
        """
        for query in (self.terms[seed][:QUERY_TERMS], self.terms[seed][QUERY_TERMS:]):
            if not len(query):
                return
            postings = [slice(a, b) for a, b in zip(self.first[query].tolist(), self.first[query + 1].tolist(), strict=True)]
            score = np.bincount(np.concatenate([self.unit[p] for p in postings]),
                                np.concatenate([self.weight[p] for p in postings]), self.n)
            while True:
                score *= self.free
                best = np.argpartition(-score, NEIGHBOURS)[:NEIGHBOURS] if self.n > NEIGHBOURS else np.arange(self.n)
                best = best[score[best] > 0]
                if not len(best):
                    break
                yield best[np.lexsort((best, -score[best]))].tolist()


def pack_shard(ids: list[np.ndarray], window: int, rarity: np.ndarray,
               mean_length: float) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (unit, first id, end); all are full but the last."""
    shard = Shard(ids, rarity, mean_length)
    begin = [0] * len(ids)
    for seed in range(len(ids)):
        while shard.free[seed]:
            filled: list[tuple[int, int, int]] = []
            room = window

            def take(unit: int) -> None:
                nonlocal room
                end = min(len(ids[unit]), begin[unit] + room)
                filled.append((unit, begin[unit], end))
                room -= end - begin[unit]
                begin[unit] = end
                shard.free[unit] = end < len(ids[unit])

            take(seed)
            for found in shard.neighbours(seed) if room else ():
                for unit in found:  # those that fit whole
                    if room and len(ids[unit]) - begin[unit] <= room:
                        take(unit)
                for unit in found:  # the best one left is cut
                    if room and shard.free[unit]:
                        take(unit)
                if not room:
                    break
            after = seed
            while room:  # nothing related is left: go on in sketch order
                rest = np.flatnonzero(shard.free[after:])
                if not len(rest):
                    break
                after += int(rest[0])
                take(after)
            yield filled


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """All documents as pieces of training windows (``PIECE`` columns; ``ids`` are little-endian 32-bit ids).

    docs: ``doc_id, text`` and any other columns, which are ignored.  tokenizer: the text of a tokenizer file as
    described at ``WordIds``.  Each document's ids are followed by ``end_id``, and each id lies in exactly one piece.
    A null or empty text is that one id; a null doc_id stays null; repeated rows are packed as often as they occur.
    An empty table gives no piece.  All sequences are full but the last of each partition of short pieces.
    """
    from tokenizers import Tokenizer

    prepare(docs.sparkSession)
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab_size()
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    pieces = stored(tokenised(docs, tokenizer, end_id, window), "tokenised")
    units = pieces.filter(F.col("length") < window)
    held, tokens = units.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = unit_frequencies(units, dtype, vocabulary)
    rarity = docs.sparkSession.sparkContext.broadcast(np.log1p((held - frequency + 0.5) / (frequency + 0.5)))
    mean_length = tokens / max(1, held)

    def widen(batch: pa.RecordBatch) -> pa.RecordBatch:
        wide = [np.frombuffer(x, dtype).astype("<u4").tobytes() for x in batch.column("ids").to_pylist()]
        return batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(wide, pa.binary()))

    whole = map_batches(pieces.filter(F.col("length") == window).select(
        "doc_id", "start", "length", "doc_tokens", (F.monotonically_increasing_id() * 2).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), "ids"), widen, PIECE)

    def windows(rows: list[tuple], sequence: int) -> pa.RecordBatch:
        out = []
        ids = [np.frombuffer(r[4], dtype) for r in rows]
        for filled in pack_shard(ids, window, rarity.value, mean_length):
            offset = 0
            for unit, a, b in filled:
                doc_id, start, _, total, _ = rows[unit]
                out.append((doc_id, start + a, b - a, total, sequence, offset, ids[unit][a:b].astype("<u4").tobytes()))
                offset += b - a
            sequence += 2
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names=names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # leaves room for the index
        # odd numbers, so that they never meet those of whole windows; the upper bits are the partition's
        sequence = (TaskContext.get().partitionId() << 34) + 1
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(rows) >= 2 * SHARD_UNITS:
                yield windows(rows[:SHARD_UNITS], sequence)
                rows = rows[SHARD_UNITS:]
                sequence += 2 * SHARD_UNITS
        if rows:
            yield windows(rows, sequence)

    ranks = docs.sparkSession.sparkContext.broadcast(token_ranks(frequency, held))

    def sketched(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = sketches([np.frombuffer(x, dtype) for x in batch.column("ids").to_pylist()], ranks.value)
        return batch.append_column("sketch", pa.array(found, pa.binary()))

    partitions = max(1, -(-held // (4 * SHARD_UNITS)))
    # stored, as dealing by range reads the table twice
    units = stored(map_batches(units, sketched, f"{UNIT}, sketch binary"), "sketched")
    related = (units.repartitionByRange(partitions, "sketch", "doc_id", "start")
               .sortWithinPartitions("sketch", "doc_id", "start")
               .select("doc_id", "start", "length", "doc_tokens", "ids"))
    return whole.union(related.mapInArrow(fill, PIECE))
