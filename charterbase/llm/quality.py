"""Quality rules for documents: word and repetition limits, and lines that many documents of a source share.

Lines are normalised and hashed.  A line that stands in many otherwise different documents of one source is furniture
(menus, notices) and is removed; a document that is mostly such lines is rejected.  Copies of one document share all
their lines without any being furniture, so documents are told apart by a sketch of their wording outside shared lines,
and a line counts only where many of the documents that hold it differ there.  In near copies some of these lines are
edited; two of a line's word runs tell whether it is a version of a shared one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import WordHashes, keyed, map_batches, prepare, stored, utf8, word_grams

MIN_WORDS = 20
MOST_REPEATED = 30  # percent of words in repeated windows
SPAN = 8
SKETCHED = 3        # words in the runs that lines are recognised by
SHARED_BY = 20      # documents of a source from which on a line is furniture
DIFFERENT = 0.3     # part of them that must differ otherwise
MOST_REMOVED = 0.7  # part of a document's words that furniture may take

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\v\f\r"
DIGITS = re.compile(rb"[0-9]+")
KNOWN = WordHashes()  # of this process

FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "lines array<long>, line_words array<int>, lows array<long>, highs array<long>")


def repeated_words(hashes: np.ndarray, span: int = SPAN) -> int:
    """Words that lie in a window of ``span`` words found at least twice."""
    windows = word_grams(hashes, span)
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(hashes) + 1, np.int64)
    begins = np.flatnonzero(np.isin(windows, twice))
    covered[begins] += 1
    np.add.at(covered, begins + span, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def figures(text: str | None, known: WordHashes) -> tuple:
    """The ``FIGURES`` of one text; a null text is empty."""
    text = text or ""
    raw = utf8(text)
    words = raw.split()  # bytes split at exactly the six white-space characters
    hashes = known.of(words)
    seen: set[bytes] = set()
    repeated = 0
    lines: dict[int, int] = {}
    lengths, order = [], []
    for line in raw.split(b"\n"):
        parts = line.split()
        if not parts:
            continue
        repeated += line in seen
        seen.add(line)
        order.append(line_hash(parts))
        lengths.append(len(parts))
        lines[order[-1]] = lines.get(order[-1], 0) + len(parts)
    low, high = line_runs(hashes, np.array(lengths, np.int64), np.array(order, np.int64))
    at = np.unique(np.array(order, np.int64), return_index=True)[1]
    at.sort()  # a line's first place, as in ``lines``
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), repeated,
            repeated_words(hashes), list(lines), list(lines.values()), low[at], high[at])


def line_runs(words: np.ndarray, lengths: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest hash of ``SKETCHED`` words in a row within each line; a shorter line's own hash."""
    low, high = lines.copy(), lines.copy()
    long = np.flatnonzero(lengths >= SKETCHED)
    if len(long):
        runs = word_grams(words, SKETCHED).view(np.int64)
        begin = np.cumsum(lengths) - lengths
        inside = np.ones(len(words), bool)  # a run that begins in a line's last words ends in the next line
        for back in range(1, SKETCHED):
            inside[(begin + lengths - back)[lengths >= back]] = False
        runs = runs[inside[:len(runs)]]
        count = lengths[long] - SKETCHED + 1
        first = np.cumsum(count) - count
        low[long], high[long] = np.minimum.reduceat(runs, first), np.maximum.reduceat(runs, first)
    return low, high


def line_hash(words: list[bytes]) -> int:
    """A 64-bit hash of a line's words, without case of A-Z and with digits made alike."""
    return xxhash.xxh3_64_intdigest(DIGITS.sub(b"0", b" ".join(words).lower())) - (1 << 63)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (with a ``text`` column) and the ``FIGURES`` of each text, which replaces ``text``."""
    prepare(docs.sparkSession)
    schema = pa.schema([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words")]
                       + [("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32())),
                          ("lows", pa.list_(pa.int64())), ("highs", pa.list_(pa.int64()))])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = list(zip(*(figures(text, KNOWN) for text in batch.column("text").to_pylist()), strict=True))
        rest = [i for i, n in enumerate(batch.schema.names) if n != "text"]
        return pa.RecordBatch.from_arrays(
            [batch.column(i) for i in rest] + [pa.array(c, f.type) for c, f in zip(found, schema, strict=True)],
            names=[batch.schema.names[i] for i in rest] + schema.names)

    rest = docs.drop("text").schema.simpleString()[len("struct<"):-1]
    return map_batches(docs, run, f"{rest}, {FIGURES}")


def furniture(figures: DataFrame, shared_by: int = SHARED_BY, different: float = DIFFERENT) -> DataFrame:
    """``source, line``: hashes of lines that at least ``shared_by`` otherwise different documents of a source hold."""
    marks = figures.select("row", "source", F.explode(F.array_distinct(F.concat("lines", "lows", "highs"))).alias("mark"))
    many = stored(marks.groupBy("source", "mark").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= shared_by).select("source", "mark"), "shared")
    held = marks.join(many, ["source", "mark"]).groupBy("row").agg(F.collect_list("mark").alias("shared"))

    def tell(batch: pa.RecordBatch) -> pa.RecordBatch:
        sketches, common = [], []
        for shared, *arrays in zip(*(batch.column(c).to_pylist() for c in ("shared", "lines", "lows", "highs")), strict=True):
            known = set(shared)
            sketches.append(min((low for line, low, high in zip(*arrays, strict=True)
                                 if not (line in known or low in known or high in known)), default=0))
            common.append([line for line in arrays[0] if line in known])
        return pa.RecordBatch.from_arrays([batch.column("source"), pa.array(sketches, pa.int64()),
                                           pa.array(common, pa.list_(pa.int64()))], names=["source", "sketch", "lines"])

    told = map_batches(figures.select("row", "source", "lines", "lows", "highs").join(held, "row").drop("row"), tell,
                       "source string, sketch long, lines array<long>")
    return (told.select("source", "sketch", F.explode("lines").alias("line"))
            .groupBy("source", "line", "sketch").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("source", "line").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
            .filter((F.col("texts") >= shared_by) & (F.col("texts") >= different * F.col("n")))
            .select("source", "line"))


def judged(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` and ``removed``.

    docs: ``doc_id, text, source`` and any other columns, which are ignored, except ``key`` where one is named.
    One row per row of ``docs``, repeated ones too.  ``removed`` holds the hashes of the document's furniture lines.
    A null or empty text has no words and fails.  Documents without a source form a source of their own.  A document
    is kept if it passes the word rules and furniture takes at most ``MOST_REMOVED`` of its words, leaving at least
    ``MIN_WORDS``.
    """
    spark = docs.sparkSession
    own = [F.col(key)] if key else []
    found = stored(keyed(measured(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text", *own)),
                         "row"), "figures")
    common = furniture(found)
    lines = found.select("row", "source", F.inline(F.arrays_zip(F.col("lines").alias("line"),
                                                                F.col("line_words").alias("words"))))
    lost = (lines.join(common, ["source", "line"], "left_semi").groupBy("row")
            .agg(F.sum("words").alias("lost"), F.collect_list("line").alias("removed")))
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * n)
    lost_words = F.coalesce("lost", F.lit(0))
    spared = (n - lost_words >= MIN_WORDS) & (lost_words <= MOST_REMOVED * n)
    return found.join(lost, "row", "left").select(
        *own, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & spared).alias("kept"),
        F.coalesce("removed", F.array().cast("array<long>")).alias("removed"))


def cleaned(docs: DataFrame) -> DataFrame:
    """The documents that ``judged`` keeps, without their furniture lines, in the columns of ``docs``."""
    rows = stored(keyed(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), "at"), "documents", "zstd")
    verdicts = judged(rows.select("at", "row.doc_id", "row.source", "row.text"), key="at")
    kept = rows.join(verdicts.filter("kept").select("at", "removed"), "at")

    def strip(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text if not gone else without_lines(text, set(gone)) for text, gone in zip(
            batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    kind = rows.schema["row"].dataType.simpleString()
    clean = map_batches(kept.select("row", "row.text", "removed"), strip, f"row {kind}, text string")
    return clean.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def without_lines(text: str, gone: set[int]) -> str:
    """``text`` without the lines whose hashes are in ``gone``."""
    lines = text.split("\n")
    parts = [utf8(line).split() for line in lines]
    return "\n".join(line for line, words in zip(lines, parts, strict=True) if not words or line_hash(words) not in gone)
