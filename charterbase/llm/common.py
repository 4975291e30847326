"""Helpers shared by the training-data operators: stored intermediates, row keys and Arrow passes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.session import prepare, scratch_path

# White space of the word rules: space and the five control characters \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words divided by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


_RECORDED: list[list[str]] = []  # for each open ``recorded`` block the folders written in it


@contextmanager
def recorded() -> Iterator[list[str]]:
    """The folders that ``stored`` writes within the block."""
    _RECORDED.append([])
    try:
        yield _RECORDED[-1]
    finally:
        _RECORDED.pop()


def discard(spark: SparkSession, folders: list[str], reader: DataFrame) -> list[str]:
    """Delete ``folders``, which this process wrote, and return those that stay because ``reader`` reads them."""
    files = reader.inputFiles()
    kept = [folder for folder in folders if any(os.path.basename(folder) in file.split("/") for file in files)]
    for folder in set(folders) - set(kept):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that survive a lost executor, and values that depend on how rows were dealt
    out (row keys) stay as they are.  Tables of whole texts are worth "zstd", which takes a third less disk.
    """
    path = scratch_path(df.sparkSession, name)
    for folders in _RECORDED:
        folders.append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a row number that is unique but not dense; fixed once the result is stored."""
    return df.withColumn(key, F.monotonically_increasing_id())


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``function`` applied to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables that hold only whole groups of ``key``, from batches in which equal keys are neighbours.

    Many small groups share one table, so that a caller can work on all of them with array operations.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            count = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def binary_rows(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """A matrix from a column of equally long binary values."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=dtype).reshape(len(values), -1)


class WordHashes(dict):
    """64-bit hashes of words (bytes) that are the same in every process."""

    LIMIT = 300_000  # some 50 MB

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.LIMIT:
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hashes of ``words``."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


MIX = np.uint64(0x9E3779B97F4A7C15)


def word_grams(words: np.ndarray, span: int) -> np.ndarray:
    """Hashes of all runs of ``span`` hashed words."""
    grams = np.zeros(max(0, len(words) - span + 1), np.uint64)
    for i in range(span):
        grams = (grams ^ words[i:i + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    return grams


def utf8(text: str | None) -> bytes:
    """A text's bytes; none for null."""
    return (text or "").encode("utf-8", "surrogatepass")
