"""Ids and decoded bytes against the library that defines the encoding."""

import os
import tracemalloc

import numpy as np
import pytest

from charterbase.llm import byte_pairs
from charterbase.llm.jobs import SPLIT_PATTERN

# made-up texts with every kind of white space run, contractions and letters of many scripts
ODD = ["", None, " ", "  ", "   ", "\n", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\nb", "a\n \nb", "a\n\n\nb", "a\t b",
       "a \tb", "a\n\t\tb", "it's we'LL 's 't", "x's's", " 's", "a b   c", "a\x1cb\x1d c", "\x00a \x00\x00 b",
       "漢字かな 한국어 ðñ é́", "12 345six7", "<|endoftext|> a", "\U0001f600\U0001f601 x", "ab" * 50_000, "same text", "same text",
       "a  b", "line one\nline two\n", "end  ", "end\n\n", "\n\nstart", "a.　b"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return byte_pairs.ranked_tokens(file.read())


def test_ids_and_round_trip(spark, ranks, data_dir_01):
    import tiktoken

    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{data_dir_01}/documents.parquet").selectExpr("doc_id + 100", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = byte_pairs.decoded(byte_pairs.encoded(docs.selectExpr("*", "1 as ids", "2 as block"), ranks, SPLIT_PATTERN),
                               ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(texts[r.doc_id]), texts[r.doc_id][:80]
        assert r.n_tokens == len(r.ids) // 4 and bytes(r.bytes) == texts[r.doc_id].encode()


def test_many_blocks_and_repeated_rows(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", 1)
    docs = spark.createDataFrame([("k", "one two")] * 3 + [("m", None)], "doc_id string, text string").repartition(3)
    found = byte_pairs.encoded(docs, ranks, SPLIT_PATTERN).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == [("k", 2)] * 3 + [("m", 0)]


def test_empty_table_and_null_ids(spark, ranks):
    assert byte_pairs.encoded(spark.createDataFrame([], "doc_id long, text string"), ranks, SPLIT_PATTERN).count() == 0
    rows = spark.createDataFrame([(1, None), (2, b"")], "n int, ids binary")
    assert [(r.n, r.bytes) for r in byte_pairs.decoded(rows, ranks).orderBy("n").collect()] == [(1, None), (2, b"")]


def test_ids_are_copied_in_little_memory():
    values, lengths = np.arange(3_000, dtype="<u4"), np.full(1_000, 3)
    chosen = np.arange(1_000_000) % 1_000
    tracemalloc.start()
    found, ends = byte_pairs.spread(values, lengths, chosen)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == np.arange(3_000_000) % 3_000).all() and (ends == np.arange(1_000_001) * 3).all()
    assert peak < 4 * found.nbytes
