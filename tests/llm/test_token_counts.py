"""Counts against a tokenizer that builds the tokens."""

import os

import pytest

from charterbase.llm import token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_against_tokens(spark, model, data_dir_01):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    pieces = token_counts.vocabulary(model)
    encoder = Tokenizer(Unigram([("<unk>", 0.0), *[(f"<0x{i:02X}>", -1e9) for i in range(256)], *pieces], 0, True))
    odd = ["a  b", " lead", "trail ", "two \n lines\n\nmore", "▁ a▁b", "\U0001f600\U0001f601 x\U0001f600", "é́ü漢字仮名",
           "....,,,, !?", "x" * 5000, "tab\tand space", "", None, "\n", " ", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{data_dir_01}/documents.parquet").selectExpr("doc_id + 100", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = token_counts.counted(docs.selectExpr("*", "1 as n_tokens"), model).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id]
        wanted = len(encoder.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        assert r.n_tokens == wanted, text[:80]


def test_ties_go_to_the_longest_last_piece():
    counts = token_counts.PieceCounts([("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0), ("abc", -3.0)])
    assert counts["abc"] == 1 and counts["ab"] == 1 and counts["abz"] == 2


def test_empty_table(spark, model):
    assert token_counts.counted(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
