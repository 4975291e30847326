"""The operators applied to stored tables; each job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.llm import (byte_pairs, hard_negatives, licenses, mixing, packing, private_data, quality, repeats,
                             shingle_join, term_search, token_counts, url_rules, vector_pairs)
from charterbase.llm.common import word_count

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTED_VOCABULARY = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_multi_50k.tiktoken"
# the split pattern that belongs to the .tiktoken rank files
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def windows(docs: DataFrame) -> DataFrame:
    """``docs`` packed into 2,048-token windows; the id 1 ends each document."""
    with open(_tokenizer_file(PACKING_TOKENIZER), encoding="utf-8") as file:
        return packing.pack(docs, file.read(), end_id=1)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of windows filled with related text; one row per piece, with a checksum of its ids."""
    return windows(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, by source weights 3, 1, 2."""
    docs = _table(spark, folder, "documents")
    sizes = docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"))
    return mixing.sampled(sizes, size=F.col("size")).select("row.doc_id", "size", "source_size", "target",
                                        (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judged(pages, url_rules.rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality.judged(_table(spark, folder, "documents")).drop("removed")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class, number of links and whether it stays, for every document, by overlap of word 5-grams."""
    return shingle_join.near_copies(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return vector_pairs.near_vectors(_table(spark, folder, "embeddings"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that occur earlier in the corpus, and how many sentences went."""
    found = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "removed", "text")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    with open(_tokenizer_file(COUNTED_VOCABULARY), "rb") as file:
        return token_counts.counted(_table(spark, folder, "documents"), file.read())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document; documents lie in folders by source and language."""
    docs = _table(spark, folder, "documents")
    path = F.concat_ws("/", F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")), "doc_id")
    found = licenses.licensed(docs.select(path.alias("path"), "doc_id", "text"), licenses.template_table(spark))
    return found.select("row.doc_id", "license", "score", "origin")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict finds by kind and as a digest, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = private_data.private_spans(docs, keep=["doc_id"])
    counts = [F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
              for k in private_data.KINDS]
    return found.select("row.doc_id", *counts, F.sha2(private_data.written(F.col("strict")), 256).alias("base_sha256"),
                        private_data.written(F.col("spans")).alias("spans"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again: number of tokens, and digests of ids and bytes."""
    with open(_tokenizer_file(BYTE_PAIRS), "rb") as file:
        ranks = byte_pairs.ranked_tokens(file.read())
    found = byte_pairs.decoded(byte_pairs.encoded(_table(spark, folder, "documents"), ranks, SPLIT_PATTERN), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label is wrong on purpose, as labels often are."""
    seventh = F.col("vec_id") % 7 == 0
    label = F.when(seventh, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return hard_negatives.mined(vectors, F.col("vec_id") % 100 == 0)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return term_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
