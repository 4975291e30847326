"""Ranked search against scores of all pairs."""

import math
import re
from collections import Counter

from charterbase.llm import term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def wanted(docs, items, count=50):
    """The rule written out over all pairs."""
    def terms(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:count], 1)]
    return sorted(out)


def test_against_all_pairs(spark, data_dir_01):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir_01}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(-1, None), (-2, ""), (-3, "?!"), (-4, "Été ÉTÉ été a_b x\x00y"), (-5, "same words"), (-6, "same words")]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir_01}/benchmark.parquet").select("item_id", "text").collect()]
    items += [(-1, None), (-2, "..."), (-3, "ÉTÉ A b X nowhere"), (-4, "SAME same words"), (-4, "words")]
    found = term_search.ranked(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as score"),
                               spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "3 as at"))
    assert sorted(map(tuple, found.collect())) == wanted(docs, items)


def test_groups_of_items_and_small_nodes(spark, monkeypatch):
    monkeypatch.setattr(term_search, "QUERY_BYTES", 60)
    monkeypatch.setattr(term_search, "NODE_VALUES", 200)
    monkeypatch.setattr(term_search, "FAN", 2)
    words = "ash birch cedar elm fir hazel larch maple oak pine".split()
    docs = [(i, " ".join(words[j] for j in range(10) if i * 37 % 1021 >> j & 1)) for i in range(300)]
    items = [(i, " ".join(words[i % 10:i % 10 + 3])) for i in range(20)]
    found = term_search.ranked(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string"), count=7)
    assert sorted(map(tuple, found.collect())) == wanted(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert term_search.ranked(docs, items).count() == 0
    assert term_search.ranked(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).count() == 0
