"""Near copies against all pairs of exact 5-gram sets."""

import random
from collections import Counter

from charterbase.llm import shingle_join


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_MEMBERS", 16)  # so that groups span several tiles
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", 3000)
    monkeypatch.setattr(shingle_join, "LEAST_SHINGLES", 100)
    rng = random.Random(3)
    texts = []
    for family in range(12):  # made-up texts, each with edited copies
        words = [f"v{rng.randrange(3000)}" for _ in range(rng.choice((30, 120, 400)))]
        for _ in range(60 if family == 0 else 6):
            edited = [w if rng.random() > 0.015 else "new" + str(rng.random()) for w in words]
            texts.append(" ".join(edited))
    texts += [texts[0].upper()] * 5 + ["", None, "one", "One", "a b c d", "a b c d e"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, grams int")
    found = {r.doc_id: r for r in shingle_join.near_copies(docs).collect()}
    sets = [grams(t) for t in texts]
    n = len(texts)
    links = {i: [j for j in range(n) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in range(n)}
    classes = {}
    for i in range(n):
        if i not in classes:
            todo = [i]
            while todo:
                j = todo.pop()
                if classes.setdefault(j, i) == i:
                    todo += [k for k in links[j] if k not in classes]
    assert {i: found[i].n_links for i in range(n)} == {i: len(links[i]) for i in range(n)}
    assert len({(classes[i], found[i].class_id) for i in range(n)}) == len(set(classes.values()))
    assert Counter(classes[i] for i in range(n) if found[i].kept) == Counter(set(classes.values()))
    single = shingle_join.without_near_copies(docs)
    assert single.columns == docs.columns and single.count() == len(set(classes.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_copies(docs).count() == 0 and shingle_join.without_near_copies(docs).count() == 0


def test_pruning_rule():
    assert shingle_join.needed_matches(66, 0.8, 1e-7) < 66 * 0.8
    assert [m for _, m in shingle_join.NEEDED] == sorted(m for _, m in shingle_join.NEEDED)
