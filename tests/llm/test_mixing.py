"""The mix meets its targets and never takes a document more than twice."""

import re

import pytest
from pyspark.sql import functions as F

from charterbase.llm import mixing


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by sharing again and again what is above a ceiling."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, target, left = set(names), {}, share * sum(sizes.values())
    while open_:
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if part[s] >= most * sizes[s]}
        if not above:
            return target | part
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def test_targets_and_copies(spark):
    rows = [(i, " ".join(["w"] * (i % 50)), f"s{i % 7}" if i % 3 else "s0", "own") for i in range(3000)]
    rows += [(None, None, None, None), (7, "a\u00a0b c", None, "x"), (7, "a\u00a0b c", None, "x"), (8, "", "\U0001f600", "x"),
             (9, "z " * 40, "\uffee", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixing.sampled(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or ""))
        assert 0 <= r.copies <= 2
        sizes[r.row.source] = sizes.get(r.row.source, 0) + r["size"]
        taken[r.row.source] = taken.get(r.row.source, 0) + r.copies * r["size"]
    targets = shared_out(sizes)
    for r in found:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(targets[r.row.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 50
    again = mixing.sampled(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.sampled(docs).count() == 0 and mixing.mixed(docs).count() == 0


def test_one_source_takes_its_share(spark):
    docs = spark.createDataFrame([(i, "a b c", "only") for i in range(1000)], "doc_id long, text string, source string")
    assert abs(mixing.sampled(docs).agg(F.sum("copies")).first()[0] - 1500) <= 1
