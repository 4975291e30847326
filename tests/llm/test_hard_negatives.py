"""Hard negatives against exact integer products of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from charterbase.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def wanted(rows, every):
    """The rule written out over all pairs."""
    def usable(r):
        return None not in r and len(r[1]) and all(x is not None and math.isfinite(x) for x in r[1])

    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in filter(usable, rows)]
    out = []
    for a, va, la in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=True)), i, label) for i, v, label in rows
                        if len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            near = [(i, s) for s, i, label in scored if label != la and -80 * p <= -100 * s <= -100 * p][:5]
            out += [(a, positive, k, i, -p, -s) for k, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 1000)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", 60)
    monkeypatch.setattr(hard_negatives, "SLICE_SCORES", 300)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(centres)], draw.randrange(3)) for i in range(400)]
    rows += [(i, centres[0], i % 2) for i in range(400, 500)]  # ties
    rows += [(500, None, 1), (501, [1.0] * 8, None), (502, [float("nan")] * 8, 1), (503, [None] * 8, 1), (510, [], 1),
             (520, [float("inf")] * 8, 1), (530, [0.0] * 8, 1), (540, [1.0, 2.0], 1), (541, [1.0, 2.0], 1),
             (542, [1.0, 1.9], 2), (550, [9000.5] * 8, 1), (551, [9000.0] * 8, 1), (552, [-8000.0] * 8, 2), (553, [8000.0] * 8, 2)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "1 as id", "2 as at")
    found = hard_negatives.mined(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == wanted(rows, 10)


def test_products_are_exact():
    draw = np.random.default_rng(3)
    for width, size in ((1, 5), (64, 300), (200, 100_000), (3, 2 ** 24)):
        a, b = (draw.integers(-size, size, (20, width)) for _ in "ab")
        assert (hard_negatives.residue_products(a, b) == a @ b.T).all()


def test_repeated_rows_too_long_vectors_and_empty_table(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [1e30], 1)]
    found = hard_negatives.mined(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)] * 2
    assert hard_negatives.mined(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
