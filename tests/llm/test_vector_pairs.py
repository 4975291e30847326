"""Linked vectors against the full product."""

import numpy as np

from charterbase.llm import vector_pairs


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_pairs, "TILE_VALUES", 16 * 60)
    monkeypatch.setattr(vector_pairs, "BLOCK", 16)
    rng = np.random.default_rng(2)
    rows = []
    for n in (200, 5, 5, 3):
        rows += list(rng.normal(size=16) + rng.normal(size=(n, 16)) * 0.14)
    rows += list(rng.normal(size=(200, 16))) + [rows[0] * 1e-200, rows[1] * 3]
    vectors = [(3 * i, [float(x) for x in v], "x") for i, v in enumerate(rows)]
    odd = [(1, None, None), (2, [0.0] * 16, "x"), (4, [float("nan")] + [1.0] * 15, "x"), (5, [None] + [1.0] * 15, "x"),
           (7, [], "x"), (8, [float("inf")] * 16, "x"), (0, vectors[0][1], "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, component string")
    found = vector_pairs.near_vectors(table).collect()
    assert len(found) == table.count()

    unit = np.array([v for _, v, _ in [*vectors, odd[6]]])
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    ids = np.array([i for i, _, _ in vectors] + [0])
    component = ids.copy()
    for _ in range(50):
        component = np.where(near, component, 1 << 40).min(1)
    wanted = [(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(1), component, strict=True)]
    wanted += [(i, 0, i, True) for i in (1, 2, 4, 5, 7, 8)]
    assert sorted(tuple(r) for r in found if r.vec_id is not None) == sorted(wanted)


def test_each_width_is_compared_for_itself(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [1.0] * 4)]
    found = vector_pairs.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True),
                                               (5, 1, 4, False), (6, 0, 6, True)]


def test_tables_without_usable_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert vector_pairs.near_vectors(spark.createDataFrame([], kind)).count() == 0
    assert vector_pairs.near_vectors(spark.createDataFrame([(1, None), (2, [])], kind)).count() == 2
    assert vector_pairs.near_vectors(spark.createDataFrame([(1, [0.0]), (2, [None])], kind)).count() == 2
