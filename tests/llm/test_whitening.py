"""Whitened coordinates against a direct solution in double precision and exact integers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from dimflow.llm import whitening

SCHEMA = "vec_id long, vector array<float>, n int, component string"


def orthogonal(size: int, seed: int = 3) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40),
        np.geomspace(1e-9, 1, 40),
        np.repeat([1.0, 2.0, 5.0, 9.0], 10),  # eigenvalues equal in groups
        np.concatenate([1 + 1e-8 * np.arange(20), 3 + 1e-13 * np.arange(20)]),  # and nearly equal
        np.array([4.0]),
        np.zeros(5),
    ],
    ids=["spread", "graded", "equal", "clustered", "single", "zero"],
)
def test_components_reach_double_precision(values):
    turn = orthogonal(len(values))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.all(np.diff(found) <= 1e-14 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size * len(values)


def vectors(n: int = 300, length: int = 12) -> np.ndarray:
    draw = np.random.default_rng(8)
    return (draw.normal(size=(n, length)) @ orthogonal(length) * np.geomspace(0.05, 1, length)).astype(np.float32)


def test_rows_equal_a_direct_solution(spark):
    good = vectors()
    rows = [(i, v, 1, None) for i, v in enumerate(good.tolist())]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [0.0] * 11 + [math.inf], [1.0] * 5]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    found = defaultdict(dict)
    for r in whitening.whitened(table, components=10).collect():
        found[r.vec_id][r.component] = r
    assert set(found) == set(range(300)) and set(found[0]) == set(range(1, 11))

    x = np.floor(64 * good.astype(float)).astype(np.int64) + 1_000_000
    total = x.sum(axis=0)
    centred = x - total / 300
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1], axes[:, ::-1]
    ours = np.array([[found[i][c].whitened for c in range(1, 11)] for i in range(300)])
    direct = (centred @ axes / np.sqrt(values))[:, :10]
    assert np.abs(ours * np.sign((ours * direct).sum(axis=0)) - direct).max() < 1e-9
    for i in range(300):
        assert found[i][1].deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], total))
        assert found[i][1].n == 300 and found[i][1].identity_error < 1e-9
    assert [found[0][c].explained for c in range(1, 11)] == pytest.approx((values / values.sum())[:10])


def test_tables_without_variance_and_without_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0], 0, None)] * 3, SCHEMA)
    rows = whitening.whitened(same).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [
        (c, 3, 0, None, None, None) for _ in range(3) for c in (1, 2)
    ]
    assert whitening.whitened(same.limit(0)).count() == 0
    assert whitening.whitened(same.withColumn("vector", same.vector.cast("array<float>")).where("n > 5")).columns == [
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    ]


def test_a_flat_direction_is_left_unscaled(spark):
    flat = [(i, [float(i), 2.0, float(i * i % 7)], 0, None) for i in range(40)]
    rows = whitening.whitened(spark.createDataFrame(flat, SCHEMA)).collect()
    assert {r.component for r in rows if r.whitened is None} == {3}
    assert rows[0].identity_error < 1e-9
