"""Whitening against a direct eigendecomposition in numpy, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cabwise.llm.whitening import Spectrum, add_rank_one, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int, id string"


def _frame(spark, vectors, parts=4):
    return spark.createDataFrame([(i, v, None, 1, "x") for i, v in vectors], SCHEMA).repartition(parts)


def _random(n=120, size=6, seed=3):
    rng = np.random.RandomState(seed)
    data = (rng.randn(n, size) * np.linspace(0.1, 1, size)).astype(np.float32)
    data[10:40] = data[9]  # a vector that many rows share
    return data


def test_updates_equal_a_direct_decomposition():
    x = np.floor(_random(200, 9) * 1024).astype(np.int64)
    halves = [Spectrum.empty(9), Spectrum.empty(9)]
    for k, row in enumerate(x):
        halves[k % 2].add(row)
    halves[0].merge(halves[1])
    centred = x - x.mean(0)
    assert np.allclose(halves[0].values, np.linalg.eigvalsh(centred.T @ centred), rtol=1e-9)
    assert np.allclose(halves[0].basis @ np.diag(halves[0].values) @ halves[0].basis.T, centred.T @ centred, atol=1e-4)


@pytest.mark.parametrize("vector", [[1.0, 0, 0], [0, 0, 2.0], [1.0, 1, 1], [0.0, 0, 0]])
def test_one_update_with_equal_eigenvalues(vector):
    values, basis = add_rank_one(np.array([1.0, 1, 3]), np.eye(3), np.array(vector), 0.5)
    want = np.diag([1.0, 1, 3]) + 0.5 * np.outer(vector, vector)
    assert np.allclose(basis @ np.diag(values) @ basis.T, want) and np.allclose(basis.T @ basis, np.eye(3))


def test_whitened_components(spark):
    data = _random()
    odd = [(900, None), (901, [float("nan")] * 6), (902, [1.0, None] + [0.0] * 4), (903, [math.inf] * 6), (904, [1.0]), (905, [])]
    rows = whiten(_frame(spark, [(i if i else None, v.tolist()) for i, v in enumerate(data)] + odd), components=3).collect()
    x = np.floor(data.astype(float) * 1024).astype(int)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert sorted(r.vec_id or 0 for r in rows) == list(range(len(data)))
    total = (x.sum(0), len(x))
    for r in rows:
        k = r.vec_id or 0
        assert r.n == len(x) and r.deviation == int(((total[1] * x[k] - total[0]) ** 2).sum())
        assert np.allclose(np.abs(r.whitened), np.abs(centred[k] @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])), atol=1e-9)
        assert np.allclose(r.explained, values[::-1][:3] / values.sum())
        assert r.identity_error < 1e-9


def test_without_variance_components_are_null(spark):
    rows = whiten(_frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect()
    assert [(r.deviation, list(r.whitened), r.identity_error) for r in rows] == [(0, [None, None], None)] * 2
    flat = whiten(_frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 2.0]), (3, [0.5, 3.0])])).collect()
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in flat)


def test_empty_table(spark):
    assert whiten(_frame(spark, [])).collect() == []
    assert whiten(_frame(spark, [(1, None)])).columns == ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
