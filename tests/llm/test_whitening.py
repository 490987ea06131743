"""Whitening against NumPy's eigendecomposition, and the rank-one updates behind it."""

from __future__ import annotations

import numpy as np
import pytest

from varcove.llm.whitening import add_direction, fit_whitening, whiten


@pytest.mark.parametrize("kind", ["random", "repeated", "flat", "few", "graded"])
def test_added_directions_keep_the_eigenpairs_exact(kind):
    pick = np.random.default_rng(7)
    rows = pick.normal(size=(60, 12))
    if kind == "repeated":
        rows = np.repeat(rows[:4], 10, axis=0)
    if kind == "flat":
        rows[:, 3], rows[:, 5] = 0, rows[:, 6]
    if kind == "few":
        rows = np.eye(12)[:5] * 3
    if kind == "graded":
        rows *= 10.0 ** -np.arange(12)
    values, vectors = np.zeros(12), np.eye(12)
    for row in rows:
        values, vectors = add_direction(values, vectors, row)
    scatter = rows.T @ rows
    size = np.linalg.norm(scatter)
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12
    assert np.abs((vectors * values) @ vectors.T - scatter).max() < 1e-12 * size
    assert np.abs(values - np.linalg.eigvalsh(scatter)).max() < 1e-12 * size


def test_whitened_vectors_equal_numpy(spark):
    pick = np.random.default_rng(2)
    x = 100_000 + np.rint(pick.normal(size=(900, 6)) @ np.diag([900, 500, 300, 90, 20, 5]) @ pick.normal(size=(6, 6))).astype(int)
    rows = [(i, v, "mine") for i, v in enumerate(x.tolist())] + [(900, None, "mine")]
    table = spark.createDataFrame(rows, "id long, vector array<long>, whitened string").repartition(40)
    fit = fit_whitening(table, "vector", 4)
    assert fit.n == 900 and (fit.total == x.sum(axis=0)).all()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 900)
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r["id"]: r["whitened"] for r in whiten(table, "vector", fit).collect()}
    assert got.pop(900) is None
    own = np.array([got[i] for i in range(900)])
    signs = np.sign((own * want).sum(axis=0))
    assert np.abs(own * signs - want).max() < 1e-8
    assert np.abs(own.T @ own / 900 - np.eye(4)).max() < 1e-10


def test_vectors_without_variance_or_rows(spark):
    schema = "vector array<long>"
    assert fit_whitening(spark.createDataFrame([], schema), "vector", 3) is None
    assert fit_whitening(spark.createDataFrame([(None,)], schema), "vector", 3) is None
    same = fit_whitening(spark.createDataFrame([([5, 6],)] * 9, schema), "vector", 3)
    assert same.n == 9 and len(same.variances) == 0
    line = fit_whitening(spark.createDataFrame([([i, 2 * i],) for i in range(9)], schema), "vector", 3)
    assert len(line.variances) == 1 and line.directions.shape == (2, 1)
