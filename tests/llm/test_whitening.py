"""Whitening against numpy's own eigenvectors, and the solver on matrices with equal eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vidlake.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5, 0.1], [2, 2, 2, 1, 1], [7, 0, 0, 0, 0], [0, 0, 0], [4], [3, 1], [1 + 1e-9, 1, 1e-12, 0], [*range(60)]])
def test_leading_eigenvectors(values):
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = q * np.array(values, float) @ q.T
    matrix, count, size = (matrix + matrix.T) / 2, min(len(values), 32), max(values) or 1
    found, vectors = leading_eigenvectors(matrix, count)
    assert np.abs(found - np.sort(values)[::-1][:count]).max() < 1e-13 * size * len(values)
    assert np.abs(vectors @ vectors.T - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-13 * size * len(values)


def test_diagonal_and_block_matrices():
    for matrix in (np.diag([3.0, 1, 2]), np.eye(6), np.kron(np.eye(3), [[2.0, 1], [1, 2]]), np.zeros((4, 4))):
        values, vectors = leading_eigenvectors(matrix, len(matrix))
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13) and np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-12)


def test_whitened_vectors(spark):
    r = np.random.default_rng(5)
    stored = {i: (r.normal(size=6) * [3, 2, 1, 1, 0.5, 0] + 7).tolist() for i in range(400)}
    odd = [(900, None), (901, [math.nan] * 6), (902, [None] + [1.0] * 5), (903, [math.inf] * 6), (904, [1.0]), (905, [1e300] * 6)]
    rows = [(k, v, 1.5, "x") for k, v in [*stored.items(), *odd]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double, whitened string").repartition(5)
    got = {row.vec_id: row for row in whiten(df, components=4).collect()}
    assert got.keys() == stored.keys()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in stored.values()])
    total, n = x.sum(axis=0), len(x)
    centred = (n * x - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([got[i].whitened for i in stored])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-10
    assert [int(got[i].deviation) for i in stored] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-10


def test_tables_without_spread(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [(r.n, int(r.deviation), r.whitened) for r in whiten(df).collect()] == [(3, 0, [])] * 3
    assert whiten(df.limit(0)).collect() == []
    assert whiten(df.selectExpr("vec_id", "array(float(1)) embedding").selectExpr("vec_id", "filter(embedding, x -> false) embedding")).collect() == []
