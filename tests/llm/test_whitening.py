"""Whitening against a dense eigenvalue solver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from salesflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def frame(spark, points, first=0):
    return spark.createDataFrame([(first + k, None if p is None else [None if x is None else float(x) for x in p], 0) for k, p in enumerate(points)], SCHEMA)


def table(got, rows, components):
    out = np.full((rows, components), np.nan)
    for r in got:
        out[r.vec_id, r.component - 1] = r.whitened
    return out


@pytest.mark.parametrize("spectrum", ["flat", "falling", "one large", "equal pairs", "low rank"])
def test_eigenvectors_equal_those_of_a_dense_solver(spectrum):
    d = 48
    values = {
        "flat": 1 + np.arange(d) / 1000, "falling": 0.7 ** np.arange(d), "one large": np.r_[1000, np.linspace(1, 1.2, d - 1)],
        "equal pairs": np.repeat(np.arange(1, d // 2 + 1), 2) * 1.0, "low rank": np.r_[np.arange(1, 6), np.zeros(d - 5)],
    }[spectrum]
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(d, d)))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenvectors(matrix, 20)
    real = np.sort(values[values > 0])[::-1][:20]
    assert len(found) == len(real) and np.allclose(found, real, atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(real)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 9).astype(np.float32)
    points[10] = points[11]
    got = whitening.whiten(frame(spark, points).repartition(5)).collect()
    x = np.floor(64 * points.astype(np.float64)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    assert len(got) == n * 32 and {r.n for r in got} == {n}
    assert all(int(r.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums)) for r in got)
    assert np.allclose(np.abs(table(got, n, 32)), np.abs(centred @ vectors / np.sqrt(values)), atol=1e-8)
    assert np.allclose(sorted({r.explained for r in got}, reverse=True), values / np.trace(covariance), rtol=1e-10)
    own = table(got, n, 32)
    assert np.abs(own.T @ own / n - np.eye(32)).max() < 1e-9 and {r.identity_error for r in got}.pop() < 1e-9


def test_incomplete_and_constant_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan, 1], [None, 1], [inf, 1], [1, 2, 3], [1, 2], [3, 2], [3, 2], [5, 7]]
    got = whitening.whiten(frame(spark, odd)).collect()
    assert {(r.vec_id, r.component) for r in got} == {(k, c) for k in (6, 7, 8, 9) for c in (1, 2)}
    assert whitening.whiten(frame(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(frame(spark, [None])).count() == 0
    line = whitening.whiten(frame(spark, [[1, 2], [2, 4], [3, 6]])).collect()
    assert {r.component for r in line} == {1} and {round(r.explained, 12) for r in line} == {1}


def test_deviations_of_many_rows_are_exact(spark):
    big = whitening.Whitening(10**11, [10**11 * 1_000_000 + 5, 10**11 * 1_000_001], np.ones(1), np.ones((2, 1)), np.ones(1), 0.0)
    row = whitening.apply_whitening(frame(spark, [[2.0, -3.0]]), big).first()
    assert int(row.deviation) == (10**11 * 128 - 5) ** 2 + (10**11 * -193) ** 2
