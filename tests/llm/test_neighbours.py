"""Nearest vectors against a search through all of them, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from salesflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute(rows, query_ids, k):
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for q in query_ids:
        distance = np.sqrt(((points - points[np.flatnonzero(ids == q)[0]]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), distance[j]) for j in order]
    return out


def search(spark, rows, query_ids, k=10):
    frame = spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], 0) for i, v in rows], SCHEMA)
    out = {}
    for r in neighbours.nearest_neighbours(frame, frame.where(frame.vec_id.isin(query_ids)), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def same(got, want):
    assert set(got) == set(want)
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([d for _, d in got[q]], [d for _, d in want[q]], rtol=1e-14, atol=1e-15)


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.integers(-2, 3, 6) + [0, 0, 0, 0, 0, 0.5]) for k in range(400)]
    rows += [(1000 + k, rows[7][1]) for k in range(30)]
    queries = [0, 7, 11, 1003]
    same(search(spark, rows, queries), brute(rows, queries, 10))
    same(search(spark, rows[:3], [0, 2]), brute(rows[:3], [0, 2], 10))


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1, 0]), (2, [1, 1]), (3, None), (4, []), (5, [0, 0]), (6, [nan, 1]), (7, [inf, 1]), (8, [None, 1]), (None, [1, 0]), (9, [1, 2, 3]), (10, [1, 2, 4])]
    got = search(spark, rows, [1, 3, 4, 5, 6, 7, 8, 9])
    assert {q: [i for i, _ in found] for q, found in got.items()} == {1: [2], 9: [10]}
    assert search(spark, rows[2:8], [3, 4]) == {}


@pytest.mark.parametrize("shape", ["spread", "clusters", "copies", "near copies", "far from zero"])
def test_recall_against_all_distances(spark, shape):
    rng = np.random.default_rng(2)
    points = rng.normal(0, 1, (12_000, 24))
    if shape == "clusters":
        points = points * 0.05 + rng.normal(0, 1, (40, 24))[rng.integers(0, 40, len(points))]
    if shape == "copies":
        points[::3] = points[0]
    if shape == "near copies":
        points[::3] = points[0] + points[::3] * 1e-3
    if shape == "far from zero":
        points = points * 0.01 + 1000
    rows = list(enumerate(points.astype(np.float32)))
    queries = list(range(0, len(rows), 250))
    got, want = search(spark, rows, queries), brute(rows, queries, 10)
    shares = [len({d for _, d in got[q]} & {d for _, d in want[q]}) / len({d for _, d in want[q]}) for q in queries]
    assert all(len(got[q]) == 10 for q in queries) and np.mean(shares) > 0.9
