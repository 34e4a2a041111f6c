"""Whitening, against numpy over all rows at once. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from flightlens.llm.whitening import OFFSET, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def made_up(seed: int, n: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) @ rng.normal(size=(width, width))).astype(np.float32)


@pytest.fixture(scope="module")
def vectors():
    """Half of the vectors are equal, and one lies far away."""
    distinct = made_up(1, 300, 6)
    return np.concatenate((distinct, np.repeat(distinct[:1], 300, axis=0), np.full((1, 6), 5000, np.float32)))


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else list(v), 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, fit):
    grid = lambda v: np.floor(64 * v.astype(float)) + OFFSET
    x, fit = grid(vectors), grid(fit)
    mean = fit.mean(axis=0)
    variances, directions = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    return np.abs((x - mean) @ directions[:, ::-1] / np.sqrt(variances[::-1])), variances[::-1] / variances.sum()


def matrix(rows, width):
    return np.array([row.whitened for row in sorted(rows, key=lambda row: (row.vec_id, row.component))]).reshape(-1, width)


def test_whitens_rows_that_repeat(spark, vectors):
    rows = whiten_embeddings(frame(spark, vectors.tolist())).collect()
    white = matrix(rows, 6)
    want, share = expected(vectors, vectors)
    assert np.allclose(np.abs(white), want, atol=1e-8)
    assert np.allclose(white.T @ white / len(white), np.eye(6), atol=1e-8)
    assert np.allclose([row.explained for row in rows if row.vec_id == 0], share)
    assert {row.n for row in rows} == {601} and max(row.identity_error for row in rows) < 1e-8
    x = [[int(64 * c // 1) + OFFSET for c in v] for v in vectors.tolist()]
    sums = [sum(column) for column in zip(*x)]
    exact = [sum((601 * c - total) ** 2 for c, total in zip(v, sums)) for v in x]
    assert all(row.deviation == exact[row.vec_id] for row in rows)


def test_fits_distinct_vectors_once(spark, vectors):
    rows = whiten_embeddings(frame(spark, vectors.tolist()), by_row=False, components=2).collect()
    grid = np.floor(64 * vectors.astype(float))
    distinct = vectors[np.unique(grid, axis=0, return_index=True)[1]]
    assert np.allclose(np.abs(matrix(rows, 2)), expected(vectors, distinct)[0][:, :2], atol=1e-8)
    assert {row.n for row in rows} == {len(distinct)}


def test_leaves_out_what_it_cannot_place(spark):
    good = made_up(2, 20, 3).tolist()
    bad = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0, 2.0], [3e38, 0.0, 0.0]]
    assert {row.vec_id for row in whiten_embeddings(frame(spark, good + bad)).collect()} == set(range(20))


def test_deviations_beyond_a_long_are_null(spark):
    far = [[1e12, 0.0], [-1e12, 1.0], [0.5, 0.25], [0.0, 3.0]]
    rows = whiten_embeddings(frame(spark, far * 400)).where("component = 1").collect()
    assert {row.deviation is None for row in rows if row.vec_id % 4 < 2} == {True}
    assert len(rows) == 1600


def test_without_variance_or_rows_nothing_comes_out(spark):
    assert whiten_embeddings(frame(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whiten_embeddings(frame(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    flat = whiten_embeddings(frame(spark, [[1.0, 2.0], [3.0, 2.0], [5.0, 2.0]]))
    assert {row.component for row in flat.collect()} == {1}
