"""Whitening against a dense eigendecomposition, and vectors that need care."""

import math

import numpy as np
import pytest

from lexiclass.llm import whitening
from lexiclass.llm.whitening import fit_whitening, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


def table(spark, vectors):
    # The column n shares its name with one of the result.
    return spark.createDataFrame([(i, v, 7) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2.0, 3.0]), np.diag([5.0, 1.0, 1.0, 1.0]), np.ones((5, 5)), np.array([[1, 0.5], [0.5, 1]]),
    np.cov(np.random.default_rng(0).standard_normal((200, 40)).T)])
def test_components_are_eigenvectors(matrix):
    found = leading_components(matrix, len(matrix))
    values = np.einsum("ik,ij,jk->k", found, matrix, found)
    assert np.allclose(found.T @ found, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ found, found * values, atol=1e-12)
    assert np.allclose(np.sort(values), np.linalg.eigvalsh(matrix), atol=1e-12)


def test_whitened_vectors_equal_those_of_a_dense_solution(spark):
    points = np.random.default_rng(1).normal(0, 0.8 ** np.arange(9), (300, 9)).astype(np.float32)
    vectors = [*points.tolist(), *points[:150].tolist(), None, [math.nan] * 9, [math.inf] * 9, [None] * 9]
    model = fit_whitening(table(spark, vectors))
    rows = {r.vec_id: r for r in whiten(table(spark, vectors), model).collect()}
    x = np.floor(256 * points.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ basis[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert (model.n, model.sums) == (n, sums.tolist())
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-9)
    assert model.identity_error < 1e-9
    assert sorted(rows) == list(range(450))
    found = np.array([rows[i].whitened for i in range(450)])
    assert np.allclose(np.abs(found), np.abs(np.vstack([expected, expected[:150]])), atol=1e-9)
    assert [int(rows[i].deviation) for i in range(300)] == ((n * x - sums) ** 2).sum(1).tolist()


def test_large_numbers_stay_exact_and_short_vectors_are_filled_up(spark):
    vectors = [[2.0 ** 40, 1.0], [2.0 ** 41], [0.0, 0.5], []]
    rows = whiten(table(spark, vectors), fit_whitening(table(spark, vectors))).collect()
    x = [(2 ** 48, 256), (2 ** 49, 0), (0, 128), (0, 0)]
    sums = [sum(column) for column in zip(*x)]
    assert [int(r.deviation) for r in sorted(rows)] == [
        sum((4 * v - s) ** 2 for v, s in zip(row, sums)) for row in x]


@pytest.mark.parametrize("vectors, rows, components", [
    ([], 0, 0), ([None], 0, 0), ([[0.5, 0.5]] * 3, 3, 0), ([[0.0, 0.0], [1.0, 1.0]], 2, 1)])
def test_components_without_variance_are_left_out(spark, vectors, rows, components):
    found = whiten(table(spark, vectors), fit_whitening(table(spark, vectors))).collect()
    assert len(found) == rows and all(len(r.whitened) == components for r in found)


def test_rows_in_slices_give_the_same_sums(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(50, 3)).tolist()
    whole = fit_whitening(table(spark, points))
    monkeypatch.setattr(whitening, "ROWS_AT_ONCE", 7)
    assert fit_whitening(table(spark, points)).sums == whole.sums
