"""Eigenvalues against numpy's own, whitened vectors against a plain computation."""

import numpy as np
import pytest

from farebox.llm import whitening


@pytest.mark.parametrize("values", [
    np.arange(1, 41.0), np.repeat([5.0, 5.0 - 1e-9, 1.0, 0.0], 6), np.full(12, 3.0), 2.0 ** -np.arange(40), [7.0], [2.0, 0.0]])
def test_leading_eigenvectors(values):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenvectors(matrix, 20)
    right = np.linalg.eigvalsh(matrix)[::-1]
    assert len(found) == min(20, (right > whitening.LEAST_PART * right[0]).sum())
    assert np.allclose(found, right[:len(found)], rtol=1e-12, atol=1e-13 * right[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * right[0]


def test_close_eigenvalues():
    """Vectors without any leading direction have eigenvalues close to one another."""
    for seed in range(12):
        matrix = np.cov(np.random.default_rng(seed).normal(size=(3000, 64)).T)
        found, vectors = whitening.leading_eigenvectors(matrix, 32)
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * found[0]


def test_eigenvalues_barely_apart():
    """Eigenvalues that differ by little more than rounding errors still give eigenvectors."""
    for seed in range(40):
        noise = np.random.default_rng(seed).normal(size=(64, 64))
        matrix = np.eye(64) + 1e-10 * (noise + noise.T) / np.sqrt(128)
        found, vectors = whitening.leading_eigenvectors(matrix, 32)
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(32), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10


def test_count_above():
    matrix = np.cov(np.random.default_rng(3).normal(size=(30, 50)))
    diagonal, beside = whitening.tridiagonal(matrix)
    for shift in (-1.0, 0.2, 0.9, 1.5, 9.0):
        assert whitening.count_above(diagonal, beside, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 10)) * np.arange(1, 11) + 3).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    rows += [(7, rows[7][1], 1), (400, None, 1), (401, [1.0] * 9 + [None], 1), (402, [float("nan")] * 10, 1), (403, [1.0, 2.0], 1), (404, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    got = whitening.whiten(table, 4).collect()
    x = np.floor(64 * np.vstack([vectors, vectors[7:8]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    apart = {i % 300 if i < 300 else 7: x[i] - sums / n for i in range(n)}
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == n == got[0]["n"] and got[0]["identity_error"] < 1e-10
    assert np.allclose(got[0]["explained"], values[::-1][:4] / np.trace(covariance), rtol=1e-12)
    exact = {i: int(((n * x[i] - sums) ** 2).sum()) for i in range(300)}
    assert all(int(r["deviation"]) == exact[r["vec_id"]] for r in got)
    white = np.array([r["whitened"] for r in got])
    right = np.array([apart[r["vec_id"]] for r in got]) @ (directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert np.allclose(white * np.sign((white * right).sum(axis=0)), right, atol=1e-9)


def test_equal_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    got = whitening.whiten(table).collect()
    assert [(r["whitened"], int(r["deviation"]), r["identity_error"]) for r in got] == [([], 0, 0.0)] * 5
    assert whitening.whiten(table.limit(0)).count() == 0
