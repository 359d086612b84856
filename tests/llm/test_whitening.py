"""Whitening against numpy's own eigenvectors; all vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from recallgrid.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 40])
@pytest.mark.parametrize("kind", ["even", "equal", "few", "steep"])
def test_leading_eigenpairs(size, kind):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = {"even": rng.random(size) + 1, "equal": np.ones(size), "few": (np.arange(size) < 3) * 1.0, "steep": 10.0 ** -np.arange(size)}[kind]
    matrix = (turn * values) @ turn.T * 7
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1][:8]
    exact = exact[exact > whitening.LEAST_SHARE * np.trace(matrix)]
    assert np.allclose(found, exact, rtol=0, atol=1e-13 * exact[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * exact[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_inertia_counts():
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((30, 30))
    matrix = matrix + matrix.T
    values = np.linalg.eigvalsh(matrix)
    bands = whitening.tridiagonal(matrix)
    assert [whitening.count_above(*bands, s) for s in np.linspace(-15, 15, 61)] == [(values > s).sum() for s in np.linspace(-15, 15, 61)]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 900).astype(int) + 100_000
    rows = [(i, v, "k") for i, v in enumerate(x.tolist())]
    odd = [(900, None, "k"), (901, [1, 2, None, 4, 5, 6], "k"), (902, [1, 2], "k"), (903, [], "k")]
    found = whitening.whiten(spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<long>, n string").repartition(4), 4)
    found = sorted(found.collect(), key=lambda r: r["vec_id"])
    x = np.concatenate([x[:1], x])
    assert [r["vec_id"] for r in found] == [0, *range(300)]
    assert [r["deviation"] for r in found] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    centred = x - x.sum(0) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    got, expected = np.array([r["whitened"] for r in found]), centred @ vectors / np.sqrt(values)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found[0]["explained"], values / np.trace(centred.T @ centred / len(x)))
    assert found[0]["n"] == 301 and found[0]["identity_error"] < 1e-10


def test_odd_tables(spark):
    schema = "vec_id string, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    nan, inf = float("nan"), float("inf")
    assert whitening.whiten(spark.createDataFrame([("a", [nan, 1.0]), ("b", [inf, 1.0]), ("c", None)], schema)).collect() == []
    equal = whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0])] * 3, schema)).collect()
    assert [(r["whitened"], r["explained"], r["identity_error"], r["deviation"]) for r in equal] == [([], [], None, None)] * 3


def test_large_deviations_are_exact_or_null():
    x = np.array([[2 ** 31, 5], [0, 5], [1, 5]])
    n, sums = 3, x.sum(0)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert whitening.exact_deviation(x, n, sums) == [d if d < 1 << 63 else None for d in exact]
