"""Whitening against numpy's eigenvectors and exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from webhealth.llm import whitening as W


@pytest.mark.parametrize("values, k", [
    (np.linspace(9, 1, 64), 8), (np.linspace(1, 1.01, 64), 8), ([5, 5, 5, 3, 3, 1, 1e-3, 0], 8),
    ([1.0] * 12, 8), ([1e9, 1, 1e-2, 1e-9], 4), (np.geomspace(1e6, 1, 120), 60), ([2.0], 3)])
def test_components_equal_a_dense_solver(values, k):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = W.leading_components(a, k)
    expected = np.linalg.eigvalsh(a)[::-1]
    expected = expected[:k][expected[:k] > 1e-12 * np.trace(a)]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * np.trace(a))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-7
    assert np.abs(a @ vectors - vectors * found).max() < 1e-10 * np.trace(a)


def test_counts_of_eigenvalues():
    a = np.random.default_rng(2).standard_normal((30, 30))
    a += a.T
    rows, values = W.tridiagonal(a), np.linalg.eigvalsh(a)
    for shift in [-100, *(values[:-1] + values[1:]) / 2, 100]:
        assert W.count_above(*rows, shift) == (values > shift).sum()


def invented_vectors(n=400, d=12):
    rng = np.random.default_rng(4)
    return (rng.standard_normal((n, d)) * np.geomspace(1, 0.05, d)) @ rng.standard_normal((d, d)) / 4


def test_whitened_vectors(spark):
    vectors = invented_vectors()
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    rows += [(900, rows[3][1], None), (900, rows[3][1], None), (None, rows[4][1], None)]
    bad = [(901, None, None), (902, [float("nan")] * 12, None), (903, [float("-inf")] + [0.0] * 11, None),
           (904, [None] + [0.0] * 11, None), (905, [], None)]
    schema = "vec_id long, embedding array<float>, component string"
    found = W.whiten(spark.createDataFrame(rows + bad, schema).repartition(5)).toPandas()
    assert len(found) == 8 * len(rows) and found["identity_error"].nunique() == 1
    assert found["identity_error"][0] < 1e-9 and (found["n"] == len(rows)).all()

    x = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 1024).astype(int) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    for i in (0, 7, 399):
        mine = found[found["vec_id"] == i].sort_values("component")
        assert set(mine["deviation"]) == {int(((n * x[i] - sums) ** 2).sum())}
        expected = (x[i] - sums / n) @ axes[:, :8] / np.sqrt(values[:8])
        assert np.allclose(np.abs(mine["whitened"]), np.abs(expected), atol=1e-8)
        assert np.allclose(mine["explained"], values[:8] / values.sum(), rtol=1e-9)


def test_little_or_no_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert W.whiten(spark.createDataFrame([], schema)).count() == 0
    assert W.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 5, schema)).count() == 0
    line = [(i, [i / 7, -i / 7, 0.5]) for i in range(50)]
    assert {r["component"] for r in W.whiten(spark.createDataFrame(line, schema)).collect()} <= {1, 2}
    with pytest.raises(ValueError, match="from 1 to 2"):
        W.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def test_distances_too_large_for_a_long(spark):
    rows = [(i, [float(i) * 1e9, 1.0]) for i in range(4)]
    assert {r["deviation"] for r in W.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()} == {None}
