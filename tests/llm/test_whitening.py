"""Whitening against numpy and exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tessera.llm.whitening import fixed_point, refine_eigenvectors, whiten


def turned(values, seed=3):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (q * values) @ q.T, q


@pytest.mark.parametrize("values", [np.arange(1.0, 41), np.r_[np.full(5, 3.0), 2, 1, 0, 0], np.r_[7 + 1e-9 * np.arange(6), 7, 1, 0.5],
                                    np.r_[1e6, 1, 1 + 1e-6, 1e-3], np.zeros(4)])
def test_eigenvectors_reach_double_precision(values):
    """Among them equal and nearly equal eigenvalues, which single precision cannot tell apart."""
    matrix, _ = turned(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = refine_eigenvectors(matrix)
    scale = max(1e-300, np.abs(values).max())
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-14 * scale * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    assert np.abs(matrix.astype(np.longdouble) @ vectors - vectors * found).max() <= 1e-17 * scale * len(values)


def fit(spark, vectors, **more):
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, v array<float>, n int").repartition(3)
    return whiten(frame.withColumn("x", fixed_point("v")), "vec_id", "x", **more).collect()


def test_whitened_components(spark):
    """The vectors are made up; some of the rows repeat, and odd ones are left out."""
    rng = np.random.default_rng(5)
    good = [(i, [float(v) for v in row]) for i, row in enumerate((rng.normal(size=(300, 8)) * np.arange(1, 9) / 9).astype(np.float32))]
    good += [good[0], (None, good[1][1])]
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None, *[0.5] * 7]), (904, [float("-inf")] * 8), (905, [0.25] * 3)]
    found = fit(spark, good + odd, n_components=5)
    x = np.array([[int(np.floor(64 * v)) + 1_000_000 for v in row] for _, row in good])
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values = np.linalg.eigh(centred.T @ centred / n)[0][::-1]
    assert len(found) == n * 5 and {r.n for r in found} == {n}
    assert {r.vec_id for r in found} == {i for i, _ in good}
    assert max(r.identity_error for r in found) < 1e-12
    deviation = {i: sum((n * int(c) - int(t)) ** 2 for c, t in zip(row, total)) for (i, _), row in zip(good, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in found)
    for r in found:
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
    white = np.array([[r.whitened for r in sorted(found, key=lambda r: r.component) if r.vec_id == i] for i, _ in good[1:300]])
    assert white.shape == (299, 5)
    # distances in all components are Mahalanobis distances, here of the leading space
    q = np.linalg.eigh(centred.T @ centred / n)[1][:, ::-1][:, :5]
    expected = centred[1:300] @ q / np.sqrt(values[:5])
    assert np.abs(white @ white.T - expected @ expected.T).max() < 1e-9


def test_sums_are_exact_for_large_entries(spark):
    vectors = [(i, [1e4 * i, -3e2 * i * i, 0.5]) for i in range(40)]
    found = fit(spark, vectors)
    x = [[int(np.floor(64 * float(np.float32(v)))) + 1_000_000 for v in row] for _, row in vectors]
    mean = [Fraction(sum(c), len(x)) for c in zip(*x)]
    assert {r.vec_id: r.deviation for r in found} == {i: int(sum((40 * (c - m)) ** 2 for c, m in zip(row, mean))) for i, row in enumerate(x)}
    assert {r.component for r in found} == {1, 2}  # the third entry never changes


def test_vectors_without_variance(spark):
    assert fit(spark, [(1, None)]) == fit(spark, [(1, [1.0, 2.0])]) == fit(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
