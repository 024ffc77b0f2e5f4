"""Whitened embeddings against a dense eigensolver and exact arithmetic on small made-up vectors."""

import math

import numpy as np
import pytest

from churnwise.llm import whitening
from churnwise.llm.spectrum import count_above, leading_components


def with_spectrum(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = turn * np.array(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [7, 7, 7, 1, 0, 0], [1, 1 - 1e-9, 0.5, 0.5, 1e-3, 0], [3, 0, 0], [1e12, 1, 1e-3, 0, 0], [2], [0, 0], [4] * 5])
def test_leading_components(values):
    matrix = with_spectrum(values)
    found, vectors = leading_components(matrix, 4)
    least = 1e-13 * max(values)
    want = sorted((v for v in values if v > least), reverse=True)[:4]
    np.testing.assert_allclose(found, want, atol=least)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=10 * least)


def test_counts_on_indefinite_matrices():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 30):
        matrix = with_spectrum(rng.normal(size=n), n)
        np.fill_diagonal(matrix, 0)
        values = np.linalg.eigvalsh(matrix)
        for shift in rng.normal(size=10):
            assert count_above(matrix, shift) == (values > shift).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + [1e5, 0, 0, -7, 0, 0]]
    vectors += [vectors[0]] * 200  # copies count once
    odd = [None, [], [1.0, 2.0], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1e300] + [0.0] * 5]
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd)] + [(None, vectors[1], "x"), (3, vectors[3], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(7)
    got = whitening.whiten(table).collect()

    grid = [[math.floor(256 * c) for c in v] for v in vectors]
    distinct = np.array(sorted(set(map(tuple, grid))))
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes.T[::-1][:4]
    assert len(got) == 4 * (len(vectors) + 2)
    whole = {(r["vec_id"], r["component"]): r for r in got}
    sign = [np.sign(whole[1, c + 1]["whitened"] * float(axes[c] @ (grid[1] - sums / n))) for c in range(4)]
    for (i, c), r in whole.items():
        x = grid[1 if i is None else i]
        assert r["n"] == n and int(r["deviation"]) == sum((n * a - int(s))**2 for a, s in zip(x, sums))
        want = sign[c - 1] * axes[c - 1] @ (x - sums / n) / values[c - 1]**0.5
        assert r["whitened"] == pytest.approx(want, abs=1e-7)
        assert r["explained"] == pytest.approx(values[c - 1] / covariance.trace(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(make([])).count() == 0
    assert whitening.whiten(make([(1, None)])).count() == 0
    assert whitening.whiten(make([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    two = whitening.whiten(make([(1, [1.0, 2.0]), (2, [1.0, 4.0])])).collect()
    assert [(r["vec_id"], r["component"], abs(r["whitened"]), r["explained"]) for r in two] == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
