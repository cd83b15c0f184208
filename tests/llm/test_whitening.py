"""Whitening and its eigenvectors against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starcast.llm import whitening
from starcast.llm.eigen import leading_components

RNG = np.random.default_rng(4)
ROTATION = np.linalg.qr(RNG.standard_normal((40, 40)))[0]


@pytest.mark.parametrize("matrix", [
    np.diag([3.0]), np.diag([1.0, 2.0]), np.eye(30), np.diag([5.0] * 10 + [3.0] * 10 + [1.0] * 20),
    np.cov(RNG.standard_normal((50, 300))), ROTATION @ np.diag(10.0 ** -np.arange(40)) @ ROTATION.T,
    ROTATION @ np.diag(1 + 1e-10 * np.arange(40)) @ ROTATION.T,
    np.diag(np.abs(np.arange(21.0) - 10)) + np.eye(21, k=1) + np.eye(21, k=-1)])
def test_leading_components_are_the_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 32)
    exact = np.linalg.eigvalsh(matrix)[::-1][:32]
    assert np.allclose(values, exact, rtol=0, atol=1e-13 * exact[0])
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * exact[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    data = RNG.standard_normal((400, 6)) @ RNG.standard_normal((6, 6)) + 3
    odd = [None, [], [1.0, 2.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(-i - 1, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = whitening.fit(table, "embedding", k=4)
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    assert model.n == 400 and np.allclose(model.variances, values[::-1][:4])
    expected = (data - data.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    out = whitening.whiten(table, model, "embedding")
    found = {r["vec_id"]: r["whitened"] for r in out.collect()}
    assert len(found) == len(rows) and all(found[-i - 1] is None for i in range(len(odd)))
    assert np.allclose(np.abs([found[i] for i in range(400)]), np.abs(expected))
    assert whitening.identity_error(out) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 5])
def test_equal_vectors_and_empty_tables_have_no_components(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "v array<int>")
    model = whitening.fit(table, "v")
    assert len(model.variances) == 0
    out = whitening.whiten(table, model, "v")
    assert [r["whitened"] for r in out.collect()] == [None if v is None else [] for v in vectors]
    assert whitening.identity_error(out) == 0


def test_vectors_in_one_plane_have_two_components(spark):
    flat = RNG.standard_normal((100, 2)) @ RNG.standard_normal((2, 7))
    table = spark.createDataFrame([(v.tolist(),) for v in flat], "v array<double>")
    model = whitening.fit(table, "v")
    assert len(model.variances) == 2
    assert whitening.identity_error(whitening.whiten(table, model, "v")) < 1e-10
