"""Whitened embeddings against a direct eigendecomposition of their covariance."""

import math

import numpy as np
import pytest

from bolla.llm.whitening import STEPS, fit_whitening, solved, squared_deviations, stepped_vectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string, n string"


def rows_of(vectors):
    return [(i, v, "x", None) for i, v in enumerate(vectors)]


def expected(vectors, components=4):
    """Whitened rows, shares and n by numpy, over complete vectors only."""
    complete = {i: v for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)}
    x = np.floor(np.array(list(complete.values()), np.float32).astype(float) * STEPS)
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, directions = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return list(complete), (x - mean) @ directions / np.sqrt(values), values, len(fit)


def test_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [4, 3, 2, 1, 0.5, 0.25] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).tolist()
    vectors += [vectors[0]] * 200 + [None, [], [None] * 6, [math.nan] * 6, [1.0] * 5 + [math.inf], [0.0] * 6]
    ids, wanted, values, n = expected(vectors)
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).orderBy("vec_id", "component").collect()
    assert [r.vec_id for r in found[::4]] == ids and [r.component for r in found[:4]] == [1, 2, 3, 4]
    whitened = np.array([r.whitened for r in found]).reshape(-1, 4)
    signs = np.sign((whitened * wanted).sum(axis=0))
    assert np.allclose(whitened * signs, wanted, atol=1e-9)
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert found[0].explained > found[1].explained > found[2].explained > found[3].explained


def test_small_components_keep_their_digits(spark):
    """A component a hundred thousand times weaker than the first is as orthogonal as the others."""
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(400, 3)) * [1e5, 10, 1]).tolist()
    found = fit_whitening(stepped_vectors(spark.createDataFrame(rows_of(vectors), SCHEMA), "vec_id", "embedding"), 3)
    assert found.identity_error < 1e-9
    assert np.allclose(found.components @ found.components.T, np.eye(3), atol=1e-12)


def test_dependent_dimensions_have_no_components(spark):
    vectors = [[float(a), float(2 * a), 1.0, float(b)] for a in range(5) for b in range(3)]
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA))
    assert {r.component for r in found.select("component").distinct().collect()} == {1, 2}
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None, [None]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_rows(spark, vectors):
    assert whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect() == []


def test_helpers():
    factor = np.array([[2.0, 1.0], [0.0, 3.0]])
    rows = np.array([[2.0, 4.0], [4.0, 5.0]])
    assert np.allclose(solved(rows, factor) @ factor, rows)
    for n in (3, 10**10):
        x, sums = np.array([[5, -7]]), np.array([2 * n, 3])
        assert squared_deviations(x, n, sums).to_pylist() == [(5 * n - 2 * n) ** 2 + (-7 * n - 3) ** 2]
