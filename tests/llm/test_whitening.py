"""Exact whitening against numpy, and the exact steps against plain integer arithmetic."""

import numpy as np
import pytest

from sluice.llm.whitening import _products, characteristic_polynomial, fit_whitening, identity_error, largest_roots, null_space, whitened

UNIT = 2**128


def frame(spark, vectors, schema="vec_id long, embedding array<double>, id string, vector int"):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in enumerate(vectors)], schema)


def test_sums_of_any_size_are_exact():
    whole = np.random.default_rng(1).integers(-(2**60), 2**60, (50, 3))
    assert (_products(whole) == whole.astype(object).T @ whole.astype(object)).all()


def test_polynomial_and_roots_of_a_known_matrix(spark):
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)  # orthogonal, with rows of length 3
    matrix = turn @ np.diag([5, 5, 2]) @ turn.T  # eigenvalues 45, 45 and 18
    assert characteristic_polynomial(spark, matrix) == [-45 * 45 * 18, 45 * 45 + 2 * 45 * 18, -108, 1]
    roots = largest_roots(characteristic_polynomial(spark, matrix), 3)
    assert [(round(r / UNIT, 12), m) for r, m in roots] == [(45, 2), (18, 1)]
    space = null_space(matrix, *roots[0])
    assert np.allclose(space.T @ space, np.eye(2), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ space, 45 * space, atol=1e-13)


def test_same_as_numpy_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    good = [*(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))), *([[0.25] * 6] * 100)]
    bad = [None, [], [1.0] * 5, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = frame(spark, [*good, *bad]).repartition(4)
    model = fit_whitening(rows, 4)
    whole = np.floor(1024 * np.array(good)).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert np.allclose(model.variances, values[:-5:-1], rtol=1e-12)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-12)
    assert np.allclose(np.abs((model.directions * directions[:, :-5:-1]).sum(axis=0)), 1, atol=1e-12)
    points = whitened(rows, model)
    found = {r.vec_id: r for r in points.collect()}
    assert sorted(found) == list(range(400))
    deviation = ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(found[i].deviation) for i in range(400)] == deviation.tolist()
    assert identity_error(points, 4) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert fit_whitening(frame(spark, vectors)) is None


def test_fewer_components_than_asked_for(spark):
    model = fit_whitening(frame(spark, [[x, 2 * x, 0] for x in range(9)]))
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1)
