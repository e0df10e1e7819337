"""Whitened components against a plain eigendecomposition of the covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from emporium.llm.whitening import FixedPoint, cholesky_factor, fit_whitening, solve_rows, whiten, whitened_embeddings
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, component string, label int"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def _expected(vectors, components):
    """Mean, unit eigenvectors and eigenvalues, and exact deviations, from whole-number vectors."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array(x, float) - np.array(sums) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    return deviations, centred @ basis[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def _compare(rows, vectors, ids, components):
    deviations, white, explained = _expected(vectors, components)
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == len(vectors) * components
    for k in range(components):
        column = np.array([found[i, k + 1].whitened for i in ids])
        sign = np.sign(column @ white[:, k])
        np.testing.assert_allclose(column * sign, white[:, k], atol=1e-8)
    for i, deviation in zip(ids, deviations):
        row = found[i, 1]
        assert (row.n, row.deviation) == (len(vectors), deviation)
        assert row.identity_error < 1e-10
        assert abs(row.explained - explained[0]) < 1e-12


def test_components_match_eigenvectors_and_odd_rows_drop_out(spark):
    rng = np.random.default_rng(2)
    mix = rng.normal(size=(6, 6)) * np.array([0.3, 0.2, 0.1, 0.05, 0.02, 0.01])
    good = (rng.normal(size=(300, 6)) @ mix).tolist()
    good += [good[0]] * 200
    odd = [None, [], [0.1] * 5, [0.1] * 7, [None] + [0.1] * 5, [math.nan] + [0.1] * 5, [math.inf] * 6, [-math.inf] + [0.0] * 5, [1e30] * 6]
    rows = whiten(_frame(spark, good + odd), 4).collect()
    _compare(rows, good, range(len(good)), 4)


def test_dependent_dimensions(spark):
    """A constant dimension and a repeated one leave two components."""
    rng = np.random.default_rng(3)
    vectors = [[a, 0.5, b, a] for a, b in (rng.integers(-500, 500, (100, 2)) / 1024).tolist()]
    rows = whiten(_frame(spark, vectors), 8).collect()
    assert {r.component for r in rows} == {1, 2}
    _compare(rows, vectors, range(100), 2)


def test_nothing_to_whiten(spark):
    assert whiten(_frame(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(_frame(spark, [None, []])).count() == 0
    assert whiten(_frame(spark, [[math.nan]])).count() == 0
    assert whiten(_frame(spark, [[1.0]]).where("vec_id < 0")).columns[0] == "vec_id"


def test_deviations_beyond_64_bits_are_null(spark):
    vectors = [[float(2**29)], [-float(2**29)], [0.0]] * 10
    fitted = fit_whitening(_frame(spark, vectors), 1, FixedPoint())
    assert fitted.deviations(np.array([[1 << 39], [100_000]])) == [None, 0]


def test_triangular_solve_and_shift():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(50, 5))
    upper = cholesky_factor(rows.T @ rows)
    np.testing.assert_allclose(np.triu(upper), upper)
    np.testing.assert_allclose(solve_rows(rows, upper) @ upper, rows)
    assert np.isfinite(cholesky_factor(np.ones((3, 3)))).all()


@pytest.mark.parametrize("sample", ["sf0.001"])
def test_registered_result(spark, sample):
    source = str(data_dir() / sample)
    rows = whitened_embeddings(spark, source).collect()
    table = spark.read.parquet(f"{source}/embeddings.parquet").collect()
    _compare(rows, [r.embedding for r in table], [r.vec_id for r in table], 8)
