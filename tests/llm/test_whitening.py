"""Whitening against a direct eigendecomposition."""

import numpy as np
import pytest

from cellpulse.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, x array<long>, whitened int"


def direct(rows):
    """Mean, variances and components of the distinct rows, largest variance first."""
    rows = np.unique(np.array(rows, np.int64), axis=0)
    base = rows.sum(axis=0) // len(rows)
    apart = rows - base
    apart = apart - apart.sum(axis=0) / len(rows)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(rows))
    return rows.mean(axis=0), values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("directions", [1, 5, 16])
def test_components_equal_the_eigenvectors(spark, directions):
    random = np.random.default_rng(11)
    spread = np.geomspace(3000, 30, 24)
    rows = np.floor(random.normal(size=(300, 24)) * spread @ np.linalg.qr(random.normal(size=(24, 24)))[0])
    rows = (rows + 1_000_000).astype(int).tolist()
    data = [(i, r, 1) for i, r in enumerate(rows + rows[:40])]
    odd = [(900, None, 1), (901, [None] * 24, 1), (902, [1, 2], 1), (903, [], 1)]
    frame = spark.createDataFrame(data + odd, SCHEMA)
    model = fit_whitening(frame, "x", components=10, directions=directions)
    _, values, vectors = direct(rows)
    assert model.rows == 300
    assert np.allclose(model.deviations ** 2, values[:10], rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors[:, :10]).sum(axis=0)), 1, atol=1e-10)
    assert np.allclose(model.explained, values[:10] / values.sum(), rtol=1e-9)
    assert identity_error(frame, model, "x") < 1e-9
    out = {r.vec_id: r.whitened for r in whiten(frame, model, "x").collect()}
    assert sorted(out) == list(range(340)) and out[0] == pytest.approx(out[300], abs=1e-12)


def test_tables_without_deviation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_whitening(empty, "x")
    assert model.rows == 0 and whiten(empty, model, "x").count() == 0 and identity_error(empty, model, "x") == 0
    same = spark.createDataFrame([(1, [5, 6, 7], 0), (2, [5, 6, 7], 0)], SCHEMA)
    model = fit_whitening(same, "x")
    assert (model.rows, len(model.deviations)) == (1, 0)
    assert [list(r.whitened) for r in whiten(same, model, "x").collect()] == [[], []]
    line = spark.createDataFrame([(i, [i, 2 * i, 5], 0) for i in range(20)], SCHEMA)
    assert len(fit_whitening(line, "x").deviations) == 1


def test_decimal_vectors(spark):
    rows = np.random.default_rng(2).normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0.5]
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, embedding array<double>")
    model = fit_whitening(frame, components=6, directions=2)
    assert np.allclose(model.deviations ** 2, np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1])
