"""Whitened vectors against a dense eigensolver, on numbers made up for the test."""

import numpy as np
import pytest

from pyrolink.llm import whitening


def spectrum(values, seed=1):
    """A symmetric matrix with these eigenvalues."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * np.array(values)) @ q.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 100, 60),
        [5.0] * 30,
        [9.0, 9.0 - 1e-9, *np.linspace(3, 3.001, 40), 1e-3],
        [1e6, *np.geomspace(1e-6, 1, 30)],
        [4.0, 1.0, 0.0, 0.0],
        [2.0],
    ],
)
def test_components_are_the_largest_eigenvectors(values):
    a = spectrum(values)
    found, vectors = whitening.components(a, 16)
    wanted = np.sort([v for v in values if v > 1e-12])[::-1][:16]
    assert np.allclose(found, wanted, rtol=0, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-11 * max(values)


def test_inertia_counts():
    values = np.array([-3.0, 0.5, 2.0, 2.0, 7.0, 11.0])
    reduced = whitening.tridiagonal(spectrum(values))
    for point in (-4, 0, 1, 3, 8, 12):
        assert whitening.count_above(reduced, point) == (values > point).sum()


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<float>, component string, key string")


def test_same_as_dense_solver(spark):
    rng = np.random.default_rng(7)
    data = rng.standard_normal((300, 24)) @ rng.standard_normal((24, 24))
    rows = [(i, r.tolist(), "extra", "extra") for i, r in enumerate(data)]
    rows += [rows[3]] * 40 + [(None, rows[4][1], None, None)]
    odd = [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, [1e30] * 24)]
    rows += [(i, v, None, None) for i, v in odd]
    docs = frame(spark, rows).where(whitening.usable("v")).select("id", whitening.quantized("v").alias("x"), "component")
    found = whitening.whiten(docs, "id", "x", 16).toPandas()
    assert len(found) == (300 + 41) * 16 and found.n.eq(300).all()

    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    wanted = centred @ axes / np.sqrt(values)
    first = found.dropna().drop_duplicates(["id", "component"]).sort_values(["component", "id"])
    got = first.whitened.to_numpy().reshape(16, 300).T
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
    assert np.allclose(first.explained.to_numpy().reshape(16, 300)[:, 0], values / centred.var(axis=0).sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10
    exact = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(r, x.sum(axis=0))) for r in x]
    assert [int(d) for d in first.deviation[:300]] == exact


def test_odd_tables(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "id long, x array<long>")
    assert whitening.whiten(few, "id", "x").count() == 0  # no spread, no components
    assert whitening.whiten(few.limit(0), "id", "x").count() == 0
    line = spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], "id long, x array<long>")
    assert [abs(r.whitened) for r in whitening.whiten(line, "id", "x").collect()] == pytest.approx([1, 1])
    with pytest.raises(ValueError):
        whitening.whiten(few.union(line.selectExpr("id", "array(1L)")), "id", "x")
