"""Whitened components against numpy's own eigenvalue solver."""

import math

import numpy as np
import pytest

from fieldledger.llm.whitening import count_above, largest_components, whiten


def random_matrix(values, seed=0):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [np.arange(1.0, 41), np.r_[np.zeros(20), 1, 1, 1, 5, 5, 9.0], 10.0 ** -np.arange(12), np.r_[np.full(30, 2.0), 3.0], [4.0]])
def test_components_of_known_spectra(values):
    values = np.sort(np.array(values))[::-1]
    matrix = random_matrix(values)
    found, basis = largest_components(matrix, 16)
    known = values[values > 1e-12 * values.sum()][:16]
    assert np.allclose(found, known, rtol=1e-9, atol=1e-13 * known[0])
    assert np.allclose(basis.T @ basis, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ basis - basis * found).max() < 1e-12 * known[0]


def test_inertia_counts_eigenvalues():
    matrix = random_matrix(np.r_[-3.0, -1, 0.5, 2, 2, 7])
    assert [count_above(matrix, s) for s in (-4, -2, 0, 1, 3, 8)] == [6, 5, 4, 3, 1, 0]
    assert count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string, component string").repartition(3)


def test_whitening_equals_plain_numpy(spark):
    random = np.random.default_rng(1)
    made = (random.standard_normal((300, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32).tolist()
    rows = [(k, v, "", "") for k, v in enumerate(made)] + [(1000 + k, made[0], "", "") for k in range(150)] + [(None, made[1], "", "")]
    bad = [(2000, None, "", ""), (2001, [], "", ""), (2002, [None, *made[0][1:]], "", ""), (2003, [math.nan, *made[0][1:]], "", ""), (2004, [math.inf, *made[0][1:]], "", ""), (2005, made[0][:5], "", "")]
    got = whiten(vectors_of(spark, rows + bad)).collect()

    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v, *_ in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    matrix = centred.T @ centred / n
    values, basis = np.linalg.eigh(matrix)
    values, basis = values[::-1][:16], basis[:, ::-1][:, :16]
    assert len(got) == 16 * len(rows)
    sign = {}
    for r in got:
        k = r.component - 1
        away = [n * c - int(t) for c, t in zip(x[r.vec_id], total)]
        want = (np.array(x[r.vec_id]) - total / n) @ basis[:, k] / math.sqrt(values[k])
        sign.setdefault(k, 1 if want * r.whitened > 0 else -1)
        assert (r.n, r.deviation) == (n, sum(a * a for a in away))
        assert math.isclose(r.whitened, sign[k] * want, abs_tol=1e-8)
        assert math.isclose(r.explained, values[k] / np.trace(matrix), rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_vectors_without_variance_or_without_rows(spark):
    alike = vectors_of(spark, [(k, [0.5, 0.5], "", "") for k in range(5)])
    assert whiten(alike).count() == 0
    assert whiten(alike.where("false")).count() == 0
    line = vectors_of(spark, [(k, [k / 4, 0.5], "", "") for k in range(5)])
    assert {r.component for r in whiten(line).collect()} == {1}
