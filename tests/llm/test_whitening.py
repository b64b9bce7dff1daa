"""Whitening: components against a library's eigenvectors, and whitened vectors without correlation."""

from __future__ import annotations

import numpy as np
import pytest

from cinelake.llm.queries import whitened_vectors
from cinelake.llm.whitening import fit_whitening, identity_error, polar_factor, principal_components, whiten


def spectrum(values, seed: int = 1) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), [1e6, *np.geomspace(1, 1e-3, 30)], [0, 1, 2] * 5, [3.0] * 6, [5.0], [0.0, 0.0, 7.0], np.arange(64.0),
])
def test_components_are_those_of_the_covariance(values):
    v = spectrum(np.array(values, float))
    for wanted in {1, len(values) // 2 or 1, len(values)}:
        found, vectors = principal_components(v, wanted)
        assert np.allclose(found, np.sort(values)[::-1][:wanted], rtol=0, atol=1e-12 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-12)
        assert np.allclose(v @ vectors, vectors * found, atol=1e-12 * len(values) * max(values))


def test_polar_factor_has_the_signs():
    found = polar_factor(spectrum([-4, -1e-9, 1e-9, 2]))
    assert np.allclose(found, spectrum([-1, -1, 1, 1]), atol=1e-6)


def test_odd_rows_are_left_out_and_repeated_ones_count(spark):
    rng = np.random.default_rng(5)
    plain = (rng.normal(size=(300, 3)) @ [[3, 1, 0], [0, 1, 0], [0, 0, 0.1]] + 50).tolist()
    plain += plain[:20]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0]]
    rows = [(i, v, i) for i, v in enumerate(plain)] + [(None, v, 1) for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened long").drop("whitened").repartition(4)
    model = fit_whitening(table, components=2)
    assert model.n == 320 and np.allclose(np.array(model.sums), np.sum(plain, axis=0))
    assert np.allclose(model.variances, np.sort(np.linalg.eigvalsh(np.cov(np.array(plain).T, bias=True)))[::-1][:2])
    found = whiten(table, model)
    assert found.count() == 320 and identity_error(found) < 1e-9


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "vec_id long, vector array<int>")
    for rows in (table, table.limit(0)):
        model = fit_whitening(rows)
        assert not len(model.variances) and identity_error(whiten(rows, model)) == 0
    with pytest.raises(Exception, match="differ in length"):
        fit_whitening(table.union(spark.createDataFrame([(3, [1])], table.schema)))


def test_query_over_a_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    x = np.floor(64 * np.array([r.embedding for r in table], float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    place = {r.vec_id: i for i, r in enumerate(table)}
    found = whitened_vectors(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == 32 * n and {r.component for r in found} == set(range(1, 33))
    white = np.zeros((n, 32))
    for r in found:
        white[place[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * x[place[r.vec_id]] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    expected = (x - sums / n) @ vectors[:, :32] / np.sqrt(values[:32])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-6)
