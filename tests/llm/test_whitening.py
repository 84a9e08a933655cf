"""Whitening against numpy's own decomposition and exact whole-number sums; small vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlens.llm import jobs
from marketlens.llm.eigen import leading_components
from marketlens.llm.whitening import fit, whiten
from tests.support import data_dir


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 0], np.logspace(0, -9, 40), [1e-200, 0, 0], [3], [2, 2], np.repeat([9, 4, 1e-6], 20)])
def test_components_match_the_matrix(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values),) * 2))[0]
    matrix = (turn * np.asarray(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 32)
    size = max(values)
    assert np.allclose(found / size, np.linalg.eigvalsh(matrix / size)[::-1][:32], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose((matrix @ vectors - vectors * found) / size, 0, atol=1e-13)


def check(rows, got, most=32):
    """Compare rows of (id, component, n, deviation, whitened, explained, error) with a plain computation."""
    kept = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v in kept]
    n, total = len(x), [sum(c) for c in zip(*x)]
    exact = {i: sum((n * c - s) ** 2 for c, s in zip(row, total)) for (i, _), row in zip(kept, x)}
    centred = np.array([[(n * c - s) / n for c, s in zip(row, total)] for row in x])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    plain = centred @ vectors / np.sqrt(values)
    place = {i: at for at, (i, _) in enumerate(kept)}
    table = np.full(plain.shape, np.nan)
    for i, component, count, deviation, whitened, explained, error in got:
        table[place[i], component - 1] = whitened
        assert count == n and deviation == exact[i] and error <= 1e-4
        assert math.isclose(explained, values[component - 1] / np.trace(covariance), rel_tol=1e-9)
    assert len(got) == plain.size and np.isfinite(table).all()
    assert np.allclose(table.T @ table / n, np.eye(plain.shape[1]), atol=1e-6)
    # Either sign of a component will do, the same for all rows.
    assert np.allclose(table * np.sign((table * plain).sum(axis=0)), plain, atol=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whitened_embeddings(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(rows, [tuple(r) for r in jobs.whitened_embeddings(spark, folder).collect()])


def test_odd_vectors_are_left_out_and_large_sums_stay_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(5) * 10.0 ** rng.integers(0, 9)).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0]), (902, [math.nan] * 5), (903, [math.inf, 0.0, 0.0, 0.0, 0.0]), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, component int").repartition(4)
    model = fit(table)
    got = whiten(table, model).collect()
    check(rows, [(r.vec_id, r.component, model.n, int(r.deviation), r.whitened, r.explained, model.identity_error) for r in got])


def test_no_spread_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [2.0, 2.0])] * 3 + [(None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    for table in (same, same.limit(0), same.where("vec_id = 1").limit(1)):
        assert whiten(table, fit(table)).count() == 0
