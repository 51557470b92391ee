"""Covariances, components and deviations equal those computed in one piece with exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from beatlab.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def write(spark, workdir, rows):
    spark.createDataFrame([(i, v, "theirs") for i, v in rows], SCHEMA).repartition(5).write.parquet(f"{workdir}/embeddings.parquet")


@pytest.fixture
def vectors():
    rng = np.random.default_rng(3)
    return (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)


def test_components_equal_exact_ones(spark, workdir, vectors):
    odd = [(-1, None), (-2, []), (-3, [1.0] * 5 + [None]), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6), (-6, [1.0] * 4), (-7, [3e30] * 6)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    write(spark, workdir, rows + rows[:3] + odd)
    out = wh.embedding_components(spark, workdir).collect()

    x = np.floor(64 * np.concatenate([vectors, vectors[:3]]).astype(np.float64)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(out) == n * 6 and {r.n for r in out} == {n}
    y = n * x - sums
    exact = np.array([[float(Fraction(int((y[:, i] * y[:, j]).sum()), n**3)) for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(exact)
    values, axes = values[::-1], axes[:, ::-1]
    projected = (x - sums / n) @ axes / np.sqrt(values)
    for r in out:
        i, k = r.vec_id, r.component - 1
        assert r.deviation == int((y[i] ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs(projected[i, k]), abs=1e-8)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    fitted = wh.fit_whitening(spark.createDataFrame([(v.tolist(),) for v in np.concatenate([vectors, vectors[:3]])], "v array<float>"), "v")
    assert np.allclose(fitted.covariance, exact, rtol=1e-14, atol=0)


def test_large_entries_stay_exact(spark):
    rows = [[2.0**35, 1.0], [-(2.0**35), 3.0], [5.0, 2.0]]
    table = wh.usable(spark.createDataFrame([(v,) for v in rows], "v array<double>"), "v")
    fitted = wh.fit_whitening(table, "v")
    x = [[int(64 * c) + 1_000_000 for c in v] for v in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    exact = Fraction(sum((3 * v[0] - sums[0]) * (3 * v[1] - sums[1]) for v in x), 27)
    assert fitted.sums == tuple(sums) and fitted.covariance[0, 1] == float(exact)
    assert {r.deviation for r in wh.whiten(table, "v", fitted).collect()} == {None, sum((3 * c - s) ** 2 for c, s in zip(x[2], sums, strict=True))}


def test_alike_vectors_and_empty_table(spark, workdir):
    write(spark, workdir, [(1, [0.5, 1.0]), (2, [0.5, 2.0])])
    out = {(r.vec_id, r.component): r for r in wh.embedding_components(spark, workdir).collect()}
    assert abs(out[1, 1].whitened) == pytest.approx(1) and out[1, 2].whitened is None and out[1, 2].explained == 0
    write(spark, f"{workdir}/empty", [(1, None)])
    assert wh.embedding_components(spark, f"{workdir}/empty").collect() == []
