"""Recall against all pairs, exact scores and order, and odd vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from beatlab.llm import vector_search as vs


def plain_search(ids: np.ndarray, vectors: np.ndarray, k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    truth = plain_search(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float), 20)
    found: dict[int, list] = {}
    for r in vs.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert found.keys() == truth.keys()
    hits = 0
    for query, answers in found.items():
        assert [r["rank"] for r in answers] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in answers] == sorted((-r.score, r.vec_id) for r in answers)
        hits += len({r.vec_id for r in answers} & {i for i, _ in truth[query]})
        known = dict(truth[query])
        assert all(abs(r.score - known[r.vec_id]) < 1e-12 for r in answers if r.vec_id in known)
    assert hits / (20 * len(truth)) >= 0.9


def test_equal_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0], "x") for i in range(100)] + [(i, [1.0, i / 1000], "x") for i in range(100, 140)]
    odd = [(200, None, "x"), (220, [0.0, 0.0], "x"), (240, [float("nan"), 1.0], "x"), (260, [None, 1.0], "x"), (280, [1.0, 2.0, 3.0], "x"), (300, [], "x"), (None, [1.0, 1.0], "x"), (0, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found: dict[int, list[int]] = {}
    for r in vs.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids = np.array([i for i, _, _ in rows])
    truth = plain_search(ids, np.array([v for _, v, _ in rows], np.float32).astype(float), 20)
    assert found == {query: [i for i, _ in answers] for query, answers in truth.items()}
    assert vs.nearest_neighbours(table.limit(0), "true").count() == 0
    assert vs.nearest_neighbours(table.limit(1), "true").count() == 0
