"""Held-out accuracy of the toxicity network, its gradients, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from beatlab.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.85
    assert rates[0] < 0.02


def test_gradients_equal_differences():
    texts = pa.array(["one two three four five " * 9, "six", "Two six seven"])
    reading = toxicity.read_texts(texts, np.sort(toxicity.hash_words(texts, toxicity.PUNCTUATION).hashes[:3]))
    network = toxicity.Network(3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    which, labels = np.arange(len(reading.firsts)), np.array([1, 1, 0, 1])[: len(reading.firsts)]

    def loss() -> float:
        tokens, there = reading.window(which)
        inputs = network.gates(network.embed(reading))[tokens.T]
        h = 3 * toxicity.STATES
        both = [network.states(inputs[:, :, :h], there.T, "forward"), network.states(inputs[:, :, h:], there.T, "backward")]
        logits = network.pool(np.concatenate(both, axis=2), there.T)[2]
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    found = network.gradients(reading, which, labels)
    rng = np.random.default_rng(0)
    for name, values in network.p.items():
        used = np.argwhere(np.abs(found[name]) > 1e-4)
        for at in map(tuple, used[rng.permutation(len(used))[:4]]):
            kept = values[at]
            values[at] = kept + 1e-2
            above = loss()
            values[at] = kept - 1e-2
            slope = (above - loss()) / 2e-2
            values[at] = kept
            assert abs(slope - found[name][at]) < 1e-3 + 0.05 * abs(slope), name


def test_odd_texts(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "?!", "x"), (None, "you idiot " * 20, "x")], "doc_id long, text string, score string")
    texts = ["you idiot"] * 10 + ["good day"] * 10
    model = toxicity.fit(texts, np.array([1] * 10 + [0] * 10))
    out = {r.doc_id: (r.score > 0, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()}
    assert out == {1: (False, 0), 2: (False, 0), 3: (False, 0), None: (True, 1)}
    assert toxicity.fit(texts[:5], np.ones(5)) is None
    assert toxicity.fit_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
