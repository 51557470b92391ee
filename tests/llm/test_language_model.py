"""Token counts and base scores equal a plain count; the model predicts held-out text better than the base."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from beatlab.llm import language_model as lm


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def test_counts_and_base_scores(spark):
    # Texts made up for the test.
    rows = [(i, f"the cat Saw {'a' * (i % 7)} dog {i % 5}", i % 3 > 0) for i in range(60)] + [(100, None, True), (101, "", None), (None, "the cat", False), (5, "the the", True)]
    out = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)).collect()
    counts = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    n = sum(counts.values())
    want = sorted((i or 0, len(t := tokens(text)), sum(counts[x] > 0 for x in t), n, round(sum(math.log10((counts[x] + 1) / (n + len(counts) + 1)) for x in t), 6)) for i, text, _ in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in out) == want
    assert all(r.score < 0 for r in out)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    words = np.repeat(np.arange(1, 41, dtype=np.uint64), 2)
    contexts = np.tile(np.array([0, 255], np.uint64), 40)
    counts = rng.integers(1, 300, 80)
    counts[::7] = 1
    model = lm.Bucket(0, *lm.word_pairs(words, counts))

    def tables(context: int) -> int:
        every = np.ones(80, np.int64)
        every[counts > 1] = model.tables
        return every[contexts == context].sum()

    for number in range(1, lm.SWEEPS + 1):
        totals = np.where(contexts == 0, tables(0), tables(255))[counts > 1]
        model.sweep(number, totals, model.sums(), 40)
    for context in (0, 7, 255):
        asked = np.arange(1, 42, dtype=np.uint64)  # all known words and an unknown one
        customers = np.full(41, counts[contexts == context].sum())
        sweeps = [(model, model.sums(), np.full(41, tables(context)))]
        chances, _ = lm.probabilities((words, contexts, counts), sweeps, 40, customers, asked, np.full(41, context, np.uint64))
        assert chances.sum() == pytest.approx(1, abs=1e-9)


def test_rare_words_are_contexts_too(spark):
    """Each of 600 equally frequent words is always followed by the same word, which the model learns for all of them."""
    # Texts made up for the test.
    rows = [(i, f"a{i % 600} b{i % 600}", True) for i in range(6000)]
    asked = [(10_000 + i, f"a{i} b{(i + shift) % 600}", False) for i in range(600) for shift in (0, 1)]
    out = lm.score_texts(spark.createDataFrame(rows + asked, "doc_id long, text string, learn boolean")).where("not learn").collect()
    scores: dict[int, list[float]] = {}
    for r in out:
        scores.setdefault(r.doc_id, []).append(r.score)
    assert len(scores) == 600
    assert all(max(pair) - min(pair) > 1 for pair in scores.values())


def test_better_than_the_base(spark, data_root):
    scores = lm.document_scores(spark, os.path.join(data_root, "sf0.01"))
    held_out = lm.perplexity(scores).where("held_out").first()
    assert held_out.perplexity < held_out.base_perplexity


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    assert lm.score_texts(docs).first().n_known == 0
    assert lm.score_texts(docs.limit(0)).count() == 0
