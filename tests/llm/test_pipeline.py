"""The corpus pipeline keeps clean documents and its stages' decisions take effect."""

from __future__ import annotations

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    before = docs.count()
    left = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, sf_small))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = docs.count()
    assert before > left["toxicity"] > left["language"] > left["near_duplicates"] > 0.75 * before
    assert docs.select("doc_id").distinct().count() == docs.count()
    packed = pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_and_empty_tables(spark, sf_small):
    odd = spark.createDataFrame([(1, None, None), (None, "a b", "en"), (2, "", "en"), (3, "12 34", None)], "doc_id long, text string, lang string")
    for docs in (odd, odd.limit(0)):
        for _, stage in pipeline.STAGES:
            kept = stage(spark, docs, sf_small)
            if stage is not pipeline.packed:
                assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} <= {r.doc_id for r in docs.collect()}
            else:
                assert (kept.count() > 0) == (docs.count() > 0)


def test_columns_of_the_documents_stay_as_they_are(spark, sf_small):
    # Texts made up for the test; one of them repeats.
    texts = ["The garden is quiet in the early morning and the birds begin to sing."] * 2 + ["We walked along the river until the bridge came into view. " * 400]
    rows = [(i, text, 7.0, "theirs", "kept", "en") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, rejected string, lang_pred string, lang string")
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, sf_small))
        assert {(r.score, r.rejected, r.lang_pred, r.lang) for r in docs.collect()} == {(7.0, "theirs", "kept", "en")}
    assert docs.columns == ["doc_id", "text", "score", "rejected", "lang_pred", "lang"]
