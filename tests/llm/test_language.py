"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from beatlab.llm import language


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, rejected, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97
    assert rejected < 0.03
    assert least >= 0 and most <= 1


def test_odd_texts(spark):
    # Texts made up for the test.
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("die Katze und der Hund", "de"), (None, "en"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 -- 3", 5), (5, "½ ²", 5), (6, "①②", 5), (4, "the dog and the cat " * 3, 5)], "doc_id long, text string, score int")
    dictionaries = language.language_dictionaries(labelled)
    out = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify_languages(docs, dictionaries).collect()}
    assert out == {1: ("und", True), 2: ("und", True), 3: ("und", True), 5: ("und", True), 6: ("und", True), 4: ("en", False)}
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), dictionaries).count() == 0


def test_copies_do_not_fill_a_dictionary(spark):
    # Texts made up for the test, each with more copies than a dictionary takes texts.
    texts = ["the cat and the dog", "a bird on the roof", "rain in the morning", "bread and butter"]
    labelled = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").crossJoin(spark.range(language.TEXTS_PER_LANGUAGE + 1))
    assert sorted(language.language_dictionaries(labelled)["en"].decode().split("\n")) == sorted(texts)
