"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept. The filtering stages return the columns
of `documents`; the last returns one row for each piece of a packed sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatlab.llm import language, near_duplicates, packing, toxicity
from beatlab.llm.saving import saved


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents whose verdict, in columns that ``judge`` adds, meets the condition. Columns of the
    documents travel under other names, so the verdict replaces none of them."""
    own = ["text" if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*own)).where(condition).select(own).toDF(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity network, trained on the folder's labels, takes for toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _kept(docs, lambda rows: toxicity.score_toxicity(rows, model), "predicted = 0")


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language is too close a call."""
    dictionaries = language.language_dictionaries(docs.select("text", "lang"))
    return _kept(docs, lambda rows: language.identify_languages(rows, dictionaries), "not rejected")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all remaining documents into training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of the folder, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
