"""Loaders for the stored tables of a folder: delivered beats, scoring rows, training logs, model
tensors and the class dictionary. Each table is one Parquet dataset named ``<table>.parquet`` and
is read with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from beatlab.sources.beats import BEAT_SCHEMA

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        *[f for f in SCORE_SCHEMA if f.name not in ("score_id", "logits", "scored_at")],
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

TENSOR_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

CLASS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

EMBEDDING_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "ecg_beats": BEAT_SCHEMA,
    "beat_scores": SCORE_SCHEMA,
    "beat_features": FEATURE_SCHEMA,
    "training_history": HISTORY_SCHEMA,
    "model_tensors": TENSOR_SCHEMA,
    "network_tensors": TENSOR_SCHEMA,
    "class_labels": CLASS_SCHEMA,
    "embeddings": EMBEDDING_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from folder ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
