"""The model registry: all trained models in one table, by name and epoch.

Fitting jobs save their tensors here and scoring jobs load them. The table holds each model once: saving
a model again replaces it. Models with a broken tensor are set aside in a second table, with the reason.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.sources import store

MODEL_SCHEMA = "model string, epoch int, tensor string, shape array<int>, values array<double>"
HISTORY_SCHEMA = "model string, split string, epoch int, metric string, value double"
_KEY = ["model", "epoch"]


def shared_registry(spark: SparkSession) -> str:
    """The registry that jobs of this session share unless they are given another."""
    return f"{store.shared_root(spark)}/model-registry"


def tensor_rows(spark: SparkSession, model: str, epoch: int, tensors: Mapping[str, np.ndarray]) -> DataFrame:
    """Named tensors of one model as rows of a model table."""
    rows = [(model, int(epoch), name, list(np.shape(v)) or [1], np.ravel(v).astype(float).tolist()) for name, v in tensors.items()]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def fault_of_tensor():
    """Why a tensor cannot be used; null for a sound one."""
    expected = F.aggregate("shape", F.lit(1).cast("long"), lambda n, d: n * d)
    broken = F.exists("values", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        F.when(F.col("values").isNull() | expected.isNull(), "no values or shape")
        .when(F.size("values") != expected, "values do not fill the shape")
        .when(broken, "a value is null or not finite")
    )


def save_models(tensors: DataFrame, path: str) -> None:
    """Saves all models of a table of tensors. Each replaces the one of its name and epoch; others stay.
    A model with a broken tensor is set aside whole, and does not replace a sound one."""
    spark = tensors.sparkSession
    checked = tensors.select("model", "epoch", "tensor", "shape", "values", fault_of_tensor().alias("reason"))
    faults = checked.where("reason is not null").select("model", "epoch", "tensor", "reason")
    sound = checked.drop("reason").join(faults.select(_KEY).distinct(), _KEY, "left_anti")
    kept = store.current_table(spark, f"{path}/models", MODEL_SCHEMA).join(sound.select(_KEY).distinct(), _KEY, "left_anti")
    store.replace_table(kept.unionByName(sound).repartition("model"), f"{path}/models", partition_by=("model",))
    if not faults.isEmpty():
        store.write_table(faults, store.version_folder(f"{path}/set-aside"))


def save_model(spark: SparkSession, tensors: Mapping[str, np.ndarray], model: str, epoch: int, path: str) -> None:
    """Saves the named tensors of one model."""
    save_models(tensor_rows(spark, model, epoch, tensors), path)


def save_fit(models: DataFrame, history: list[tuple], path: str | None = None) -> None:
    """Saves what a fitting job gives: its models, and for each the metrics of every epoch, which are added to
    the registry's history. Without ``path``, into the session's shared registry."""
    path = path or shared_registry(models.sparkSession)
    save_models(models, path)
    rows = models.sparkSession.createDataFrame(history, HISTORY_SCHEMA)
    rows.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{path}/history")


def list_models(spark: SparkSession, path: str) -> DataFrame:
    """What can be loaded: number of tensors and parameters of each model, and whether it is the one that
    its name alone stands for."""
    models = store.current_table(spark, f"{path}/models", MODEL_SCHEMA).groupBy(_KEY).agg(
        F.count("*").cast("int").alias("n_tensors"), F.sum(F.size("values")).alias("n_parameters")
    )
    newest = models.groupBy("model").agg(F.max("epoch").alias("newest"))
    return models.join(newest, "model").select(*_KEY, "n_tensors", "n_parameters", (F.col("epoch") == F.col("newest")).alias("latest"))


def tensors_of(rows: DataFrame) -> dict[tuple[str, int], dict[str, np.ndarray]]:
    """Tensors of each (model, epoch) in a table of tensors, in their shapes; bounded by the models' sizes."""
    table = rows.select("model", "epoch", "tensor", "shape", "values").toArrow()
    out: dict[tuple[str, int], dict[str, np.ndarray]] = {}
    for model, epoch, tensor, shape, values in zip(*table.columns, strict=True):
        array = values.values.to_numpy(zero_copy_only=False).reshape(shape.as_py())
        out.setdefault((model.as_py(), epoch.as_py()), {})[tensor.as_py()] = array
    return out


def load_model(spark: SparkSession, path: str, model: str, epoch: int | None = None) -> dict[str, np.ndarray]:
    """Named tensors of a model, of its highest epoch unless given. A model that was never saved is an error."""
    found = tensors_of(store.current_table(spark, f"{path}/models", MODEL_SCHEMA).where(F.col("model") == model))
    epochs = [e for _, e in found]
    if (max(epochs, default=None) if epoch is None else epoch) not in epochs:
        raise KeyError(f"no model {model!r}" + (f" at epoch {epoch}" if epoch is not None else "") + f" in {path}; saved epochs: {sorted(epochs)}")
    return found[model, max(epochs) if epoch is None else epoch]
