"""Sampling and splitting jobs over valid beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.operators import sampling as smp
from beatlab.operators import tables as ops
from beatlab.sources import beats as src
from beatlab.sources import store
from beatlab.sources.tables import load


def _valid(spark: SparkSession, root: str, signal: bool = False) -> DataFrame:
    return src.ingest(load(spark, root, "ecg_beats"), with_signal=signal)


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Pooled ptbdb beats split 80/20 by an independent draw per beat."""
    pool = ops.ptbdb_pool(_valid(spark, root))
    return smp.random_split(pool, {"train": 0.8, "test": 0.2}, seed).select("source_file", "line_no", "label", "split")


def stratified_split(spark: SparkSession, root: str, dataset: str = "ptbdb", seed: int = 42) -> DataFrame:
    """A dataset's beats split within each class with exact per-class test sizes."""
    beats = _valid(spark, root).where(F.col("dataset") == dataset)
    return smp.stratified_split(beats, {"train": 0.8, "test": 0.2}, seed).select(
        "source_file", "line_no", "label", "split"
    )


def train_valid_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """An exact 20% validation hold-out of the mitbih training beats."""
    train = _valid(spark, root).where(F.col("source_table") == "mitbih_train")
    return smp.train_valid_split(train, 0.2, seed).select("source_file", "line_no", "label", "split")


def downsample_classes(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """The reduced variant: at most cap random beats per class of each mitbih source table, written
    partitioned by source table (under ``out`` or a fresh folder of the shared root)."""
    valid = _valid(spark, root, signal=True).where(F.col("source_table").isin("mitbih_train", "mitbih_test"))
    caps = ops.downsample_cap(valid).select("source_table", "cap")
    out = out or store.fresh_folder(spark, "reduced")
    reduced = smp.downsample_classes(valid, caps, seed)
    store.write_table(reduced, out, partition_by=("source_table",))
    return store.stored(reduced, out).select("source_file", "line_no", "source_table", "label")


def assign_batches(spark: SparkSession, root: str, epochs: int = 3, seed: int = 42) -> DataFrame:
    """Per-epoch random mini-batches of 16 over the mitbih training beats."""
    train = _valid(spark, root).where(F.col("source_table") == "mitbih_train")
    return smp.assign_batches(train, epochs, 16, seed).select("source_file", "line_no", "epoch", "batch_id")


def sample_batch(spark: SparkSession, root: str, table: str = "mitbih_train", seed: int = 42) -> DataFrame:
    """One random batch of 16 beats of a source table, for inspection. The beats are drawn without their
    signals; only the deliveries of those drawn are then read whole."""
    drawn = smp.sample_batch(_valid(spark, root).where(F.col("source_table") == table), 16, seed)
    keys = F.broadcast(drawn.select("source_file", "line_no"))
    beats = load(spark, root, "ecg_beats").join(keys, ["source_file", "line_no"], "left_semi")
    return src.ingest(beats).select("source_file", "line_no", "signal", "label")
