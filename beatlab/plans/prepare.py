"""The preparation job: delivered beat rows → prepared train/test tables (full and reduced),
class weights, a quarantine of rejected lines and a summary.

Output layout under ``out``:

- ``attempt-<id>/signals``     one Parquet table partitioned by dataset, split and variant
- ``attempt-<id>/weights``     class weights per dataset from its train split
- ``attempt-<id>/quarantine``  rejected lines with their reason
- ``_manifest``                written last; names the completed attempt and its summary

A run whose manifest exists returns the stored summary without recomputing. A run stopped before
its manifest leaves only an unreferenced attempt folder; the next run starts a fresh attempt, so
no partial or duplicate rows are ever visible through the manifest.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.functions.columns import SIGNAL_LENGTH
from beatlab.operators import sampling as smp
from beatlab.operators import tables as ops
from beatlab.sources import beats as src
from beatlab.sources import files, store
from beatlab.sources.tables import load, table_path

SUMMARY_DDL = "dataset string, split string, variant string, num_records bigint, num_classes int"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def prepared_tables(valid: DataFrame, seed: int = 42) -> DataFrame:
    """All prepared rows with ``split`` and ``variant``: mitbih train/test as delivered, each also
    reduced to ``min(n_c, cap)`` random beats per class; ptbdb pooled and split 80/20 at random."""
    mitbih = valid.where(F.col("source_table").isin("mitbih_train", "mitbih_test"))
    full = mitbih.withColumn("variant", F.lit("full"))
    caps = ops.downsample_cap(mitbih, by=("split",)).select("split", "cap")
    reduced = smp.downsample_classes(mitbih, caps, seed, by=("split",)).withColumn("variant", F.lit("reduced"))
    ptbdb = smp.random_split(ops.ptbdb_pool(valid).drop("split"), {"train": 0.8, "test": 0.2}, seed)
    ptbdb = ptbdb.withColumn("variant", F.lit("full"))
    cols = src.SIGNAL_COLUMNS + ["variant"]
    return full.select(*cols).unionByName(reduced.select(*cols)).unionByName(ptbdb.select(*cols))


def store_valid(spark: SparkSession, valid: DataFrame, path: str) -> DataFrame:
    """Writes the valid beats of this attempt and reads them back, cutting the lineage."""
    store.write_table(valid, path)
    return spark.read.parquet(path)


def summary(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("dataset", "split", "variant").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.size(F.collect_set("label")).cast("int").alias("num_classes"),
    )


def run_preparation(spark: SparkSession, root: str, out: str, seed: int = 42) -> DataFrame:
    """Runs the preparation job into ``out`` unless its manifest shows it finished; returns the
    summary of the prepared tables."""
    manifest = out.rstrip("/") + "/_manifest"
    if _exists(spark, manifest + "/_SUCCESS"):
        return spark.read.schema(SUMMARY_DDL + ", attempt string").json(manifest).drop("attempt")
    source = table_path(root, "ecg_beats")
    if not _exists(spark, source):
        raise FileNotFoundError(f"input table missing: {source}")

    attempt = f"{out.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    beats = load(spark, root, "ecg_beats")
    # The quarantine comes from the signal-free validation: same rules, same latest delivery.
    store.write_table(
        src.quarantined(src.validated(beats, with_samples=False)), attempt + "/quarantine", partition_by=("reason",)
    )
    # Valid beats are materialised once: the reduced variant ranks and counts them several times.
    valid = store_valid(spark, src.accepted(src.validated(beats)), attempt + "/_valid")
    store.write_table(prepared_tables(valid, seed), attempt + "/signals", partition_by=("dataset", "split", "variant"))

    stored = spark.read.parquet(attempt + "/signals")
    train = stored.where((F.col("split") == "train") & (F.col("variant") == "full"))
    store.write_table(ops.class_weights(train), attempt + "/weights", partition_by=("dataset",))
    result = summary(stored)
    result.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("overwrite").json(manifest)
    return spark.read.schema(SUMMARY_DDL + ", attempt string").json(manifest).drop("attempt")


def prepare_datasets(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Whole preparation job into a fresh folder of the shared root (or ``out``)."""
    return run_preparation(spark, root, out or store.fresh_folder(spark, "prepared"), seed)


def load_prepared_tables(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Writes the prepared tables with one column a sample, as training reads them, and loads each back by
    dataset, split and variant, its samples packed into one signal. Returns the rows as loaded."""
    out = out or store.fresh_folder(spark, "prepared-wide")
    valid = store_valid(spark, src.ingest(load(spark, root, "ecg_beats")), store.fresh_folder(spark, "valid-beats"))
    rows = prepared_tables(valid, seed).select(*files.PARTITIONS, "signal", "label")
    files.write_tables(files.unpack_signal(rows, SIGNAL_LENGTH), out)
    names = spark.read.parquet(out).select(*files.PARTITIONS).distinct().collect()
    tables = [files.pack_signal(files.read_tables(spark, out, *name)) for name in names]
    empty = spark.createDataFrame([], "dataset string, split string, variant string, signal array<float>, label int")
    return reduce(DataFrame.unionByName, tables, empty)
