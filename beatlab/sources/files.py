"""Headerless beat CSV files and the stored tables a preparation run produces: scanning with an
explicit schema, naming and packing columns, partitioned table writes and reads, and class weights.

A beat CSV line is its samples followed by its label, all numbers, no header. The wide form names
them ``feat_c0 .. feat_c{L-1}, label``; the packed form holds one ``signal`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlab.sources import store

PARTITIONS = ("dataset", "split", "variant")


def csv_width(spark: SparkSession, paths) -> int:
    """Number of fields on the first line of the first file."""
    first = spark.read.text(paths).limit(1).collect()
    if not first:
        raise ValueError("no lines to infer the width from")
    return len(first[0].value.split(","))


def read_signal_csv(spark: SparkSession, paths, length: int | None = None) -> DataFrame:
    """Scans headerless numeric CSV with an explicit all-double schema ``_c0 .. _c{L}`` (L samples,
    then the label). ``length`` is the number of samples; when absent it is read from the first
    line. Malformed lines fail the scan instead of being silently dropped."""
    width = (length + 1) if length is not None else csv_width(spark, paths)
    schema = T.StructType([T.StructField(f"_c{i}", T.DoubleType()) for i in range(width)])
    return spark.read.schema(schema).option("mode", "FAILFAST").csv(paths)


def read_beat_lines(spark: SparkSession, paths) -> DataFrame:
    """Every line of headerless beat files as delivered: source_file, line, samples and label.

    Lines may differ in length, so each is split on its own: all fields but the last are samples. An
    empty field, or one that is no number, is null.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
    fields = F.transform(F.split("line", ",", -1), lambda field: field.try_cast("double"))
    split = lines.withColumn("fields", fields)
    samples = F.slice("fields", F.lit(1), F.size("fields") - 1)
    beat = F.struct(samples.alias("samples"), F.element_at("fields", -1).alias("label"))
    # Filters are not moved below a generated row, where each of their conditions would parse the line again.
    return split.select("source_file", "line", F.inline(F.array(beat)))


def name_columns(df: DataFrame, prefix: str = "feat", skip: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The last positional column becomes ``label``; the others become ``<prefix>_c<i>``, in one
    projection. Columns in ``skip`` keep their names."""
    cols = [c for c in df.columns if c not in skip]
    names = [f"{prefix}_{c.lstrip('_')}" for c in cols[:-1]] + ["label"]
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)], *[c for c in df.columns if c in skip])


def _feature_order(df: DataFrame, prefix: str) -> list[str]:
    cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(cols, key=lambda c: int(c[len(prefix):]))


def pack_signal(df: DataFrame, prefix: str = "feat_c", out: str = "signal") -> DataFrame:
    """Feature columns in numeric order (``feat_c10`` after ``feat_c9``) become one float array; the
    label becomes an integer, and a label that is not integral is an error. A wide row of many columns is packed early so that later stages keep
    whole-stage code generation."""
    cols = _feature_order(df, prefix)
    rest = [c for c in df.columns if c not in cols and c != "label"]
    label = F.col("label")
    whole = F.when(label.isNull() | (label == F.floor(label)), label.cast("int"))
    whole = whole.otherwise(F.raise_error(F.concat(F.lit("label is not an integer: "), label.cast("string"))))
    return df.select(*rest, F.array(*cols).cast("array<float>").alias(out), whole.alias("label"))


def unpack_signal(df: DataFrame, length: int, signal: str = "signal", prefix: str = "feat_c") -> DataFrame:
    """The inverse of :func:`pack_signal`: one column per sample."""
    rest = [c for c in df.columns if c != signal]
    return df.select(*rest, *[F.col(signal)[i].alias(f"{prefix}{i}") for i in range(length)])


def write_tables(df: DataFrame, root: str, partition_by=PARTITIONS) -> None:
    """Writes one Parquet table partitioned by dataset, split and variant, to a new path."""
    store.write_table(df, root, partition_by=partition_by)


def read_tables(
    spark: SparkSession, root: str, dataset: str | None = None, split: str | None = None, variant: str | None = None
) -> DataFrame:
    """Reads prepared rows, pruned to the requested partitions before any file is opened. Asking for a
    table that was not stored is an error."""
    df = spark.read.parquet(root)
    asked = {name: value for name, value in (("dataset", dataset), ("split", split), ("variant", variant)) if value is not None}
    for name, value in asked.items():
        df = df.where(F.col(name) == value)
    if asked and df.isEmpty():
        raise KeyError(f"no prepared table {asked} in {root}")
    return df


def save_class_weights(weights: DataFrame, path: str) -> None:
    """Stores (dataset, label, n, weight) rows, one per class."""
    store.write_table(weights.select("dataset", "label", "n", "weight"), path, partition_by=("dataset",))


def load_class_weights(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return (df if dataset is None else df.where(F.col("dataset") == dataset)).select("dataset", "label", "n", "weight")
