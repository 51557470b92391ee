"""Delivered beat rows: naming, latest delivery per file line, validation, ingestion and quarantine.

A delivered row is ``(source_file, line_no, samples, label, recorded_at, received_at)``. A file line
can arrive several times (a file read twice, or delivered again later); the latest delivery is the
live one. Validation assigns every line at most one reason, the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlab.functions.columns import (
    DATASET_CLASSES,
    SIGNAL_LENGTH,
    dataset_of,
    num_classes_of,
    source_table_of,
)

# Schema of delivered beat rows; read with it, never inferred.
BEAT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("samples", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Columns of the accepted signal table.
SIGNAL_COLUMNS = [
    "record_id",
    "source_file",
    "line_no",
    "source_table",
    "dataset",
    "split",
    "signal",
    "label",
    "recorded_at",
    "received_at",
]

# Validation rules in the order they are checked; a line reports the first one it breaks.
REJECT_REASONS = ["unknown_dataset", "null_samples", "wrong_length", "bad_sample", "null_label", "bad_label"]

_INF = float("inf")


def read_beats(spark: SparkSession, path: str) -> DataFrame:
    """Scans delivered beat rows with the fixed schema (no inference)."""
    return spark.read.schema(BEAT_SCHEMA).parquet(path)


def tag_source(beats: DataFrame) -> DataFrame:
    """Adds ``source_table`` and ``dataset`` derived from the file name, kept exactly as written."""
    return beats.withColumn("source_table", source_table_of(F.col("source_file"))).withColumn(
        "dataset", dataset_of(F.col("source_table"))
    )


def source_files(beats: DataFrame) -> DataFrame:
    """One row per delivered file: its source table, dataset and row count, repeats included.

    A single file may hold a large share of all rows; the count is combined map-side before the
    shuffle, so a hot file costs one partial row per input partition.
    """
    return tag_source(
        beats.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    ).select("source_file", "source_table", "dataset", "n_rows")


def _deliveries(beats: DataFrame, latest: bool) -> DataFrame:
    payload = F.struct("samples", "label", "recorded_at", "received_at")
    pick = F.max_by if latest else F.min_by
    one = beats.groupBy("source_file", "line_no").agg(pick(payload, F.col("received_at")).alias("r"))
    return one.select("source_file", "line_no", "r.*")


def latest_deliveries(beats: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): its latest delivery. Rows equal in file, line and
    ``received_at`` are copies, so any of them stands for all.

    The key is nearly unique, so the shuffle spreads evenly even when one file dominates, and the
    partial aggregate drops exact repeats before they are shuffled.
    """
    return _deliveries(beats, latest=True)


def _valid_label(label: Column, dataset: Column) -> Column:
    k = num_classes_of(dataset)
    return ~F.isnan(label) & (label >= 0) & (label < k) & (label == F.floor(label))


def _rules(dataset: Column | None = None) -> list[tuple[str, Column]]:
    """Validation rules of a delivery in the order they are checked: (reason, broken). A delivery that is
    not tagged yet needs its ``dataset``."""
    samples, label = F.col("samples"), F.col("label")
    dataset = F.col("dataset") if dataset is None else dataset
    bad_element = F.exists(samples, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(_INF)))
    return [
        ("unknown_dataset", ~dataset.isin(*DATASET_CLASSES)),
        ("null_samples", samples.isNull()),
        ("wrong_length", F.size(samples) != SIGNAL_LENGTH),
        ("bad_sample", bad_element),
        ("null_label", label.isNull()),
        ("bad_label", ~_valid_label(label, dataset)),
    ]


def reject_reason(dataset: Column | None = None) -> Column:
    """The first validation rule a delivery breaks, or null when it passes; ``dataset`` as in :func:`_rules`."""
    expr = None
    for name, broken in _rules(dataset):
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def reason_code() -> Column:
    """0 for a passing delivery, else 1 + the index in ``REJECT_REASONS`` of the first rule broken."""
    expr = None
    for i, (_, broken) in enumerate(_rules(), start=1):
        expr = F.when(broken, F.lit(i)) if expr is None else expr.when(broken, F.lit(i))
    return expr.otherwise(F.lit(0))


def reason_of_code(code: Column) -> Column:
    return F.when(code > 0, F.element_at(F.array(*[F.lit(r) for r in REJECT_REASONS]), code))


def validated(
    beats: DataFrame, with_samples: bool = True, latest: bool = True, measures: dict[str, Column] | None = None
) -> DataFrame:
    """Latest (or with ``latest=False``, first) delivery per line, tagged with source table and
    dataset and its reject ``reason`` (null for an accepted line).

    Without ``with_samples`` the verdict is computed on every delivered row first and only
    fixed-width columns are reduced per line (one ``max_by`` each, so hash aggregation applies):
    the signals never cross the network. Reports that need no signal use this form. ``measures`` adds
    numbers computed from each delivered row, such as its lowest sample.
    """
    measures = measures or {}
    if with_samples:
        tagged = tag_source(_deliveries(beats, latest))
        return tagged.withColumn("reason", reject_reason())
    checked = tag_source(beats)
    rows = checked.select(
        "source_file",
        "line_no",
        "received_at",
        "recorded_at",
        "label",
        F.when(F.col("samples").isNotNull(), F.size("samples")).cast("int").alias("n_samples"),
        reason_code().alias("_code"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    at = F.col("received_at")
    pick, edge = (F.max_by, F.max) if latest else (F.min_by, F.min)
    one = rows.groupBy("source_file", "line_no").agg(
        edge("received_at").alias("received_at"),
        pick("recorded_at", at).alias("recorded_at"),
        pick("label", at).alias("label"),
        pick("n_samples", at).alias("n_samples"),
        pick("_code", at).alias("_code"),
        *[pick(name, at).alias(name) for name in measures],
    )
    return tag_source(one).withColumn("reason", reason_of_code(F.col("_code"))).drop("_code")


def _split_of(table: Column) -> Column:
    return F.when(table == "mitbih_train", F.lit("train")).when(table == "mitbih_test", F.lit("test"))


def record_id(file_col: Column, line_col: Column) -> Column:
    """Stable 64-bit id of a file line: the first 64 bits of the MD5 of ``file:line`` as a signed
    integer. The same on every rerun and before and after a merge, and computable by any engine
    with MD5, so stored ids can be checked from outside Spark."""
    digest = F.md5(F.concat_ws(":", file_col, line_col.cast("string")))
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")


def accepted(checked: DataFrame, keep_samples: bool = False, measures=()) -> DataFrame:
    """Typed signal records of the lines that pass validation. ``keep_samples`` also keeps the
    delivered double-precision ``samples``, for reports that compare beats exactly. A validated
    frame without samples gives the records without ``signal``. ``measures`` names further columns to keep."""
    has_samples = "samples" in checked.columns
    extra = ["samples"] if keep_samples else []
    signal = [F.col("samples").cast("array<float>").alias("signal")] if has_samples else []
    return checked.where(F.col("reason").isNull()).select(
        record_id(F.col("source_file"), F.col("line_no")).alias("record_id"),
        "source_file",
        "line_no",
        "source_table",
        "dataset",
        _split_of(F.col("source_table")).alias("split"),
        *signal,
        F.col("label").cast("int").alias("label"),
        "recorded_at",
        "received_at",
        *extra,
        *measures,
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected lines with the first rule each one breaks."""
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file",
        "line_no",
        "reason",
        (
            F.col("n_samples")
            if "n_samples" in checked.columns
            else F.when(F.col("samples").isNotNull(), F.size("samples")).cast("int")
        ).alias("n_samples"),
        "label",
        "received_at",
    )


def ingest(beats: DataFrame, keep_samples: bool = False, with_signal: bool = True) -> DataFrame:
    """Accepted signal records, one per valid file line, taken from its latest delivery. Without
    ``with_signal`` the records carry everything but the signal, and no signal is shuffled."""
    return accepted(validated(beats, with_samples=with_signal or keep_samples), keep_samples)


def quarantine(beats: DataFrame) -> DataFrame:
    """Rejected file lines, each with the first rule its latest delivery breaks."""
    return quarantined(validated(beats, with_samples=False))


def training_beats(signals: DataFrame) -> DataFrame:
    """Training beats per dataset: mitbih's ``mitbih_train`` table; all of ptbdb, whose train split is
    drawn at random from the pooled files."""
    return signals.where(
        ((F.col("dataset") == "mitbih") & (F.col("source_table") == "mitbih_train"))
        | (F.col("dataset") == "ptbdb")
    )


def quality_by_file(beats: DataFrame) -> DataFrame:
    """Per delivered file: rows, lines, exact repeats, redelivered lines, accepted and rejected lines
    by reason, and the first and last arrival.

    Rows equal in (source_file, line_no, received_at) are copies, so whole-row repeats are counted
    as repeated arrival times of a line, without comparing signals. Counting aggregates per
    delivery, per line and per file follow each other, each combined map-side, so neither a file
    holding a large share of the rows nor a line delivered many times is a hot spot or builds a list.
    """
    rows = tag_source(beats).select("source_file", "line_no", "received_at", reason_code().alias("_code"))
    # Copies share (file, line, received_at); one row per delivery, then one per line.
    deliveries = rows.groupBy("source_file", "line_no", "received_at").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_code").alias("_code")
    )
    lines = deliveries.groupBy("source_file", "line_no").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_deliveries"),
        F.max_by("_code", F.col("received_at")).alias("_code"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    checked = lines.withColumn("reason", reason_of_code(F.col("_code")))

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    reason = F.col("reason")
    return checked.groupBy("source_file").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_rows") - F.col("_deliveries")).cast("bigint").alias("exact_repeats"),
        count(F.col("_deliveries") > 1).alias("redelivered_lines"),
        count(reason.isNull()).alias("accepted"),
        count(reason.isNotNull()).alias("rejected"),
        count(reason == "null_label").alias("null_label"),
        count(reason == "bad_label").alias("bad_label"),
        count(reason.isin("null_samples", "wrong_length", "bad_sample")).alias("bad_samples"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
