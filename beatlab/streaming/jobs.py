"""Streaming jobs: ingestion of landing beat files, daily on-time class counts with a late-beat
side table, running accuracy of scoring rows, and live learning curves.

Each job reads files matching ``<root>/<table>*.parquet`` as they land. Ingestion keeps a log of the
latest deliveries (see :mod:`beatlab.streaming.log`); counts, accuracy and curves keep the newest row
of each key as state and log only what changes (see :mod:`beatlab.streaming.tally`). Rerunning a job on
the same ``state`` folder resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.functions.columns import argmax, dataset_of, source_table_of, usable_logits
from beatlab.operators import history as H
from beatlab.plans.ingest import write_ingested
from beatlab.sources import beats as src
from beatlab.sources import store
from beatlab.sources.tables import HISTORY_SCHEMA, SCORE_SCHEMA
from beatlab.streaming import log as L
from beatlab.streaming import tally

# Longest delay between recording and arrival for a beat to count on time.
ON_TIME_HOURS = 48


def _pattern(root: str, table: str) -> str:
    """Files of the table: its name, alone or followed by - or . and a part."""
    return os.path.join(root, f"{{{table}.parquet,{table}-*.parquet,{table}.*.parquet}}")


def _tally(spark, root, table, read_schema, pages, item, place, value, value_schema, name, state, files_per_batch):
    """(tally of ``value`` over the newest row of each key, after all files present; the stream's folder)"""
    log, checkpoint = L.folders(spark, name, state)
    rows = L.file_stream(tally.state_session(spark), _pattern(root, table), read_schema, files_per_batch)
    changes = tally.changes(rows, pages, item, place, value)
    return tally.run(spark, changes, value_schema, log, checkpoint), log.rsplit("/", 1)[0]


def stream_ingest_beats(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingests beat files as they land. Each batch keeps the latest delivery of each line; the
    result keeps the latest across batches, validates it, and equals batch ingestion over all
    files. The merged table and the quarantine of invalid latest deliveries are stored as a new
    version under ``state``."""
    log, checkpoint = L.folders(spark, "stream-ingest", state)
    rows = L.file_stream(spark, _pattern(root, "ecg_beats"), src.BEAT_SCHEMA, files_per_batch)
    L.run_to_log(rows, src.latest_deliveries, log, checkpoint)
    deltas, folder = L.read_log(spark, log).drop("batch"), log.rsplit("/", 1)[0]
    checked = src.validated(deltas)
    accepted, _ = write_ingested(checked, store.version_folder(folder), src.validated(deltas, with_samples=False))
    return store.stored(src.accepted(checked), accepted)


def stream_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Rejected lines of a stream's log so far, each with the first rule its latest delivery breaks."""
    log, _ = L.folders(spark, "", state)
    return src.quarantine(L.read_log(spark, log).drop("batch"))


def utc_day(ts):
    """The UTC midnight starting the day of ``ts``, whatever the session time zone, in microseconds."""
    day = F.lit(86_400_000_000)
    return F.floor(F.unix_micros(ts) / day) * day


def _timed_value():
    """What a first delivery counts as: its day and class if valid and on time; itself if valid but late
    or undated; nothing if invalid. Times are in microseconds."""
    table = source_table_of(F.col("source_file"))
    dataset, label = dataset_of(table), F.col("label").cast("int").alias("label")
    recorded, received = F.unix_micros("recorded_at"), F.unix_micros("received_at")
    valid = src.reject_reason(dataset=dataset).isNull() & received.isNotNull()
    on_time = recorded.isNotNull() & (received - recorded <= ON_TIME_HOURS * 3_600_000_000)
    nothing = F.lit(None)

    def value(day, *own):
        names = ("source_file", "line_no", "recorded", "received")
        types = ("string", "bigint", "bigint", "bigint")
        own = own or (nothing,) * len(names)
        return F.struct(
            day.cast("bigint").alias("day"), dataset.alias("dataset"), label,
            *[c.cast(t).alias(n) for c, n, t in zip(own, names, types, strict=True)],
        )

    counted = value(utc_day(F.col("recorded_at")))
    late = value(nothing, F.col("source_file"), F.col("line_no"), recorded, received)
    return F.when(valid & on_time, counted).when(valid, late)


def _counts_and_late(spark, root, state, files_per_batch) -> tuple[DataFrame, DataFrame]:
    """Both tables of the daily counts, stored side by side as a new version under the stream's folder."""
    total, folder = _tally(
        spark, root, "ecg_beats", src.BEAT_SCHEMA,
        {"file": F.col("source_file"), "page": tally.page(F.col("line_no"))}, F.col("line_no"), [-F.unix_micros("received_at")], _timed_value(),
        "day bigint, dataset string, label int, source_file string, line_no bigint, recorded bigint, received bigint",
        "stream-counts", state, files_per_batch,
    )
    counts = total.where("day IS NOT NULL").select(F.timestamp_micros("day").alias("window_start"), "dataset", "label", "n")
    late = total.where("day IS NULL").select(
        "source_file", "line_no", "dataset", "label",
        F.timestamp_micros("recorded").alias("recorded_at"),
        F.timestamp_micros("received").alias("received_at"),
        ((F.col("received") - F.col("recorded")).cast("double") / 3.6e9).alias("delay_hours"),
    )
    version = store.version_folder(folder)
    tables = {"counts": counts, "late": late}
    for name, table in tables.items():
        store.write_table(table, f"{version}/{name}")
    return tuple(store.stored(table, f"{version}/{name}") for name, table in tables.items())


def stream_class_counts(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily on-time counts per dataset and class by recording day. A line counts once, on its first delivery, if that is valid and arrived
    within 48 hours of recording."""
    return _counts_and_late(spark, root, state, files_per_batch)[0]


def stream_late_beats(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Side table of the daily counts: valid first deliveries that arrived too late or undated."""
    return _counts_and_late(spark, root, state, files_per_batch)[1]


def stream_model_accuracy(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Accuracy per checkpoint and split as scoring rows arrive; a later rescoring replaces the
    earlier row of its beat. The result over all rows equals the batch accuracy report."""
    usable = F.col("label").isNotNull() & usable_logits(F.col("logits"), F.col("dataset"))
    right = (argmax(F.col("logits")) == F.col("label")).alias("right")
    total, _ = _tally(
        spark, root, "beat_scores", SCORE_SCHEMA,
        {"of": F.col("model"), "at": F.col("epoch"), "file": F.col("source_file"), "page": tally.page(F.col("line_no"))},
        F.col("line_no"),
        [F.unix_micros("scored_at"), F.col("score_id")],
        F.when(usable, F.struct("model", "epoch", "split", right)),
        "model string, epoch int, split string, right boolean",
        "stream-accuracy", state, files_per_batch,
    )
    counts = total.groupBy("model", "epoch", "split").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("right"), F.col("n")).otherwise(0)).alias("correct")
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("n"))


def stream_learning_curves(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Learning curves from training logs as they are written. Each (run, split, epoch, metric) has one
    live value; later attempts and later log times replace earlier ones."""
    metric = H.normalise_metric()
    live, _ = _tally(
        spark, root, "training_history", HISTORY_SCHEMA,
        {"run": F.col("run_id"), "part": F.col("split"), "at": F.col("epoch")},
        metric,
        [F.col("attempt"), F.unix_micros("logged_at"), F.col("log_id")],
        F.struct("run_id", "model", "split", "epoch", metric.alias("metric"), "value"),
        "run_id bigint, model string, split string, epoch int, metric string, value double",
        "stream-curves", state, files_per_batch,
    )
    return H.learning_curves(live)


# First delivery per line, validated, with its delay, as plain SQL.
FIRST_VALID_SQL = """
WITH first AS (
  SELECT * FROM ecg_beats
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), tagged AS (
  SELECT *, split_part(split_part(source_file, '.', 1), '_', 1) AS dataset FROM first
), valid AS (
  SELECT source_file, line_no, dataset, CAST(label AS INTEGER) AS label, recorded_at, received_at,
         (epoch_us(received_at) - epoch_us(recorded_at)) / 3.6e9 AS delay_hours
  FROM tagged
  WHERE dataset IN ('mitbih', 'ptbdb') AND samples IS NOT NULL AND len(samples) = 187
    AND len(list_filter(samples, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND label IS NOT NULL AND NOT isnan(label) AND NOT isinf(label) AND label = floor(label) AND label >= 0
    AND label < CASE dataset WHEN 'mitbih' THEN 5 ELSE 2 END
)
"""

STREAM_CLASS_COUNTS_SQL = FIRST_VALID_SQL + """
SELECT date_trunc('day', recorded_at) AS window_start, dataset, label, count(*) AS n
FROM valid WHERE recorded_at IS NOT NULL AND delay_hours <= 48
GROUP BY ALL
"""

STREAM_LATE_BEATS_SQL = FIRST_VALID_SQL + """
SELECT source_file, line_no, dataset, label, recorded_at, received_at, delay_hours
FROM valid WHERE recorded_at IS NULL OR delay_hours > 48
"""
