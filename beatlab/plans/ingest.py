"""Ingestion jobs: validate delivered beats into an accepted signal table and a quarantine table,
and merge later deliveries into an existing table.

Tables are written copy-on-write: every write goes to a new folder, so a reader never sees a
half-written table and an interrupted run leaves the previous version intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.plans.reports import CHECKED_BEATS_SQL
from beatlab.sources import beats as src
from beatlab.sources import store
from beatlab.sources.files import read_beat_lines
from beatlab.sources.tables import load

# Default split point between the base table and the later delivery batch.
UPSERT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def write_ingested(checked: DataFrame, out: str, rejected: DataFrame | None = None) -> tuple[str, str]:
    """Writes accepted lines to ``out/accepted`` (partitioned by dataset) and rejected lines to
    ``out/quarantine`` (partitioned by reason). ``rejected``, when given, is a signal-free
    validation of the same deliveries used for the quarantine, so the signal-carrying table is
    neither persisted nor shuffled twice."""
    accepted, quarantine = out.rstrip("/") + "/accepted", out.rstrip("/") + "/quarantine"
    store.write_table(src.accepted(checked), accepted, partition_by=("dataset",))
    store.write_table(src.quarantined(checked if rejected is None else rejected), quarantine, partition_by=("reason",))
    return accepted, quarantine


def ingest_beats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validates every delivered line's latest delivery, writes the accepted signal table
    partitioned by dataset and the quarantine beside it, and returns the accepted table as stored.
    ``record_id`` is a hash of (source_file, line_no), so reruns reproduce it."""
    return _ingest(spark, root, out)[0].select(*src.SIGNAL_COLUMNS)


def quarantine_beats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected file lines with the first validation rule each breaks, as stored beside the accepted
    table by the same ingestion."""
    return _ingest(spark, root, out)[1]


def _ingest(spark: SparkSession, root: str, out: str | None) -> tuple[DataFrame, DataFrame]:
    beats = load(spark, root, "ecg_beats")
    checked, narrow = src.validated(beats), src.validated(beats, with_samples=False)
    accepted, quarantine = write_ingested(checked, out or store.fresh_folder(spark, "ingest"), narrow)
    return store.stored(src.accepted(checked), accepted), store.stored(src.quarantined(narrow), quarantine)


def import_csv_beats(spark: SparkSession, paths, out: str | None = None) -> DataFrame:
    """Reads headerless CSV beat files into typed signal tables, one per source table.

    A file's name starts with its source table and a dot. A line is valid as in :func:`ingest_beats`;
    others are set aside whole, with the first rule they break, and never cut, padded or rounded. Equal
    lines stay separate rows. Writes ``accepted`` and ``quarantine`` under ``out`` and returns the
    accepted rows as stored.
    """
    out = (out or store.fresh_folder(spark, "csv-beats")).rstrip("/")
    tagged = src.tag_source(read_beat_lines(spark, paths))
    checked = tagged.withColumn("reason", src.reject_reason())
    signals = checked.where("reason is null").select(
        "source_table", "dataset", F.col("samples").cast("array<float>").alias("signal"), F.col("label").cast("int").alias("label")
    )
    store.write_table(signals, out + "/accepted", partition_by=("source_table",))
    store.write_table(checked.where("reason is not null").select("source_file", "line", "reason"), out + "/quarantine", partition_by=("reason",))
    return store.stored(signals, out + "/accepted")


# ---------------------------------------------------------------------------------------------
# Merging later deliveries

def merge_deliveries(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges a batch of delivered rows into the current validated table (one latest delivery per
    line, with its ``reason``). Per line the later delivery wins; a tie keeps the batch row, which
    equals the current one when a batch is applied twice. Validation applies to the winner, so an
    invalid later delivery moves its line to quarantine.

    One shuffle keyed by (source_file, line_no) over the current table and the batch.
    """
    incoming = src.validated(batch).withColumn("_from_batch", F.lit(1))
    base = current.withColumn("_from_batch", F.lit(0))
    both = base.unionByName(incoming)
    payload = F.struct(*[c for c in both.columns if c not in ("source_file", "line_no")])
    order = F.struct("received_at", "_from_batch")
    merged = both.groupBy("source_file", "line_no").agg(F.max_by(payload, order).alias("r"))
    return merged.select("source_file", "line_no", "r.*").drop("_from_batch")


def upsert_beats(
    spark: SparkSession, root: str, cutoff: dt.datetime = UPSERT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Builds the signal table from deliveries received before ``cutoff``, then merges the later
    deliveries into it; returns the merged accepted table (equal to ingesting everything at once).
    Each version of the validated table is written to its own folder."""
    beats = load(spark, root, "ecg_beats")
    out = out or store.fresh_folder(spark, "upsert")
    base_rows = beats.where(F.col("received_at") < F.lit(cutoff))
    batch_rows = beats.where(F.col("received_at") >= F.lit(cutoff))
    store.write_table(src.validated(base_rows), out + "/v0")
    merged = merge_deliveries(spark.read.parquet(out + "/v0"), batch_rows)
    store.write_table(merged, out + "/v1")
    v1 = spark.read.parquet(out + "/v1")
    write_ingested(v1, out + "/tables")
    return spark.read.parquet(out + "/tables/accepted").select(*src.SIGNAL_COLUMNS)


# The accepted signal table as plain SQL; record_id is the signed first 64 bits of md5(file:line).
INGEST_BEATS_SQL = CHECKED_BEATS_SQL + """
, ids AS (
  SELECT *, CAST(('0x' || substr(md5(source_file || ':' || CAST(line_no AS VARCHAR)), 1, 16)) AS UBIGINT) AS u
  FROM valid
)
SELECT CAST(CASE WHEN u >= 9223372036854775808::UBIGINT THEN CAST(u AS HUGEINT) - 18446744073709551616::HUGEINT
                 ELSE CAST(u AS HUGEINT) END AS BIGINT) AS record_id,
       source_file, line_no, source_table, dataset,
       CASE source_table WHEN 'mitbih_train' THEN 'train' WHEN 'mitbih_test' THEN 'test' END AS split,
       CAST(samples AS FLOAT[]) AS signal, label, recorded_at, received_at
FROM ids
"""

QUARANTINE_BEATS_SQL = CHECKED_BEATS_SQL + """
SELECT source_file, line_no, reason, CAST(len(samples) AS INTEGER) AS n_samples, label, received_at
FROM checked WHERE reason IS NOT NULL
"""
