"""Jobs over delivered beats: each reads the tables of a folder and returns one report.

The ``*_SQL`` constants state the same results in plain SQL over the stored tables, as an
independent statement of what each job computes; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.operators import tables as ops
from beatlab.sources import beats as src
from beatlab.sources import files, store
from beatlab.sources.tables import load


def _valid(spark: SparkSession, root: str, keep_samples: bool = False, signal: bool = False) -> DataFrame:
    """Valid beats; signals are carried only when a report needs them."""
    return src.ingest(load(spark, root, "ecg_beats"), keep_samples, with_signal=signal)


def _measured(spark: SparkSession, root: str, **measures) -> DataFrame:
    """Valid beats with numbers computed from their samples; the samples themselves are not shuffled."""
    checked = src.validated(load(spark, root, "ecg_beats"), with_samples=False, measures=measures)
    return src.accepted(checked, measures=measures)


# Latest delivery per file line, tagged and checked, as plain SQL.
CHECKED_BEATS_SQL = """
WITH latest AS (
  SELECT * FROM ecg_beats
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at DESC) = 1
), tagged AS (
  SELECT *, split_part(source_file, '.', 1) AS source_table,
         split_part(split_part(source_file, '.', 1), '_', 1) AS dataset
  FROM latest
), checked AS (
  SELECT *,
    CASE
      WHEN dataset NOT IN ('mitbih', 'ptbdb') THEN 'unknown_dataset'
      WHEN samples IS NULL THEN 'null_samples'
      WHEN len(samples) <> 187 THEN 'wrong_length'
      WHEN len(list_filter(samples, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_sample'
      WHEN label IS NULL THEN 'null_label'
      WHEN isnan(label) OR isinf(label) OR label <> floor(label) OR label < 0
           OR label >= (CASE dataset WHEN 'mitbih' THEN 5 ELSE 2 END) THEN 'bad_label'
    END AS reason
  FROM tagged
), valid AS (
  SELECT source_file, line_no, source_table, dataset, samples, CAST(label AS INTEGER) AS label,
         recorded_at, received_at
  FROM checked WHERE reason IS NULL
)
"""


def tag_source(spark: SparkSession, root: str) -> DataFrame:
    """Source table and dataset of every delivered file, with its row count."""
    return src.source_files(load(spark, root, "ecg_beats"))


TAG_SOURCE_SQL = """
SELECT source_file, split_part(source_file, '.', 1) AS source_table,
       split_part(split_part(source_file, '.', 1), '_', 1) AS dataset, count(*) AS n_rows
FROM ecg_beats GROUP BY source_file
"""


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_labels(_valid(spark, root))


DISTINCT_LABELS_SQL = CHECKED_BEATS_SQL + "SELECT DISTINCT dataset, label FROM valid"


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.class_distribution(_valid(spark, root))


CLASS_DISTRIBUTION_SQL = CHECKED_BEATS_SQL + """
SELECT dataset, source_table, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, source_table) AS share
FROM valid GROUP BY dataset, source_table, label ORDER BY dataset, source_table, label
"""


def attach_class_names(spark: SparkSession, root: str) -> DataFrame:
    counts = ops.class_counts(_valid(spark, root), by=("dataset",))
    return ops.attach_class_names(counts, load(spark, root, "class_labels")).select(
        "dataset", "label", "code", "name", "n"
    )


ATTACH_CLASS_NAMES_SQL = CHECKED_BEATS_SQL + """
SELECT v.dataset, v.label, c.code, c.name, v.n
FROM (SELECT dataset, label, count(*) AS n FROM valid GROUP BY dataset, label) v
LEFT JOIN class_labels c ON c.dataset = v.dataset AND c.label = v.label
"""


def class_weights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Balanced class weights of each dataset's training beats, written as the weights table the
    training jobs read (one row per dataset and label, ascending label)."""
    out = out or store.fresh_folder(spark, "class-weights")
    files.save_class_weights(ops.class_weights(src.training_beats(_valid(spark, root))), out)
    return files.load_class_weights(spark, out).orderBy("dataset", "label")


TRAINING_BEATS_SQL = """
, train AS (
  SELECT * FROM valid
  WHERE (dataset = 'mitbih' AND source_table = 'mitbih_train') OR dataset = 'ptbdb'
), weights AS (
  SELECT dataset, label, count(*) AS n,
         sum(count(*)) OVER (PARTITION BY dataset) / (count(*) OVER (PARTITION BY dataset) * count(*)) AS weight
  FROM train GROUP BY dataset, label
)
"""

CLASS_WEIGHTS_SQL = CHECKED_BEATS_SQL + TRAINING_BEATS_SQL + """
SELECT dataset, label, n, CAST(weight AS DOUBLE) AS weight FROM weights ORDER BY dataset, label
"""


def attach_class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = src.training_beats(_valid(spark, root))
    return ops.attach_class_weights(train, ops.class_weights(train)).select(
        "source_file", "line_no", "dataset", "label", "weight"
    )


ATTACH_CLASS_WEIGHTS_SQL = CHECKED_BEATS_SQL + TRAINING_BEATS_SQL + """
SELECT t.source_file, t.line_no, t.dataset, t.label, CAST(w.weight AS DOUBLE) AS weight
FROM train t JOIN weights w ON w.dataset = t.dataset AND w.label = t.label
"""


def downsample_cap(spark: SparkSession, root: str) -> DataFrame:
    return ops.downsample_cap(_valid(spark, root))


DOWNSAMPLE_CAP_SQL = CHECKED_BEATS_SQL + """
, counts AS (
  SELECT dataset, source_table, label, count(*) AS n,
         row_number() OVER (PARTITION BY dataset, source_table ORDER BY count(*) DESC, label) AS pos
  FROM valid GROUP BY dataset, source_table, label
)
SELECT dataset, source_table, CAST(count(*) AS INTEGER) AS n_classes,
       max(CASE WHEN pos = 2 THEN n END) AS second_count,
       CAST(floor(max(CASE WHEN pos = 2 THEN n END) / 2) AS BIGINT) AS cap
FROM counts GROUP BY dataset, source_table
"""


def imbalance_report(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, balanced weights and reduced-variant sizes per source table."""
    return ops.imbalance_report(_valid(spark, root))


IMBALANCE_REPORT_SQL = CHECKED_BEATS_SQL + """
, counts AS (
  SELECT dataset, source_table, label, count(*) AS n,
         row_number() OVER (PARTITION BY dataset, source_table ORDER BY count(*) DESC, label) AS pos
  FROM valid GROUP BY dataset, source_table, label
), cap AS (
  SELECT dataset, source_table, floor(max(CASE WHEN pos = 2 THEN n END) / 2) AS cap,
         sum(n) AS total, count(*) AS k
  FROM counts GROUP BY dataset, source_table
)
SELECT c.dataset, c.source_table, c.label, c.n, CAST(cap.total AS DOUBLE) / (cap.k * c.n) AS weight,
       CAST(least(c.n, cap.cap) AS BIGINT) AS n_kept
FROM counts c JOIN cap USING (dataset, source_table)
ORDER BY c.dataset, c.source_table, c.label
"""


def count_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_distinct_rows(_valid(spark, root, keep_samples=True))


COUNT_DISTINCT_ROWS_SQL = CHECKED_BEATS_SQL + """
SELECT dataset, count(*) AS n_beats, count(DISTINCT (samples, label)) AS n_distinct,
       count(DISTINCT samples) AS n_distinct_signals
FROM valid GROUP BY dataset
"""


def duplicate_beats(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_beats(_valid(spark, root, keep_samples=True))


DUPLICATE_BEATS_SQL = CHECKED_BEATS_SQL + """
SELECT dataset, m.f AS first_file, m.l AS first_line, n_lines, labels, conflict FROM (
  SELECT dataset, min({'f': source_file, 'l': line_no}) AS m, count(*) AS n_lines,
         list_sort(list_distinct(list(label))) AS labels, count(DISTINCT label) > 1 AS conflict
  FROM valid GROUP BY dataset, samples HAVING count(*) >= 2
)
"""


def approx_distinct_beats(spark: SparkSession, root: str) -> DataFrame:
    """One-pass estimate of distinct signals per source table."""
    return ops.approx_distinct_signals(_measured(spark, root, samples_hash=F.xxhash64("samples")), values="samples_hash")


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ops.majority_baseline(_valid(spark, root))


MAJORITY_BASELINE_SQL = CHECKED_BEATS_SQL + """
, counts AS (
  SELECT dataset, source_table, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY dataset, source_table) AS total,
         row_number() OVER (PARTITION BY dataset, source_table ORDER BY count(*) DESC, label) AS pos
  FROM valid GROUP BY dataset, source_table, label
)
SELECT dataset, source_table, label AS majority, CAST(total AS BIGINT) AS n, n / total AS accuracy,
       (n / total) * 2 * (n / total) / (1 + n / total) AS weighted_f1, 0.0 AS mcc
FROM counts WHERE pos = 1
"""


def file_label_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return ops.file_label_mismatch(_valid(spark, root))


FILE_LABEL_MISMATCH_SQL = CHECKED_BEATS_SQL + """
SELECT source_file, source_table, count(*) AS n,
       count(*) FILTER (WHERE label <> CASE source_table WHEN 'ptbdb_normal' THEN 0 ELSE 1 END) AS mismatched,
       count(*) FILTER (WHERE label <> CASE source_table WHEN 'ptbdb_normal' THEN 0 ELSE 1 END) / count(*) AS share
FROM valid WHERE dataset = 'ptbdb' AND source_table IN ('ptbdb_normal', 'ptbdb_abnormal')
GROUP BY source_file, source_table
"""


def filter_class(spark: SparkSession, root: str, dataset: str = "mitbih", labels=(1, 2, 3)) -> DataFrame:
    return ops.filter_class(_valid(spark, root), dataset, labels).select("source_file", "line_no", "label")


FILTER_CLASS_SQL = CHECKED_BEATS_SQL + """
SELECT source_file, line_no, label FROM valid WHERE dataset = 'mitbih' AND label IN (1, 2, 3)
"""


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Pools the ptbdb normal and abnormal files; labels come from the rows."""
    valid = _valid(spark, root, signal=True)
    return ops.union_sources(valid, ops.PTBDB_FILE_CLASS).select(
        "source_file", "line_no", "source_table", "signal", "label"
    )


UNION_SOURCES_SQL = CHECKED_BEATS_SQL + """
SELECT source_file, line_no, source_table, CAST(samples AS FLOAT[]) AS signal, label
FROM valid WHERE dataset = 'ptbdb' AND source_table IN ('ptbdb_normal', 'ptbdb_abnormal')
"""


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.dataset_summary(_valid(spark, root))


DATASET_SUMMARY_SQL = CHECKED_BEATS_SQL + """
SELECT dataset, source_table, count(*) AS num_records, CAST(count(DISTINCT label) AS INTEGER) AS num_classes
FROM valid GROUP BY dataset, source_table
"""


def approx_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quantiles between recording and first arrival, per source table."""
    first = src.validated(load(spark, root, "ecg_beats"), with_samples=False, latest=False)
    return ops.delivery_delay_quantiles(first)


def ingest_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Data quality of every delivered file: repeats, redeliveries and rejects by reason."""
    return src.quality_by_file(load(spark, root, "ecg_beats"))


INGEST_QUALITY_BY_FILE_SQL = CHECKED_BEATS_SQL + """
, per_file AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS lines,
         count(*) - count(DISTINCT (line_no, samples, label, recorded_at, received_at)) AS exact_repeats,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM ecg_beats GROUP BY source_file
), redelivered AS (
  SELECT source_file, count(*) AS redelivered_lines FROM (
    SELECT source_file, line_no FROM ecg_beats GROUP BY source_file, line_no HAVING count(DISTINCT received_at) > 1
  ) GROUP BY source_file
), outcome AS (
  SELECT source_file, count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason = 'null_label') AS null_label,
         count(*) FILTER (WHERE reason = 'bad_label') AS bad_label,
         count(*) FILTER (WHERE reason IN ('null_samples', 'wrong_length', 'bad_sample')) AS bad_samples
  FROM checked GROUP BY source_file
)
SELECT p.source_file, p.rows, p.lines, p.exact_repeats, coalesce(r.redelivered_lines, 0) AS redelivered_lines,
       o.accepted, o.rejected, o.null_label, o.bad_label, o.bad_samples, p.first_received, p.last_received
FROM per_file p JOIN outcome o USING (source_file) LEFT JOIN redelivered r USING (source_file)
"""


def unscaled_beats(spark: SparkSession, root: str) -> DataFrame:
    """Valid beats delivered without scaling to [0, 1], per source table."""
    beats = _measured(spark, root, low=F.array_min("samples"), high=F.array_max("samples"))
    return ops.unscaled_beats(beats.withColumn("samples", F.array("low", "high"))).select(
        "dataset", "source_table", "n_beats", "n_unscaled", "share", "min_sample", "max_sample"
    )


UNSCALED_BEATS_SQL = CHECKED_BEATS_SQL + """
, flagged AS (
  SELECT dataset, source_table, list_min(samples) AS lo, list_max(samples) AS hi,
         list_min(samples) < 0 OR list_max(samples) > 1 AS out FROM valid
)
SELECT dataset, source_table, count(*) AS n_beats, count(*) FILTER (WHERE out) AS n_unscaled,
       count(*) FILTER (WHERE out) / count(*) AS share,
       min(lo) FILTER (WHERE out) AS min_sample, max(hi) FILTER (WHERE out) AS max_sample
FROM flagged GROUP BY dataset, source_table
"""
