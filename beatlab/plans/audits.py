"""Audits across beats and scores: leaked test beats, beats still to score, and labels to look at again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.functions.columns import argmax, log_softmax, num_classes_of, usable_logits
from beatlab.operators import scores as S
from beatlab.plans.evaluation import EVALUABLE_SQL, PAIRS_SQL
from beatlab.plans.reports import CHECKED_BEATS_SQL
from beatlab.sources import beats as src
from beatlab.sources.tables import load


def signal_fingerprints(beats: DataFrame) -> DataFrame:
    """source_file, line_no and a 128-bit fingerprint (two columns) of every valid beat's signal.

    Verdict and fingerprint are computed on the delivered rows, so no signal is shuffled.
    """
    signal = F.col("samples").cast("array<float>")
    checked = src.tag_source(beats).select(
        "source_file", "line_no", "received_at", (src.reason_code() == 0).alias("valid"),
        F.xxhash64(F.lit(1), signal).alias("high"), F.xxhash64(F.lit(2), signal).alias("low"),
    )
    latest = [F.max_by(name, "received_at").alias(name) for name in ("valid", "high", "low")]
    return checked.groupBy("source_file", "line_no").agg(*latest).where("valid").drop("valid")


def leakage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint, validation and test beats whose exact signal the model was also trained on, and
    the accuracy with and without them. Rows are counted per signal first, so a signal that very many
    beats share is no burden, and no pairs of beats are formed."""
    rows = S.evaluable(load(spark, root, "beat_scores")).select("model", "epoch", "split", "source_file", "line_no", (F.col("prediction") == F.col("label")).cast("long").alias("right"))
    rows = rows.join(signal_fingerprints(load(spark, root, "ecg_beats")), ["source_file", "line_no"])
    held = [(split, F.col("split") == split) for split in ("valid", "test")]
    per_signal = rows.groupBy("model", "epoch", "high", "low").agg(
        F.max(F.col("split") == "train").alias("leaked"),
        *[F.count(F.when(here, 1)).alias(f"{split}_n") for split, here in held],
        *[F.coalesce(F.sum(F.when(here, F.col("right"))), F.lit(0)).alias(f"{split}_right") for split, here in held],
    )
    parts = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"{s}_n").alias("n"), F.col(f"{s}_right").alias("right")) for s, _ in held])
    counted = per_signal.select("model", "epoch", "leaked", F.explode(parts).alias("part")).select("model", "epoch", "leaked", "part.*").where("n > 0")
    clean = F.sum(F.when(~F.col("leaked"), F.col("right"))) / F.sum(F.when(~F.col("leaked"), F.col("n")))
    return counted.groupBy("model", "epoch", "split").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("leaked"), F.col("n")).otherwise(0)).alias("n_leaked"),
        (F.sum("right") / F.sum("n")).alias("accuracy"),
        clean.alias("clean_accuracy"),
    )


LEAKAGE_REPORT_SQL = CHECKED_BEATS_SQL + ", " + EVALUABLE_SQL + """
, signed AS (
  SELECT e.model, e.epoch, e.split, e.prediction = e.label AS correct, CAST(v.samples AS FLOAT[]) AS signal
  FROM evaluable e JOIN valid v ON e.source_file = v.source_file AND e.line_no = v.line_no
), trained AS (SELECT DISTINCT model, epoch, signal FROM signed WHERE split = 'train')
SELECT s.model, s.epoch, s.split, count(*) AS n, count(t.model) AS n_leaked,
       avg(CAST(correct AS INTEGER)) AS accuracy, avg(CAST(correct AS INTEGER)) FILTER (t.model IS NULL) AS clean_accuracy
FROM signed s LEFT JOIN trained t ON s.model = t.model AND s.epoch = t.epoch AND s.signal = t.signal
WHERE s.split IN ('valid', 'test')
GROUP BY ALL
"""


def unscored_beats(spark: SparkSession, root: str) -> DataFrame:
    """The valid beats that each model's newest checkpoint has no finite scores of yet: the input of the
    next scoring run."""
    scores = load(spark, root, "beat_scores")
    newest = scores.groupBy("dataset", "model").agg(F.max("epoch").alias("epoch"))
    finite = ~F.exists("logits", lambda z: F.abs(z) == float("inf"))
    usable = scores.where(usable_logits(F.col("logits"), F.col("dataset")) & finite).select("dataset", "model", "epoch", "source_file", "line_no")
    beats = src.ingest(load(spark, root, "ecg_beats"), with_signal=False).select("dataset", "source_file", "line_no")
    wanted = beats.join(newest, "dataset")
    return wanted.join(usable, ["dataset", "model", "epoch", "source_file", "line_no"], "left_anti").select("dataset", "model", "epoch", "source_file", "line_no")


UNSCORED_BEATS_SQL = CHECKED_BEATS_SQL + """
, newest AS (SELECT dataset, model, max(epoch) AS epoch FROM beat_scores GROUP BY ALL)
SELECT v.dataset, n.model, n.epoch, v.source_file, v.line_no
FROM valid v JOIN newest n ON v.dataset = n.dataset
WHERE NOT EXISTS (
  SELECT 1 FROM beat_scores s
  WHERE s.dataset = v.dataset AND s.model = n.model AND s.epoch = n.epoch AND s.source_file = v.source_file AND s.line_no = v.line_no
    AND len(s.logits) = CASE s.dataset WHEN 'mitbih' THEN 5 ELSE 2 END
    AND len(list_filter(s.logits, lambda z: z IS NULL OR NOT isfinite(z))) = 0
)
"""


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Beats that both views assign to one class against their label, with that class and the views' mean
    probability of it: a worklist for relabelling."""
    pairs = S.pair_views(load(spark, root, "beat_scores")).where((F.col("label") >= 0) & (F.col("label") < num_classes_of(F.col("dataset"))))
    both = pairs.withColumn("suggested", argmax(F.col("logits_r"))).where((F.col("suggested") == argmax(F.col("logits_s"))) & (F.col("suggested") != F.col("label")))
    share = lambda logits: F.exp(F.element_at(log_softmax(F.col(logits)), F.col("suggested") + 1))
    return both.select("dataset", "source_file", "line_no", "label", "suggested", ((share("logits_r") + share("logits_s")) / 2).alias("confidence"))


def _share_sql(logits: str) -> str:
    return f"1 / list_sum(list_transform({logits}, lambda z: exp(z - list_max({logits}))))"


SUSPECT_LABELS_SQL = "WITH " + PAIRS_SQL + f"""
SELECT dataset, source_file, line_no, label, CAST(list_position(logits_r, list_max(logits_r)) - 1 AS INTEGER) AS suggested,
       ({_share_sql("logits_r")} + {_share_sql("logits_s")}) / 2 AS confidence
FROM pairs
WHERE label BETWEEN 0 AND CASE dataset WHEN 'mitbih' THEN 4 ELSE 1 END
  AND list_position(logits_r, list_max(logits_r)) = list_position(logits_s, list_max(logits_s))
  AND list_position(logits_r, list_max(logits_r)) - 1 != label
"""
