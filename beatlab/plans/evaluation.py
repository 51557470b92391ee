"""Jobs over scoring rows: confusion counts, metrics, losses, leaderboards, view pairing and late
fusion. Each reads the tables of a folder and returns one report; the ``*_SQL`` constants state
the same results in plain SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.functions.columns import argmax
from beatlab.functions.ranking import bucketed_rank
from beatlab.functions.columns import uniform
from beatlab.operators import metrics as M
from beatlab.operators import scores as S
from beatlab.operators import tables as ops
from beatlab.plans.reports import CHECKED_BEATS_SQL, TRAINING_BEATS_SQL
from beatlab.sources import beats as src
from beatlab.sources.tables import load


def _evaluable(spark: SparkSession, root: str) -> DataFrame:
    return S.evaluable(load(spark, root, "beat_scores"))


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return ops.class_weights(src.training_beats(src.ingest(load(spark, root, "ecg_beats"), with_signal=False)))


# Usable logits: non-null, K values for the dataset, no null or NaN.
_USABLE = (
    "logits IS NOT NULL AND len(logits) = CASE dataset WHEN 'mitbih' THEN 5 WHEN 'ptbdb' THEN 2 END "
    "AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0"
)

# Latest scoring row per checkpoint and beat, kept when labelled and usable, with its prediction.
EVALUABLE_SQL = f"""
scored AS (
  SELECT * FROM beat_scores
  QUALIFY row_number() OVER (PARTITION BY model, epoch, source_file, line_no ORDER BY scored_at DESC, score_id DESC) = 1
), evaluable AS (
  SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction
  FROM scored WHERE label IS NOT NULL AND {_USABLE}
)
"""


def _metrics_sql(rows: str, by: str) -> str:
    """Per-group n, correct, accuracy, MCC and weighted F1 over a CTE ``rows`` of (by, label, prediction)."""
    return f"""
, margins AS (
  SELECT {by}, k, sum(t) AS t, sum(p) AS p, sum(tp) AS tp FROM (
    SELECT {by}, label AS k, 1 AS t, 0 AS p, CAST(label = prediction AS INTEGER) AS tp FROM {rows}
    UNION ALL
    SELECT {by}, prediction AS k, 0 AS t, 1 AS p, 0 AS tp FROM {rows}
  ) GROUP BY {by}, k
), grouped AS (
  SELECT {by}, CAST(sum(t) AS DOUBLE) AS n, CAST(sum(tp) AS DOUBLE) AS c,
         sum(CAST(t AS DOUBLE) * p) AS tpsum, sum(CAST(p AS DOUBLE) * p) AS pp, sum(CAST(t AS DOUBLE) * t) AS tt,
         sum(CASE WHEN t > 0 THEN t * 2.0 * tp / (t + p) ELSE 0 END) AS f1num
  FROM margins GROUP BY {by}
), metrics AS (
  SELECT {by}, CAST(n AS BIGINT) AS n, CAST(c AS BIGINT) AS correct, c / n AS accuracy,
         CASE WHEN (n * n - pp) * (n * n - tt) > 0 THEN (c * n - tpsum) / sqrt((n * n - pp) * (n * n - tt)) ELSE 0.0 END AS mcc,
         f1num / n AS weighted_f1
  FROM grouped
)
"""


_GROUP = "model, epoch, split"


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_counts(_evaluable(spark, root))


CONFUSION_COUNTS_SQL = "WITH " + EVALUABLE_SQL + """
SELECT model, epoch, split, label, prediction, count(*) AS n FROM evaluable GROUP BY ALL
"""


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return M.evaluate(_evaluable(spark, root)).select("model", "epoch", "split", "n", "correct", "accuracy")


ACCURACY_SQL = "WITH " + EVALUABLE_SQL + _metrics_sql("evaluable", _GROUP) + """
SELECT model, epoch, split, n, correct, accuracy FROM metrics
"""


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    return M.evaluate(_evaluable(spark, root)).select("model", "epoch", "split", "n", "weighted_f1")


WEIGHTED_F1_SQL = "WITH " + EVALUABLE_SQL + _metrics_sql("evaluable", _GROUP) + """
SELECT model, epoch, split, n, weighted_f1 FROM metrics
"""


def matthews_corrcoef(spark: SparkSession, root: str) -> DataFrame:
    return M.evaluate(_evaluable(spark, root)).select("model", "epoch", "split", "n", "mcc")


MATTHEWS_CORRCOEF_SQL = "WITH " + EVALUABLE_SQL + _metrics_sql("evaluable", _GROUP) + """
SELECT model, epoch, split, n, mcc FROM metrics
"""


def evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, MCC and weighted F1 per checkpoint and split from one confusion count."""
    return M.evaluate(_evaluable(spark, root)).select("model", "epoch", "split", "n", "accuracy", "mcc", "weighted_f1")


EVALUATE_SQL = "WITH " + EVALUABLE_SQL + _metrics_sql("evaluable", _GROUP) + """
SELECT model, epoch, split, n, accuracy, mcc, weighted_f1 FROM metrics
"""


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.per_class_metrics(M.confusion_counts(_evaluable(spark, root)))


PER_CLASS_METRICS_SQL = "WITH " + EVALUABLE_SQL + _metrics_sql("evaluable", _GROUP) + """
SELECT model, epoch, split, k AS label, CAST(t AS BIGINT) AS support, CAST(p AS BIGINT) AS predicted,
       CAST(tp AS BIGINT) AS tp,
       CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS precision,
       CASE WHEN t > 0 THEN tp / t ELSE 0.0 END AS recall,
       2.0 * tp / (t + p) AS f1
FROM margins
"""


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints of each dataset ranked by test-split MCC."""
    test = _evaluable(spark, root).where(F.col("split") == "test")
    report = M.evaluate(test, by=("dataset", "model", "epoch"))
    return M.rank_checkpoints(report).select(
        "dataset", F.col("rank").cast("int").alias("rank"), "model", "epoch", "n", "mcc", "accuracy", "weighted_f1"
    )


MODEL_LEADERBOARD_SQL = "WITH " + EVALUABLE_SQL + ", test AS (SELECT * FROM evaluable WHERE split = 'test')" + _metrics_sql(
    "test", "dataset, model, epoch"
) + """
SELECT dataset,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY mcc DESC, accuracy DESC, weighted_f1 DESC, model ASC, epoch DESC) AS INTEGER) AS rank,
       model, epoch, n, mcc, accuracy, weighted_f1
FROM metrics
"""


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean and class-weighted NLL per checkpoint and split; weights from the training beats."""
    return M.cross_entropy(_evaluable(spark, root), _weights(spark, root))


CROSS_ENTROPY_SQL = CHECKED_BEATS_SQL + TRAINING_BEATS_SQL + ", " + EVALUABLE_SQL + """
, losses AS (
  SELECT e.model, e.epoch, e.split, w.weight,
         -(e.logits[e.label + 1] - list_max(e.logits)
           - ln(list_sum(list_transform(e.logits, lambda z: exp(z - list_max(e.logits)))))) AS nll
  FROM evaluable e LEFT JOIN weights w ON w.dataset = e.dataset AND w.label = e.label
)
SELECT model, epoch, split, count(*) AS n, avg(nll) AS loss, sum(weight * nll) / sum(weight) AS weighted_loss
FROM losses GROUP BY ALL
"""


def batch_mean_loss(spark: SparkSession, root: str, batch_size: int = 16, seed: int = 42) -> DataFrame:
    """The loss as a training loop reports it: rows of each checkpoint and split are shuffled into
    mini-batches of ``batch_size`` (the last one short), each batch's class-weighted loss is taken,
    and the batch losses are averaged without weighting. The exact weighted loss sits beside it."""
    rows = _evaluable(spark, root)
    rows = rows.withColumn("_u", uniform(seed, "batch_mean_loss", F.col("model"), F.col("epoch"), F.col("source_file"), F.col("line_no")))
    ranked = bucketed_rank(rows, ["model", "epoch", "split"], "_u", ["source_file", "line_no"])
    batched = ranked.withColumn("batch", F.floor((F.col("rank") - 1) / batch_size))
    return M.cross_entropy(batched, _weights(spark, root), batch_col="batch").select(
        "model", "epoch", "split", "n", "n_batches", "batch_mean_loss", "weighted_loss"
    )


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    return S.predict_class(load(spark, root, "beat_scores"))


PREDICT_CLASS_SQL = """
SELECT score_id,
       CASE WHEN logits IS NULL OR len(logits) = 0 OR len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL
            ELSE CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS prediction
FROM beat_scores
"""


def log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return S.log_probabilities(load(spark, root, "beat_scores"))


LOG_PROBABILITIES_SQL = """
SELECT score_id,
       CASE WHEN logits IS NULL OR len(logits) = 0 OR len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL
            ELSE list_transform(logits, lambda z: z - list_max(logits)
                 - ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))) END AS log_probs
FROM beat_scores
"""


def pair_views(spark: SparkSession, root: str) -> DataFrame:
    return S.pair_views(load(spark, root, "beat_scores"))


PAIRS_SQL = f"""
picked AS (
  SELECT * FROM beat_scores WHERE {_USABLE}
  QUALIFY row_number() OVER (PARTITION BY dataset, source_file, line_no, view ORDER BY epoch DESC, scored_at DESC, score_id DESC) = 1
), pairs AS (
  SELECT r.dataset, r.source_file, r.line_no, coalesce(r.label, s.label) AS label,
         r.split AS split_r, s.split AS split_s, r.epoch AS epoch_r, s.epoch AS epoch_s,
         r.logits AS logits_r, s.logits AS logits_s
  FROM picked r JOIN picked s
    ON r.dataset = s.dataset AND r.source_file = s.source_file AND r.line_no = s.line_no
   AND r.view = 'raw' AND s.view = 'spec'
)
"""

PAIR_VIEWS_SQL = "WITH " + PAIRS_SQL + "SELECT * FROM pairs"


def view_agreement(spark: SparkSession, root: str) -> DataFrame:
    return S.view_agreement(S.pair_views(load(spark, root, "beat_scores")))


_ARGMAX_R = "list_position(logits_r, list_max(logits_r)) - 1"
_ARGMAX_S = "list_position(logits_s, list_max(logits_s)) - 1"

VIEW_AGREEMENT_SQL = "WITH " + PAIRS_SQL + f"""
, p AS (
  SELECT dataset, split_r AS split, ({_ARGMAX_R}) = label AS r, ({_ARGMAX_S}) = label AS s,
         ({_ARGMAX_R}) = ({_ARGMAX_S}) AS a
  FROM pairs WHERE label IS NOT NULL AND split_r = split_s
)
SELECT dataset, split, count(*) AS n, count(*) FILTER (WHERE a) AS agree,
       count(*) FILTER (WHERE r AND s) AS both_right, count(*) FILTER (WHERE r AND NOT s) AS raw_only_right,
       count(*) FILTER (WHERE s AND NOT r) AS spec_only_right, count(*) FILTER (WHERE NOT r AND NOT s) AS both_wrong,
       count(*) FILTER (WHERE a) / count(*) AS agree_rate
FROM p GROUP BY ALL
"""


def late_fusion(spark: SparkSession, root: str, epoch: int = 10) -> DataFrame:
    """Late-fused logits and prediction of every paired beat, with the checkpoint's per-class weights."""
    pairs = S.pair_views(load(spark, root, "beat_scores"))
    return S.late_fusion(pairs, S.late_fusion_weights(load(spark, root, "model_tensors"), epoch))


FUSION_TENSORS_SQL = """
, lf AS (
  SELECT substr(model, 13) AS dataset,
         max(CASE WHEN tensor = 'WR' THEN "values" END) AS wr, max(CASE WHEN tensor = 'WS' THEN "values" END) AS ws
  FROM model_tensors WHERE starts_with(model, 'late_fusion_') AND epoch = 10 GROUP BY 1
  HAVING wr IS NOT NULL AND ws IS NOT NULL
), fused AS (
  SELECT p.*, list_transform(generate_series(1, len(p.logits_r)),
                             lambda i: lf.wr[i] * p.logits_r[i] + lf.ws[i] * p.logits_s[i]) AS fused
  FROM pairs p JOIN lf ON lf.dataset = p.dataset
)
"""

LATE_FUSION_SQL = "WITH " + PAIRS_SQL + FUSION_TENSORS_SQL + """
SELECT dataset, source_file, line_no, label, fused,
       CAST(list_position(fused, list_max(fused)) - 1 AS INTEGER) AS prediction
FROM fused
"""


def fusion_weights(spark: SparkSession, root: str) -> DataFrame:
    return S.fusion_weights(load(spark, root, "model_tensors"))


FUSION_WEIGHTS_SQL = """
WITH cells AS (
  SELECT model, epoch, tensor, CASE WHEN tensor = 'WR' THEN 'raw' ELSE 'spec' END AS view,
         CAST(generate_subscripts("values", 1) - 1 AS INTEGER) AS label, unnest("values") AS weight
  FROM model_tensors WHERE starts_with(model, 'late_fusion_') AND tensor IN ('WR', 'WS')
), shifted AS (
  SELECT *, exp(weight - max(weight) OVER (PARTITION BY model, epoch, tensor)) AS e FROM cells
)
SELECT model, epoch, view, label, weight, e / sum(e) OVER (PARTITION BY model, epoch, tensor) AS attention
FROM shifted
"""


def fused_test_report(spark: SparkSession, root: str, epoch: int = 10) -> DataFrame:
    """Raw view, spectrogram view and late fusion compared on the same test beats of each dataset."""
    pairs = S.pair_views(load(spark, root, "beat_scores"))
    test = pairs.where((F.col("split_r") == "test") & (F.col("split_s") == "test") & F.col("label").isNotNull())
    fused = S.late_fusion(test, S.late_fusion_weights(load(spark, root, "model_tensors"), epoch))
    long = S.attach_predictions(test, fused)
    return M.evaluate(long, by=("dataset", "method")).select(
        "dataset", "method", "n", "accuracy", "mcc", "weighted_f1"
    )


FUSED_TEST_REPORT_SQL = "WITH " + PAIRS_SQL.replace(
    "SELECT r.dataset,", "SELECT r.dataset,", 1
) + """
, test AS (SELECT * FROM pairs WHERE split_r = 'test' AND split_s = 'test' AND label IS NOT NULL)
""" + FUSION_TENSORS_SQL.replace("FROM pairs p JOIN", "FROM test p JOIN") + f"""
, long AS (
  SELECT dataset, 'raw' AS method, label, {_ARGMAX_R} AS prediction FROM test
  UNION ALL SELECT dataset, 'spec', label, {_ARGMAX_S} FROM test
  UNION ALL SELECT dataset, 'late_fusion', label, list_position(fused, list_max(fused)) - 1 FROM fused
)""" + _metrics_sql("long", "dataset, method") + """
SELECT dataset, method, n, accuracy, mcc, weighted_f1 FROM metrics
"""


def rescoring_check(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint: rescored beats and rescorings that changed the logits."""
    return S.rescoring_check(load(spark, root, "beat_scores"))


RESCORING_CHECK_SQL = """
WITH per_beat AS (
  SELECT model, epoch, source_file, line_no, count(*) AS n_rows, count(DISTINCT coalesce(CAST(logits AS VARCHAR), '<null>')) AS variants
  FROM beat_scores GROUP BY ALL
)
SELECT model, epoch, count(*) AS n_beats, count(*) FILTER (WHERE n_rows > 1) AS n_rescored,
       count(*) FILTER (WHERE variants > 1) AS n_changed
FROM per_beat GROUP BY model, epoch
"""
