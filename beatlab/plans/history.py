"""Jobs over training logs. The ``*_SQL`` constants state the same results in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatlab.operators import history as H
from beatlab.sources.tables import load


def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned logs: normalised metric names, one live value per run, split, epoch and metric."""
    return H.dedupe_history(load(spark, root, "training_history"))


# Live log rows after restarts, with normalised metric names.
CLEAN_HISTORY_SQL = """
WITH clean AS (
  SELECT log_id, run_id, model, dataset, split, epoch, lower(trim(metric)) AS metric, value, logged_at, attempt
  FROM training_history
  QUALIFY row_number() OVER (PARTITION BY run_id, split, epoch, lower(trim(metric))
                             ORDER BY attempt DESC, logged_at DESC, log_id DESC) = 1
)
"""

DEDUPE_HISTORY_SQL = CLEAN_HISTORY_SQL + """
SELECT run_id, model, dataset, split, epoch, metric, value, attempt, logged_at FROM clean
"""


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    return H.learning_curves(dedupe_history(spark, root))


LEARNING_CURVES_SQL = CLEAN_HISTORY_SQL + """
SELECT run_id, max(model) AS model, epoch, metric,
       max(value) FILTER (WHERE split = 'train') AS train, max(value) FILTER (WHERE split = 'valid') AS valid
FROM clean GROUP BY run_id, epoch, metric
"""


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    return H.best_epoch(dedupe_history(spark, root))


BEST_EPOCH_SQL = CLEAN_HISTORY_SQL + """
, good AS (
  SELECT run_id, epoch, value FROM clean
  WHERE split = 'valid' AND metric = 'accuracy' AND value IS NOT NULL AND NOT isnan(value) AND value > 0
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY value DESC, epoch) = 1
), runs AS (SELECT run_id, max(model) AS model, max(epoch) AS last_epoch FROM clean GROUP BY run_id)
SELECT r.run_id, r.model, coalesce(g.epoch, r.last_epoch) AS best_epoch, g.value AS best_valid_accuracy
FROM runs r LEFT JOIN good g USING (run_id)
"""


def training_cost(spark: SparkSession, root: str) -> DataFrame:
    """Time that each run trained, lost to restarts and spent after its best epoch, to plan epochs by."""
    return H.training_cost(load(spark, root, "training_history"), best_epoch(spark, root))


TRAINING_COST_SQL = "WITH best AS (" + BEST_EPOCH_SQL + """), ends AS (
  SELECT run_id, attempt, epoch, max(model) AS model, epoch_us(max(logged_at)) / 1e6 AS t
  FROM training_history GROUP BY run_id, attempt, epoch
), epochs AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY run_id, attempt ORDER BY epoch), 0) AS s,
         attempt < max(attempt) OVER (PARTITION BY run_id, epoch) AS lost
  FROM ends
)
SELECT run_id, max(e.model), count(*), sum(s), coalesce(sum(s) FILTER (WHERE lost), 0),
       coalesce(sum(s) FILTER (WHERE NOT lost AND epoch > best_epoch), 0)
FROM epochs e JOIN best USING (run_id) GROUP BY run_id
"""


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Restarts, progress and completion of every training run."""
    return H.run_status(load(spark, root, "training_history"))


RUN_STATUS_SQL = """
WITH per_epoch AS (
  SELECT run_id, epoch, count(DISTINCT attempt) AS a FROM training_history GROUP BY run_id, epoch
), runs AS (
  SELECT run_id, max(model) AS model, max(dataset) AS dataset, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         max(epoch) AS last_epoch, min(logged_at) AS started, max(logged_at) AS finished,
         CASE WHEN starts_with(max(model), 'cnn_transformer_1d') THEN 150
              WHEN starts_with(max(model), 'cnn_2d') THEN 30
              WHEN starts_with(max(model), 'late_fusion') OR starts_with(max(model), 'concat_fusion')
                OR starts_with(max(model), 'sum_fusion') OR starts_with(max(model), 'attention_fusion') THEN 10 END AS planned
  FROM training_history GROUP BY run_id
)
SELECT r.run_id, r.model, r.dataset, r.attempts, r.last_epoch, r.planned, r.last_epoch >= r.planned AS complete,
       CAST((SELECT count(*) FROM per_epoch p WHERE p.run_id = r.run_id AND p.a > 1) AS INTEGER) AS relogged_epochs,
       r.started, r.finished
FROM runs r
"""
