"""Training logs: cleaning after restarts, learning curves, checkpoint choice and run status.

A log row is ``(log_id, run_id, model, dataset, split, epoch, metric, value, logged_at, attempt)``.
A restarted run logs its epochs after the restart point again under a higher ``attempt``; those
values are the live ones. Every operator groups by run, and a run holds at most a few thousand
rows, so no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# Epochs each architecture is trained for, by model-name prefix.
PLANNED_EPOCHS = {
    "cnn_transformer_1d": 150,
    "cnn_2d": 30,
    "late_fusion": 10,
    "concat_fusion": 10,
    "sum_fusion": 10,
    "attention_fusion": 10,
}

_KEY = ["run_id", "split", "epoch", "metric"]


def normalise_metric(col: str = "metric"):
    """Metric name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def dedupe_history(history: DataFrame) -> DataFrame:
    """One live row per (run_id, split, epoch, metric): highest attempt, then latest ``logged_at``,
    then highest ``log_id``. Exact repeats collapse; null and NaN values are kept as they are."""
    cleaned = history.withColumn("metric", normalise_metric())
    payload = F.struct("model", "dataset", "value", "attempt", "logged_at")
    order = F.struct("attempt", "logged_at", "log_id")
    live = cleaned.groupBy(*_KEY).agg(F.max_by(payload, order).alias("r"))
    return live.select(
        "run_id", "r.model", "r.dataset", "split", "epoch", "metric", "r.value", "r.attempt", "r.logged_at"
    )


def learning_curves(clean: DataFrame) -> DataFrame:
    """Train and validation values side by side per (run, epoch, metric); null where a split logged
    none or logged null."""

    def side(split):
        return F.max_by(F.col("value"), F.when((F.col("split") == split) & F.col("value").isNotNull(), F.lit(1)))

    return clean.groupBy("run_id", "epoch", "metric").agg(
        F.max("model").alias("model"), side("train").alias("train"), side("valid").alias("valid")
    ).select("run_id", "model", "epoch", "metric", "train", "valid")


def best_epoch(clean: DataFrame) -> DataFrame:
    """Earliest epoch with the best validation accuracy above 0, else the run's last epoch with a
    null accuracy."""
    good = (
        (F.col("split") == "valid")
        & (F.col("metric") == "accuracy")
        & F.col("value").isNotNull()
        & ~F.isnan("value")
        & (F.col("value") > 0)
    )
    pick = F.max_by(F.struct("epoch", "value"), F.when(good, F.struct(F.col("value"), -F.col("epoch"))))
    per_run = clean.groupBy("run_id").agg(
        F.max("model").alias("model"), F.max("epoch").alias("_last"), pick.alias("_best")
    )
    return per_run.select(
        "run_id",
        "model",
        F.coalesce(F.col("_best.epoch"), F.col("_last")).alias("best_epoch"),
        F.col("_best.value").alias("best_valid_accuracy"),
    )


def training_cost(history: DataFrame, best: DataFrame) -> DataFrame:
    """Seconds that each run trained, lost to restarts, and spent after its best epoch.

    An epoch of an attempt ends with its last log row and starts with the end of the attempt's epoch before
    it; the first one counts 0 seconds. It is lost if a later attempt logged the same epoch again. ``best``
    has the ``best_epoch`` of each run.
    """
    ends = history.groupBy("run_id", "attempt", "epoch").agg(
        F.max("model").alias("model"), (F.unix_micros(F.max("logged_at")) / 1e6).alias("end")
    )
    before = F.lag("end").over(Window.partitionBy("run_id", "attempt").orderBy("epoch"))
    again = F.max("attempt").over(Window.partitionBy("run_id", "epoch"))
    epochs = ends.withColumn("seconds", F.coalesce(F.col("end") - before, F.lit(0.0))).withColumn("lost", again > F.col("attempt"))
    late = ~F.col("lost") & (F.col("epoch") > F.col("best_epoch"))

    def seconds(when):
        return F.sum(F.when(when, F.col("seconds")).otherwise(0.0))

    return epochs.join(best.select("run_id", "best_epoch"), "run_id").groupBy("run_id").agg(
        F.max("model").alias("model"),
        F.count("*").alias("epochs_trained"),
        F.sum("seconds").alias("train_seconds"),
        seconds(F.col("lost")).alias("lost_seconds"),
        seconds(late).alias("late_seconds"),
    )


def planned_epochs(model_col: str = "model"):
    expr = None
    for prefix, n in PLANNED_EPOCHS.items():
        cond = F.col(model_col).startswith(prefix)
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr


def run_status(history: DataFrame) -> DataFrame:
    """Per run: attempts, last epoch, planned epochs, completion, relogged epochs and time span.

    Every step is a counting aggregate, so no per-run list is built however many rows a run logs:
    (run, attempt) rows give attempts and the time span; (run, epoch, attempt) rows, counted per
    (run, epoch), give the epochs logged under more than one attempt.
    """
    per_attempt = history.groupBy("run_id", "attempt").agg(
        F.max("model").alias("model"),
        F.max("dataset").alias("dataset"),
        F.max("epoch").alias("last_epoch"),
        F.min("logged_at").alias("started"),
        F.max("logged_at").alias("finished"),
    )
    runs = per_attempt.groupBy("run_id").agg(
        F.max("model").alias("model"),
        F.max("dataset").alias("dataset"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("last_epoch").alias("last_epoch"),
        F.min("started").alias("started"),
        F.max("finished").alias("finished"),
    )
    epoch_attempts = history.groupBy("run_id", "epoch", "attempt").agg(F.lit(1).alias("_one")).groupBy(
        "run_id", "epoch"
    ).agg(F.count(F.lit(1)).alias("_attempts"))
    relogged = epoch_attempts.groupBy("run_id").agg(
        F.sum(F.when(F.col("_attempts") > 1, 1).otherwise(0)).cast("int").alias("relogged_epochs")
    )
    planned = planned_epochs()
    return runs.join(relogged, on="run_id", how="inner").select(
        "run_id",
        "model",
        "dataset",
        "attempts",
        "last_epoch",
        planned.alias("planned"),
        F.when(planned.isNotNull(), F.col("last_epoch") >= planned).alias("complete"),
        "relogged_epochs",
        "started",
        "finished",
    )
