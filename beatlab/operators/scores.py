"""Scoring rows of the two classifier views: the live row per checkpoint and beat, predictions,
log-probabilities, view pairing, late fusion and fusion-weight reports.

Scoring rows are ``(score_id, model, view, dataset, epoch, split, source_file, line_no, label,
logits, scored_at)``; a beat may be rescored by the same checkpoint, and the latest row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlab.functions.columns import argmax, log_softmax, usable_logits

_SCORE_FIELDS = ["score_id", "view", "dataset", "split", "label", "logits", "scored_at"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (model, epoch, source_file, line_no): the latest ``scored_at``, then the highest
    ``score_id``. The key is nearly unique, so the shuffle is even; the partial aggregate drops
    rescorings before they are shuffled."""
    order = F.struct("scored_at", "score_id")
    one = scores.groupBy("model", "epoch", "source_file", "line_no").agg(
        F.max_by(F.struct(*_SCORE_FIELDS), order).alias("r")
    )
    return one.select("model", "epoch", "source_file", "line_no", "r.*")


def evaluable(scores: DataFrame) -> DataFrame:
    """Latest rows with a known label and usable logits (K finite values), with their ``prediction``."""
    rows = latest_scores(scores)
    keep = F.col("label").isNotNull() & usable_logits(F.col("logits"), F.col("dataset"))
    return rows.where(keep).withColumn("prediction", argmax(F.col("logits")))


def predict_class(scores: DataFrame) -> DataFrame:
    """Predicted class of every scoring row: the lowest index of the largest logit."""
    return scores.select("score_id", argmax(F.col("logits")).alias("prediction"))


def log_probabilities(scores: DataFrame) -> DataFrame:
    """Log-probabilities of every scoring row; null for null, empty or NaN-holding logits."""
    return scores.select("score_id", log_softmax(F.col("logits")).alias("log_probs"))


def pair_views(scores: DataFrame) -> DataFrame:
    """Both views' scores of a beat on one row.

    Per (dataset, source_file, line_no) and view, the usable row of the highest epoch, then latest
    ``scored_at``, then highest ``score_id``. Both views are picked in a single aggregation keyed
    by the beat, so pairing costs one shuffle and no join.
    """
    usable = scores.where(usable_logits(F.col("logits"), F.col("dataset")))
    payload = F.struct("logits", "epoch", "split", "label")
    order = F.struct("epoch", "scored_at", "score_id")

    def pick(view):
        return F.max_by(F.when(F.col("view") == view, payload), F.when(F.col("view") == view, order))

    both = usable.groupBy("dataset", "source_file", "line_no").agg(pick("raw").alias("r"), pick("spec").alias("s"))
    return both.where(F.col("r").isNotNull() & F.col("s").isNotNull()).select(
        "dataset",
        "source_file",
        "line_no",
        F.coalesce(F.col("r.label"), F.col("s.label")).alias("label"),
        F.col("r.split").alias("split_r"),
        F.col("s.split").alias("split_s"),
        F.col("r.epoch").alias("epoch_r"),
        F.col("s.epoch").alias("epoch_s"),
        F.col("r.logits").alias("logits_r"),
        F.col("s.logits").alias("logits_s"),
    )


def view_agreement(pairs: DataFrame) -> DataFrame:
    """Per (dataset, split): how often the views agree and which one is right."""
    rows = pairs.where(F.col("label").isNotNull() & (F.col("split_r") == F.col("split_s"))).select(
        "dataset",
        F.col("split_r").alias("split"),
        (argmax(F.col("logits_r")) == F.col("label")).alias("_r"),
        (argmax(F.col("logits_s")) == F.col("label")).alias("_s"),
        (argmax(F.col("logits_r")) == argmax(F.col("logits_s"))).alias("_a"),
    )

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    r, s = F.col("_r"), F.col("_s")
    return rows.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n"),
        count(F.col("_a")).alias("agree"),
        count(r & s).alias("both_right"),
        count(r & ~s).alias("raw_only_right"),
        count(~r & s).alias("spec_only_right"),
        count(~r & ~s).alias("both_wrong"),
    ).withColumn("agree_rate", F.col("agree") / F.col("n"))


def late_fusion_weights(tensors: DataFrame, epoch: int = 10) -> DataFrame:
    """(dataset, WR, WS) per dataset from the ``late_fusion_<dataset>`` model at ``epoch``."""
    lf = tensors.where(F.col("model").startswith("late_fusion_") & (F.col("epoch") == epoch))
    lf = lf.withColumn("dataset", F.regexp_extract("model", r"^late_fusion_(.*)$", 1))
    return lf.groupBy("dataset").agg(
        F.max(F.when(F.col("tensor") == "WR", F.col("values"))).alias("WR"),
        F.max(F.when(F.col("tensor") == "WS", F.col("values"))).alias("WS"),
    ).where(F.col("WR").isNotNull() & F.col("WS").isNotNull())


def late_fusion(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """``fused = WR * logits_r + WS * logits_s`` per class, and its argmax.

    ``weights`` holds one row per dataset (K values each), so the broadcast is bounded by the number
    of datasets.
    """
    joined = pairs.join(F.broadcast(weights), on="dataset", how="inner")
    fused = F.zip_with(
        F.zip_with(F.col("WR"), F.col("logits_r"), lambda w, z: w * z),
        F.zip_with(F.col("WS"), F.col("logits_s"), lambda w, z: w * z),
        lambda a, b: a + b,
    )
    return joined.withColumn("fused", fused).withColumn("prediction", argmax(F.col("fused"))).select(
        "dataset", "source_file", "line_no", "label", "fused", "prediction"
    )


def fusion_weights(tensors: DataFrame) -> DataFrame:
    """Late-fusion weights per element and their softmax across classes within each view."""
    lf = tensors.where(F.col("model").startswith("late_fusion_") & F.col("tensor").isin("WR", "WS"))
    cells = lf.select(
        "model",
        "epoch",
        "tensor",
        F.when(F.col("tensor") == "WR", "raw").otherwise("spec").alias("view"),
        F.posexplode("values").alias("label", "weight"),
    )
    group = Window.partitionBy("model", "epoch", "tensor")
    shifted = F.exp(F.col("weight") - F.max("weight").over(group))
    return cells.withColumn("_e", shifted).select(
        "model",
        "epoch",
        "view",
        F.col("label").cast("int").alias("label"),
        "weight",
        (F.col("_e") / F.sum("_e").over(group)).alias("attention"),
    )


def attach_predictions(pairs: DataFrame, fused: DataFrame | None) -> DataFrame:
    """Long table (dataset, method, label, prediction) of the raw view, the spectrogram view and,
    when given, late fusion over the same pairs."""
    base = pairs.select(
        "dataset",
        "source_file",
        "line_no",
        "label",
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("method"), argmax(F.col("logits_r")).alias("prediction")),
                F.struct(F.lit("spec").alias("method"), argmax(F.col("logits_s")).alias("prediction")),
            )
        ).alias("m"),
    ).select("dataset", "label", "m.method", "m.prediction")
    if fused is None:
        return base
    return base.unionByName(
        fused.select("dataset", "label", F.lit("late_fusion").alias("method"), "prediction")
    )


def rescoring_check(scores: DataFrame) -> DataFrame:
    """Per checkpoint: beats scored more than once, and how many of those rescorings changed the
    logits. A rescoring should repeat the first result; a change points at a non-deterministic or
    altered model. Logits are compared exactly (NaN equal to NaN) through their distinct values."""
    per_beat = scores.groupBy("model", "epoch", "source_file", "line_no", "logits").agg(
        F.count(F.lit(1)).alias("_n")
    ).groupBy("model", "epoch", "source_file", "line_no").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    return per_beat.groupBy("model", "epoch").agg(
        F.count(F.lit(1)).alias("n_beats"),
        F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).cast("bigint").alias("n_rescored"),
        F.sum(F.when(F.col("_variants") > 1, 1).otherwise(0)).cast("bigint").alias("n_changed"),
    )
