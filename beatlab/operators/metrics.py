"""Classification metrics as aggregates: confusion counts feed accuracy, weighted F1, Matthews
correlation and per-class scores, grouped by any columns (model, epoch, split, ...).

Only the confusion aggregate touches row-level data, and it is combined map-side; everything
after it works on (group x K x K) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlab.functions.columns import log_softmax

GROUP = ("model", "epoch", "split")


def confusion_counts(df: DataFrame, by=GROUP, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (group, true label, predicted class)."""
    return df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_margins(confusion: DataFrame, by=GROUP) -> DataFrame:
    """Per (group, class k): ``support`` t_k, ``predicted`` p_k and ``tp``, for every class that is
    true or predicted at least once."""
    as_true = confusion.select(
        *by, F.col("label").alias("k"), F.col("n").alias("t"), F.lit(0).cast("bigint").alias("p"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
    )
    as_pred = confusion.select(
        *by, F.col("prediction").alias("k"), F.lit(0).cast("bigint").alias("t"), F.col("n").alias("p"),
        F.lit(0).cast("bigint").alias("tp"),
    )
    return as_true.unionByName(as_pred).groupBy(*by, "k").agg(
        F.sum("t").alias("support"), F.sum("p").alias("predicted"), F.sum("tp").alias("tp")
    )


def per_class_metrics(confusion: DataFrame, by=GROUP) -> DataFrame:
    """Precision, recall and F1 of every class; 0 where a denominator is 0."""
    m = class_margins(confusion, by)
    tp = F.col("tp").cast("double")
    return m.select(
        *by,
        F.col("k").alias("label"),
        "support",
        "predicted",
        "tp",
        F.when(F.col("predicted") > 0, tp / F.col("predicted")).otherwise(0.0).alias("precision"),
        F.when(F.col("support") > 0, tp / F.col("support")).otherwise(0.0).alias("recall"),
        F.when(F.col("support") + F.col("predicted") > 0, 2 * tp / (F.col("support") + F.col("predicted")))
        .otherwise(0.0)
        .alias("f1"),
    )


def summary_metrics(confusion: DataFrame, by=GROUP) -> DataFrame:
    """Per group: n, correct, accuracy, Matthews correlation and support-weighted F1.

    MCC is computed in doubles so N^2 cannot overflow, and is 0 when its denominator is 0.
    """
    m = class_margins(confusion, by)
    t = F.col("support").cast("double")
    p = F.col("predicted").cast("double")
    per_group = m.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.sum(t * p).alias("_tp_sum"),
        F.sum(p * p).alias("_pp"),
        F.sum(t * t).alias("_tt"),
        F.sum(F.when(t > 0, t * 2 * F.col("tp") / (t + p)).otherwise(0.0)).alias("_f1_num"),
    )
    n = F.col("n").cast("double")
    c = F.col("correct").cast("double")
    denom = F.sqrt((n * n - F.col("_pp")) * (n * n - F.col("_tt")))
    return per_group.select(
        *by,
        "n",
        "correct",
        (c / n).alias("accuracy"),
        F.when(denom > 0, (c * n - F.col("_tp_sum")) / denom).otherwise(0.0).alias("mcc"),
        (F.col("_f1_num") / n).alias("weighted_f1"),
    )


def evaluate(df: DataFrame, by=GROUP, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, MCC and weighted F1 per group from one confusion count."""
    return summary_metrics(confusion_counts(df, by, label, prediction), by)


def nll(logits: str = "logits", label: str = "label"):
    """Negative log-likelihood of the true class, from a stable log-softmax."""
    return -F.element_at(log_softmax(F.col(logits)), F.col(label) + 1)


def cross_entropy(df: DataFrame, weights: DataFrame, by=GROUP, batch_col: str | None = None) -> DataFrame:
    """Mean NLL and class-weighted ``sum(w_y * nll) / sum(w_y)`` per group.

    With ``batch_col``, also ``batch_mean_loss``: the weighted loss of each mini-batch, averaged
    over the group's batches without weighting, as a training loop reports it.
    ``weights`` is (dataset, label, weight): at most the datasets' class counts, broadcast.
    """
    w = F.broadcast(weights.select("dataset", "label", F.col("weight").alias("_w")))
    rows = df.join(w, on=["dataset", "label"], how="left").withColumn("_nll", nll())
    if batch_col is None:
        return rows.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_nll").alias("loss"),
            (F.sum(F.col("_w") * F.col("_nll")) / F.sum("_w")).alias("weighted_loss"),
        )
    batches = rows.groupBy(*by, batch_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_nll").alias("_l"),
        F.sum(F.col("_w") * F.col("_nll")).alias("_wl"),
        F.sum("_w").alias("_ws"),
    )
    return batches.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        (F.sum("_l") / F.sum("_n")).alias("loss"),
        (F.sum("_wl") / F.sum("_ws")).alias("weighted_loss"),
        F.count(F.lit(1)).alias("n_batches"),
        F.avg(F.col("_wl") / F.col("_ws")).alias("batch_mean_loss"),
    )


def rank_checkpoints(report: DataFrame, within=("dataset",)) -> DataFrame:
    """Ranks checkpoints within each group by MCC, accuracy and weighted F1 (all descending), then
    model name ascending and epoch descending, so ranks are unique. The report holds one row per
    checkpoint, so the window runs over aggregated rows."""
    order = Window.partitionBy(*within).orderBy(
        F.desc("mcc"), F.desc("accuracy"), F.desc("weighted_f1"), F.asc("model"), F.desc("epoch")
    )
    return report.withColumn("rank", F.row_number().over(order))


def accuracy(confusion: DataFrame, by=GROUP) -> DataFrame:
    """n, correct and their ratio per group."""
    return summary_metrics(confusion, by).select(*by, "n", "correct", "accuracy")


def weighted_f1(confusion: DataFrame, by=GROUP) -> DataFrame:
    """Support-weighted F1 per group; a class never predicted scores 0."""
    return summary_metrics(confusion, by).select(*by, "n", "weighted_f1")


def matthews_corrcoef(confusion: DataFrame, by=GROUP) -> DataFrame:
    """Multiclass Matthews correlation per group, 0 when its denominator is 0."""
    return summary_metrics(confusion, by).select(*by, "n", "mcc")
