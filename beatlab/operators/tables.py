"""Relational reports over validated beats: class counts, weights, caps, duplicates, baselines.

Inputs are signal tables as produced by :func:`beatlab.sources.beats.ingest` (one row per valid
file line). Every report aggregates first, map-side, so only per-class rows are shuffled; windows
run over those small aggregates, never over row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlab.functions.columns import DATASET_CLASSES


def distinct_labels(signals: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Classes present per group."""
    return signals.select(*by, "label").distinct()


def class_counts(signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table")) -> DataFrame:
    """Beats per (group, label), combined map-side."""
    return signals.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))


def class_distribution(signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table")) -> DataFrame:
    """Beats per class with its share of the group, ordered by group then label."""
    counts = class_counts(signals, by)
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n") / total).orderBy(*by, "label")


def attach_class_names(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``code`` and ``name`` from the class dictionary, joined by (dataset, label) key.

    Counts without a dictionary entry keep null names. The dictionary holds a handful of rows per
    dataset; Spark broadcasts it under its size threshold and adaptive execution re-plans the join
    from the measured size of the aggregated side.
    """
    names = classes.select("dataset", "label", "code", "name").dropDuplicates(["dataset", "label"])
    return counts.join(names, on=["dataset", "label"], how="left")


def class_weights(signals: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Balanced weight ``N / (K * n_c)`` per class present in each group."""
    counts = class_counts(signals, by)
    group = Window.partitionBy(*by)
    return counts.withColumn(
        "weight",
        F.sum("n").over(group).cast("double") / (F.count(F.lit(1)).over(group) * F.col("n")),
    ).orderBy(*by, "label")


def attach_class_weights(signals: DataFrame, weights: DataFrame, missing: float | None = None) -> DataFrame:
    """Adds each row's class weight. A row whose class has none gets ``missing``, or raises an error without it.

    ``weights`` holds one row per (dataset, label), at most the sum of the datasets' class counts
    (labels are validated to 0..K-1), so the broadcast is bounded by construction.
    """
    w = F.broadcast(weights.select("dataset", "label", F.col("weight").alias("_w")))
    joined = signals.join(w, on=["dataset", "label"], how="left")
    if missing is not None:
        return joined.withColumn("weight", F.coalesce("_w", F.lit(missing))).drop("_w")
    return joined.withColumn(
        "weight",
        F.when(F.col("_w").isNotNull(), F.col("_w")).otherwise(
            F.raise_error(F.concat(F.lit("no class weight for label "), F.col("label").cast("string")))
        ),
    ).drop("_w")


def downsample_cap(signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table")) -> DataFrame:
    """Per group: classes present, the second-largest class count (tied counts each take a place)
    and ``cap = floor(second / 2)``; both null for a group with one class."""
    counts = class_counts(signals, by)
    ranked = counts.withColumn("_pos", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("n"), "label")))
    return ranked.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.max(F.when(F.col("_pos") == 2, F.col("n"))).alias("second_count"),
    ).withColumn("cap", F.floor(F.col("second_count") / 2).cast("bigint"))


def imbalance_report(signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table")) -> DataFrame:
    """Per class of each group: count, balanced weight, and the rows the reduced variant keeps,
    ``min(n, cap)`` (null when the group has one class). One aggregate feeds all three."""
    group = Window.partitionBy(*by)
    counts = class_counts(signals, by).withColumn(
        "_pos", F.row_number().over(group.orderBy(F.desc("n"), "label"))
    )
    return (
        counts.withColumn("_second", F.max(F.when(F.col("_pos") == 2, F.col("n"))).over(group))
        .withColumn(
            "weight", F.sum("n").over(group).cast("double") / (F.count(F.lit(1)).over(group) * F.col("n"))
        )
        .withColumn("n_kept", F.least(F.col("n"), F.floor(F.col("_second") / 2)).cast("bigint"))
        .select(*by, "label", "n", "weight", "n_kept")
        .orderBy(*by, "label")
    )


def dataset_summary(signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table")) -> DataFrame:
    """Records and distinct classes per group. The class set per group has at most K members."""
    return signals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.size(F.collect_set("label")).cast("int").alias("num_classes"),
    )


def count_distinct_rows(
    signals: DataFrame, by: tuple[str, ...] = ("dataset",), values: str = "samples"
) -> DataFrame:
    """Beats, distinct (signal, label) contents and distinct signals per group, compared exactly.

    One shuffle by (group, signal): the partial aggregate collapses repeated contents map-side, so a
    signal repeated many times costs one row per input partition.
    """
    per_signal = signals.groupBy(*by, values).agg(
        F.count(F.lit(1)).alias("_rows"), F.size(F.collect_set("label")).alias("_labels")
    )
    return per_signal.groupBy(*by).agg(
        F.sum("_rows").alias("n_beats"),
        F.sum("_labels").cast("bigint").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_distinct_signals"),
    )


def duplicate_beats(signals: DataFrame, values: str = "samples") -> DataFrame:
    """Groups of two or more beats of one dataset with element-wise equal signals: the smallest
    (file, line), the number of lines, their distinct labels ascending, and whether they conflict."""
    groups = signals.groupBy("dataset", values).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.struct("source_file", "line_no")).alias("_first"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return groups.where(F.col("n_lines") >= 2).select(
        "dataset",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
        "n_lines",
        "labels",
        (F.size("labels") > 1).alias("conflict"),
    )


def approx_distinct_signals(
    signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table"), rsd: float = 0.01, values: str = "samples"
) -> DataFrame:
    """Exact beat count and a one-pass HyperLogLog++ estimate of distinct signals per group."""
    return signals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_beats"),
        F.approx_count_distinct(F.xxhash64(values), rsd).alias("approx_distinct"),
    )


def majority_baseline(signals: DataFrame, by: tuple[str, ...] = ("dataset", "source_table")) -> DataFrame:
    """Scores of always predicting the most common class (lowest label on ties): accuracy is its
    share, weighted F1 is ``share * 2 * share / (1 + share)`` and MCC is 0."""
    counts = class_counts(signals, by)
    group = Window.partitionBy(*by)
    top = counts.withColumn("_total", F.sum("n").over(group)).withColumn(
        "_pos", F.row_number().over(group.orderBy(F.desc("n"), "label"))
    ).where(F.col("_pos") == 1)
    share = F.col("n") / F.col("_total")
    return top.select(
        *by,
        F.col("label").alias("majority"),
        F.col("_total").alias("n"),
        share.alias("accuracy"),
        (share * 2 * share / (1 + share)).alias("weighted_f1"),
        F.lit(0.0).alias("mcc"),
    )


# Class each ptbdb file group stands for.
PTBDB_FILE_CLASS = {"ptbdb_normal": 0, "ptbdb_abnormal": 1}


def file_label_mismatch(signals: DataFrame) -> DataFrame:
    """Per ptbdb file of a class-named group: beats, beats whose label contradicts the file's class,
    and their share. Labels are not changed."""
    file_class = None
    for table, cls in PTBDB_FILE_CLASS.items():
        cond = F.col("source_table") == table
        file_class = F.when(cond, F.lit(cls)) if file_class is None else file_class.when(cond, F.lit(cls))
    tagged = signals.where(F.col("dataset") == "ptbdb").withColumn("_cls", file_class).where(F.col("_cls").isNotNull())
    return (
        tagged.groupBy("source_file", "source_table")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("label") != F.col("_cls"), 1).otherwise(0)).cast("bigint").alias("mismatched"),
        )
        .withColumn("share", F.col("mismatched") / F.col("n"))
    )


def filter_class(signals: DataFrame, dataset: str = "mitbih", labels=(1, 2, 3)) -> DataFrame:
    """Beats of one dataset whose label is in ``labels``; an empty set selects nothing."""
    labels = list(labels)
    if not labels:
        return signals.where(F.lit(False))
    return signals.where((F.col("dataset") == dataset) & F.col("label").isin(labels))


def union_sources(signals: DataFrame, source_tables) -> DataFrame:
    """Beats of several source tables as one set, read in one pass; duplicates are kept and labels come
    from the rows, never from the file name."""
    return signals.where(F.col("source_table").isin(*source_tables))


def ptbdb_pool(signals: DataFrame) -> DataFrame:
    """All valid beats of the ptbdb dataset, whatever file they came in."""
    return signals.where(F.col("dataset") == "ptbdb")


def delivery_delay_quantiles(first: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of ``received_at - recorded_at`` in seconds per
    source table, over dated first deliveries. The sketch's rank error is ``1 / accuracy`` of n."""
    dated = first.where(F.col("recorded_at").isNotNull()).withColumn(
        "_delay", (F.unix_micros("received_at") - F.unix_micros("recorded_at")).cast("double") / 1e6
    )
    q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy)
    return dated.groupBy("dataset", "source_table").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dataset",
        "source_table",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def unscaled_beats(signals: DataFrame, values: str = "samples", by=("dataset", "source_table")) -> DataFrame:
    """Per group: valid beats whose samples leave [0, 1] (delivered unscaled), their share, and the
    lowest and highest sample among them. Validation accepts such beats; models expect scaled input."""
    lo, hi = F.array_min(values), F.array_max(values)
    flagged = signals.select(*by, lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_out", (F.col("_lo") < 0) | (F.col("_hi") > 1)
    )
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_beats"),
        F.sum(F.when(F.col("_out"), 1).otherwise(0)).cast("bigint").alias("n_unscaled"),
        F.min(F.when(F.col("_out"), F.col("_lo"))).alias("min_sample"),
        F.max(F.when(F.col("_out"), F.col("_hi"))).alias("max_sample"),
    ).withColumn("share", F.col("n_unscaled") / F.col("n_beats"))
