"""Fitting and fusion jobs: classifier heads, late-fusion weights, intermediate fusion, and the
fusion operators on stand-in feature vectors.

Each fit freezes its training table (a reliable checkpoint), then runs full-table optimizer steps,
each one Spark aggregate. Fitted parameters go to the model registry by name and epoch, with the
loss, accuracy, MCC and F1 of each epoch; ``models`` names another registry than the session's.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.functions import optim
from beatlab.functions.columns import DATASET_CLASSES, SIGNAL_LENGTH, num_classes_of
from beatlab.operators import fitting as fit
from beatlab.operators import fusion as fu
from beatlab.operators import metrics as M
from beatlab.operators import sampling as smp
from beatlab.operators import scores as S
from beatlab.operators import tables as ops
from beatlab.plans.evaluation import PAIRS_SQL
from beatlab.sources import beats as src
from beatlab.sources import registry, store
from beatlab.sources.tables import load

# Adamax rates of late-fusion fitting per dataset.
FUSION_RATES = {"mitbih": 0.0003, "ptbdb": 0.001}


def _cached(df: DataFrame) -> DataFrame:
    return fit.frozen(df).persist()


def fit_linear_head(
    spark: SparkSession,
    train: DataFrame,
    spec: fit.HeadSpec,
    model: str,
    valid: DataFrame | None = None,
    max_epochs: int = 150,
    theta0: np.ndarray | None = None,
):
    """Fits a softmax head by full-table L-BFGS steps. Returns (theta, final loss, history rows).
    With ``valid``, every evaluation covers both tables in one pass, so validation metrics of each
    epoch cost no extra job."""
    parts = [train] if valid is None else [train, valid]
    table = _cached(fit.with_parts(*parts))
    last: dict = {}
    history: list[tuple] = []

    def objective(theta):
        evs = fit.evaluate_head_parts(table, spec, theta, len(parts))
        last["evs"] = evs
        return evs[0].loss, evs[0].gradient

    def callback(epoch, theta, loss):
        history.extend(fit.history_rows(model, "train", epoch, loss, last["evs"][0].confusion))
        if valid is not None:
            ev = last["evs"][1]
            history.extend(fit.history_rows(model, "valid", epoch, ev.loss, ev.confusion))

    x0 = np.zeros(spec.n_params) if theta0 is None else theta0
    theta, loss, _ = optim.lbfgs(objective, x0, max_iter=max_epochs, callback=callback)
    table.unpersist()
    return theta, loss, history


def _weighted(rows: DataFrame, by=("dataset",), train: DataFrame | None = None) -> DataFrame:
    """Rows with their class's balanced weight, computed from ``train`` (default: the rows). Rows of a class that
    ``train`` lacks weigh 0: they count in accuracy, not in the loss."""
    return ops.attach_class_weights(rows, ops.class_weights(rows if train is None else train, by), None if train is None else 0.0)


def _head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The mitbih training beats for a head over their 187 samples: x, label and weight."""
    beats = src.ingest(load(spark, root, "ecg_beats"), keep_samples=True).where(F.col("source_table") == "mitbih_train")
    return _weighted(beats).select(F.col("samples").alias("x"), "label", "weight")


def fit_head(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """A linear class head over the 187 samples of the mitbih training beats (the identity stands in
    for a frozen encoder), fitted under class-weighted cross-entropy by damped Newton steps until the
    loss is within a fraction of a percent of its minimum. One row per (label, feature); feature 187
    is the bias."""
    spec = fit.HeadSpec("head", 5, 187)
    table = _cached(_head_rows(spark, root))
    theta, steps = fit.newton_head(table, spec)
    table.unpersist()
    history = [row for i, ev in enumerate(steps, 1) for row in fit.history_rows("head_mitbih", "train", i, ev.loss, ev.confusion)]
    w, b, _ = spec.unpack(theta)
    epoch = max([h[2] for h in history], default=0)
    registry.save_fit(registry.tensor_rows(spark, "head_mitbih", epoch, {"W": w, "b": b}), history, models)
    rows = [(int(k), int(j), float(w[k, j])) for k in range(5) for j in range(187)]
    rows += [(int(k), 187, float(b[k])) for k in range(5)]
    return spark.createDataFrame(rows, "label int, feature int, value double")


def compare_balancing(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Which way of balancing classes serves each class better: a head fitted on all mitbih training beats
    with balanced weights, or one on the reduced table with equal weights. Both are tested on the same
    test beats; one row per variant and class among them."""
    valid = fit.frozen(src.ingest(load(spark, root, "ecg_beats"), keep_samples=True).where("dataset = 'mitbih'"))
    train, test = (valid.where(F.col("source_table") == f"mitbih_{split}") for split in ("train", "test"))
    caps = ops.downsample_cap(train).select("source_table", "cap")
    equal = F.lit(1.0).alias("weight")
    variants = {"full": _weighted(train), "reduced": smp.downsample_classes(train, caps, seed).withColumn("weight", equal)}
    x = F.col("samples").alias("x")
    held_out = _cached(test.select(x, "label", equal))
    spec = fit.HeadSpec("head", DATASET_CLASSES["mitbih"], SIGNAL_LENGTH)
    rows = []
    for variant, beats in variants.items():
        table = _cached(beats.select(x, "label", "weight"))
        theta, _ = fit.newton_head(table, spec, floor=1e-3)
        fitted_on = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
        confusion = fit.evaluate_head(held_out, spec, theta).confusion
        for label, (row, column) in enumerate(zip(confusion, confusion.T, strict=True)):
            if n := int(row.sum()):
                precision = float(column[label] / column.sum()) if column.sum() else None
                rows.append((variant, label, fitted_on.get(label, 0), n, float(row[label] / n), precision))
        table.unpersist()
    held_out.unpersist()
    return spark.createDataFrame(rows, "variant string, label int, n_train bigint, n_test bigint, recall double, precision double")


def model_registry(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Stores all delivered models, view networks and fusions, in one registry and lists what can be loaded.
    A model's tensors may lie in both delivered tables; of a tensor in both, the network table's counts."""
    models = models or store.fresh_folder(spark, "models")
    networks = load(spark, root, "network_tensors")
    others = load(spark, root, "model_tensors").join(networks.select("model", "epoch", "tensor"), ["model", "epoch", "tensor"], "left_anti")
    registry.save_models(networks.unionByName(others), models)
    return registry.list_models(spark, models)


MODEL_REGISTRY_SQL = """
WITH tensors AS (
  SELECT * FROM network_tensors
  UNION ALL SELECT * FROM model_tensors m
  WHERE NOT EXISTS (SELECT 1 FROM network_tensors n WHERE (n.model, n.epoch, n.tensor) = (m.model, m.epoch, m.tensor))
), models AS (
  SELECT model, epoch, CAST(count(*) AS INTEGER) AS n_tensors, sum(len("values")) AS n_parameters
  FROM tensors GROUP BY model, epoch
  HAVING bool_and(len("values") = list_product(shape) AND len(list_filter("values", lambda v: v IS NULL OR NOT isfinite(v))) = 0)
)
SELECT *, epoch = max(epoch) OVER (PARTITION BY model) AS latest FROM models
"""


def compare_optimizers(spark: SparkSession, root: str, steps: int = 20) -> DataFrame:
    """The head of :func:`fit_head` after each full-table step of two optimizers, both from zero: Adam
    with a warm-up rate, and Adamax with a fixed one. Each pass over the table serves both."""
    spec = fit.HeadSpec("head", 5, 187)
    table = _cached(_head_rows(spark, root))
    optimizers = {
        "adam_noam": (optim.adam_step, lambda step: optim.noam_rate(0.1, step)),
        "adamax": (optim.adamax_step, lambda step: 0.001),
    }
    state = {name: (np.zeros(spec.n_params),) * 3 for name in optimizers}
    rates: dict[str, float | None] = dict.fromkeys(optimizers)
    rows = []
    for step in range(steps + 1):
        evaluations = fit.evaluate_heads(table, spec, [theta for theta, _, _ in state.values()])
        for (name, (update, rate)), now in zip(optimizers.items(), evaluations, strict=True):
            theta, m, v = state[name]
            rows.append((name, step, rates[name], float(now.loss), float(np.linalg.norm(theta))))
            rates[name] = rate(step + 1)
            state[name] = update(theta, now.gradient, m, v, step + 1, rates[name])
    table.unpersist()
    return spark.createDataFrame(rows, "optimizer string, step int, rate double, loss double, weight_norm double")


def _fusion_pairs(spark: SparkSession, root: str, dataset: str, split: str) -> DataFrame:
    pairs = S.pair_views(load(spark, root, "beat_scores"))
    return pairs.where(
        (F.col("dataset") == dataset)
        & (F.col("split_r") == split)
        & (F.col("split_s") == split)
        & F.col("label").isNotNull()
    )


def fit_late_fusion(
    spark: SparkSession, root: str, dataset: str = "mitbih", seed: int = 42, max_epochs: int = 100, models: str | None = None
) -> DataFrame:
    """Per-class late-fusion weights WR and WS fitted on training pairs from a small random start,
    by full-table L-BFGS steps (the loss is convex in the weights). One row per (tensor, label)."""
    k = DATASET_CLASSES[dataset]
    train_pairs = _fusion_pairs(spark, root, dataset, "train")
    valid_pairs = _fusion_pairs(spark, root, dataset, "valid")
    table = _cached(fit.with_parts(_weighted(train_pairs), _weighted(valid_pairs, train=train_pairs)))
    model = f"late_fusion_{dataset}"
    last: dict = {}
    history: list[tuple] = []

    def objective(theta):
        evs = fit.late_fusion_parts(table, theta[:k], theta[k:], k, 2)
        last["evs"] = evs
        return evs[0].loss, evs[0].gradient

    def callback(epoch, theta, loss):
        history.extend(fit.history_rows(model, "train", epoch, loss, last["evs"][0].confusion))
        history.extend(fit.history_rows(model, "valid", epoch, last["evs"][1].loss, last["evs"][1].confusion))

    x0 = 0.01 * np.random.default_rng(seed).standard_normal(2 * k)
    theta, _, epochs = optim.lbfgs(objective, x0, max_iter=max_epochs, callback=callback)
    registry.save_fit(registry.tensor_rows(spark, model, epochs, {"WR": theta[:k], "WS": theta[k:]}), history, models)
    table.unpersist()
    rows = [("WR", j, float(theta[j])) for j in range(k)] + [("WS", j, float(theta[k + j])) for j in range(k)]
    return spark.createDataFrame(rows, "tensor string, label int, value double")


def late_fusion_adamax_steps(spark: SparkSession, root: str, dataset: str = "mitbih", steps: int = 10) -> DataFrame:
    """Fixed full-table Adamax steps of late-fusion fitting from WR = WS = 1: the weights and the
    loss after every step (step 0 is the start)."""
    k = DATASET_CLASSES[dataset]
    train = _cached(_weighted(_fusion_pairs(spark, root, dataset, "train")))
    rate = FUSION_RATES[dataset]
    theta = np.ones(2 * k)
    m = np.zeros(2 * k)
    u = np.zeros(2 * k)
    rows = []
    for step in range(steps + 1):
        ev = fit.late_fusion_sums(train, theta[:k], theta[k:], k)
        for j in range(2 * k):
            rows.append((step, "WR" if j < k else "WS", j % k, float(theta[j]), float(ev.loss)))
        if step < steps:
            theta, m, u = optim.adamax_step(theta, ev.gradient, m, u, step + 1, rate)
    train.unpersist()
    return spark.createDataFrame(rows, "step int, tensor string, label int, value double, loss double")


def _adamax_steps_sql(dataset: str = "mitbih", k: int = 5, steps: int = 10, rate: float = 0.0003) -> str:
    """Plain SQL for :func:`late_fusion_adamax_steps`: the steps unrolled into one state and one
    full-table evaluation per step."""
    ones = ", ".join(["1.0"] * (2 * k))
    zeros = ", ".join(["0.0"] * (2 * k))
    sql = [
        "WITH " + PAIRS_SQL,
        f""", train AS (
  SELECT logits_r, logits_s, label FROM pairs
  WHERE dataset = '{dataset}' AND split_r = 'train' AND split_s = 'train' AND label IS NOT NULL
), cw AS (
  SELECT label, CAST(sum(count(*)) OVER () AS DOUBLE) / (count(*) OVER () * count(*)) AS w FROM train GROUP BY label
), tw AS (SELECT t.*, cw.w FROM train t JOIN cw USING (label))
, s0 AS (SELECT [{ones}]::DOUBLE[] AS th, [{zeros}]::DOUBLE[] AS m, [{zeros}]::DOUBLE[] AS u)""",
    ]
    for t in range(steps + 1):
        z = f"list_transform(generate_series(1, {k}), lambda i: s.th[i] * tw.logits_r[i] + s.th[i + {k}] * tw.logits_s[i])"
        grads = [
            f"sum(w * (exp(z[{j}] - lse) - CASE WHEN label = {j - 1} THEN 1 ELSE 0 END) * logits_{v}[{j}]) / sum(w)"
            for v in ("r", "s")
            for j in range(1, k + 1)
        ]
        sql.append(
            f"""
, z{t} AS (SELECT tw.label, tw.w, tw.logits_r, tw.logits_s, {z} AS z FROM tw, s{t} s)
, l{t} AS (SELECT *, list_max(z) + ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z))))) AS lse FROM z{t})
, e{t} AS (SELECT sum(w * (lse - z[label + 1])) / sum(w) AS loss, [{", ".join(grads)}] AS g FROM l{t})"""
        )
        if t < steps:
            n = t + 1
            sql.append(
                f"""
, s{n} AS (
  SELECT list_transform(generate_series(1, {2 * k}), lambda i: s.th[i] - {rate} * (0.9 * s.m[i] + 0.1 * e.g[i])
           / ((1 - power(0.9, {n})) * greatest(0.999 * s.u[i], abs(e.g[i]) + 1e-8))) AS th,
         list_transform(generate_series(1, {2 * k}), lambda i: 0.9 * s.m[i] + 0.1 * e.g[i]) AS m,
         list_transform(generate_series(1, {2 * k}), lambda i: greatest(0.999 * s.u[i], abs(e.g[i]) + 1e-8)) AS u
  FROM s{t} s, e{t} e
)"""
            )
    rows = " UNION ALL ".join(
        f"SELECT {t} AS step, CAST(CASE WHEN i <= {k} THEN 'WR' ELSE 'WS' END AS VARCHAR) AS tensor, "
        f"CAST((i - 1) % {k} AS INTEGER) AS label, s.th[i] AS value, e.loss AS loss "
        f"FROM s{t} s, e{t} e, range(1, {2 * k + 1}) AS r(i)"
        for t in range(steps + 1)
    )
    sql.append("\n" + rows)
    return "".join(sql)


LATE_FUSION_ADAMAX_STEPS_SQL = _adamax_steps_sql()


# ---------------------------------------------------------------------------------------------
# Intermediate fusion over projected view features


def _stored_models(spark: SparkSession, root: str, prefix: str, epoch: int = 10) -> dict[str, dict[str, np.ndarray]]:
    """Tensors of the stored network model ``<prefix>_<dataset>`` of each dataset that has one."""
    names = {f"{prefix}_{dataset}": dataset for dataset in DATASET_CLASSES}
    rows = load(spark, root, "network_tensors").where(F.col("model").isin(*names) & (F.col("epoch") == epoch)).collect()
    out: dict[str, dict[str, np.ndarray]] = {}
    for r in rows:
        out.setdefault(names[r.model], {})[r.tensor] = np.array(r["values"]).reshape(r.shape)
    return out


def _projected_pairs(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Paired beats' hidden features, projected to 64 values by their dataset's stored projection. With
    ``split``, only its rows whose label is a class of the dataset."""
    pairs = fu.pair_features(load(spark, root, "beat_features"))
    if split is not None:
        known = (F.col("label") >= 0) & (F.col("label") < num_classes_of(F.col("dataset")))
        pairs = pairs.where(known & (F.col("split") == split))
    params = {
        dataset: {"P_r": t["fc_TE.weight"], "b_r": t["fc_TE.bias"], "P_s": t["fc_TFR.weight"], "b_s": t["fc_TFR.bias"]}
        for dataset, t in _stored_models(spark, root, "fusion_projection").items()
    }
    return fu.project_features_by(pairs, params)


def project_features(spark: SparkSession, root: str) -> DataFrame:
    """Each beat's hidden features of both views mapped linearly to 64 values, the first step of
    intermediate fusion. Beats without a label stay; a dataset without a stored projection has no rows."""
    return _projected_pairs(spark, root)


def _attention_scalars(spark: SparkSession, root: str, epoch: int = 10) -> dict[str, tuple[float, float]]:
    t = load(spark, root, "model_tensors").where(
        F.col("model").startswith("attention_fusion_") & (F.col("epoch") == epoch) & F.col("tensor").isin("alpha", "beta")
    )
    out: dict[str, dict[str, float]] = {}
    for r in t.select("model", "tensor", F.col("values")[0].alias("v")).collect():
        out.setdefault(r.model[len("attention_fusion_"):], {})[r.tensor] = r.v
    return {d: (v.get("alpha", 1.0), v.get("beta", 1.0)) for d, v in out.items()}


def _fusion_heads(spark: SparkSession, root: str, modes) -> dict[tuple[str, str], dict[str, np.ndarray]]:
    """The stored head of each (dataset, mode), for attention with alpha and beta."""
    scalars = _attention_scalars(spark, root)
    heads = {}
    for mode in modes:
        if mode not in fu.MODES:
            raise ValueError(f"unknown fusion mode {mode!r}; expected one of {fu.MODES}")
        for dataset, t in _stored_models(spark, root, f"{mode}_fusion").items():
            heads[dataset, mode] = {"W": t["fc_out.weight"], "b": t["fc_out.bias"]}
            if mode == "attention" and dataset in scalars:
                heads[dataset, mode] |= dict(zip(("alpha", "beta"), np.array(scalars[dataset]), strict=True))
            elif mode == "attention":
                del heads[dataset, mode]
    return heads


def intermediate_fusion(spark: SparkSession, root: str, modes=fu.MODES) -> DataFrame:
    """Projected hidden features fused in each mode and classified by the stored log-softmax head. A mode
    without a stored head has no rows for that dataset."""
    return fu.intermediate_fusion_by(_projected_pairs(spark, root), _fusion_heads(spark, root, modes)).select(
        "dataset", "source_file", "line_no", "mode", "label", "log_probs", "prediction"
    )


def test_fusion_checkpoints(spark: SparkSession, root: str, epoch: int = 10) -> DataFrame:
    """Saves the intermediate-fusion heads as a model table, loads them by name and epoch, and reports
    accuracy, MCC, weighted F1 and mean loss of each on the labelled test beats."""
    path = store.fresh_folder(spark, "fusion-models")
    heads = _fusion_heads(spark, root, fu.MODES)
    tables = [registry.tensor_rows(spark, f"{mode}_fusion_{dataset}", epoch, tensors) for (dataset, mode), tensors in heads.items()]
    registry.save_models(reduce(DataFrame.unionByName, tables), path)
    loaded = {(dataset, mode): registry.load_model(spark, path, f"{mode}_fusion_{dataset}", epoch) for dataset, mode in heads}
    rows = fu.intermediate_fusion_by(_projected_pairs(spark, root, "test"), loaded)
    by = ("dataset", "mode")
    rows = rows.withColumn("loss", -F.element_at("log_probs", F.col("label") + 1))
    counts = rows.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"), F.sum("loss").alias("loss"))
    losses = counts.groupBy(*by).agg((F.sum("loss") / F.sum("n")).alias("loss"))
    return M.summary_metrics(counts, by).join(losses, list(by)).select(
        "dataset", "mode", F.concat_ws("_fusion_", "mode", "dataset").alias("model"), F.lit(epoch).alias("epoch"), "n", "accuracy", "mcc", "weighted_f1", "loss"
    )


def fit_intermediate_fusion(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Fits each dataset's fusion head for each mode over projected training features under
    class-weighted cross-entropy, by Newton steps until the loss is near its minimum or under 1e-4.

    Attention's head starts from the fitted head of sum with alpha = beta = 1, its special case, and goes
    on from there with all parameters. Models and per-epoch history are stored. One row per tensor element.
    """
    out: list[tuple] = []
    history: list[tuple] = []
    fitted = None
    train_rows, valid_rows = (fit.frozen(_projected_pairs(spark, root, split)) for split in ("train", "valid"))
    for dataset, k in DATASET_CLASSES.items():
        rows = train_rows.where(F.col("dataset") == dataset)
        if rows.isEmpty():
            continue
        train = _weighted(rows).persist()
        valid = _weighted(valid_rows.where(F.col("dataset") == dataset), train=rows).persist()
        for mode in fu.MODES:
            model = f"{mode}_fusion_{dataset}"
            valid_steps: list = []
            if mode == "attention":
                spec = fit.HeadSpec(mode, k, fu.PROJECTION_WIDTH)
                steps: list = []
                both = fit.with_parts(train, valid)

                def objective(theta):
                    now, held_out = fit.evaluate_head_parts(both, spec, theta, 2)
                    steps.append(now)
                    valid_steps.append(held_out)
                    return now.loss, now.gradient

                theta, _, _ = optim.lbfgs(objective, np.append(theta, [1.0, 1.0]), max_iter=100)
            else:
                spec = fit.HeadSpec("head", k, fu.PROJECTION_WIDTH * (2 if mode == "concat" else 1))
                x, y = (fu.fuse(part, mode, out="x").select("x", "label", "weight") for part in (train, valid))
                theta, steps = fit.newton_head(x, spec, floor=1e-4, after_step=lambda at: valid_steps.append(fit.evaluate_head(y, spec, at)))
            for split, evaluations in (("train", steps), ("valid", valid_steps)):
                for i, now in enumerate(evaluations, 1):
                    history.extend(fit.history_rows(model, split, i, now.loss, now.confusion))
            w, b, scalars = spec.unpack(theta)
            tensors = {"fc_out.weight": w, "fc_out.bias": b} | dict(zip(("alpha", "beta"), scalars))
            table = registry.tensor_rows(spark, model, len(steps), tensors)
            fitted = table if fitted is None else fitted.unionByName(table)
            out += [(dataset, mode, name, i, float(v)) for name, values in tensors.items() for i, v in enumerate(np.ravel(values))]
        train.unpersist()
        valid.unpersist()
    if fitted is not None:
        registry.save_fit(fitted, history, models)
    return spark.createDataFrame(out, "dataset string, mode string, tensor string, index int, value double")


# ---------------------------------------------------------------------------------------------
# Fusion operators on stand-in features


def _embedding_views(spark: SparkSession, root: str) -> DataFrame:
    return fu.split_views(load(spark, root, "embeddings"), "embedding", 32)


def fuse_concat(spark: SparkSession, root: str) -> DataFrame:
    return fu.fuse_concat(_embedding_views(spark, root)).select("vec_id", "label", "fused")


def fuse_sum(spark: SparkSession, root: str) -> DataFrame:
    return fu.fuse_sum(_embedding_views(spark, root)).select("vec_id", "label", "fused")


def fuse_attention(spark: SparkSession, root: str, epoch: int = 10) -> DataFrame:
    """Attention fusion with alpha and beta of the mitbih attention-fusion checkpoint; the two
    scalars are read once and enter the plan as literals."""
    alpha, beta = _attention_scalars(spark, root, epoch)["mitbih"]
    return fu.fuse_attention(_embedding_views(spark, root), alpha, beta).select("vec_id", "label", "fused")


EMBEDDING_VIEWS_SQL = """
WITH views AS (
  SELECT vec_id, label, CAST(embedding[1:32] AS DOUBLE[]) AS h_r, CAST(embedding[33:64] AS DOUBLE[]) AS h_s
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) >= 64
    AND len(list_filter(embedding[1:64], lambda x: x IS NULL)) = 0
)
"""

FUSE_CONCAT_SQL = EMBEDDING_VIEWS_SQL + "SELECT vec_id, label, list_concat(h_r, h_s) AS fused FROM views"

FUSE_SUM_SQL = EMBEDDING_VIEWS_SQL + """
SELECT vec_id, label, list_transform(generate_series(1, 32), lambda i: h_r[i] + h_s[i]) AS fused FROM views
"""

FUSE_ATTENTION_SQL = EMBEDDING_VIEWS_SQL + """
, s AS (
  SELECT max(CASE WHEN tensor = 'alpha' THEN "values"[1] END) AS alpha,
         max(CASE WHEN tensor = 'beta' THEN "values"[1] END) AS beta
  FROM model_tensors WHERE model = 'attention_fusion_mitbih' AND epoch = 10
)
SELECT vec_id, label, list_transform(generate_series(1, 32), lambda i: s.alpha * h_s[i] + s.beta * h_r[i]) AS fused
FROM views, s
"""
