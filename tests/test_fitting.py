"""Fitting jobs against NumPy brute force: exact Adamax steps, near-minimal losses, gradients."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from beatlab.plans import fitting as F
from tests.oracle import assert_same_rows, duck_rows


def _nll(z, y, w):
    z = z - z.max(axis=1, keepdims=True)
    lse = np.log(np.exp(z).sum(axis=1))
    return np.sum(w * (lse - z[np.arange(len(y)), y])) / np.sum(w)


def _train_pairs(root, dataset="mitbih"):
    from beatlab.plans.evaluation import PAIRS_SQL

    rows = duck_rows(
        "WITH " + PAIRS_SQL + f"""SELECT logits_r, logits_s, label FROM pairs
        WHERE dataset = '{dataset}' AND split_r = 'train' AND split_s = 'train' AND label IS NOT NULL""",
        root,
    )
    lr = np.array([r[0] for r in rows])
    ls = np.array([r[1] for r in rows])
    y = np.array([r[2] for r in rows])
    k = lr.shape[1]
    n_c = np.bincount(y, minlength=k)
    present = n_c > 0
    w_c = np.where(present, len(y) / (present.sum() * np.maximum(n_c, 1)), 0.0)
    return lr, ls, y, w_c[y]


def _late_loss_grad(theta, lr, ls, y, w):
    k = lr.shape[1]
    z = theta[:k] * lr + theta[k:] * ls
    z = z - z.max(axis=1, keepdims=True)
    p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    g = p.copy()
    g[np.arange(len(y)), y] -= 1
    g *= w[:, None]
    return _nll(theta[:k] * lr + theta[k:] * ls, y, w), np.concatenate([(g * lr).sum(0), (g * ls).sum(0)]) / w.sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adamax_steps_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(F.late_fusion_adamax_steps(spark, root), F.LATE_FUSION_ADAMAX_STEPS_SQL, root)


@pytest.mark.parametrize(
    "job,sql",
    [(F.fuse_concat, F.FUSE_CONCAT_SQL), (F.fuse_sum, F.FUSE_SUM_SQL), (F.fuse_attention, F.FUSE_ATTENTION_SQL)],
    ids=["concat", "sum", "attention"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fusion_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), sql, root)


def _tensors(root, table="network_tensors"):
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
    return {(r["model"], r["epoch"], r["tensor"]): np.array(r["values"]).reshape(r["shape"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intermediate_fusion_matches_numpy(spark, data_root, folder):
    import pyarrow.parquet as pq

    root = os.path.join(data_root, folder)
    tensors, scalars = _tensors(root), _tensors(root, "model_tensors")
    chosen = {}
    for r in pq.read_table(os.path.join(root, "beat_features.parquet")).to_pylist():
        x = r["features"]
        if x is not None and len(x) == {"raw": 1280, "spec": 2304}[r["view"]] and None not in x and np.isfinite(x).all():
            key = (r["dataset"], r["source_file"], r["line_no"]), r["view"]
            order = (r["epoch"], r["stored_at"], r["feature_id"])
            if key not in chosen or chosen[key][0] < order:
                chosen[key] = order, r
    want = {beat: (chosen[beat, "raw"][1], chosen[beat, "spec"][1]) for beat, view in chosen if view == "raw" and (beat, "spec") in chosen}
    projected = {(r.dataset, r.source_file, r.line_no): r for r in F.project_features(spark, root).collect()}
    assert projected.keys() == want.keys()
    for beat, (raw, spec) in want.items():
        t = lambda name: tensors[f"fusion_projection_{beat[0]}", 10, name]
        row = projected[beat]
        assert np.allclose(row.h_r, t("fc_TE.weight") @ np.array(raw["features"]) + t("fc_TE.bias"), rtol=1e-6, atol=1e-6)
        assert np.allclose(row.h_s, t("fc_TFR.weight") @ np.array(spec["features"]) + t("fc_TFR.bias"), rtol=1e-6, atol=1e-6)
        assert row.split == raw["split"] and row.label == (spec["label"] if raw["label"] is None else raw["label"])
    fused = F.intermediate_fusion(spark, root).collect()
    assert len(fused) == 3 * len(want)
    for r in fused:
        h = projected[r.dataset, r.source_file, r.line_no]
        a, b = (scalars[f"attention_fusion_{r.dataset}", 10, name].item() for name in ("alpha", "beta"))
        raw, spec = np.array(h.h_r), np.array(h.h_s)
        x = {"concat": np.concatenate([raw, spec]), "sum": raw + spec, "attention": a * spec + b * raw}[r["mode"]]
        z = tensors[f"{r['mode']}_fusion_{r.dataset}", 10, "fc_out.weight"] @ x + tensors[f"{r['mode']}_fusion_{r.dataset}", 10, "fc_out.bias"]
        assert np.allclose(r.log_probs, z - np.logaddexp.reduce(z), atol=1e-8) and r.prediction == int(np.argmax(z))
    with pytest.raises(ValueError, match="unknown fusion mode"):
        F.intermediate_fusion(spark, root, ["product"])
    tested = [r for r in fused if projected[r.dataset, r.source_file, r.line_no].split == "test" and r.label is not None]
    for r in F.test_fusion_checkpoints(spark, root).collect():
        rows = [t for t in tested if (t.dataset, t["mode"]) == (r.dataset, r["mode"])]
        assert r.n == len(rows)
        assert r.accuracy == pytest.approx(np.mean([t.label == t.prediction for t in rows]))
        assert r.loss == pytest.approx(np.mean([-t.log_probs[t.label] for t in rows]))


def test_fitted_fusion_heads_come_near_the_least_loss(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    fitted: dict = {}
    for r in F.fit_intermediate_fusion(spark, root).collect():
        fitted.setdefault((r.dataset, r["mode"]), {}).setdefault(r.tensor, []).append(r.value)
    assert len(fitted) == 6
    for (dataset, mode), t in fitted.items():
        train = F._projected_pairs(spark, root, "train").where(f"dataset = '{dataset}'").collect()
        raw, spec, y = (np.array([r[c] for r in train]) for c in ("h_r", "h_s", "label"))
        x = np.hstack([raw, spec]) if mode == "concat" else raw + spec if mode == "sum" else t["alpha"][0] * spec + t["beta"][0] * raw
        n = np.bincount(y)
        z = x @ np.reshape(t["fc_out.weight"], (len(t["fc_out.bias"]), -1)).T + t["fc_out.bias"]
        # The classes can be separated here, so the least loss is 0.
        assert _nll(z, y, (len(y) / (np.count_nonzero(n) * np.maximum(n, 1)))[y]) < 1e-3


def test_optimizer_steps_match_a_plain_recomputation(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {(r.optimizer, r.step): r for r in F.compare_optimizers(spark, root).collect()}
    assert len(got) == 42
    rows = F._head_rows(spark, root).collect()
    x = np.array([[*r.x, 1.0] for r in rows])
    y, w = np.array([r.label for r in rows]), np.array([r.weight for r in rows])
    for name in ("adam_noam", "adamax"):
        theta, m, v = (np.zeros((5, 188)) for _ in range(3))
        for s in range(21):
            z = x @ theta.T
            p = np.exp(z) / np.exp(z).sum(1, keepdims=True)
            row = got[name, s]
            assert row.loss == pytest.approx(-(w * np.log(p[np.arange(len(y)), y])).sum() / w.sum(), rel=1e-9)
            assert row.weight_norm == pytest.approx(np.sqrt((theta**2).sum()), rel=1e-6, abs=1e-12)
            g = ((p - np.eye(5)[y]) * w[:, None]).T @ x / w.sum()
            m = 0.9 * m + 0.1 * g
            if name == "adamax":
                v, rate = np.maximum(0.999 * v, abs(g) + 1e-8), 0.001
                theta = theta - rate * m / ((1 - 0.9 ** (s + 1)) * v)
            else:
                v, rate = 0.999 * v + 0.001 * g**2, 0.1 * 128**-0.5 * min((s + 1) ** -0.5, (s + 1) * 4000**-1.5)
                theta = theta - rate * (m / (1 - 0.9 ** (s + 1))) / (np.sqrt(v / (1 - 0.999 ** (s + 1))) + 1e-8)
            if s < 20:
                assert got[name, s + 1].rate == pytest.approx(rate, rel=1e-12)
