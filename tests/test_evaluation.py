"""Metric, pairing and fusion jobs agree with their SQL statements and with hand-computed values."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from beatlab.operators import metrics as M
from beatlab.operators import scores as S
from beatlab.plans import evaluation as E
from tests.oracle import assert_same_rows

CASES = [
    (E.confusion_counts, E.CONFUSION_COUNTS_SQL),
    (E.accuracy, E.ACCURACY_SQL),
    (E.weighted_f1, E.WEIGHTED_F1_SQL),
    (E.matthews_corrcoef, E.MATTHEWS_CORRCOEF_SQL),
    (E.evaluate, E.EVALUATE_SQL),
    (E.per_class_metrics, E.PER_CLASS_METRICS_SQL),
    (E.model_leaderboard, E.MODEL_LEADERBOARD_SQL),
    (E.cross_entropy, E.CROSS_ENTROPY_SQL),
    (E.predict_class, E.PREDICT_CLASS_SQL),
    (E.log_probabilities, E.LOG_PROBABILITIES_SQL),
    (E.pair_views, E.PAIR_VIEWS_SQL),
    (E.view_agreement, E.VIEW_AGREEMENT_SQL),
    (E.late_fusion, E.LATE_FUSION_SQL),
    (E.fusion_weights, E.FUSION_WEIGHTS_SQL),
    (E.fused_test_report, E.FUSED_TEST_REPORT_SQL),
    (E.rescoring_check, E.RESCORING_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), sql, root)


def _confusion_rows():
    matrix = [[5, 1, 0], [1, 2, 0], [0, 1, 2]]
    return [("m", 1, "test", t, p) for t, row in enumerate(matrix) for p, n in enumerate(row) for _ in range(n)]


def test_golden_metrics(spark):
    df = spark.createDataFrame(_confusion_rows(), "model string, epoch int, split string, label int, prediction int")
    row = M.evaluate(df).first()
    assert row.accuracy == pytest.approx(0.75)
    assert row.weighted_f1 == pytest.approx(0.759524, abs=1e-6)
    assert row.mcc == pytest.approx(0.606780, abs=1e-6)


def test_mcc_zero_when_one_class_everywhere(spark):
    df = spark.createDataFrame([("m", 1, "t", 0, 0)] * 4, "model string, epoch int, split string, label int, prediction int")
    row = M.evaluate(df).first()
    assert row.mcc == 0.0 and row.accuracy == 1.0 and row.weighted_f1 == 1.0


def test_golden_cross_entropy(spark):
    rows = [("m", 1, "t", "d", [2.0, 0.0], 0), ("m", 1, "t", "d", [0.0, 1.0], 1), ("m", 1, "t", "d", [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "model string, epoch int, split string, dataset string, logits array<double>, label int")
    weights = spark.createDataFrame([("d", 0, 1.5), ("d", 1, 0.75)], "dataset string, label int, weight double")
    row = M.cross_entropy(df, weights).first()
    assert row.loss == pytest.approx(0.584484, abs=1e-6)
    assert row.weighted_loss == pytest.approx(0.470095, abs=1e-6)


def test_argmax_and_log_softmax_edges(spark):
    rows = [(1, [1.0, 3.0, 3.0]), (2, None), (3, []), (4, [1.0, float("nan")]), (5, [1000.0, -1000.0])]
    df = spark.createDataFrame(rows, "score_id long, logits array<double>")
    pred = {r.score_id: r.prediction for r in S.predict_class(df).collect()}
    assert pred == {1: 1, 2: None, 3: None, 4: None, 5: 0}
    lp = {r.score_id: r.log_probs for r in S.log_probabilities(df).collect()}
    assert lp[2] is None and lp[3] is None and lp[4] is None
    assert all(math.isfinite(x) for x in lp[5])
    assert sum(math.exp(x) for x in lp[1]) == pytest.approx(1.0)


def test_batch_mean_loss_is_finite_and_covers_rows(spark, sf_small):
    out = E.batch_mean_loss(spark, sf_small).collect()
    evaluated = {(r.model, r.epoch, r.split): r.n for r in E.accuracy(spark, sf_small).collect()}
    assert {(r.model, r.epoch, r.split): r.n for r in out} == evaluated
    for r in out:
        assert r.n_batches == math.ceil(r.n / 16)
        assert math.isfinite(r.batch_mean_loss)
