"""Training-log jobs agree with their SQL statements."""

from __future__ import annotations

import os

import pytest

from beatlab.plans import history as H
from tests.oracle import assert_same_rows

CASES = [
    (H.dedupe_history, H.DEDUPE_HISTORY_SQL),
    (H.learning_curves, H.LEARNING_CURVES_SQL),
    (H.best_epoch, H.BEST_EPOCH_SQL),
    (H.run_status, H.RUN_STATUS_SQL),
    (H.training_cost, H.TRAINING_COST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), sql, root)


def test_tied_best_accuracy_takes_earlier_epoch(spark):
    from beatlab.operators import history as ops

    rows = [(1, "m", "valid", e, "accuracy", v) for e, v in [(1, 0.5), (2, 0.9), (3, 0.9), (4, 0.1)]]
    df = spark.createDataFrame(rows, "run_id long, model string, split string, epoch int, metric string, value double")
    row = ops.best_epoch(df).first()
    assert (row.best_epoch, row.best_valid_accuracy) == (2, 0.9)
