"""The audits agree with their SQL statements."""

from __future__ import annotations

import os

import pytest

from beatlab.plans import audits
from tests.oracle import assert_same_rows

CASES = [
    (audits.leakage_report, audits.LEAKAGE_REPORT_SQL),
    (audits.unscored_beats, audits.UNSCORED_BEATS_SQL),
    (audits.suspect_labels, audits.SUSPECT_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), sql, root)
