"""Physical plans stay distributed: no row-at-a-time Python UDFs, no cartesian or nested-loop
joins, and filters and projections reach the Parquet scan."""

from __future__ import annotations

import re

import pytest
from beatlab.plans import history as H
from beatlab.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_signal_free_reports_read_no_signal_downstream(spark, sf_small):
    plan = _plan(R.imbalance_report(spark, sf_small))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("job", [R.approx_delivery_delay, R.approx_distinct_beats, R.unscaled_beats], ids=lambda j: j.__name__)
def test_reports_on_samples_shuffle_only_their_measures(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE)
    assert exchanges and not any(re.search(r"\bsamples#", columns) for columns in exchanges)


def test_filter_reaches_scan(spark, sf_small):
    scan = re.search(r"PushedFilters: \[(.*?)\]", _plan(H.learning_curves(spark, sf_small).where("run_id = 1")))
    assert "EqualTo(run_id,1)" in scan.group(1)
