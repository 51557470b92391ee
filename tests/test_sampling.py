"""Splits, downsampling and batches: exact sizes, disjoint and complete, seeded and partition-proof."""

from __future__ import annotations

import math

from beatlab.functions.columns import uniform
from beatlab.plans import sampling as jobs
from beatlab.plans.reports import CHECKED_BEATS_SQL
from tests.oracle import duck_rows


def _beats(spark, n_by_label, parts=3):
    rows = [(f"f{lab}.csv", i, lab) for lab, n in n_by_label.items() for i in range(n)]
    return spark.createDataFrame(rows, "source_file string, line_no long, label int").repartition(parts)


def test_downsample_job_counts(spark, sf_small):
    out = jobs.downsample_classes(spark, sf_small).groupBy("source_table", "label").count().collect()
    want = duck_rows(
        CHECKED_BEATS_SQL
        + """, c AS (SELECT source_table, label, count(*) AS n,
                 row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, label) AS pos
               FROM valid WHERE source_table IN ('mitbih_train', 'mitbih_test') GROUP BY source_table, label),
             caps AS (SELECT source_table, floor(max(n) / 2) AS cap FROM c WHERE pos = 2 GROUP BY source_table)
             SELECT c.source_table, c.label, least(c.n, caps.cap) FROM c JOIN caps USING (source_table)""",
        sf_small,
    )
    assert {(r.source_table, r.label): r["count"] for r in out} == {(t, l): int(k) for t, l, k in want}


def test_sample_batch(spark, sf_small):
    out = jobs.sample_batch(spark, sf_small).collect()
    assert len(out) == 16 and len({(r.source_file, r.line_no) for r in out}) == 16
    assert jobs.sample_batch(spark, sf_small).collect() == out
