"""Beat-table reports agree with their plain-SQL statements over the stored tables."""

from __future__ import annotations

import os

import pytest

from beatlab.plans import ingest as I
from beatlab.plans import reports as R
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (R.tag_source, R.TAG_SOURCE_SQL),
    (I.quarantine_beats, I.QUARANTINE_BEATS_SQL),
    (R.distinct_labels, R.DISTINCT_LABELS_SQL),
    (R.class_distribution, R.CLASS_DISTRIBUTION_SQL),
    (R.attach_class_names, R.ATTACH_CLASS_NAMES_SQL),
    (R.class_weights, R.CLASS_WEIGHTS_SQL),
    (R.attach_class_weights, R.ATTACH_CLASS_WEIGHTS_SQL),
    (R.downsample_cap, R.DOWNSAMPLE_CAP_SQL),
    (R.imbalance_report, R.IMBALANCE_REPORT_SQL),
    (R.count_distinct_rows, R.COUNT_DISTINCT_ROWS_SQL),
    (R.duplicate_beats, R.DUPLICATE_BEATS_SQL),
    (R.majority_baseline, R.MAJORITY_BASELINE_SQL),
    (R.file_label_mismatch, R.FILE_LABEL_MISMATCH_SQL),
    (R.filter_class, R.FILTER_CLASS_SQL),
    (R.union_sources, R.UNION_SOURCES_SQL),
    (R.dataset_summary, R.DATASET_SUMMARY_SQL),
    (R.ingest_quality_by_file, R.INGEST_QUALITY_BY_FILE_SQL),
    (R.unscaled_beats, R.UNSCALED_BEATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), sql, root)


def test_approx_distinct_within_bound(spark, sf_small):
    got = {(r.dataset, r.source_table): r for r in R.approx_distinct_beats(spark, sf_small).collect()}
    exact = duck_rows(
        R.CHECKED_BEATS_SQL
        + "SELECT dataset, source_table, count(*), count(DISTINCT samples) FROM valid GROUP BY ALL",
        sf_small,
    )
    assert len(got) == len(exact)
    for ds, table, n, distinct in exact:
        row = got[(ds, table)]
        assert row.n_beats == n
        assert abs(row.approx_distinct - distinct) <= 0.05 * distinct


def test_delivery_delay_quantiles_within_rank_bound(spark, sf_small):
    rows = duck_rows(
        """
        WITH first AS (
          SELECT * FROM ecg_beats
          QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
        )
        SELECT split_part(source_file, '.', 1) AS t,
               list_sort(list(epoch_us(received_at) - epoch_us(recorded_at))) AS delays
        FROM first WHERE recorded_at IS NOT NULL GROUP BY t
        """,
        sf_small,
    )
    got = {r.source_table: r for r in R.approx_delivery_delay(spark, sf_small).collect()}
    for table, delays in rows:
        n = len(delays)
        row = got[table]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, d in enumerate(delays) if abs(d / 1e6 - v) < 1e-6]
            assert ranks, f"{v} is not a delay of {table}"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_class_weight_laws(spark, sf_small):
    rows = R.class_weights(spark, sf_small).collect()
    for ds in {r.dataset for r in rows}:
        mine = [r for r in rows if r.dataset == ds]
        assert sum(r.n * r.weight for r in mine) == pytest.approx(sum(r.n for r in mine))
    from beatlab.operators import tables as ops

    equal = spark.createDataFrame([("d", i % 3) for i in range(30)], "dataset string, label int")
    assert {r.weight for r in ops.class_weights(equal).collect()} == {1.0}
    single = spark.createDataFrame([("d", 2)] * 5, "dataset string, label int")
    assert [r.weight for r in ops.class_weights(single).collect()] == [1.0]


def test_reports_do_not_depend_on_partitioning(spark, sf_small):
    from beatlab.operators import tables as ops
    from beatlab.sources import beats as src
    from beatlab.sources.tables import load

    beats = load(spark, sf_small, "ecg_beats")
    a = ops.imbalance_report(src.ingest(beats.repartition(1), with_signal=False)).collect()
    b = ops.imbalance_report(src.ingest(beats.repartition(7), with_signal=False)).collect()
    assert a == b


def test_downsample_cap_tie_and_single_class(spark):
    from beatlab.operators import tables as ops

    rows = [("d", "t", lab) for lab, n in ((0, 80), (1, 7), (2, 7), (3, 4)) for _ in range(n)] + [("d", "u", 0)] * 3
    caps = {r.source_table: (r.second_count, r.cap) for r in ops.downsample_cap(
        spark.createDataFrame(rows, "dataset string, source_table string, label int")).collect()}
    assert caps == {"t": (7, 3), "u": (None, None)}
