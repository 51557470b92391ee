"""Ingestion, merging and preparation: agreement with SQL, stable ids, idempotent merges,
manifest-guarded reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from beatlab.plans import ingest as I
from beatlab.plans import prepare as P
from beatlab.plans.reports import CHECKED_BEATS_SQL
from beatlab.sources import beats as src
from beatlab.sources.tables import load
from tests.oracle import assert_same_rows

INGEST_SQL = CHECKED_BEATS_SQL + """
SELECT source_file, line_no, source_table, dataset,
       CASE source_table WHEN 'mitbih_train' THEN 'train' WHEN 'mitbih_test' THEN 'test' END AS split,
       CAST(samples AS FLOAT[]) AS signal, label, recorded_at, received_at
FROM valid
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql_and_ids_are_stable(spark, data_root, folder, workdir):
    root = os.path.join(data_root, folder)
    out = I.ingest_beats(spark, root, os.path.join(workdir, "a"))
    assert_same_rows(out.drop("record_id"), INGEST_SQL, root)
    assert_same_rows(out, I.INGEST_BEATS_SQL, root)
    assert out.select("record_id").distinct().count() == out.count()
    again = I.ingest_beats(spark, root, os.path.join(workdir, "b"))
    assert out.select("source_file", "line_no", "record_id").exceptAll(
        again.select("source_file", "line_no", "record_id")
    ).count() == 0


def test_quarantine_and_accepted_cover_every_line(spark, data_root):
    root = os.path.join(data_root, "odd")
    raw = load(spark, root, "ecg_beats")
    lines = raw.select("source_file", "line_no").distinct().count()
    assert src.ingest(raw).count() + src.quarantine(raw).count() == lines


def test_upsert_equals_full_ingest_and_is_idempotent(spark, data_root, workdir):
    root = os.path.join(data_root, "odd")
    merged = I.upsert_beats(spark, root, out=os.path.join(workdir, "u"))
    full = src.ingest(load(spark, root, "ecg_beats"))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    beats = load(spark, root, "ecg_beats")
    batch = beats.where(F.col("received_at") >= F.lit(I.UPSERT_CUTOFF))
    current = spark.read.parquet(os.path.join(workdir, "u", "v1"))
    twice = I.merge_deliveries(current, batch)
    cols = ["source_file", "line_no", "received_at", "reason"]
    assert twice.select(cols).exceptAll(current.select(cols)).count() == 0
    assert current.select(cols).exceptAll(twice.select(cols)).count() == 0


def test_invalid_later_delivery_moves_line_to_quarantine(spark):
    # Made-up deliveries of one file line: a valid one, then an unreadable redelivery.
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("mitbih_train.x.csv", 1, [0.5] * 187, 0.0, t0, t0), ("mitbih_train.x.csv", 1, None, 0.0, t0, t1)]
    beats = spark.createDataFrame(rows, src.BEAT_SCHEMA)
    base = src.validated(beats.where(F.col("received_at") < F.lit(t1)))
    merged = I.merge_deliveries(base, beats.where(F.col("received_at") >= F.lit(t1))).collect()
    assert [r.reason for r in merged] == ["null_samples"]


def test_prepare_summary_and_rerun(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    out = os.path.join(workdir, "prep")
    first = {(r.dataset, r.split, r.variant): (r.num_records, r.num_classes) for r in P.prepare_datasets(spark, root, out).collect()}
    assert first[("mitbih", "train", "full")] == (1048, 5)
    assert first[("mitbih", "train", "reduced")] == (173, 5)
    assert first[("mitbih", "test", "reduced")] == (36, 5)
    assert first[("ptbdb", "train", "full")][0] + first[("ptbdb", "test", "full")][0] == 180
    attempts = [d for d in os.listdir(out) if d.startswith("attempt-")]
    second = {(r.dataset, r.split, r.variant): (r.num_records, r.num_classes) for r in P.prepare_datasets(spark, root, out).collect()}
    assert second == first
    assert [d for d in os.listdir(out) if d.startswith("attempt-")] == attempts


def test_prepare_fails_on_missing_input(spark, workdir):
    with pytest.raises(FileNotFoundError):
        P.prepare_datasets(spark, os.path.join(workdir, "nothing-here"), os.path.join(workdir, "p"))


def test_second_run_into_the_same_folder_is_refused(spark, data_root, workdir):
    root, out = os.path.join(data_root, "sf0.001"), os.path.join(workdir, "twice")
    first = I.quarantine_beats(spark, root, out)
    assert sorted(os.listdir(out)) == ["accepted", "quarantine"]
    rejected = first.count()
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        I.ingest_beats(spark, root, out)
    assert first.count() == rejected


def test_csv_lines_become_typed_signals_or_are_set_aside(spark, workdir):
    # Made-up file lines: two equal valid beats and one of each fault.
    beat = ["0.25"] * 187
    lines = [beat + ["3.0"], beat + ["3.0"], beat[1:] + ["3.0"], [""] + beat[1:] + ["3.0"], beat + ["1.5"], beat + [""], ["x"] + beat[1:] + ["0"], [""]]
    folder = os.path.join(workdir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "mitbih_train.part-0.csv"), "w") as out:
        out.write("".join(",".join(line) + "\n" for line in lines))
    rows = I.import_csv_beats(spark, folder, os.path.join(workdir, "out")).collect()
    assert [tuple(r) for r in rows] == [("mitbih_train", "mitbih", [0.25] * 187, 3)] * 2
    aside = spark.read.parquet(os.path.join(workdir, "out", "quarantine")).collect()
    assert sorted(r.reason for r in aside) == ["bad_label", "bad_sample", "bad_sample", "null_label", "wrong_length", "wrong_length"]


def test_import_of_rejected_lines_only_gives_no_rows(spark, workdir):
    folder = os.path.join(workdir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "ptbdb_normal.csv"), "w") as out:
        out.write("0.5,1\n")
    assert I.import_csv_beats(spark, folder, os.path.join(workdir, "out")).count() == 0
