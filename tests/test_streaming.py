"""Streaming jobs: final results equal the batch reports, and a stop and restart neither loses
nor doubles rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from beatlab.plans import evaluation as E
from beatlab.plans import history as Hs
from beatlab.sources import beats as src
from beatlab.sources.tables import SCORE_SCHEMA, load
from beatlab.streaming import jobs as J
from tests.oracle import assert_same_rows


def _land(source: str, folder: str, table: str, parts: int, start: int = 0, stop: int | None = None):
    """Splits a stored table into delivery files ``<table>-<i>.parquet`` in ``folder``."""
    t = pq.read_table(source)
    size = -(-t.num_rows // parts)
    for i in range(parts)[start:stop]:
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"{table}-{i:03d}.parquet"))


def test_stream_ingest_restart_equals_batch(spark, data_root, workdir):
    root = os.path.join(data_root, "odd")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    state = os.path.join(workdir, "state")
    _land(os.path.join(root, "ecg_beats.parquet"), landing, "ecg_beats", 6, 0, 3)
    J.stream_ingest_beats(spark, landing, state, files_per_batch=1)
    _land(os.path.join(root, "ecg_beats.parquet"), landing, "ecg_beats", 6, 3, None)
    got = J.stream_ingest_beats(spark, landing, state, files_per_batch=2)
    want = src.ingest(load(spark, root, "ecg_beats"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejected = J.stream_quarantine(spark, state)
    assert rejected.exceptAll(src.quarantine(load(spark, root, "ecg_beats"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_counts_and_late_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(J.stream_class_counts(spark, root), J.STREAM_CLASS_COUNTS_SQL, root)
    assert_same_rows(J.stream_late_beats(spark, root), J.STREAM_LATE_BEATS_SQL, root)


@pytest.mark.parametrize(("table", "job", "sql"), [
    ("beat_scores", J.stream_model_accuracy, E.ACCURACY_SQL),
    ("training_history", J.stream_learning_curves, Hs.LEARNING_CURVES_SQL),
])
def test_accuracy_and_curves_survive_a_restart(spark, data_root, workdir, table, job, sql):
    root = os.path.join(data_root, "odd")
    landing, state = os.path.join(workdir, "landing"), os.path.join(workdir, "state")
    os.makedirs(landing)
    _land(os.path.join(root, f"{table}.parquet"), landing, table, 4, 0, 2)
    job(spark, landing, state).collect()
    _land(os.path.join(root, f"{table}.parquet"), landing, table, 4, 2, None)
    assert_same_rows(job(spark, landing, state, files_per_batch=1), sql, root)


def test_a_batch_logs_only_what_changes(spark, workdir):
    """A rescoring takes back what the beat's earlier row counted; one that arrives late changes nothing."""
    landing, state = os.path.join(workdir, "landing"), os.path.join(workdir, "state")

    def land(name, rows):
        at = [(i, "m", "raw", "ptbdb", 1, "test", "ptbdb_normal.csv", line, 0, logits, dt.datetime(2024, 1, day)) for i, line, logits, day in rows]
        spark.createDataFrame(at, SCORE_SCHEMA).coalesce(1).write.parquet(os.path.join(workdir, name))
        part = next(f for f in os.listdir(os.path.join(workdir, name)) if f.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(workdir, name, part), os.path.join(landing, f"beat_scores-{name}.parquet"))

    def result():
        return [(r.n, r.correct) for r in J.stream_model_accuracy(spark, landing, state).collect()]

    land("a", [(i, i, [1.0, 0.0], 2) for i in range(50)])
    assert result() == [(50, 50)]
    land("b", [(60, 7, [0.0, 1.0], 3), (61, 8, [0.0, 1.0], 1), (62, 9, [float("nan"), 1.0], 3)])
    assert result() == [(49, 48)]
    changes = spark.read.parquet(os.path.join(state, "log")).where("batch = 1").collect()
    assert sorted(r.n for r in changes) == [-2, 1]


def test_stream_accuracy_and_curves_match_batch(spark, data_root, workdir):
    root = os.path.join(data_root, "odd")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _land(os.path.join(root, "beat_scores.parquet"), landing, "beat_scores", 4)
    _land(os.path.join(root, "training_history.parquet"), landing, "training_history", 4)
    acc = J.stream_model_accuracy(spark, landing, os.path.join(workdir, "a"), files_per_batch=1)
    assert_same_rows(acc, E.ACCURACY_SQL, root)
    curves = J.stream_learning_curves(spark, landing, os.path.join(workdir, "c"), files_per_batch=1)
    assert_same_rows(curves, Hs.LEARNING_CURVES_SQL, root)


def test_counts_and_late_beats_survive_a_restart(spark, data_root, workdir):
    root = os.path.join(data_root, "odd")
    landing, state = os.path.join(workdir, "landing"), os.path.join(workdir, "state")
    os.makedirs(landing)
    _land(os.path.join(root, "ecg_beats.parquet"), landing, "ecg_beats", 4, 0, 2)
    J.stream_class_counts(spark, landing, state)
    _land(os.path.join(root, "ecg_beats.parquet"), landing, "ecg_beats", 4, 2, None)
    assert_same_rows(J.stream_late_beats(spark, landing, state), J.STREAM_LATE_BEATS_SQL, root)
    newest = max(name for name in os.listdir(state) if name.startswith("version-"))
    assert_same_rows(spark.read.parquet(os.path.join(state, newest, "counts")), J.STREAM_CLASS_COUNTS_SQL, root)


def test_lines_of_a_page_share_one_state_access():
    from types import SimpleNamespace

    import pandas as pd

    from beatlab.streaming.tally import NewestValue

    written = []
    state = SimpleNamespace(exists=lambda: bool(written), get=lambda: written[-1], update=written.append)
    processor = NewestValue()
    processor.init(SimpleNamespace(getValueState=lambda *_: state))

    def land(rows):
        frame = pd.DataFrame(rows, columns=["item", "place", "value"])
        return {r.value: r.n for part in processor.handleInputRows(None, iter([frame]), None) for r in part.itertuples()}

    assert land([(str(i), [1], "a") for i in range(100)]) == {"a": 100}
    assert land([("7", [2], "b"), ("8", [0], "b"), ("9", [2], None)]) == {"a": -2, "b": 1}
    assert len(written) == 2
