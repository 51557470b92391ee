"""Prepared tables in their wide layout, the delivered models' registry, and the comparison of balancing."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from beatlab.plans import fitting, prepare, reports
from beatlab.sources import beats as src
from beatlab.sources import files, registry
from beatlab.sources.tables import load
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepared_tables_come_back_whole(spark, data_root, workdir, folder):
    root, out = os.path.join(data_root, folder), f"{workdir}/wide"
    loaded = prepare.load_prepared_tables(spark, root, out)
    valid = src.ingest(load(spark, root, "ecg_beats"))
    assert len(spark.read.parquet(out).columns) == 188 + 3
    for split in ("train", "test"):
        full = loaded.where((F.col("dataset") == "mitbih") & (F.col("split") == split) & (F.col("variant") == "full")).select("signal", "label")
        delivered = valid.where(F.col("source_table") == f"mitbih_{split}").select("signal", "label")
        assert full.exceptAll(delivered).isEmpty() and delivered.exceptAll(full).isEmpty()
        reduced = loaded.where((F.col("dataset") == "mitbih") & (F.col("split") == split) & (F.col("variant") == "reduced"))
        assert reduced.select("signal", "label").exceptAll(full).isEmpty()
        kept = {r.label: r.n_kept for r in reports.imbalance_report(spark, root).where(F.col("source_table") == f"mitbih_{split}").collect()}
        assert {r["label"]: r["count"] for r in reduced.groupBy("label").count().collect()} == {k: n for k, n in kept.items() if n}
    pool = valid.where("dataset = 'ptbdb'").select("signal", "label")
    assert loaded.where("dataset = 'ptbdb'").count() == pool.count()
    with pytest.raises(KeyError, match="no prepared table"):
        files.read_tables(spark, out, "ptbdb", "train", "reduced")


def test_registry_of_delivered_models_matches_sql(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    assert_same_rows(fitting.model_registry(spark, root, workdir), fitting.MODEL_REGISTRY_SQL, root)
    fusion = registry.load_model(spark, workdir, "attention_fusion_mitbih")
    assert set(fusion) == {"alpha", "beta", "fc_out.weight", "fc_out.bias"}
    network = registry.load_model(spark, workdir, "cnn_transformer_1d_mitbih", 150)
    assert sum(v.size for v in network.values()) == 929_669


def test_fitted_head_is_found_again(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    rows = {(r.label, r.feature): r.value for r in fitting.fit_head(spark, root, workdir).collect()}
    head = registry.load_model(spark, workdir, "head_mitbih")
    assert all(rows[k, j] == v for (k, j), v in np.ndenumerate(head["W"]))
    assert spark.read.parquet(f"{workdir}/history").select("metric").distinct().count() == 4
