"""CSV scans, column naming and packing, partitioned tables, class weights and model tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from beatlab.sources import files, registry, store


def _wide(spark, n_rows=30, length=12):
    rows = [[float((i * 7 + j) % 11) / 10 for j in range(length)] + [float(i % 3)] for i in range(n_rows)]
    cols = ", ".join(f"_c{j} double" for j in range(length + 1))
    return spark.createDataFrame(rows, cols)


def test_csv_round_trip(spark, workdir):
    src = _wide(spark)
    path = os.path.join(workdir, "beats_csv")
    src.write.csv(path)
    back = files.read_signal_csv(spark, path)
    assert back.columns == [f"_c{j}" for j in range(13)]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    assert files.read_signal_csv(spark, path, length=12).count() == 30


def test_name_pack_unpack(spark):
    named = files.name_columns(_wide(spark))
    assert named.columns[:2] == ["feat_c0", "feat_c1"] and named.columns[-1] == "label"
    packed = files.pack_signal(named.select(*reversed(named.columns)))
    got = sorted((r.label, tuple(round(v, 6) for v in r.signal)) for r in packed.collect())
    want = sorted((int(r.label), tuple(round(r[f"feat_c{j}"], 6) for j in range(12))) for r in named.collect())
    assert got == want
    unpacked = files.unpack_signal(packed, 12)
    assert unpacked.columns[-1] == "feat_c11"


def test_partitioned_tables_prune(spark, workdir):
    df = spark.createDataFrame(
        [("mitbih", "train", "full", 1), ("mitbih", "test", "full", 2), ("ptbdb", "train", "full", 3)],
        "dataset string, split string, variant string, label int",
    )
    root = os.path.join(workdir, "tables")
    files.write_tables(df, root)
    got = files.read_tables(spark, root, dataset="mitbih", split="train")
    assert [r.label for r in got.collect()] == [1]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dataset" in plan


def test_weights_and_model_round_trip(spark, workdir):
    w = spark.createDataFrame([("mitbih", 0, 10, 0.5), ("mitbih", 1, 5, 1.0)], "dataset string, label int, n long, weight double")
    files.save_class_weights(w, os.path.join(workdir, "w"))
    assert sorted(map(tuple, files.load_class_weights(spark, os.path.join(workdir, "w")).collect())) == sorted(map(tuple, w.collect()))
    params = {"W": np.arange(6.0).reshape(2, 3), "b": np.array([0.5, -0.5]), "alpha": np.array([0.3])}
    registry.save_model(spark, params, "late_fusion_mitbih", 3, os.path.join(workdir, "m"))
    got = registry.load_model(spark, os.path.join(workdir, "m"), "late_fusion_mitbih")
    assert set(got) == set(params) and all(np.allclose(got[k], v) for k, v in params.items())


def test_model_saved_twice_loads_the_last_save(spark, workdir):
    path = os.path.join(workdir, "m")
    for value in (1.0, 2.0):
        registry.save_model(spark, {"W": np.full(3, value)}, "head", 1, path)
    assert registry.load_model(spark, path, "head")["W"].tolist() == [2.0] * 3
    assert store.current_table(spark, f"{path}/models", registry.MODEL_SCHEMA).count() == 1


def test_registry_keeps_other_models_and_sets_broken_ones_aside(spark, workdir):
    registry.save_model(spark, {"W": np.ones((2, 3)), "b": np.zeros(2)}, "head", 1, workdir)
    registry.save_model(spark, {"W": np.full(3, 7.0)}, "head", 2, workdir)
    registry.save_model(spark, {"W": np.array([1.0, np.nan])}, "head", 2, workdir)
    listed = {(r.model, r.epoch): (r.n_tensors, r.n_parameters, r.latest) for r in registry.list_models(spark, workdir).collect()}
    assert listed == {("head", 1): (2, 8, False), ("head", 2): (1, 3, True)}
    assert registry.load_model(spark, workdir, "head", 1)["W"].shape == (2, 3)
    assert registry.load_model(spark, workdir, "head")["W"].tolist() == [7.0] * 3
    for asked in (("head", 3), ("other", None)):
        with pytest.raises(KeyError, match="no model"):
            registry.load_model(spark, workdir, *asked)


def test_readers_see_the_last_complete_version(spark, workdir):
    path = f"{workdir}/table"
    assert store.current_table(spark, path, "x int").collect() == []
    store.replace_table(spark.range(3).selectExpr("int(id) x"), path)
    # A version that a stopped run left behind has files but no mark that it is complete.
    unmarked = spark.range(9).selectExpr("int(id) x").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(store.version_folder(path))
    assert store.current_table(spark, path, "x int").count() == 3
    store.replace_table(store.current_table(spark, path, "x int").where("x > 0"), path)
    assert sorted(r.x for r in store.current_table(spark, path, "x int").collect()) == [1, 2]


def test_packing_refuses_a_label_that_is_no_integer(spark):
    wide = spark.createDataFrame([(0.1, 0.2, 1.5)], "feat_c0 double, feat_c1 double, label double")
    with pytest.raises(Exception, match="label is not an integer"):
        files.pack_signal(wide).collect()


def test_filters_on_beat_lines_do_not_parse_them_again(spark, workdir):
    import os

    from beatlab.sources.files import read_beat_lines

    path = os.path.join(workdir, "parsed-once")
    spark.createDataFrame([("1.5,2,0",), ("1,,x",)], "value string").write.text(path)
    good = read_beat_lines(spark, path).where("size(samples) = 2 and not exists(samples, x -> x is null) and label = 0")
    assert [(r.samples, r.label) for r in good.collect()] == [([1.5, 2.0], 0.0)]
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
