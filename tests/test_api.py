"""Public entry points, configuration checks, outcome codes and raw file readers."""

import numpy as np
import pytest

from plantcast import api
from plantcast.plans.config import ConfigError, RunConfig
from plantcast.sources.signal_files import (
    is_run_tree, labelled_passes, pass_number, read_run_tree, read_signal_folder, read_wear_file, validate_feature_table,
)

BAD = [("horizon_days", 0), ("horizon_days", -1), ("horizon_days", 1.5), ("horizon_days", "7"), ("horizon_days", True),
       ("n_window", 0), ("min_local_rows", -5), ("heuristic_below", 0), ("top_n", 0), ("rul_window", 0),
       ("critical_threshold", 0), ("critical_threshold", -3), ("critical_threshold", 2.5),
       ("train_share", 0), ("train_share", 1), ("train_share", 1.2), ("train_share", -0.1), ("train_share", "x"),
       ("wear_threshold", 0), ("wear_threshold", -0.2), ("wear_threshold", "a"), ("n_window", None), ("top_n", 3.0)]


@pytest.mark.parametrize("key,value", BAD)
def test_invalid_values_rejected(key, value):
    with pytest.raises(ConfigError):
        RunConfig.from_dict({key: value})


def test_unknown_key_and_two_errors():
    with pytest.raises(ConfigError) as e:
        RunConfig.from_dict({"horizon": 7})
    assert "unknown key 'horizon'" in str(e.value)
    with pytest.raises(ConfigError) as e:
        RunConfig.from_dict({"horizon_days": 0, "train_share": 2})
    assert len(e.value.problems) == 2
    assert RunConfig.from_dict({"horizon_days": 1, "train_share": 0.99, "critical_threshold": 120}).horizon_days == 1


def test_domain_rules():
    assert api.detect_domain(["col_x", "col_y"]) == api.UNKNOWN
    assert api.detect_domain(["fx", "fy", "fz", "vx", "vy", "vz", "ae"]) == api.WEAR
    assert api.detect_domain(["fx_rms", "desgaste"]) == api.WEAR
    assert api.detect_domain(["FAIL COMMENT", "ADDRESS"]) == api.EVENTS


def test_safe_entry_points_report_codes(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "col_x int, col_y string")
    out = api.run_safe(spark, df, str(tmp_path / "s1"), domain=api.EVENTS)
    assert (out.status, out.code) == ("ERROR", "SCHEMA_INVALID")
    ev = spark.createDataFrame([("2025-01-01 00:00:00", "M1")], "start string, address string")
    out = api.predict_only_safe(spark, ev, str(tmp_path / "none"), domain=api.EVENTS)
    assert (out.status, out.code) == ("ERROR", "MODEL_NOT_FOUND")
    out = api.run_safe(spark, df, str(tmp_path / "s2"), config={"top_n": 0})
    assert out.code == "INVALID_CONFIG"


def test_signal_folder_and_wear_file(spark, tmp_path):
    rng = np.random.default_rng(2)
    folder = tmp_path / "c1"
    folder.mkdir()
    for name in ["pass_001.csv", "pass_002.csv", "pass_003b.csv"]:
        np.savetxt(folder / name, rng.normal(size=(500, 7)), delimiter=",")
    rows = {r.file_name: r for r in read_signal_folder(spark, str(tmp_path)).collect()}
    assert rows["pass_001.csv"].cut == 1 and rows["pass_003b.csv"].cut is None
    assert rows["pass_002.csv"].experiment == "c1" and len(rows["pass_002.csv"].ae) == 500
    assert pass_number("017.csv") == 17 and pass_number("t_pass_017b.csv") is None
    (tmp_path / "w.csv").write_text("cut,flute_1,flute_2,flute_3\n1,10,20,15\n2,30,,25\n")
    (tmp_path / "w2.csv").write_text("1,0.1,0.2,0.15\n")
    a = {r.cut: r for r in read_wear_file(spark, str(tmp_path / "w.csv"), "c1").collect()}
    b = read_wear_file(spark, str(tmp_path / "w2.csv"), "c2").collect()
    assert set(a) == {1, 2} and a[2].flute_2 is None and len(b) == 1 and b[0].flute_2 == 0.2


def _tool_runs(tmp_path, n_passes=12):
    """Made-up signals that grow with wear; run t3 has no wear file."""
    rng = np.random.default_rng(5)
    for run in ("t1", "t2", "t3"):
        (tmp_path / run).mkdir()
        for cut in range(1, n_passes + 1):
            np.savetxt(tmp_path / run / f"{run}_{cut:03d}.csv", rng.normal(size=(300, 7)) * cut, delimiter=",", fmt="%.6g")
        if run != "t3":
            lines = [f"{cut},{cut * 10},{cut * 12},{cut * 20}" for cut in range(2, n_passes + 1)]  # the first pass was not measured
            (tmp_path / run / f"{run}_wear.csv").write_text("\n".join(lines) + "\n")


def test_run_tree(spark, tmp_path):
    _tool_runs(tmp_path, 3)
    (tmp_path / "t1" / "t1_setup.csv").write_text("1,2,3,4,5,6,7\n")
    (tmp_path / "t1" / "t1_008.csv").write_text("")
    (tmp_path / "t2" / "t2_009.csv").write_text("a,b\n")
    (tmp_path / "t3" / "t3_007.csv").write_text("1,2,,4,5,6,7\n3,,,4,5,6,7\n,,,4,5,6,0.1\n")
    assert is_run_tree(spark, str(tmp_path)) and not is_run_tree(spark, str(tmp_path / "t3"))
    tree = read_run_tree(spark, str(tmp_path))
    assert {(r.file_name, r.reason.split()[0]) for r in tree.skipped.collect()} == {("t1_setup.csv", "no"), ("t2_009.csv", "not")}
    assert len(tree.warnings) == 3 and tree.warnings[-1].startswith("t3: no wear file")
    rows = {(r.experiment, r.cut): r for r in labelled_passes(tree).collect()}
    assert set(rows) == {("t1", 2), ("t1", 3), ("t2", 2), ("t2", 3), ("t3", 1), ("t3", 2), ("t3", 3), ("t3", 7)}
    assert rows["t1", 3].vb == 0.06 and rows["t1", 3].label == 0 and rows["t3", 1].label is None  # micrometres
    odd = rows["t3", 7]
    assert (odd.n_samples, odd.fx_mean, odd.fy_mean, odd.fz_mean) == (3, 2.0, 2.0, None) and odd.ae_mean == pytest.approx((14 + np.float32(0.1)) / 3)
    expected = np.loadtxt(tmp_path / "t1" / "t1_002.csv", delimiter=",", dtype=np.float32).astype(float).mean(axis=0)
    assert [rows["t1", 2][f"{c}_mean"] for c in ("fx", "fy", "fz", "vx", "vy", "vz", "ae")] == pytest.approx(list(expected))


def test_train_on_run_tree(spark, tmp_path):
    _tool_runs(tmp_path)
    res = api.run(spark, str(tmp_path), store=str(tmp_path / "store"))
    assert res.domain == api.WEAR and any("t3" in w for w in res.warnings)
    rows = res.predictions.collect()
    assert len(rows) == 11 + 11 + 12 and all(r.vb is None for r in rows if r.experiment == "t3")
    again = api.predict_only(spark, str(tmp_path), store=str(tmp_path / "store"), domain=api.WEAR)
    assert {(r.experiment, r.cut, r.vb_pred) for r in again.predictions.collect()} == {(r.experiment, r.cut, r.vb_pred) for r in rows}


def test_feature_table_validation(spark):
    from plantcast.operators.wear import FEATURES
    full = spark.createDataFrame([tuple([0.0] * (len(FEATURES) + 1))], ", ".join(f"{c} double" for c in FEATURES + ["VB"]))
    ok, warnings = validate_feature_table(full)
    assert "vb" in ok.columns and warnings == []
    part = full.select(*FEATURES[:60], "VB")
    bad, warnings = validate_feature_table(part)
    assert bad is None and any("fewer than half" in w for w in warnings)
    no_target = full.drop("VB")
    ok2, warnings = validate_feature_table(no_target)
    assert ok2 is not None and any("no wear target" in w for w in warnings)
