"""Wear status limits and remaining-useful-life rules on small series."""

from pyspark.sql import functions as F

from plantcast.operators import wear as W


def _rul(spark, series, threshold):
    df = spark.createDataFrame([("E", i + 1, v) for i, v in enumerate(series)], "experiment string, cut int, vb double")
    out = W.wear_rul(df, threshold=threshold).orderBy("cut").collect()
    return [r.rul_cuts for r in out]


def test_rul_rules(spark):
    assert _rul(spark, [0.047, 0.049, 0.051], 0.2)[0] is None
    assert _rul(spark, [0.05, 0.15, 0.25], 0.2)[2] == 0
    assert _rul(spark, [0.05] * 6, 0.2) == [None] * 6
    ruls = _rul(spark, [0.05, 0.07, 0.09, 0.11, 0.13, 0.15], 0.3)
    assert all(a >= b for a, b in zip(ruls[1:], ruls[2:]))
    dip = [0.047, 0.05, 0.052, 0.055, 0.053, 0.058, 0.061, 0.064, 0.067, 0.070]
    assert all(r is None or r < 100_000 for r in _rul(spark, dip, 0.2))


def test_status_limits(spark):
    df = spark.createDataFrame([("E", 1, 0.16), ("E", 2, 0.2), ("E", 3, 0.15999), ("E", 4, None)],
                               "experiment string, cut int, vb double")
    got = {r.cut: (r.wear_status, r.label) for r in W.status_labels(df).collect()}
    assert got == {1: ("ALERT", 0), 2: ("FAIL", 0), 3: ("OK", 0), 4: (None, None)}


def test_flutes_units(spark):
    rows = [("mm", 1, 0.1, 0.2, None), ("mm", 1, 0.1, 0.15, 0.1), ("um", 1, 120.0, None, 80.0), ("um", 2, None, None, None)]
    df = spark.createDataFrame(rows, "experiment string, cut int, flute_1 double, flute_2 double, flute_3 double")
    got = {(r.experiment, r.cut): (r.vb, r.unit) for r in W.wear_from_flutes(df).collect()}
    assert got == {("mm", 1): (0.2, "mm"), ("um", 1): (0.12, "um"), ("um", 2): (None, "um")}


def test_row_numbers_of_a_large_group(spark):
    from plantcast.operators.report import number_rows
    rows = [("a", i * 7 % 1000) for i in range(1000)] + [("b", 5), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(8)
    found = {(r.g, r.x): r.position for r in number_rows(df, ["g"], [F.col("x").desc_nulls_last()]).collect()}
    assert found == {("a", i): 1000 - i for i in range(1000)} | {("b", 5): 1, ("b", None): 2}


def test_quartiles_of_training_rows(spark):
    """One labelled run: nothing is held out.  Two: the last one is."""
    import numpy as np
    import pytest
    rng = np.random.default_rng(3)
    rows = [(run, cut, float(rng.normal()), 0.1 if run in "ab" else None) for run in "abc" for cut in range(9)]
    df = spark.createDataFrame(rows, "experiment string, cut int, fx_mean double, vb double")
    for table, kept in ((df.where("experiment <> 'b'"), "ac"), (df, "ac")):
        q25, q50, q75 = np.quantile([x for run, _, x, _ in rows if run in kept], [0.25, 0.5, 0.75])
        train = W.training_rows(table)
        found = {(r.experiment, r.cut): r.scaled for r in W.robust_scale_long(table, train, ["experiment", "cut"], ["fx_mean"]).collect()}
        assert len(found) == table.count()
        assert all(found[run, cut] == pytest.approx((x - q50) / (q75 - q25)) for run, cut, x, _ in rows if (run, cut) in found)


def test_wear_run_without_labels_and_score_without_bundle(spark, tmp_path):
    from plantcast.models import wear as WM
    rows = spark.createDataFrame([("a", i, 1.0, None) for i in range(12)], "experiment string, cut int, fx_mean double, vb double")
    rows = rows.select("*", *[F.lit(0.0).alias(c) for c in W.FEATURES if c != "fx_mean"])
    res = WM.run(spark, rows, str(tmp_path / "store"))
    assert res.predictions.count() == 0 and res.status.first()[:2] == ("ERROR", "INSUFFICIENT_DATA")
    res = WM.score(spark, rows, str(tmp_path / "store"), str(tmp_path / "run"))
    assert res.predictions.count() == 0 and res.status.first()[:2] == ("ERROR", "MODEL_NOT_FOUND")
