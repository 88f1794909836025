"""Outages and feature drift against plain Python, hot groups cut into slices."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantcast.operators.drift import feature_drift
from plantcast.operators.reliability import component_reliability
from plantcast.operators.slicing import SliceSpec

SLICED = SliceSpec(hot_rows=20, rows_per_slice=7)


@pytest.mark.parametrize("spec", [None, SLICED])
def test_outages(spark, spec):
    rng = random.Random(4)
    t0 = dt.datetime(2025, 1, 1)
    # made-up faults in whole minutes, so that many touch; one lasts over several slices
    faults = [("p", rng.choice("AAAB"), rng.randrange(3000), rng.choice([1, 5, 20])) for _ in range(200)] + [("p", "A", 100, 900), ("q", "A", 5, 2)]
    rows = [(c, k, t0 + dt.timedelta(minutes=s), float(d)) for c, k, s, d in faults]
    df = spark.createDataFrame(rows, "client_id string, component_id string, start_ts timestamp, duration_min double")
    found = {(r.client_id, r.component_id): r for r in component_reliability(df, spec).collect()}
    assert set(found) == {f[:2] for f in faults}
    for key, r in found.items():
        own = [(s, s + d) for *k, s, d in faults if tuple(k) == key]
        merged = []
        for a, b in sorted(own):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        client = [(s, s + d) for c, _, s, d in faults if c == key[0]]
        seen, down = max(b for _, b in client) - min(a for a, _ in client), sum(b - a for a, b in merged)
        assert (r.n_faults, r.n_outages, r.downtime_min) == (len(own), len(merged), down)
        assert (r.mttr_min, r.mtbf_hours, r.availability) == pytest.approx((down / len(merged), (seen - down) / 60 / len(merged), 1 - down / seen))


@pytest.mark.parametrize("spec", [None, SLICED])
def test_drift(spark, spec):
    rng = np.random.default_rng(1)
    old, new = rng.normal(size=150).round(1), rng.normal(0.8, 2, size=60).round(1)
    rows = [("p", "train", float(x), 1.0) for x in old] + [("p", "test", float(x), 1.0) for x in new] + [("q", "train", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "client_id string, split string, a double, same double")
    found = {r.feature: r for r in feature_drift(df, ["a", "same"], spec).where(F.col("client_id") == "p").collect()}
    assert feature_drift(df, ["a"], spec).where("client_id = 'q'").count() == 0
    every = np.unique(np.concatenate([old, new]))
    distance = max(abs((old <= v).mean() - (new <= v).mean()) for v in every)
    a = found["a"]
    assert (a.n_train, a.n_new) == (150, 60)
    assert (a.distance, a.outside_range) == pytest.approx((distance, ((new < old.min()) | (new > old.max())).mean()))
    assert (a.mean_train, a.mean_new) == pytest.approx((old.mean(), new.mean()))
    assert (found["same"].distance, found["same"].outside_range) == (0, 0)
