"""Signal features against brute-force numpy statements."""

import numpy as np
from pyspark.sql import functions as F

from plantcast.operators import signals as S


def test_spectral_stats_match_dft():
    rng = np.random.default_rng(0)
    fs = 50_000.0
    n = 640
    t = np.arange(n) / fs
    x = np.sin(2 * np.pi * 520 * t) + 0.3 * np.sin(2 * np.pi * 7_000 * t) + 0.1 * rng.standard_normal(n)
    got = S.spectral_stats(x, fs)
    k = np.arange(n // 2)
    amp = np.array([abs(np.sum(x * np.exp(-2j * np.pi * kk * np.arange(n) / n))) for kk in k])
    f = k * fs / n
    p = amp ** 2
    total = p.sum() + 1e-9
    bands = [((f >= lo) & (f < (hi if hi else fs / 2))) for lo, hi in S.BANDS]
    expect = [p[b].sum() / total for b in bands]
    for h in (1, 2, 3):
        sel = (f >= h * 520 - 50) & (f <= h * 520 + 50)
        expect.append(amp[sel].max() if sel.any() else 0.0)
    q = p / total
    expect.append(-(q * np.log(q + 1e-9)).sum())
    assert np.allclose(got, expect, rtol=1e-9, atol=1e-9)


def test_time_features_match_numpy(spark):
    rng = np.random.default_rng(1)
    sig = {ch: rng.normal(0.5, 2.0, 300).astype(np.float32).tolist() for ch in S.CHANNELS}
    sig["ae"] = [1.0] * 10          # constant: moments defined as 0
    sig["vz"] = None                # missing channel: no row
    row = {"experiment": "E", "cut": 1, "file_name": "e_pass_001.csv", "sample_rate_hz": 50000, **sig}
    schema = ("experiment string, cut int, file_name string, sample_rate_hz int, "
              + ", ".join(f"{c} array<float>" for c in S.CHANNELS))
    df = spark.createDataFrame([row], schema)
    got = {r.channel: r for r in S.time_features(df, max_samples=250).collect()}
    assert "vz" not in got and got["ae"].kurtosis == 0.0 and got["ae"].skewness == 0.0
    x = np.asarray(sig["fx"][:250], dtype=np.float32).astype(np.float64)
    m, sd = x.mean(), x.std()
    r = got["fx"]
    assert np.isclose(r.mean, m) and np.isclose(r.std, sd) and np.isclose(r.rms, np.sqrt((x * x).mean()))
    assert np.isclose(r.kurtosis, ((x - m) ** 4).mean() / sd ** 4 - 3)
    assert np.isclose(r.skewness, ((x - m) ** 3).mean() / sd ** 3)
    assert np.isclose(r.impulse, np.abs(x).max() / (np.abs(x).mean() + 1e-9))
