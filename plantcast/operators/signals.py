"""Per-pass signal features from raw machining signals.

Time-domain statistics are built-in aggregates over the exploded samples:
every sample row of one (pass, channel) is produced and consumed inside one
task, and the partial aggregate collapses them before any shuffle, so only one
small row per (pass, channel, partition) crosses the network.

Spectral features need an FFT, which Spark lacks; they run in an Arrow-batched
pandas UDF with numpy, one (pass, channel) array per value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.operators.wear import CHANNELS, STATS

MAX_SAMPLES = 50_000
SAMPLE_RATE_HZ = 50_000
EPS = 1e-9
# Tooth-passing frequency: 10,400 rpm x 3 flutes / 60 s.
TOOTH_PASS_HZ = 10_400 * 3 / 60
HARMONIC_HALF_WIDTH_HZ = 50.0
# Band edges (Hz) of the power fractions; the last band ends at fs / 2.
BANDS = [(0.0, 500.0), (500.0, 2_000.0), (2_000.0, 5_000.0), (5_000.0, 10_000.0), (10_000.0, None)]
BAND_NAMES = ["p0_500", "p500_2k", "p2k_5k", "p5k_10k", "p10k"]
HARMONIC_NAMES = ["zpf1x", "zpf2x", "zpf3x"]
TIME_STATS = ["mean", "std", "rms", "peak", "p2p", "crest", "kurtosis", "skewness", "shape", "impulse"]
FREQ_STATS = BAND_NAMES + HARMONIC_NAMES + ["entropy"]

PASS_KEYS = ["experiment", "cut", "file_name"]


def passes(signals: DataFrame) -> DataFrame:
    """Pass files with a pass number."""
    return signals.where(F.col("cut").isNotNull())


def channel_rows(signals: DataFrame, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """(experiment, cut, file_name, channel, x) with the first samples of each
    non-null channel; 7 rows per pass, samples stay an array."""
    arr = F.array(*[F.struct(F.lit(ch).alias("channel"), F.slice(F.col(ch), 1, max_samples).alias("x"))
                    for ch in CHANNELS])
    return (passes(signals).select(*PASS_KEYS, F.explode(arr).alias("c"))
            .select(*PASS_KEYS, "c.channel", "c.x").where(F.col("x").isNotNull()))


def time_features(signals: DataFrame, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """Mean, std, rms, peak, p2p, crest, kurtosis, skewness, shape, impulse
    per (pass file, channel)."""
    rows = channel_rows(signals, max_samples)
    x = F.col("v").cast("double")
    samples = rows.select(*PASS_KEYS, "channel", F.explode("x").alias("v"))
    agg = samples.groupBy(*PASS_KEYS, "channel").agg(
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"), F.sqrt(F.avg(x * x)).alias("rms"),
        F.max(F.abs(x)).alias("peak"), (F.max(x) - F.min(x)).alias("p2p"), F.avg(F.abs(x)).alias("_mabs"),
        F.kurtosis(x).alias("kurtosis"), F.skewness(x).alias("skewness"))
    degenerate = F.col("std") == 0
    return agg.select(
        *PASS_KEYS, "channel", "mean", "std", "rms", "peak", "p2p",
        (F.col("peak") / (F.col("rms") + EPS)).alias("crest"),
        F.when(degenerate, 0.0).otherwise(F.coalesce(F.col("kurtosis"), F.lit(0.0))).alias("kurtosis"),
        F.when(degenerate, 0.0).otherwise(F.coalesce(F.col("skewness"), F.lit(0.0))).alias("skewness"),
        (F.col("rms") / (F.col("_mabs") + EPS)).alias("shape"),
        (F.col("peak") / (F.col("_mabs") + EPS)).alias("impulse"))


FREQ_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in FREQ_STATS])


def spectral_stats(x: np.ndarray, fs: float = SAMPLE_RATE_HZ) -> list[float]:
    """Band-power fractions, harmonic amplitudes and spectral entropy of one
    signal (numpy).  Bins k = 0 .. floor(N/2) - 1, f = k fs / N."""
    n = len(x)
    half = n // 2
    amp = np.abs(np.fft.rfft(x.astype(np.float64)))[:half]
    freq = np.arange(half) * fs / n if n else np.zeros(0)
    power = amp * amp
    total = power.sum() + EPS
    out = []
    for lo, hi in BANDS:
        upper = fs / 2 if hi is None else hi
        out.append(float(power[(freq >= lo) & (freq < upper)].sum() / total))
    for h in (1, 2, 3):
        centre = h * TOOTH_PASS_HZ
        sel = (freq >= centre - HARMONIC_HALF_WIDTH_HZ) & (freq <= centre + HARMONIC_HALF_WIDTH_HZ)
        out.append(float(amp[sel].max()) if sel.any() else 0.0)
    q = power / total
    out.append(float(-(q * np.log(q + EPS)).sum()))
    return out


@F.pandas_udf(FREQ_SCHEMA)
def _freq_udf(xs: pd.Series, rates: pd.Series) -> pd.DataFrame:
    rows = [spectral_stats(np.asarray(x, dtype=np.float64), float(fs)) for x, fs in zip(xs, rates)]
    return pd.DataFrame(rows, columns=FREQ_STATS)


def freq_features(signals: DataFrame, max_samples: int = MAX_SAMPLES, fs: float | None = None) -> DataFrame:
    """Spectral features per (pass file, channel), one FFT per array.

    Each Arrow batch holds whole signals, so keep
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` small (see
    :func:`limit_arrow_batch`)."""
    sig = passes(signals)
    rate = F.lit(float(fs)) if fs else F.coalesce(F.col("sample_rate_hz").cast("double"), F.lit(float(SAMPLE_RATE_HZ)))
    arr = F.array(*[F.struct(F.lit(ch).alias("channel"), F.slice(F.col(ch), 1, max_samples).alias("x"))
                    for ch in CHANNELS])
    rows = (sig.select(*PASS_KEYS, rate.alias("_fs"), F.explode(arr).alias("c"))
            .select(*PASS_KEYS, "_fs", "c.channel", "c.x").where(F.col("x").isNotNull()))
    out = rows.select(*PASS_KEYS, "channel", _freq_udf(F.col("x"), F.col("_fs")).alias("f"))
    return out.select(*PASS_KEYS, "channel", "f.*")


def limit_arrow_batch(spark, max_bytes: int = 64 << 20) -> None:
    """Cap Arrow batches by size, for rows that carry whole signals; batches
    of small rows stay as they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def one_file_per_pass(df: DataFrame) -> DataFrame:
    """Keep one pass file per (experiment, cut): the smallest file name.
    Works on feature rows, so signal arrays are never shuffled."""
    w = Window.partitionBy("experiment", "cut", "channel").orderBy("file_name")
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "file_name")


def pass_feature_table(signals: DataFrame, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """Wide per-pass table: 133 columns ``{channel}_{stat}`` (null when the
    channel is missing), keyed by (experiment, cut)."""
    tf = one_file_per_pass(time_features(signals, max_samples))
    ff = one_file_per_pass(freq_features(signals, max_samples))
    long = tf.join(ff, ["experiment", "cut", "channel"], "inner")
    aggs = [F.max(F.when(F.col("channel") == ch, F.col(st))).alias(f"{ch}_{st}") for ch in CHANNELS for st in STATS]
    return long.groupBy("experiment", "cut").agg(*aggs)
