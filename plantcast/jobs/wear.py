"""Wear-domain jobs: each takes (spark, base_dir) and returns a DataFrame.

Tables: ``wear_readings`` (flute wear per pass), ``wear_feature_sets``
(pre-extracted per-pass features with wear labels) and ``cut_signals`` (raw
pass signals).  ``*_SQL`` constants restate results in SQL for DuckDB tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.operators import signals as sig
from plantcast.operators import wear
from plantcast.operators.splits import loeo_split as split_loeo
from plantcast.operators.splits import random_split as split_random
from plantcast.session import ensure_utc, ship_package
from plantcast.sources.tables import read_table


def readings(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "wear_readings")


def feature_sets(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "wear_feature_sets")


def cut_signals(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    ship_package(spark)
    return read_table(spark, base, "cut_signals")


def wear_from_flutes(spark: SparkSession, base: str) -> DataFrame:
    """Flank wear (mm) per experiment and pass from raw flute readings."""
    return wear.wear_from_flutes(readings(spark, base))


SQL_WEAR = """
sc AS (SELECT experiment, CASE WHEN max(greatest(flute_1, flute_2, flute_3)) > 5 THEN 1000.0 ELSE 1.0 END AS s
  FROM wear_readings GROUP BY 1),
wf AS (SELECT r.experiment, r.cut, max(greatest(r.flute_1, r.flute_2, r.flute_3) / sc.s) AS vb,
  CASE WHEN any_value(sc.s) = 1000.0 THEN 'um' ELSE 'mm' END AS unit
  FROM wear_readings r JOIN sc USING (experiment) GROUP BY 1, 2)"""

WEAR_FROM_FLUTES_SQL = "WITH " + SQL_WEAR + " SELECT experiment, cut, vb, unit FROM wf"


def wear_status_labels(spark: SparkSession, base: str) -> DataFrame:
    """FAIL / ALERT / OK per measured pass and the binary worn label."""
    return wear.status_labels(wear.wear_from_flutes(readings(spark, base)))


WEAR_STATUS_LABELS_SQL = "WITH " + SQL_WEAR + """
SELECT experiment, cut, vb,
  CASE WHEN vb IS NULL THEN NULL WHEN round_even(vb, 5) >= 0.2 THEN 'FAIL' WHEN round_even(vb, 5) >= 0.16 THEN 'ALERT'
       ELSE 'OK' END AS wear_status,
  CASE WHEN vb IS NULL THEN NULL WHEN vb > 0.2 THEN 1 ELSE 0 END AS label
FROM wf
"""


def wear_rul(spark: SparkSession, base: str) -> DataFrame:
    """Remaining passes before the wear limit for every measured pass."""
    return wear.wear_rul(wear.wear_from_flutes(readings(spark, base)))


WEAR_RUL_SQL = "WITH " + SQL_WEAR + """,
m AS (SELECT experiment, cut, round_even(vb, 5) AS vb FROM wf WHERE vb IS NOT NULL),
k AS (SELECT *, count(*) OVER w AS k, first_value(vb) OVER w AS v0 FROM m
  WINDOW w AS (PARTITION BY experiment ORDER BY cut ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
r AS (SELECT experiment, cut, vb, CASE WHEN vb >= 0.2 THEN 0
  WHEN k < 2 OR (vb - v0) / (k - 1) <= 0.000001 THEN NULL
  ELSE greatest(0, CAST(floor((0.2 - vb) / ((vb - v0) / (k - 1))) AS BIGINT)) END AS rul_cuts FROM k)
SELECT experiment, cut, vb, CAST(rul_cuts AS BIGINT) AS rul_cuts,
  CASE WHEN rul_cuts IS NULL THEN 'NOT_ESTIMABLE' ELSE 'OK' END AS rul_status FROM r
"""


def wear_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment: passes, labelled passes, wear range and worn passes."""
    return wear.wear_profile(feature_sets(spark, base))


def _null_sum_sql() -> str:
    return " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in wear.FEATURES)


WEAR_PROFILE_SQL = f"""
SELECT experiment, count(*) AS n_passes, min(cut) AS first_cut, max(cut) AS last_cut, count(vb) AS n_labelled,
  min(vb) AS vb_min, max(vb) AS vb_max, count(*) FILTER (WHERE vb >= 0.2) AS n_worn,
  min(cut) FILTER (WHERE vb >= 0.2) AS first_worn_cut, CAST(sum({_null_sum_sql()}) AS BIGINT) AS null_features
FROM wear_feature_sets GROUP BY experiment
"""


def wear_run_plan(spark: SparkSession, base: str) -> DataFrame:
    """Can the wear table train, with which split and which held-out run."""
    return wear.wear_run_plan(feature_sets(spark, base))


WEAR_RUN_PLAN_SQL = """
SELECT n_rows, n_experiments, n_labelled, n_labelled_experiments, n_labelled >= 10 AS can_train,
  CASE WHEN n_labelled < 10 THEN NULL WHEN n_labelled_experiments >= 2 THEN 'LOEO' ELSE 'RANDOM' END AS split,
  CASE WHEN n_labelled >= 10 AND n_labelled_experiments >= 2 THEN last_exp END AS test_experiment,
  vb_min, vb_max, n_worn, n_rows < 60 AS warn_rows
FROM (SELECT count(*) AS n_rows, count(DISTINCT experiment) AS n_experiments, count(vb) AS n_labelled,
  count(DISTINCT experiment) FILTER (WHERE vb IS NOT NULL) AS n_labelled_experiments,
  max(experiment) FILTER (WHERE vb IS NOT NULL) AS last_exp, min(vb) AS vb_min, max(vb) AS vb_max,
  count(*) FILTER (WHERE vb >= 0.2) AS n_worn FROM wear_feature_sets)
"""


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return feature_sets(spark, base).where(F.col("vb").isNotNull())


def loeo_split(spark: SparkSession, base: str) -> DataFrame:
    """Hold out the last labelled tool run, train on the others."""
    return split_loeo(labelled(spark, base))


LOEO_SPLIT_SQL = """
WITH l AS (SELECT * FROM wear_feature_sets WHERE vb IS NOT NULL),
t AS (SELECT max(experiment) AS e, count(DISTINCT experiment) AS k FROM l)
SELECT experiment, CASE WHEN experiment = t.e THEN 'test' ELSE 'train' END AS split, count(*) AS n_rows
FROM l, t WHERE t.k >= 2 GROUP BY experiment, t.e
"""


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split of labelled passes (exact train count)."""
    rows = labelled(spark, base)
    return split_random(rows).select(
        "experiment", "cut", "split")


def robust_scale(spark: SparkSession, base: str) -> DataFrame:
    """Every wear feature scaled by the training split's median and IQR."""
    fs = feature_sets(spark, base)
    cols = wear.feature_columns(fs)
    return wear.robust_scale_long(fs, wear.training_rows(fs), ["experiment", "cut"], cols)


def _unpivot_sql(keys: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}, '{c}' AS feature, coalesce(CAST({c} AS DOUBLE), 0.0) AS value FROM wear_feature_sets"
        for c in wear.FEATURES)


ROBUST_SCALE_SQL = f"""
WITH l AS ({_unpivot_sql('experiment, cut')}),
t AS (SELECT CASE WHEN count(DISTINCT experiment) >= 2 THEN max(experiment) END AS e FROM wear_feature_sets WHERE vb IS NOT NULL),
q AS (SELECT feature, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM l, t WHERE t.e IS NULL OR l.experiment <> t.e GROUP BY feature)
SELECT experiment, cut, feature, (value - q50) / CASE WHEN iqr = 0 THEN 1.0 ELSE iqr END AS scaled
FROM l LEFT JOIN q USING (feature)
"""


def approx_robust_scale(spark: SparkSession, base: str) -> DataFrame:
    """Approximate training quartiles of every wear feature (rank error 1e-5 n)."""
    fs = feature_sets(spark, base)
    cols = wear.feature_columns(fs)
    return wear.quartiles(wear.training_rows(fs), cols, exact=False)


def wear_target_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Training vs held-out wear range and the extrapolation warning."""
    return wear.target_range_check(feature_sets(spark, base))


WEAR_TARGET_RANGE_CHECK_SQL = """
WITH l AS (SELECT * FROM wear_feature_sets WHERE vb IS NOT NULL),
t AS (SELECT max(experiment) AS e, count(DISTINCT experiment) AS k FROM l),
s AS (SELECT CASE WHEN experiment = t.e THEN 'test' ELSE 'train' END AS split, count(*) AS n, min(vb) AS vb_min,
  max(vb) AS vb_max FROM l, t WHERE t.k >= 2 GROUP BY 1)
SELECT split, n, vb_min, vb_max,
  (SELECT max(vb_max) FILTER (WHERE split = 'train') < max(vb_max) FILTER (WHERE split = 'test') FROM s) AS extrapolation
FROM s
"""


# ---------------------------------------------------------------- raw signals

def signal_time_features(spark: SparkSession, base: str) -> DataFrame:
    """Time-domain statistics per pass and channel of the raw signals."""
    tf = sig.one_file_per_pass(sig.time_features(cut_signals(spark, base)))
    return tf.select("experiment", "cut", "channel", *sig.TIME_STATS)


def _channel_unnest_sql() -> str:
    parts = [f"SELECT experiment, cut, '{ch}' AS channel, CAST(unnest({ch}[1:50000]) AS DOUBLE) AS v FROM p "
             f"WHERE {ch} IS NOT NULL" for ch in wear.CHANNELS]
    return " UNION ALL ".join(parts)


SIGNAL_TIME_FEATURES_SQL = f"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment, cut ORDER BY file_name) AS r
  FROM cut_signals WHERE cut IS NOT NULL) WHERE r = 1),
s AS ({_channel_unnest_sql()}),
m AS (SELECT experiment, cut, channel, avg(v) AS mean FROM s GROUP BY 1, 2, 3),
a AS (SELECT experiment, cut, channel, any_value(m.mean) AS mean, sqrt(avg((v - m.mean) ^ 2)) AS std,
  sqrt(avg(v * v)) AS rms, max(abs(v)) AS peak, max(v) - min(v) AS p2p, avg(abs(v)) AS mabs,
  avg((v - m.mean) ^ 2) AS m2, avg((v - m.mean) ^ 3) AS m3, avg((v - m.mean) ^ 4) AS m4
  FROM s JOIN m USING (experiment, cut, channel) GROUP BY 1, 2, 3)
SELECT experiment, cut, channel, mean, std, rms, peak, p2p, peak / (rms + 1e-9) AS crest,
  CASE WHEN m2 = 0 THEN 0.0 ELSE m4 / (m2 * m2) - 3 END AS kurtosis,
  CASE WHEN m2 = 0 THEN 0.0 ELSE m3 / pow(m2, 1.5) END AS skewness,
  rms / (mabs + 1e-9) AS shape, peak / (mabs + 1e-9) AS impulse
FROM a
"""


def signal_freq_features(spark: SparkSession, base: str) -> DataFrame:
    """Band-power fractions, tooth-passing harmonics and spectral entropy."""
    sig.limit_arrow_batch(spark)
    ff = sig.one_file_per_pass(sig.freq_features(cut_signals(spark, base)))
    return ff.select("experiment", "cut", "channel", *sig.FREQ_STATS)


def signal_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Wide 133-feature table per pass extracted from the raw signals."""
    sig.limit_arrow_batch(spark)
    return sig.pass_feature_table(cut_signals(spark, base))
