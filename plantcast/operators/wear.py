"""Wear-domain operators: flank wear from flute readings, status labels,
remaining useful life, per-experiment profiles and robust feature scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.scalars import wear_status
from plantcast.operators.joins import attach_params, join_small
from plantcast.operators.quantiles import exact_percentiles
from plantcast.operators.splits import held_out_experiment

CHANNELS = ["fx", "fy", "fz", "vx", "vy", "vz", "ae"]
STATS = ["mean", "std", "rms", "peak", "p2p", "crest", "kurtosis", "skewness", "shape", "impulse",
         "p0_500", "p500_2k", "p2k_5k", "p5k_10k", "p10k", "zpf1x", "zpf2x", "zpf3x", "entropy"]
FEATURES = [f"{ch}_{st}" for ch in CHANNELS for st in STATS]

WEAR_THRESHOLD = 0.2
MICROMETRE_LIMIT = 5.0
RUL_WINDOW = 5
MIN_TRAIN_PASSES = 10


def wear_from_flutes(readings: DataFrame) -> DataFrame:
    """One flank-wear value (mm) per (experiment, cut): the worst flute, with
    micrometre experiments (largest value above 5) divided by 1000."""
    flutes = [F.col("flute_1"), F.col("flute_2"), F.col("flute_3")]
    scale = readings.groupBy("experiment").agg(F.max(F.greatest(*flutes)).alias("_max"))
    scale = scale.withColumn("_scale", F.when(F.col("_max") > MICROMETRE_LIMIT, 1000.0).otherwise(1.0)).drop("_max")
    rows = join_small(readings, scale, ["experiment"], "left")
    rows = rows.withColumn("_vb", F.greatest(*flutes) / F.col("_scale"))
    return (rows.groupBy("experiment", "cut")
            .agg(F.max("_vb").alias("vb"), F.first("_scale").alias("_scale"))
            .select("experiment", "cut", "vb", F.when(F.col("_scale") == 1000.0, "um").otherwise("mm").alias("unit")))


def status_labels(wear: DataFrame, threshold: float = WEAR_THRESHOLD) -> DataFrame:
    """FAIL / ALERT / OK on the rounded wear and the strict worn label."""
    r = F.bround(F.col("vb"), 5)
    return wear.select("experiment", "cut", "vb", wear_status(r, threshold).alias("wear_status"),
                       F.when(F.col("vb").isNull(), F.lit(None)).otherwise((F.col("vb") > threshold).cast("int"))
                       .cast("int").alias("label"))


def rul_columns(vb: Column, order_by: list[str], by: list[str], threshold: float = WEAR_THRESHOLD,
                window: int = RUL_WINDOW) -> dict[str, Column]:
    """Remaining passes from the wear rate over the current and up to
    ``window`` previous passes of the same experiment."""
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(-window, 0)
    k = F.count(vb).over(w)
    rate = (vb - F.first(vb).over(w)) / (k - 1)
    rul = (F.when(vb >= threshold, F.lit(0))
           .when((k < 2) | (rate <= 1e-6), F.lit(None))
           .otherwise(F.greatest(F.lit(0), F.floor((F.lit(threshold) - vb) / rate))))
    rul = rul.cast("long")
    return {"rul_cuts": rul, "rul_status": F.when(rul.isNotNull(), "OK").otherwise("NOT_ESTIMABLE")}


def wear_rul(wear: DataFrame, threshold: float = WEAR_THRESHOLD, window: int = RUL_WINDOW) -> DataFrame:
    measured = wear.where(F.col("vb").isNotNull()).withColumn("vb", F.bround("vb", 5))
    out = measured.withColumns(rul_columns(F.col("vb"), ["cut"], ["experiment"], threshold, window))
    return out.select("experiment", "cut", "vb", "rul_cuts", "rul_status")


def feature_columns(df: DataFrame) -> list[str]:
    """The known per-pass signal features present in ``df``, in canonical order."""
    present = set(df.columns)
    return [c for c in FEATURES if c in present]


def wear_profile(features: DataFrame, threshold: float = WEAR_THRESHOLD) -> DataFrame:
    """Per experiment: passes, labelled passes, wear range, worn passes, nulls."""
    cols = feature_columns(features)
    nulls = sum((F.col(c).isNull().cast("long") for c in cols[1:]), cols and F.col(cols[0]).isNull().cast("long"))
    worn = F.col("vb") >= threshold
    return features.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_passes"), F.min("cut").alias("first_cut"), F.max("cut").alias("last_cut"),
        F.count("vb").alias("n_labelled"), F.min("vb").alias("vb_min"), F.max("vb").alias("vb_max"),
        F.count_if(worn).alias("n_worn"), F.min(F.when(worn, F.col("cut"))).alias("first_worn_cut"),
        F.sum(nulls).cast("long").alias("null_features"))


def wear_run_plan(features: DataFrame, threshold: float = WEAR_THRESHOLD) -> DataFrame:
    """One row: can the table train, with which split, holding out which run."""
    labelled_exp = F.when(F.col("vb").isNotNull(), F.col("experiment"))
    agg = features.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("experiment").alias("n_experiments"),
        F.count("vb").alias("n_labelled"), F.count_distinct(labelled_exp).alias("n_labelled_experiments"),
        F.max(labelled_exp).alias("_last"), F.min("vb").alias("vb_min"), F.max("vb").alias("vb_max"),
        F.count_if(F.col("vb") >= threshold).alias("n_worn"))
    can = F.col("n_labelled") >= MIN_TRAIN_PASSES
    split = F.when(~can, F.lit(None)).when(F.col("n_labelled_experiments") >= 2, "LOEO").otherwise("RANDOM")
    return agg.select("n_rows", "n_experiments", "n_labelled", "n_labelled_experiments", can.alias("can_train"),
                      split.alias("split"),
                      F.when(split == "LOEO", F.col("_last")).alias("test_experiment"),
                      "vb_min", "vb_max", "n_worn", (F.col("n_rows") < 60).alias("warn_rows"))


def training_rows(features: DataFrame) -> DataFrame:
    """All rows but those of the held-out experiment; with fewer than two labelled
    experiments nothing is held out."""
    test = held_out_experiment(features.where(F.col("vb").isNotNull()))
    return features.join(F.broadcast(test), F.col("experiment") == F.col("test_experiment"), "left_anti")  # one row


def target_range_check(features: DataFrame) -> DataFrame:
    """Wear range of training vs held-out experiment, with the extrapolation flag."""
    labelled = features.where(F.col("vb").isNotNull())
    exps = labelled.agg(F.count_distinct("experiment").alias("_k"), F.max("experiment").alias("_test"))
    tagged = attach_params(labelled, exps.where(F.col("_k") >= 2), how="inner")
    tagged = tagged.withColumn("split", F.when(F.col("experiment") == F.col("_test"), "test").otherwise("train"))
    per = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.min("vb").alias("vb_min"), F.max("vb").alias("vb_max"))
    flag = per.agg(F.max(F.when(F.col("split") == "train", F.col("vb_max"))).alias("_tr"),
                   F.max(F.when(F.col("split") == "test", F.col("vb_max"))).alias("_te"))
    out = attach_params(per, flag)
    return out.select("split", "n", "vb_min", "vb_max", (F.col("_tr") < F.col("_te")).alias("extrapolation"))


def long_features(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """(keys..., feature, value) rows; null values count as 0."""
    return df.select(*keys, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]) \
        .unpivot(keys, cols, "feature", "value")


def quartiles(train: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 100_000) -> DataFrame:
    """(feature, n, q25, q50, q75, iqr) from the training rows; nulls as 0.

    Exact quartiles interpolate linearly between order statistics; they are
    computed per feature on the long (feature, value) form, so no task holds
    a whole column.  The approximate form uses one quantile sketch per column.
    """
    n = train.agg(F.count(F.lit(1)).cast("long").alias("n"))
    if exact:
        long = long_features(train, [], cols)
        q = exact_percentiles(long, ["feature"], "value", [0.25, 0.5, 0.75])
        q = q.select("feature", F.col("p0").alias("q25"), F.col("p1").alias("q50"), F.col("p2").alias("q75"))
        names = train.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
        q = attach_params(names.join(q, "feature", "left"), n)
    else:
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        aggs = [F.count(F.lit(1)).alias("n")]
        for c in cols:
            aggs.append(F.percentile_approx(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), probs, accuracy).alias(c))
        wide = train.agg(*aggs)
        long = wide.select("n", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("q"))
                                                     for c in cols])).alias("f"))
        q = long.select(F.col("f.feature").alias("feature"), F.col("n").cast("long").alias("n"),
                        F.col("f.q")[0].cast("double").alias("q25"), F.col("f.q")[1].cast("double").alias("q50"),
                        F.col("f.q")[2].cast("double").alias("q75"))
    iqr = F.col("q75") - F.col("q25")
    return q.select("feature", F.col("n").cast("long").alias("n"), "q25", "q50", "q75",
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).cast("double").alias("iqr"))


def robust_scale_long(df: DataFrame, train: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """(keys..., feature, scaled) with scaled = (x - median) / IQR of training."""
    q = quartiles(train, cols)
    long = long_features(df, keys, cols)
    out = long.join(F.broadcast(q.select("feature", "q50", "iqr")), "feature", "left")
    return out.select(*keys, "feature", ((F.col("value") - F.col("q50")) / F.col("iqr")).alias("scaled"))


def scale_wide(df: DataFrame, q: DataFrame, cols: list[str]) -> DataFrame:
    """Scale feature columns in place with a (feature, q50, iqr) table, which has
    a row per feature and becomes part of the expressions."""
    by = {r["feature"]: (r["q50"], r["iqr"]) for r in q.select("feature", "q50", "iqr").collect()}
    centre = lambda c: F.lit(by[c][0]).cast("double")
    return df.withColumns({c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - centre(c)) / F.lit(by[c][1]) for c in cols})
