"""Wear regressors: robust-scaled features, forest + boosting, ensemble with
uncertainty, status, confidence and remaining useful life per pass."""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.scalars import wear_confidence, wear_status
from plantcast.models import ensembles, forest
from plantcast.operators import wear as W
from plantcast.operators.joins import attach_params
from plantcast.operators.metrics import regression_metrics
from plantcast.operators.splits import random_split

RESULT = ("experiment string, cut int, vb_pred double, uncertainty double, model_tier string, vb double, wear_status string, "
          "confidence string, rul_cuts long, rul_status string")
RESULT_COLUMNS = [c.split()[0] for c in RESULT.split(", ")]


@dataclass(frozen=True)
class WearConfig:
    threshold: float = W.WEAR_THRESHOLD
    min_train: int = W.MIN_TRAIN_PASSES
    min_boost_rows: int = 30
    use_boosting: bool = True
    forest_params: forest.ForestParams = field(default_factory=lambda: forest.WEAR_FOREST)
    boosting_params: forest.BoostingParams = field(default_factory=forest.BoostingParams)
    seed: int = 42


class CannotTrain(Exception):
    code = "INSUFFICIENT_DATA"


def split_rows(labelled: DataFrame, test_experiment: str | None = None, seed: int = 42) -> DataFrame:
    """``split`` column: leave-one-experiment-out when two or more experiments
    are labelled (held out: the given or the greatest), else a seeded 80/20."""
    exps = sorted(r[0] for r in labelled.select("experiment").distinct().collect())
    if len(exps) >= 2:
        held = test_experiment if test_experiment in exps else exps[-1]
        return labelled.withColumn("split", F.when(F.col("experiment") == held, "test").otherwise("train"))
    return random_split(labelled, seed)


# All passes share one model; a pass is known by run, number and features, as tables may repeat one.
GROUP = ["_model"]
ROW = ["_model", "experiment", "cut", "_content"]


def _named(rows: DataFrame, features: list[str]) -> DataFrame:
    return rows.withColumns({"_model": F.lit("wear"), "_content": F.xxhash64(*features)})


def _ensemble(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(f"_model string, {ensembles.MODEL}").parquet(os.path.join(store, name))


@dataclass
class WearModels:
    features: list[str]
    quartiles: DataFrame
    forest: DataFrame
    boosting: DataFrame | None
    threshold: float


def fit(spark: SparkSession, rows: DataFrame, store: str, cfg: WearConfig = WearConfig(),
        test_experiment: str | None = None) -> tuple[WearModels, DataFrame, DataFrame]:
    """Train on labelled rows; returns (models, held-out predictions, metrics)."""
    features = W.feature_columns(rows)
    if len(features) < len(W.FEATURES) / 2:
        raise CannotTrain(f"only {len(features)} of {len(W.FEATURES)} wear features present")
    if "vb" not in rows.columns:
        raise CannotTrain("no wear target column")
    labelled = rows.where(F.col("vb").isNotNull())
    n_lab = labelled.count()
    if n_lab < cfg.min_train:
        raise CannotTrain(f"{n_lab} labelled passes, at least {cfg.min_train} needed")
    split = split_rows(labelled, test_experiment, cfg.seed)
    split_path = os.path.join(store, "split")
    split.write.mode("overwrite").parquet(split_path)
    split = spark.read.parquet(split_path)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    q = W.quartiles(train, features)
    q.write.mode("overwrite").parquet(os.path.join(store, "scaler"))
    q = spark.read.parquet(os.path.join(store, "scaler"))
    train_path = os.path.join(store, "train")
    W.scale_wide(_named(train, features), q, features).select(*ROW, "vb", *features).write.mode("overwrite").parquet(train_path)
    train_s = spark.read.parquet(train_path)
    n_train = train_s.count()
    if not n_train:
        raise CannotTrain("no training passes")

    def saved(model: DataFrame, name: str) -> DataFrame:
        model.write.mode("overwrite").parquet(os.path.join(store, name))
        return _ensemble(spark, store, name)

    rf = saved(ensembles.fit_forests(train_s, GROUP, ROW[1:], features, F.col("vb"), cfg.forest_params), "forest")
    gbt = None
    if cfg.use_boosting and n_train >= cfg.min_boost_rows:
        gbt = saved(ensembles.fit_boosting(train_s, GROUP, ROW[1:], features, F.col("vb"), cfg.boosting_params), "booster")
    models = WearModels(features, q, rf, gbt, cfg.threshold)
    held = predict_raw(spark, models, test).drop(*features).checkpoint()
    model_metrics(held, gbt is not None, n_train).write.mode("overwrite").parquet(os.path.join(store, "metrics"))
    metrics = spark.read.parquet(os.path.join(store, "metrics"))
    save_metadata(store, models, split, metrics)
    return models, held, metrics


def save_metadata(store: str, m: WearModels, split: DataFrame, metrics: DataFrame) -> None:
    """Write ``metadata.json``: features, threshold, training and test runs, and
    held-out errors.  A single run that holds both parts counts as trained on."""
    parts = split.groupBy("experiment").agg(F.count_if(F.col("split") == "train").alias("train"), F.count("*").alias("n")).collect()  # a row per tool run
    quality = {r.model: r for r in metrics.collect()}
    meta = {
        "bundle_id": uuid.uuid4().hex, "feature_cols": m.features, "vb_threshold": m.threshold, "booster": m.boosting is not None,
        "train_experiments": sorted(r.experiment for r in parts if r.train or len(parts) == 1),
        "test_experiment": next((r.experiment for r in parts if not r.train and len(parts) > 1), None),
        "n_train": sum(r.train for r in parts), "n_test": sum(r.n - r.train for r in parts),
    }
    for name in ("forest", "boosting"):
        meta |= {f"{name}_{e}": quality[name][e] if name in quality else None for e in ("rmse", "mae", "r2")}
    both = meta["boosting_rmse"] is not None and meta["forest_rmse"] is not None
    meta["best_model"] = "boosting" if both and meta["boosting_rmse"] < meta["forest_rmse"] else "forest"
    with open(os.path.join(store, "metadata.json"), "w") as fh:
        json.dump(meta, fh, indent=1)


METADATA = ("bundle_id string, feature_cols array<string>, vb_threshold double, train_experiments array<string>, test_experiment string, "
            "n_train long, n_test long, forest_rmse double, forest_mae double, forest_r2 double, boosting_rmse double, boosting_mae double, "
            "boosting_r2 double, best_model string")


def bundle_metadata(spark: SparkSession, stores: list[str]) -> DataFrame:
    """One row per saved bundle: what it was trained on and how good it is."""
    rows = []
    for store in stores:
        with open(os.path.join(store, "metadata.json")) as fh:
            meta = json.load(fh)
        rows.append([meta[c.split()[0]] for c in METADATA.split(", ")])
    return spark.createDataFrame(rows, METADATA)


def load(spark: SparkSession, store: str) -> WearModels:
    """Load a bundle: forest and scaler are required, booster and metadata optional."""
    rf_path = os.path.join(store, "forest")
    scaler = os.path.join(store, "scaler")
    if not (os.path.exists(rf_path) and os.path.exists(scaler)):
        raise FileNotFoundError(f"wear bundle under {store} lacks forest or scaler")
    meta = {}
    if os.path.exists(os.path.join(store, "metadata.json")):
        with open(os.path.join(store, "metadata.json")) as fh:
            meta = json.load(fh)
    q = spark.read.parquet(scaler)
    features = meta.get("feature_cols") or [r[0] for r in q.select("feature").collect()]
    booster = os.path.join(store, "booster")
    gbt = _ensemble(spark, store, "booster") if meta.get("booster", os.path.exists(booster)) else None
    return WearModels(features, q, _ensemble(spark, store, "forest"), gbt, float(meta.get("vb_threshold", W.WEAR_THRESHOLD)))


def predict_raw(spark: SparkSession, m: WearModels, rows: DataFrame) -> DataFrame:
    """Forest mean and tree spread (``_rf``, ``_rf_std``), booster (``_gbt``)."""
    for c in m.features:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("double"))
    named = _named(rows, m.features)
    scaled = W.scale_wide(named, m.quartiles, m.features).select(*ROW, *m.features).dropDuplicates(ROW).checkpoint()
    key = ROW[1:]
    said = ensembles.score(scaled, m.forest, GROUP, key, m.features).withColumnsRenamed({"_mean": "_rf", "_std": "_rf_std"})
    if m.boosting is not None:
        said = said.join(ensembles.score(scaled, m.boosting, GROUP, key, m.features, boosted=True).select(*key, F.col("_mean").alias("_gbt")), key)
    return named.join(said, key).drop("_model", "_content")


def model_metrics(held: DataFrame, has_boosting: bool, n_train: int) -> DataFrame:
    preds = held.select("vb", F.lit("forest").alias("model"), F.col("_rf").alias("vb_pred"))
    if has_boosting:
        preds = preds.unionByName(held.select("vb", F.lit("boosting").alias("model"), F.col("_gbt").alias("vb_pred")))
        preds = preds.unionByName(held.select("vb", F.lit("ensemble").alias("model"),
                                              ((F.col("_rf") + F.col("_gbt")) / 2).alias("vb_pred")))
    m = regression_metrics(preds, ["model"])
    best = m.agg(F.min("rmse").alias("_best"))
    return attach_params(m, best).select(
        "model", F.lit(n_train).cast("long").alias("n_train"), F.col("n_test").cast("long"), "rmse", "mae", "r2",
        (F.col("rmse") == F.col("_best")).alias("best"))


def predict(spark: SparkSession, m: WearModels, rows: DataFrame) -> DataFrame:
    """Per pass: ensemble wear, uncertainty, status, confidence and RUL."""
    raw = predict_raw(spark, m, rows)
    if m.boosting is not None:
        pred = (F.col("_rf") + F.col("_gbt")) / 2
        unc = F.col("_rf_std") + 0.5 * F.abs(F.col("_rf") - F.col("_gbt"))
        tier = F.lit("ENSEMBLE")
    else:
        pred, unc, tier = F.col("_rf"), F.col("_rf_std"), F.lit("FOREST")
    vb = F.col("vb") if "vb" in rows.columns else F.lit(None).cast("double")
    out = raw.select("experiment", "cut", F.bround(F.greatest(pred, F.lit(0.0)), 5).alias("vb_pred"),
                     F.bround(F.greatest(unc, F.lit(0.0)), 5).alias("uncertainty"), tier.alias("model_tier"),
                     vb.alias("vb"))
    out = out.withColumns({"wear_status": wear_status(F.col("vb_pred"), m.threshold),
                           "confidence": wear_confidence(F.col("uncertainty"))})
    out = out.withColumns(W.rul_columns(F.col("vb_pred"), ["cut"], ["experiment"], m.threshold))
    return out.select(*RESULT_COLUMNS)


@dataclass
class WearRun:
    """``status``: one row with ``status``, ``code`` and ``warnings``, stored with the bundle."""
    predictions: DataFrame
    status: DataFrame
    metrics: DataFrame | None = None


def _finished(spark: SparkSession, store: str, predictions: DataFrame, warnings: list[str], code: str | None = None,
              metrics: DataFrame | None = None) -> WearRun:
    state = "ERROR" if code else "WARNING" if warnings else "SUCCESS"
    path = os.path.join(store, "status")
    spark.createDataFrame([(state, code, warnings)], "status string, code string, warnings array<string>").write.mode("overwrite").parquet(path)
    return WearRun(predictions, spark.read.parquet(path), metrics)


def run(spark: SparkSession, rows: DataFrame, store: str, cfg: WearConfig = WearConfig()) -> WearRun:
    """Train on the labelled passes and predict all.  Where that cannot be done,
    the status says why and there are no predictions."""
    try:
        models, _held, metrics = fit(spark, rows, store, cfg)
    except CannotTrain as exc:
        return _finished(spark, store, spark.createDataFrame([], RESULT), [str(exc)], exc.code)
    split = spark.read.parquet(os.path.join(store, "split"))
    worst = {r["split"]: r.vb for r in split.groupBy("split").agg(F.max("vb").alias("vb")).collect()}
    warnings = []
    if worst.get("test", 0) > worst["train"]:
        warnings.append(f"held-out wear reaches {worst['test']:g} mm, training wear only {worst['train']:g}: the models extrapolate")
    return _finished(spark, store, predict(spark, models, rows), warnings, metrics=metrics)


def score(spark: SparkSession, rows: DataFrame, store: str, run_store: str) -> WearRun:
    """Predict with the bundle in ``store``; the status goes to ``run_store``."""
    try:
        models = load(spark, store)
    except FileNotFoundError as exc:
        return _finished(spark, run_store, spark.createDataFrame([], RESULT), [str(exc)], "MODEL_NOT_FOUND")
    return _finished(spark, run_store, predict(spark, models, rows), [])


def importance_table(spark: SparkSession, m: WearModels, name: str = "forest") -> DataFrame:
    shares = ensembles.importances(m.forest, GROUP, m.features)
    return forest.rank_importances(shares.select(F.lit(name).alias("model"), "feature", "importance"), "model")
