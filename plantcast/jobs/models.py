"""Model jobs: (spark, base_dir) -> DataFrame.

Models, bundles and intermediate tables are written below the session's
``spark.checkpoint.dir`` (a fresh folder per run), so they survive executor
loss and cut long lineages.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.jobs.common import CORE, catalog, current, kept, raw_events, valid
from plantcast.jobs.events import build_feature_table
from plantcast.jobs.exports import log_lines
from plantcast.models import events as EM
from plantcast.models import wear as WM
from plantcast.models.backtest import replay
from plantcast.models.event_report import write_report
from plantcast.models.export_run import run_exports
from plantcast.models.text import embed_texts, normalized
from plantcast.models.text_lift import compare_text_features
from plantcast.operators import wear as W
from plantcast.operators.drift import feature_drift
from plantcast.operators.splits import time_split
from plantcast.plans.event_plan import event_profile
from plantcast.session import scratch_path, ship_package
from plantcast.sources.tables import read_table


BACKTEST_DATES = [dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7, 10)]


def _prepared(spark: SparkSession, base: str) -> tuple[DataFrame, str, EM.EventModelConfig]:
    """(stored feature table with each event's split, store, settings).  The
    valid events it was made from lie beside it, so their versions are compared once."""
    ship_package(spark)
    cfg = EM.EventModelConfig(threshold=30)
    store = scratch_path(spark, "event_models")
    path = os.path.join(store, "features")
    valid(spark, base, CORE).write.parquet(os.path.join(store, "events"))
    events = _stored_events(spark, store)
    split = time_split(events.select("event_id", "client_id", "start_ts")).select("event_id", "split")
    build_feature_table(spark, base, events=events).join(split, "event_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), store, cfg


def _stored_events(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "events"))


def _scored(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(*columns, F.col("_mean").alias("failure_prob"), F.col("_std").alias("uncertainty"))


def global_failure_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Class-balanced forest per client; held-out events with probability and spread."""
    feats, store, cfg = _prepared(spark, base)
    test = feats.where(F.col("split") == "test")
    forests = EM.fit_global_models(spark, feats.where(F.col("split") == "train"), store, cfg)
    path = os.path.join(store, "scores")
    EM.forest_scores(test, forests).select("event_id", "client_id", "target", "_mean", "_std").write.parquet(path)
    scores = spark.read.parquet(path)  # events go through the forests once, for the metrics and the result
    EM.quality(scores, cfg).write.parquet(os.path.join(store, "metrics"))
    return _scored(scores, "event_id", "client_id", "target")


def event_feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """What drives each client's failure forest: its features by importance."""
    feats, store, cfg = _prepared(spark, base)
    return EM.feature_importances(EM.fit_global_models(spark, feats.where(F.col("split") == "train"), store, cfg))


def event_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each input of the failure model has moved since training."""
    feats, _store, _cfg = _prepared(spark, base)
    return feature_drift(feats, EM.FEATURES)


def forest_uncertainty(spark: SparkSession, base: str) -> DataFrame:
    """Per component: mean and spread of the global forest's per-tree scores
    on its latest valid event."""
    feats, store, cfg = _prepared(spark, base)
    forests = EM.fit_global_models(spark, feats.where(F.col("split") == "train"), store, cfg)
    row = F.struct("event_id", *EM.FEATURES)
    latest = feats.groupBy("client_id", "component_id").agg(F.max_by(row, F.struct("start_ts", "event_id")).alias("l"))
    return _scored(EM.forest_scores(latest.select("client_id", "component_id", "l.*"), forests), "client_id", "component_id")


def local_component_models(spark: SparkSession, base: str) -> DataFrame:
    """One small forest per eligible component, upserted into the model table."""
    feats, store, cfg = _prepared(spark, base)
    new = EM.fit_local_models(feats.where(F.col("split") == "train"), cfg)
    table = EM.upsert_local_models(spark, new, os.path.join(store, "local_models"))
    return table.select("client_id", "component_id", "n_rows", "n_pos", "model")


def _failure_run(spark: SparkSession, base: str) -> EM.EventRunResult:
    ship_package(spark)
    return EM.run(spark, raw_events(spark, base), catalog(spark, base), scratch_path(spark, "event_bundles"), uuid.uuid4().hex[:12])


def event_failure_run(spark: SparkSession, base: str) -> DataFrame:
    """Train per-client models and rank every component (calibrated threshold)."""
    return _failure_run(spark, base).ranking


def export_failure_run(spark: SparkSession, base: str) -> DataFrame:
    """The failure analysis on every raw export file, whatever state the others are in."""
    ship_package(spark)
    ranking, _outcomes = run_exports(spark, log_lines(spark, base), catalog(spark, base), scratch_path(spark, "export_runs"), uuid.uuid4().hex[:12])
    return ranking


def event_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """How well each client's failure forest ranks later events it never saw."""
    res = _failure_run(spark, base)
    return res.metrics.select("client_id", EM.bundle_id(res.run_id).alias("bundle_id"), "n_test", "positive_rate", "roc_auc", "average_precision")


def event_report_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the failure analysis and store the tables of its report; one line of
    headline figures per client."""
    return write_report(_failure_run(spark, base), event_profile(current(spark, base)))


def failure_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What the alerts of past quarters' runs caught in the week after each."""
    ship_package(spark)
    return replay(spark, raw_events(spark, base), catalog(spark, base), scratch_path(spark, "backtest"), BACKTEST_DATES)


def legacy_event_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Older single global model per client, chronological split, binned risk."""
    from plantcast.models.legacy import legacy_ranking
    ship_package(spark)
    return legacy_ranking(spark, raw_events(spark, base), catalog(spark, base), scratch_path(spark, "legacy"))


def hyperparameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Random search with 3-fold cross-validation for rich clients (>= 200 rows)."""
    from plantcast.models.tuning import random_search
    feats, store, cfg = _prepared(spark, base)
    return random_search(spark, feats, kept(spark, base))


def tuned_failure_training(spark: SparkSession, base: str) -> DataFrame:
    """Whether searched settings beat the defaults on later events; the tuned
    forest becomes the client's model."""
    from plantcast.models.tuning import compare_with_defaults
    feats, store, cfg = _prepared(spark, base)
    return compare_with_defaults(spark, feats, kept(spark, base), store, cfg)


def text_embedding_pca(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalized texts embedded and reduced to <= 15 components."""
    ship_package(spark)
    return embed_texts(spark, raw_events(spark, base), scratch_path(spark, "text_models"))


def text_feature_lift(spark: SparkSession, base: str) -> DataFrame:
    """Whether fault comments help to foresee critical faults: each plant's forest
    with and without them, on later events."""
    feats, store, cfg = _prepared(spark, base)
    comments = _stored_events(spark, store).select("event_id", normalized())
    return compare_text_features(spark, feats.join(comments, "event_id"), store, cfg)


# ---------------------------------------------------------------- wear

def _wear_rows(spark: SparkSession, base: str) -> DataFrame:
    ship_package(spark)
    fs = read_table(spark, base, "wear_feature_sets")
    return fs.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in W.feature_columns(fs)})


def wear_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Forest, boosting and their mean on the held-out experiment."""
    rows = _wear_rows(spark, base)
    try:
        _models, _held, metrics = WM.fit(spark, rows, scratch_path(spark, "wear_models"), WM.WearConfig(min_train=1))
    except WM.CannotTrain:
        return spark.createDataFrame([], "model string, n_train long, n_test long, rmse double, mae double, r2 double, best boolean")
    return metrics


def wear_bundle_metadata(spark: SparkSession, base: str) -> DataFrame:
    """What a wear bundle was trained on and how good it is, read from the bundle."""
    rows = _wear_rows(spark, base)
    store = scratch_path(spark, "wear_models")
    try:
        WM.fit(spark, rows, store)
    except WM.CannotTrain:
        return WM.bundle_metadata(spark, [])
    return WM.bundle_metadata(spark, [store])


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Importance of every wear feature in the trained forest, ranked."""
    rows = _wear_rows(spark, base)
    models, _held, _metrics = WM.fit(spark, rows, scratch_path(spark, "wear_models"), WM.WearConfig(use_boosting=False))
    return WM.importance_table(spark, models)


def tool_wear_run_from_features(spark: SparkSession, base: str) -> DataFrame:
    """Train on the pre-extracted feature table and predict every pass."""
    rows = _wear_rows(spark, base)
    return WM.run(spark, rows, scratch_path(spark, "wear_models")).predictions


def tool_wear_run_from_signals(spark: SparkSession, base: str) -> DataFrame:
    """Extract per-pass features from raw signals, train, predict every pass."""
    from plantcast.operators import signals as S
    ship_package(spark)
    S.limit_arrow_batch(spark)
    store = scratch_path(spark, "wear_signals")
    feats = S.pass_feature_table(read_table(spark, base, "cut_signals"))
    wear = W.wear_from_flutes(read_table(spark, base, "wear_readings")).select("experiment", "cut", "vb")
    passes = feats.join(wear, ["experiment", "cut"], "left")
    path = os.path.join(store, "pass_features")
    passes.write.mode("overwrite").parquet(path)
    passes = spark.read.parquet(path)
    return WM.run(spark, passes, store).predictions
