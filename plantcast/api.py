"""Top-level entry points: route an input to its domain, train and report,
score with a saved bundle, or update per-component models.

``run`` and friends raise on failure; the ``*_safe`` variants never raise and
return an :class:`~plantcast.plans.status.Outcome` with a stable code.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from plantcast.models import events as EM
from plantcast.models import wear as WM
from plantcast.plans import status
from plantcast.plans.config import RunConfig
from plantcast.session import ensure_utc, ship_package
from plantcast.sources import canonical
from plantcast.sources.exports import EVENT_HINTS, FEATURE_SUFFIXES, RAW_CHANNELS, WEAR_TARGET_HINTS
from plantcast.operators.signals import limit_arrow_batch, pass_feature_table
from plantcast.operators.wear import wear_from_flutes
from plantcast.sources.signal_files import is_run_tree, read_run_tree, validate_feature_table

EVENTS, WEAR, UNKNOWN = "EVENTS", "WEAR", "UNKNOWN"


class SchemaInvalid(ValueError):
    code = "SCHEMA_INVALID"


class UnknownDomain(ValueError):
    code = "UNKNOWN_DOMAIN"


def detect_domain(columns: list[str]) -> str:
    """WEAR for raw channels or signal features with a wear target, EVENTS
    for event-like names, else UNKNOWN (column names only)."""
    low = [c.lower() for c in columns]
    if all(ch in low for ch in RAW_CHANNELS):
        return WEAR
    if any(c.endswith(s) for c in low for s in FEATURE_SUFFIXES) and any(h in c for c in low for h in WEAR_TARGET_HINTS):
        return WEAR
    if any(h in c for c in low for h in EVENT_HINTS):
        return EVENTS
    return UNKNOWN


@dataclass
class RunResult:
    domain: str
    run_id: str
    store: str
    ranking: DataFrame | None = None
    predictions: DataFrame | None = None
    metrics: DataFrame | None = None
    status: DataFrame | None = None
    warnings: list[str] = field(default_factory=list)


def _empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "log_text string, category string, note string")


def _event_config(cfg: RunConfig) -> EM.EventModelConfig:
    return EM.EventModelConfig(horizon_days=cfg.horizon_days, n_window=cfg.n_window, threshold=cfg.critical_threshold,
                               train_share=cfg.train_share, min_local_rows=cfg.min_local_rows,
                               heuristic_below=cfg.heuristic_below)


def _events(spark, df, client_id, column_map) -> tuple[DataFrame, list[str]]:
    res = canonical.canonicalize(df, column_map, client_id=client_id or "default")
    if not res.valid:
        raise SchemaInvalid("; ".join(w for w in res.warnings if w.startswith("missing")))
    return res.df, res.warnings


def _source(spark: SparkSession, source) -> tuple[DataFrame, DataFrame | None, list[str]]:
    """(rows, wear per pass, warnings); only folder trees of tool runs bring their wear along."""
    if isinstance(source, str) and is_run_tree(spark, source):
        tree = read_run_tree(spark, source)
        return tree.signals, tree.wear, tree.warnings
    df, warnings = canonical.read_source(spark, source)
    return df, None, warnings


def _wear_passes(df: DataFrame, wear: DataFrame | None) -> tuple[DataFrame, list[str]]:
    """Features per pass, with its wear ``vb`` where that is known.  ``wear`` holds
    the readings of raw signals: flutes, or ``vb`` by ``experiment`` and ``cut``."""
    if all(ch in df.columns for ch in RAW_CHANNELS):
        limit_arrow_batch(df.sparkSession)
        passes = pass_feature_table(df)
        if wear is None:
            return passes, ["no wear readings: the passes can be scored, not trained"]
        wear = wear if "vb" in wear.columns else wear_from_flutes(wear)
        return passes.join(wear.select("experiment", "cut", "vb"), ["experiment", "cut"], "left"), []
    out, warnings = validate_feature_table(df)
    if out is None:
        raise SchemaInvalid("; ".join(warnings))
    return out, warnings


def _stored(spark: SparkSession, passes: DataFrame, store: str, run_id: str) -> DataFrame:
    """Features of raw signals are costly, and training reads them several times."""
    path = os.path.join(store, "_runs", run_id, "pass_features")
    passes.write.parquet(path)
    return spark.read.parquet(path)


def _keep_rejected(spark: SparkSession, source, store: str, run_id: str) -> list[str]:
    """Store the lines that a delimited source lost, for the user to mend."""
    rejected = canonical.rejected_lines(spark, source)
    if rejected is None:
        return []
    path = os.path.join(store, "_runs", run_id, "rejected_lines")
    rejected.write.parquet(path)
    n = spark.read.schema(rejected.schema).parquet(path).count()
    return [f"{n} lines left out, kept in {path}"] if n else []


def run(spark: SparkSession, source, store: str, client_id: str | None = None, column_map: dict | None = None,
        domain: str | None = None, config: dict | None = None, catalog: DataFrame | None = None,
        wear: DataFrame | None = None) -> RunResult:
    """Train on ``source`` and report.  Inputs that match no domain are
    treated as event logs, with a warning.

    ``source`` may be a folder tree of tool runs, which is known by its wear
    files.  Raw signals in a table need their readings in ``wear``."""
    ensure_utc(spark)
    ship_package(spark)
    cfg = RunConfig.from_dict(config or {})
    df, found, warnings = _source(spark, source)
    dom = domain or detect_domain(df.columns)
    if dom == UNKNOWN:
        warnings.append("domain not recognised from the columns; treated as an event log")
        dom = EVENTS
    run_id = uuid.uuid4().hex[:12]
    if dom == WEAR:
        passes, more = _wear_passes(df, wear if wear is not None else found)
        passes = _stored(spark, passes, store, run_id)
        models, _held, metrics = WM.fit(spark, passes, store, WM.WearConfig(threshold=cfg.wear_threshold, seed=cfg.seed))
        return RunResult(WEAR, run_id, store, predictions=WM.predict(spark, models, passes), metrics=metrics,
                         warnings=warnings + more)
    events, more = _events(spark, df, client_id, column_map)
    more += _keep_rejected(spark, source, store, run_id)
    res = EM.run(spark, events, catalog if catalog is not None else _empty_catalog(spark), store, run_id,
                 _event_config(cfg))
    return RunResult(EVENTS, run_id, store, ranking=res.ranking, metrics=res.metrics, status=res.status,
                     warnings=warnings + more)


def predict_only(spark: SparkSession, source, store: str, domain: str, client_id: str | None = None,
                 column_map: dict | None = None, config: dict | None = None,
                 catalog: DataFrame | None = None) -> RunResult:
    """Score ``source`` with the bundle under ``store`` without training."""
    ensure_utc(spark)
    ship_package(spark)
    cfg = RunConfig.from_dict(config or {})
    df, found, warnings = _source(spark, source)
    run_id = uuid.uuid4().hex[:12]
    if domain == WEAR:
        passes, more = _wear_passes(df, found)
        try:
            models = WM.load(spark, store)
        except FileNotFoundError as exc:
            raise EM.BundleNotFound(str(exc)) from exc
        return RunResult(WEAR, run_id, store, predictions=WM.predict(spark, models, passes), warnings=warnings + more)
    if domain != EVENTS:
        raise UnknownDomain(f"domain must be {EVENTS} or {WEAR}, got {domain!r}")
    EM.load_bundle(spark, store)  # raises where no client has one
    events, more = _events(spark, df, client_id, column_map)
    res = EM.score(spark, events, catalog if catalog is not None else _empty_catalog(spark), store, run_id,
                   _event_config(cfg))
    return RunResult(EVENTS, run_id, store, ranking=res.ranking, status=res.status, warnings=warnings + more)


def update(spark: SparkSession, history, batch, store: str, client_id: str | None = None,
           column_map: dict | None = None, config: dict | None = None, catalog: DataFrame | None = None) -> RunResult:
    """Refit per-component models from ``batch`` (its history in ``history``),
    keep the global models, re-rank."""
    ensure_utc(spark)
    ship_package(spark)
    cfg = RunConfig.from_dict(config or {})
    hist, w1 = canonical.read_source(spark, history)
    new, w2 = canonical.read_source(spark, batch)
    hist_events, w3 = _events(spark, hist, client_id, column_map)
    new_events, _ = _events(spark, new, client_id, column_map)
    run_id = uuid.uuid4().hex[:12]
    res = EM.update(spark, hist_events, new_events, catalog if catalog is not None else _empty_catalog(spark),
                    store, run_id, _event_config(cfg))
    return RunResult(EVENTS, run_id, store, ranking=res.ranking, status=res.status, warnings=w1 + w2 + w3)


def run_safe(*args, **kwargs) -> status.Outcome:
    """``run`` that never raises."""
    try:
        res = run(*args, **kwargs)
        return status.success(res, res.warnings, res.domain)
    except Exception as exc:
        return status.from_exception(exc, kwargs.get("domain"))


def predict_only_safe(*args, **kwargs) -> status.Outcome:
    """``predict_only`` that never raises."""
    try:
        res = predict_only(*args, **kwargs)
        return status.success(res, res.warnings, res.domain)
    except Exception as exc:
        return status.from_exception(exc, kwargs.get("domain"))
