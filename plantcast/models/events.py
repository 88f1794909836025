"""Failure models over the event log: features, training, tiers, bundle.

A plan gives every client its strategy.  Clients with too little data are ranked
by event counts.  For the others there is a class-balanced global forest
(all clients are trained in one job), per-component local forests where the strategy
asks for them and a component has enough two-class history (grouped
``applyInArrow``), and category/panel priors for components with too few
events.  The ranking scores the latest valid event of every component with its
tier's model.  A bundle (plan, encoders, priors, models) is written per client
so new data can be ranked without training.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.functions.scalars import calendar_columns, event_confidence, risk_level
from plantcast.models import ensembles, forest, local
from plantcast.operators import dims
from plantcast.operators.current import current_events, kept_events, valid_events
from plantcast.operators.history import HistoryParams, component_history
from plantcast.operators.joins import attach_params, join_small
from plantcast.operators.metrics import binary_metrics
from plantcast.operators.ranking import heuristic_ranking
from plantcast.operators.signals import limit_arrow_batch
from plantcast.operators.slicing import SliceSpec
from plantcast.operators.splits import time_split
from plantcast.plans.event_plan import calibrated_threshold, event_run_plan

GROUP = ["client_id", "component_id"]

FEATURES = [
    "hour", "weekday", "is_weekend", "month", "shift", "hours_since_prev", "dur_mean_prev3", "dur_max_prev5",
    "dur_min_prev5", "dur_slope_prev3", "n_crit_prev_n", "rate_crit_prev_n", "last_was_critical",
    "same_category_as_prev", "n_faults_7d", "fault_ordinal", "category_code", "panel_code",
    "recent_to_hist_ratio", "gap_median_10", "gap_acceleration",
]
RANKING = ("client_id string, component_id string, panel string, failure_prob double, uncertainty double, risk_level string, "
           "confidence string, model_tier string, n_events long")
RANKING_COLUMNS = [c.split()[0] for c in RANKING.split(", ")]
DEFAULT_PRIOR = 0.3
# Tables written by client hold no file, and so no schema, when no client has a row.
LOCAL_MODELS = "component_id string, n_rows long, n_pos long, model binary, trained_at timestamp, client_id string"
GLOBAL_MODELS = f"{ensembles.MODEL}, client_id string"
# Strategies under which components get forests of their own.
LOCAL_STRATEGIES = ["LOCAL", "HYBRID"]


@dataclass(frozen=True)
class EventModelConfig:
    horizon_days: int = 7
    n_window: int = 10
    threshold: int | None = None          # None: calibrate per client (70th percentile)
    train_share: float = 0.8
    min_local_rows: int = 30
    heuristic_below: int = 3
    global_forest: forest.ForestParams = field(default_factory=lambda: forest.FAILURE_FOREST)
    local_forest: local.LocalForestParams = field(default_factory=local.LocalForestParams)
    # A component's forest is fitted on at most about this many of its rows.
    max_local_rows: int = 100_000
    # How hot components are split for windows (see operators.slicing).
    slicing: SliceSpec | None = None

    def derive(self, **changes) -> EventModelConfig:
        return replace(self, **changes)


# ---------------------------------------------------------------- features

def thresholds(kept: DataFrame, cfg: EventModelConfig) -> DataFrame:
    """(client_id, threshold) from each client's durations, or fixed."""
    if cfg.threshold is not None:
        return kept.select("client_id").distinct().withColumn("threshold", F.lit(int(cfg.threshold)))
    return calibrated_threshold(kept, ["client_id"]).select("client_id", "threshold")


def client_plan(kept: DataFrame, cfg: EventModelConfig) -> DataFrame:
    """How each client is trained, with the figures that decided it."""
    plan = event_run_plan(kept)
    return plan if cfg.threshold is None else plan.withColumn("threshold", F.lit(int(cfg.threshold)))


def history_features(valid: DataFrame, catalog: DataFrame, thr: DataFrame, cfg: EventModelConfig) -> DataFrame:
    ev = dims.attach_category(valid, catalog)
    ev = join_small(ev, thr, ["client_id"], "left")
    ev = ev.withColumn("is_critical", (F.col("duration_min") >= F.col("threshold")).cast("int"))
    h = component_history(ev, HistoryParams(threshold=0.0, horizon_days=cfg.horizon_days, n_window=cfg.n_window),
                          spec=cfg.slicing)
    return h.withColumns(calendar_columns(F.col("start_ts")))


def encoders(train: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(category vocabulary per client, known categories, panel vocabulary)."""
    return (dims.category_vocabulary(train, catalog, ["client_id"]), dims.all_categories(catalog),
            dims.panel_vocabulary(train, ["client_id"]))


def encode(h: DataFrame, cat_vocab: DataFrame, all_cats: DataFrame, panel_vocab: DataFrame) -> DataFrame:
    out = attach_params(join_small(h, cat_vocab, ["client_id"], "left"), all_cats)
    out = out.withColumn("category_code", dims.encode_category(F.col("category"))).drop("_train_cats", "_all_cats")
    out = join_small(out, panel_vocab, ["client_id", "panel"], "left")
    return out.withColumn("panel_code", F.coalesce(F.col("panel_code"), F.lit(-1.0)))


def priors(train: DataFrame) -> DataFrame:
    """(client_id, dim, value, prior, n): mean target by category and panel."""
    by_cat = train.groupBy("client_id", F.col("category").alias("value")).agg(
        F.avg("target").alias("prior"), F.count(F.lit(1)).alias("n")).withColumn("dim", F.lit("category"))
    by_panel = train.where(F.col("panel").isNotNull()).groupBy("client_id", F.col("panel").alias("value")).agg(
        F.avg("target").alias("prior"), F.count(F.lit(1)).alias("n")).withColumn("dim", F.lit("panel"))
    return by_cat.unionByName(by_panel).select("client_id", "dim", "value", "prior", "n")


def prior_score(rows: DataFrame, pri: DataFrame, panel_col: str = "panel") -> DataFrame:
    """``_mean``: half the category prior plus half the panel prior (0.3 if unseen)."""
    cat_p = pri.where(F.col("dim") == "category").select("client_id", F.col("value").alias("category"),
                                                         F.col("prior").alias("_pc"))
    pan_p = pri.where(F.col("dim") == "panel").select("client_id", F.col("value").alias(panel_col),
                                                      F.col("prior").alias("_pp"))
    out = join_small(join_small(rows, cat_p, ["client_id", "category"], "left"), pan_p, ["client_id", panel_col], "left")
    prob = 0.5 * F.coalesce(F.col("_pc"), F.lit(DEFAULT_PRIOR)) + 0.5 * F.coalesce(F.col("_pp"), F.lit(DEFAULT_PRIOR))
    return out.withColumn("_mean", prob).withColumn("_std", F.lit(0.5)).drop("_pc", "_pp")


# ---------------------------------------------------------------- training

def fit_global_models(spark: SparkSession, train: DataFrame, store: str, cfg: EventModelConfig, features: list[str] = FEATURES) -> DataFrame:
    """Fit and save the forests of all clients with two target classes; models of
    clients that are not among them stay in the store."""
    classes = train.groupBy("client_id").agg(F.min("target").alias("lo"), F.max("target").alias("hi")).where("lo < hi")
    rows = join_small(train, classes.select("client_id"), ["client_id"], "left_semi")
    models = ensembles.fit_forests(rows, ["client_id"], ["event_id"], features, F.col("target"), cfg.global_forest, balanced=True)
    _put_by_client(models, os.path.join(store, "global_models"))
    trained = train.select("client_id").distinct()
    return join_small(load_global_models(spark, store), trained, ["client_id"], "left_semi")


def load_global_models(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(GLOBAL_MODELS).parquet(os.path.join(store, "global_models"))


def _put_by_client(table: DataFrame, path: str) -> None:
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("client_id").parquet(path))


def forest_scores(rows: DataFrame, models: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows of clients with a forest, with its ``_mean`` score and the spread ``_std`` of its trees."""
    return rows.join(ensembles.score(rows, models, ["client_id"], ["event_id"], features), "event_id")


def single_outcomes(train: DataFrame) -> DataFrame:
    """(client_id, only_outcome) of clients whose training labels are all equal."""
    both = train.groupBy("client_id").agg(F.min("target").alias("lo"), F.max("target").alias("hi"))
    return both.where(F.col("lo") == F.col("hi")).select("client_id", F.col("lo").cast("double").alias("only_outcome"))


def fit_local_models(train: DataFrame, cfg: EventModelConfig) -> DataFrame:
    """(client_id, component_id, n_rows, n_pos, model) for components with at
    least ``min_local_rows`` training rows and both outcomes; ``n_rows`` and
    ``n_pos`` count all of them.

    Eligibility is decided by an aggregate first, so only eligible rows are
    shuffled.  A component with over ``max_local_rows`` rows is fitted on about
    that many, chosen by a hash of the event id, the rarer outcome first: the
    classes weigh the same in the fit, whatever their shares."""
    n_rows, n_pos = F.col("n_rows"), F.col("n_pos")
    stats = train.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("target").cast("long").alias("n_pos"))
    eligible = stats.where((n_rows >= cfg.min_local_rows) & (n_pos > 0) & (n_pos < n_rows))
    same = F.when(F.col("target") == 1, n_pos).otherwise(n_rows - n_pos)
    wanted = F.greatest(F.lit(cfg.max_local_rows) - (n_rows - same), F.lit(cfg.max_local_rows / 2))
    buckets = 1 << 30
    rows = train.join(eligible, GROUP).where(F.pmod(F.xxhash64("event_id"), F.lit(buckets)) < wanted / same * buckets)
    rows = rows.select(*GROUP, "event_id", "n_rows", "n_pos", F.col("target").cast("double").alias("label"), ensembles.packed(FEATURES).alias("x"))
    schema = "client_id string, component_id string, n_rows long, n_pos long, model binary"
    return ensembles.for_learning(rows, GROUP).groupBy(*GROUP).applyInArrow(local.train_group(cfg.local_forest), schema)


def upsert_local_models(spark: SparkSession, new: DataFrame, table: str) -> DataFrame:
    """Replace rows of ``table`` (Parquet, partitioned by client_id) whose
    (client, component) appear in ``new``; keep the others.  Writes a new
    version folder and returns the merged table."""
    new = new.withColumn("trained_at", F.current_timestamp())
    current = _read_versioned(spark, table)
    if current is not None:
        new = new.checkpoint()  # the models are fitted once, though read twice
        kept = current.join(new.select(*GROUP).hint("shuffle_hash"), GROUP, "left_anti")
        merged = kept.unionByName(new)
    else:
        merged = new
    return _write_versioned(spark, merged, table)


def _read_versioned(spark: SparkSession, table: str) -> DataFrame | None:
    pointer = os.path.join(table, "_CURRENT")
    if not os.path.exists(pointer):
        return None
    with open(pointer) as fh:
        return spark.read.schema(LOCAL_MODELS).parquet(os.path.join(table, fh.read().strip()))


def _write_versioned(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    os.makedirs(table, exist_ok=True)
    versions = [d for d in os.listdir(table) if d.startswith("v=")]
    version = f"v={len(versions):06d}"
    df.write.mode("errorifexists").partitionBy("client_id").parquet(os.path.join(table, version))
    tmp = os.path.join(table, "_CURRENT.tmp")
    with open(tmp, "w") as fh:
        fh.write(version)
    os.replace(tmp, os.path.join(table, "_CURRENT"))
    return spark.read.schema(LOCAL_MODELS).parquet(os.path.join(table, version))


# ---------------------------------------------------------------- ranking

def latest_rows(feats: DataFrame) -> DataFrame:
    """Latest valid event of every component with its features, and
    ``n_events`` = the component's valid events."""
    key = F.struct("start_us", "event_id")
    cols = ["event_id", "panel", "category", *FEATURES]
    agg = feats.groupBy(*GROUP).agg(F.max_by(F.struct(*cols), key).alias("l"), F.count(F.lit(1)).alias("n_events"))
    return agg.select(*GROUP, "n_events", *[F.col(f"l.{c}").alias(c) for c in cols])


def rank_components(spark: SparkSession, kept: DataFrame, feats: DataFrame, forests: DataFrame | None,
                    plan: DataFrame, local_models: DataFrame | None, pri: DataFrame, cfg: EventModelConfig) -> DataFrame:
    """One ranked row per component of the current events of planned clients."""
    kept = join_small(kept, plan.select("client_id", "strategy", "only_outcome"), ["client_id"], "inner")
    by_counts = F.col("strategy") == "HEURISTIC"
    order = F.struct(F.unix_micros("start_ts"), "event_id")
    comps = kept.where(~by_counts).groupBy(*GROUP, "strategy", "only_outcome").agg(
        F.max_by(F.struct("panel"), order).alias("k"))
    comps = comps.join(latest_rows(feats).withColumnRenamed("panel", "_valid_panel"), GROUP, "left").select(
        *GROUP, "strategy", "only_outcome", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.col("k.panel").alias("panel"),
        F.when(F.col("event_id").isNotNull(), F.col("_valid_panel")).otherwise(F.col("k.panel")).alias("_score_panel"),
        F.coalesce("category", F.lit(dims.DEFAULT_CATEGORY)).alias("category"), "event_id", *FEATURES).checkpoint()
    few = F.col("n_events") < cfg.heuristic_below
    enough = comps.where(~few)
    parts = [prior_score(comps.where(few), pri, "_score_panel").withColumn("model_tier", F.lit("HEURISTIC"))]
    if local_models is not None:
        own = enough.where(F.col("strategy").isin(LOCAL_STRATEGIES)).select(*GROUP, "event_id", ensembles.packed(FEATURES).alias("x"))
        # the side with the models, which are large, is neither sorted nor kept in memory
        limit_arrow_batch(spark)
        with_model = ensembles.for_learning(own, GROUP).hint("shuffle_hash").join(local_models.select(*GROUP, "model"), GROUP)
        scored = with_model.select("event_id", "x", "model").mapInArrow(local.score_rows, "event_id long, _mean double, _std double").checkpoint()
        parts.append(enough.join(scored, "event_id").withColumn("model_tier", F.lit("LOCAL")))
        enough = enough.join(scored, "event_id", "left_anti")
    one = F.col("only_outcome").isNotNull()
    parts.append(enough.where(one).withColumns({"_mean": F.col("only_outcome"), "_std": F.lit(0.0), "model_tier": F.lit("GLOBAL")}))
    rest = enough.where(~one)
    if forests is not None:
        modelled = forests.select("client_id").distinct()
        parts.append(forest_scores(join_small(rest, modelled, ["client_id"], "left_semi"), forests).withColumn("model_tier", F.lit("GLOBAL")))
        # a client that had no training rows has no model: priors rank it
        rest = join_small(rest, modelled, ["client_id"], "left_anti")
    parts.append(prior_score(rest, pri, "_score_panel").withColumn("model_tier", F.lit("HEURISTIC")))
    cols = [*GROUP, "panel", "n_events", "_mean", "_std", "model_tier"]
    ranked = parts[0].select(cols)
    for p in parts[1:]:
        ranked = ranked.unionByName(p.select(cols))
    prob = F.least(F.greatest(F.col("_mean"), F.lit(0.0)), F.lit(1.0))
    ranked = ranked.select(*GROUP, "panel", prob.alias("failure_prob"), F.col("_std").alias("uncertainty"),
                           risk_level(prob).alias("risk_level"),
                           event_confidence(F.col("_std"), F.col("n_events")).alias("confidence"), "model_tier", "n_events")
    return ranked.unionByName(heuristic_ranking(kept.where(by_counts)))


# ---------------------------------------------------------------- run & score

@dataclass
class EventRunResult:
    ranking: DataFrame
    metrics: DataFrame
    status: DataFrame
    store: str
    run_id: str
    plan: DataFrame | None = None           # of a training run, as are importances
    importances: DataFrame | None = None


def feature_table(current: DataFrame, catalog: DataFrame, cfg: EventModelConfig, thr: DataFrame | None = None):
    """(kept events, valid events, thresholds, history features) of current events."""
    kept = kept_events(current)
    valid = valid_events(current)
    thr = thr if thr is not None else thresholds(kept, cfg)
    h = history_features(valid, catalog, thr, cfg)
    return kept, valid, thr, h


def run(spark: SparkSession, raw: DataFrame, catalog: DataFrame, store: str, run_id: str,
        cfg: EventModelConfig = EventModelConfig()) -> EventRunResult:
    """Train per-client models on the fault log and rank every component."""
    run_dir = os.path.join(store, "_runs", run_id)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(os.path.join(run_dir, name))
        return spark.read.parquet(os.path.join(run_dir, name))

    current = stored(current_events(raw), "current_events")  # versions are compared once
    strategies = stored(client_plan(kept_events(current), cfg), "strategies")
    kept, valid, thr, h = feature_table(current, catalog, cfg, strategies.select("client_id", "threshold"))
    split = time_split(valid, cfg.train_share, spec=cfg.slicing).select("event_id", "split")
    h = join_small(h.join(split, "event_id", "left"), strategies.select("client_id", "strategy"), ["client_id"])
    h = stored(h, "history")  # windows are computed once, then read for vocabularies and features
    cat_vocab, all_cats, panel_vocab = encoders(h.where(F.col("split") == "train"), catalog)
    feats = stored(encode(h, cat_vocab, all_cats, panel_vocab), "features")
    train = feats.where((F.col("split") == "train") & (F.col("strategy") != "HEURISTIC"))
    plan = stored(strategies.join(single_outcomes(train), "client_id", "left"), "plan")

    # component forests use the cores that the per-client fits leave idle
    with ThreadPoolExecutor(max_workers=1) as pool:
        fitting = pool.submit(lambda: upsert_local_models(
            spark, fit_local_models(train.where(F.col("strategy").isin(LOCAL_STRATEGIES)), cfg),
            os.path.join(store, "local_models")))
        forests = fit_global_models(spark, train, store, cfg)
        local_table = fitting.result()
    pri = priors(train)
    save_bundle(spark, store, plan, cat_vocab, all_cats, panel_vocab, pri, cfg)

    test = feats.where((F.col("split") == "test") & (F.col("strategy") != "HEURISTIC"))
    metrics = stored(evaluate(spark, test, forests, cfg, plan), "metrics")
    drivers = stored(feature_importances(forests), "importances")
    stored(drop_counts(current), "dropped")
    ranking = write_ranking(rank_components(spark, kept, feats, forests, plan, local_table, pri, cfg), store, run_id)
    return EventRunResult(ranking, metrics, stored(job_status(raw, run_id, plan), "job_status"), store, run_id, plan, drivers)


def feature_importances(forests: DataFrame) -> DataFrame:
    """Features of each client's forest, ranked by importance."""
    return forest.rank_importances(ensembles.importances(forests, ["client_id"], FEATURES), "client_id")


def bundle_id(run_id: str):
    """Column that names the bundle a run saved for a client."""
    return F.concat_ws("/", F.lit(run_id), "client_id")


def write_ranking(ranking: DataFrame, store: str, run_id: str) -> DataFrame:
    out = os.path.join(store, "_runs", run_id, "ranking")
    ranking.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").partitionBy("client_id", "run_id").parquet(out)
    return ranking.sparkSession.read.schema(ranking.schema).parquet(out).select(*RANKING_COLUMNS)


def drop_counts(current: DataFrame) -> DataFrame:
    """Per client: current events, rows dropped for a missing component or
    start, and rows dropped for a non-positive or missing duration."""
    placed = F.col("component_id").isNotNull() & F.col("start_ts").isNotNull()
    return current.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.count_if(~placed).alias("n_dropped_unplaced"),
        F.count_if(placed & ~F.coalesce(F.col("duration_min") > 0, F.lit(False))).alias("n_dropped_duration"))


def quality(scores: DataFrame, cfg: EventModelConfig = EventModelConfig()) -> DataFrame:
    """ROC-AUC, average precision, n_test and positive rate per client of events scored by the forests."""
    return binary_metrics(scores.select("client_id", F.col("_mean").alias("score"), F.col("target").alias("label")), ["client_id"], spec=cfg.slicing)


def evaluate(spark: SparkSession, test: DataFrame, forests: DataFrame,
             cfg: EventModelConfig = EventModelConfig(), plan: DataFrame | None = None, features: list[str] = FEATURES) -> DataFrame:
    """Held-out ROC-AUC, average precision, n_test and positive rate per client.

    With ``plan``, clients whose training labels were all equal count as well:
    that label is the score of all their events."""
    scored = forest_scores(test, forests, features).select("client_id", F.col("_mean").alias("score"), F.col("target").alias("label"))
    if plan is not None:
        constant = plan.where(F.col("only_outcome").isNotNull()).select("client_id", F.col("only_outcome").alias("score"))
        scored = scored.unionByName(join_small(test, constant, ["client_id"], "inner").select("client_id", "score", F.col("target").alias("label")))
    return binary_metrics(scored, ["client_id"], spec=cfg.slicing)


def job_status(raw: DataFrame, run_id: str, plan: DataFrame) -> DataFrame:
    """One row per client of the log, those without any usable event included."""
    clients = join_small(raw.select("client_id").distinct(), plan, ["client_id"])
    strategy = F.col("strategy")
    code = (F.when(strategy.isNull(), "SCHEMA_INVALID").when(strategy == "HEURISTIC", "INSUFFICIENT_DATA")
            .when(F.col("only_outcome").isNotNull(), "SINGLE_CLASS"))
    status = F.when(strategy.isNull(), "ERROR").when(code.isNull(), "SUCCESS").otherwise("WARNING")
    return clients.select(F.lit(run_id).alias("run_id"), "client_id", status.alias("status"), code.alias("code"))


# ---------------------------------------------------------------- bundle

BUNDLE = ("plan", "category_vocabulary", "panel_vocabulary", "priors")


def save_bundle(spark: SparkSession, store: str, plan: DataFrame, cat_vocab: DataFrame, all_cats: DataFrame,
                panel_vocab: DataFrame, pri: DataFrame, cfg: EventModelConfig) -> None:
    """Bundle tables under ``store`` beside the models: plan, encoders and priors
    (partitioned by client), and metadata with their schemas.

    Clients that an earlier run stored there and this one does not train keep theirs."""
    tables = dict(zip(BUNDLE, (plan, cat_vocab, panel_vocab, pri)))
    for name, table in tables.items():
        _put_by_client(table, os.path.join(store, name))
    all_cats.write.mode("overwrite").parquet(os.path.join(store, "known_categories"))
    meta = {"features": FEATURES, "horizon_days": cfg.horizon_days, "n_window": cfg.n_window, "min_local_rows": cfg.min_local_rows,
            "schemas": {name: table.schema.jsonValue() for name, table in tables.items()}}
    with open(os.path.join(store, "metadata.json"), "w") as fh:
        json.dump(meta, fh, indent=1)


def load_bundle(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of a bundle; client ids keep the form they were saved in."""
    path = os.path.join(store, "metadata.json")
    if not os.path.exists(path):
        raise BundleNotFound(f"no model bundle under {store}")
    with open(path) as fh:
        schemas = json.load(fh)["schemas"]
    tables = {name: spark.read.schema(T.StructType.fromJson(schemas[name])).parquet(os.path.join(store, name)) for name in BUNDLE}
    return tables | {"known_categories": spark.read.parquet(os.path.join(store, "known_categories"))}


class BundleNotFound(Exception):
    code = "MODEL_NOT_FOUND"


def score(spark: SparkSession, raw: DataFrame, catalog: DataFrame, store: str, run_id: str,
          cfg: EventModelConfig = EventModelConfig()) -> EventRunResult:
    """Rank new fault data with the saved bundles, without training.
    Clients without a bundle get an ERROR status and no ranking rows; so do all
    clients where the store holds no bundle at all."""
    try:
        bundle = load_bundle(spark, store)
    except BundleNotFound:
        status = raw.select(F.lit(run_id).alias("run_id"), "client_id", F.lit("ERROR").alias("status"), F.lit(BundleNotFound.code).alias("code")).distinct()
        return EventRunResult(spark.createDataFrame([], RANKING), spark.createDataFrame([], "client_id string"), status, store, run_id)
    plan = bundle["plan"]
    ranking = rank_with_bundle(spark, raw, catalog, bundle, store, cfg)
    clients = join_small(raw.select("client_id").distinct(), plan.select("client_id", F.lit(True).alias("_b")), ["client_id"])
    status = clients.select(F.lit(run_id).alias("run_id"), "client_id",
                            F.when(F.col("_b"), "SUCCESS").otherwise("ERROR").alias("status"),
                            F.when(F.col("_b"), F.lit(None)).otherwise(F.lit(BundleNotFound.code)).alias("code"))
    return EventRunResult(write_ranking(ranking, store, run_id), spark.createDataFrame([], "client_id string"), status,
                          store, run_id)


def rank_with_bundle(spark: SparkSession, raw: DataFrame, catalog: DataFrame, bundle: dict[str, DataFrame], store: str,
                     cfg: EventModelConfig = EventModelConfig()) -> DataFrame:
    """Components of ``raw`` whose client has a bundle, ranked by its saved models."""
    kept, feats = _encoded(raw, catalog, bundle, cfg)
    local_table = _read_versioned(spark, os.path.join(store, "local_models"))
    return rank_components(spark, kept, feats, load_global_models(spark, store), bundle["plan"], local_table, bundle["priors"], cfg)


def _encoded(raw: DataFrame, catalog: DataFrame, bundle: dict[str, DataFrame], cfg: EventModelConfig) -> tuple[DataFrame, DataFrame]:
    """(kept events, features of valid events) of the clients with a bundle,
    encoded with it."""
    plan = bundle["plan"]
    cur = join_small(current_events(raw), plan.select("client_id"), ["client_id"], "left_semi")
    h = history_features(valid_events(cur), catalog, plan.select("client_id", "threshold"), cfg)
    return kept_events(cur), encode(h, bundle["category_vocabulary"], bundle["known_categories"], bundle["panel_vocabulary"])


def update(spark: SparkSession, history_raw: DataFrame, batch_raw: DataFrame, catalog: DataFrame, store: str,
           run_id: str, cfg: EventModelConfig = EventModelConfig()) -> EventRunResult:
    """Refit local models from a new batch, upsert them, keep the global
    models, and re-rank with the bundle.

    History features of batch events look back into ``history_raw`` (which
    includes the batch), so windows are complete; only components with at
    least ``min_local_rows`` batch rows and both outcomes are refitted.
    """
    bundle = load_bundle(spark, store)
    plan = bundle["plan"]
    kept, feats = _encoded(history_raw, catalog, bundle, cfg)
    path = os.path.join(store, "_runs", run_id, "features")
    feats.write.mode("overwrite").parquet(path)
    feats = spark.read.parquet(path)
    batch_rows = feats.join(current_events(batch_raw).select("event_id"), "event_id", "left_semi")
    batch_rows = join_small(batch_rows, plan.where(F.col("strategy").isin(LOCAL_STRATEGIES)).select("client_id"),
                            ["client_id"], "left_semi")
    local_table = upsert_local_models(spark, fit_local_models(batch_rows, cfg), os.path.join(store, "local_models"))
    ranking = rank_components(spark, kept, feats, load_global_models(spark, store), plan, local_table, bundle["priors"], cfg)
    return EventRunResult(write_ranking(ranking, store, run_id), spark.createDataFrame([], "client_id string"),
                          job_status(history_raw, run_id, plan), store, run_id)
