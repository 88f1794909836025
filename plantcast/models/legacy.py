"""Legacy failure ranking: one global forest per client on a chronological
80/20 split, fixed critical threshold, last-event date and right-closed risk
bins.  Kept so rankings of the older method can be compared with the current
one; its models are saved and can rank new data."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.scalars import calendar_columns, legacy_risk_bin, spread_confidence
from plantcast.models import ensembles, forest
from plantcast.operators import dims
from plantcast.operators.current import current_events
from plantcast.operators.history import HistoryParams, component_history
from plantcast.operators.slicing import SliceSpec
from plantcast.operators.splits import time_split

GROUP = ["client_id", "component_id"]
NO_HISTORY = 0.3  # score of a client without any training row
LEGACY_FEATURES = [
    "hour", "weekday", "is_weekend", "month", "shift", "hours_since_prev", "dur_mean_prev3", "dur_max_prev5",
    "dur_min_prev5", "dur_slope_prev3", "n_crit_prev_n", "rate_crit_prev_n", "last_was_critical",
    "same_category_as_prev", "n_faults_7d", "fault_ordinal", "category_code",
]


def legacy_events(raw: DataFrame) -> DataFrame:
    """Current events with start and end; duration recomputed from them."""
    cur = current_events(raw).where(F.col("component_id").isNotNull() & F.col("start_ts").isNotNull()
                                    & F.col("end_ts").isNotNull())
    dur = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 60_000_000.0
    return cur.withColumn("duration_min", dur).where(F.col("duration_min") > 0)


def legacy_features(raw: DataFrame, catalog: DataFrame, spec: SliceSpec | None = None, threshold: float = 30.0, horizon_days: int = 7) -> DataFrame:
    """History, calendar and category codes of each event; the codes count the
    categories of these very data."""
    ev = dims.attach_category(legacy_events(raw), catalog)
    h = component_history(ev, HistoryParams(threshold=threshold, horizon_days=horizon_days), spec=spec)
    h = h.withColumns(calendar_columns(F.col("start_ts")))
    return dims.label_encode(h, ["client_id"]).withColumn("category_code", F.col("category_code").cast("double"))


def _rank(feats: DataFrame, outcomes: DataFrame, models: DataFrame) -> DataFrame:
    """Every component by its latest event.  Clients whose training rows had one
    outcome have it as their score; those without any training row the prior."""
    key = F.struct("start_us", "event_id")
    latest = feats.groupBy(*GROUP).agg(
        F.max_by(F.struct("event_id", *LEGACY_FEATURES), key).alias("l"), F.max("start_ts").alias("_last"),
        F.max_by("panel", F.when(F.col("panel").isNotNull(), key)).alias("panel"))
    latest = latest.select(*GROUP, "_last", "panel", "l.*").join(outcomes, "client_id")
    scores = ensembles.score(latest.where(F.col("outcome").isNull()), models, ["client_id"], ["event_id"], LEGACY_FEATURES)
    prob = F.coalesce("outcome", "_mean")
    return latest.join(scores, "event_id", "left").select(
        *GROUP, F.to_date("_last").alias("last_event"), prob.alias("failure_prob"), legacy_risk_bin(prob).alias("risk_level"), "panel",
        spread_confidence(F.col("_std")).alias("confidence"))


def legacy_ranking(spark: SparkSession, raw: DataFrame, catalog: DataFrame, store: str, spec: SliceSpec | None = None,
                   p: forest.ForestParams = forest.FAILURE_FOREST) -> DataFrame:
    """Trains each client's model, saves it below ``store`` and ranks the components."""
    path = os.path.join(store, "features")
    split = time_split(legacy_events(raw), spec=spec).select("event_id", "split")
    legacy_features(raw, catalog, spec).join(split, "event_id").write.mode("overwrite").parquet(path)
    feats = spark.read.parquet(path)
    label = F.when(F.col("split") == "train", F.col("target"))
    counts = feats.groupBy("client_id").agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    outcome = F.when(F.col("lo").isNull(), F.lit(NO_HISTORY)).when(F.col("lo") == F.col("hi"), F.col("lo").cast("double"))
    counts.select(outcome.alias("outcome"), "client_id").write.mode("overwrite").parquet(os.path.join(store, "outcomes"))
    several = counts.where("lo < hi")
    train = feats.where(F.col("split") == "train").join(several, "client_id", "left_semi")
    ensembles.fit_forests(train, ["client_id"], ["event_id"], LEGACY_FEATURES, F.col("target"), p).write.mode("overwrite").parquet(os.path.join(store, "models"))
    return _rank(feats, *_load(spark, store))


def _load(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema("outcome double, client_id string").parquet(os.path.join(store, "outcomes")),
            spark.read.schema(f"client_id string, {ensembles.MODEL}").parquet(os.path.join(store, "models")))


def legacy_score(spark: SparkSession, raw: DataFrame, catalog: DataFrame, store: str, run_id: str, spec: SliceSpec | None = None) -> tuple[DataFrame, DataFrame]:
    """(ranking, status per client) of new data with the saved models; nothing is trained.

    The ranking is stored by client and run.  Clients without a model have the
    status ERROR and no rows."""
    clients = raw.select("client_id").distinct()
    try:
        outcomes, models = _load(spark, store)
    except AnalysisException:  # no model was ever saved there
        outcomes, models = (spark.createDataFrame([], s) for s in ("outcome double, client_id string", f"client_id string, {ensembles.MODEL}"))
    known = clients.join(outcomes.select("client_id", F.lit(True).alias("_known")), "client_id", "left")
    status = known.select(F.lit(run_id).alias("run_id"), "client_id", F.when(F.col("_known"), "SUCCESS").otherwise("ERROR").alias("status"),
                          F.when(F.col("_known").isNull(), "MODEL_NOT_FOUND").alias("code"))
    ranking = _rank(legacy_features(raw, catalog, spec), outcomes, models)
    path = os.path.join(store, "rankings", run_id)
    ranking.withColumn("run_id", F.lit(run_id)).write.partitionBy("client_id", "run_id").parquet(path)
    return spark.read.schema(ranking.schema).parquet(path).select(*ranking.columns), status
