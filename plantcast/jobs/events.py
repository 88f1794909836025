"""Event-domain jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the Parquet tables (``fault_events``, ``fault_catalog``).
The ``*_SQL`` constants state the same results in plain SQL over those tables
(registered as views); the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.scalars import calendar_columns, risk_level
from plantcast.functions.text import legacy_normalize_text, normalize_text
from plantcast.jobs.common import (CORE, SQL_CATALOG, SQL_CURRENT, SQL_CUTOFF, SQL_KEPT, SQL_VALID, catalog, current,
                                   cutoff_lit, kept, raw_events, valid, with_sql)
from plantcast.operators import dims, ranking, reliability
from plantcast.operators.current import current_events, kept_events
from plantcast.operators.history import HistoryParams, component_history
from plantcast.operators.joins import join_small
from plantcast.operators.metrics import binary_metrics
from plantcast.operators.splits import entity_split as split_by_entity
from plantcast.operators.splits import time_split as split_by_time
from plantcast.operators.topk import top_k_per_group
from plantcast.plans import event_plan

GROUP = ["client_id", "component_id"]


def history_table(spark: SparkSession, base: str, params: HistoryParams | None = None,
                  with_category: bool = True) -> DataFrame:
    ev = valid(spark, base, CORE if with_category else ["client_id", "component_id", "panel", "start_ts", "duration_min"])
    if with_category:
        ev = dims.attach_category(ev, catalog(spark, base))
    return component_history(ev, params)


# ---------------------------------------------------------------- profile & plan

def event_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-client data-quality profile of the current fault log."""
    return event_plan.event_profile(current(spark, base))


EVENT_PROFILE_SQL = with_sql(SQL_CURRENT) + """
SELECT client_id, count(*) AS n_rows,
  count(*) FILTER (WHERE component_id IS NULL OR start_ts IS NULL) AS n_dropped,
  count(DISTINCT component_id) AS n_components,
  CASE WHEN count(*) FILTER (WHERE component_id IS NOT NULL AND start_ts IS NOT NULL) >= 2 THEN
    CAST(floor((max(epoch_us(start_ts)) FILTER (WHERE component_id IS NOT NULL)
              - min(epoch_us(start_ts)) FILTER (WHERE component_id IS NOT NULL)) / 86400000000.0) AS BIGINT)
  ELSE 0 END AS n_days,
  100.0 * (avg(CASE WHEN event_id IS NULL THEN 1.0 ELSE 0.0 END) + avg(CASE WHEN client_id IS NULL THEN 1.0 ELSE 0.0 END)
   + avg(CASE WHEN component_id IS NULL THEN 1.0 ELSE 0.0 END) + avg(CASE WHEN panel IS NULL THEN 1.0 ELSE 0.0 END)
   + avg(CASE WHEN start_ts IS NULL THEN 1.0 ELSE 0.0 END) + avg(CASE WHEN end_ts IS NULL THEN 1.0 ELSE 0.0 END)
   + avg(CASE WHEN duration_min IS NULL THEN 1.0 ELSE 0.0 END) + avg(CASE WHEN log_text IS NULL THEN 1.0 ELSE 0.0 END)
   + avg(CASE WHEN ingest_ts IS NULL THEN 1.0 ELSE 0.0 END)) / 9.0 AS null_pct
FROM cur GROUP BY client_id
"""
EVENT_PROFILE_SQL = ("SELECT client_id, n_rows, n_dropped, n_components, n_days, null_pct, "
                     "(n_rows - n_dropped) < 50 AS warn_rows, n_days < 30 AS warn_span, null_pct > 20 AS warn_nulls "
                     "FROM (" + EVENT_PROFILE_SQL + ")")


def event_run_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per-client quality tier, strategy, tuning flag and critical threshold."""
    return event_plan.event_run_plan(kept(spark, base, ["client_id", "duration_min"]))


EVENT_RUN_PLAN_SQL = with_sql(SQL_CURRENT, SQL_KEPT, """
p AS (SELECT client_id, count(*) AS n_rows,
  CAST(floor((max(epoch_us(start_ts)) - min(epoch_us(start_ts))) / 86400000000.0) AS BIGINT) AS n_days,
  count(duration_min) AS n_values, quantile_cont(duration_min, 0.7) AS q
  FROM kept GROUP BY client_id)""", """
e AS (SELECT client_id, count(*) FILTER (WHERE n >= 30) AS n_eligible
  FROM (SELECT client_id, component_id, count(*) AS n FROM kept GROUP BY 1, 2) GROUP BY 1)""", """
q AS (SELECT p.*, e.n_eligible,
  CASE WHEN n_rows >= 500 AND n_days >= 90 THEN 'RICH' WHEN n_rows >= 100 AND n_days >= 30 THEN 'MODERATE'
       WHEN n_rows >= 30 THEN 'SPARSE' ELSE 'MINIMAL' END AS data_quality,
  CASE WHEN n_values >= 10 THEN CAST(least(greatest(floor(q), 5), 120) AS INTEGER) ELSE 30 END AS threshold
  FROM p JOIN e USING (client_id))""") + """
SELECT q.client_id, n_rows, n_days, data_quality, n_eligible,
  CASE WHEN data_quality = 'MINIMAL' THEN 'HEURISTIC' WHEN data_quality = 'SPARSE' OR n_eligible = 0 THEN 'GLOBAL'
       WHEN data_quality = 'MODERATE' THEN 'HYBRID' ELSE 'LOCAL' END AS strategy,
  data_quality IN ('RICH', 'MODERATE') AND n_rows >= 200 AS tune,
  threshold,
  (SELECT avg(CASE WHEN k.duration_min >= q.threshold THEN 1.0 ELSE 0.0 END) FROM kept k WHERE k.client_id = q.client_id) AS critical_rate,
  n_days < 14 AS short_span
FROM q
"""


def critical_gap_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Per-client history window from the spacing of critical faults."""
    return event_plan.critical_gap_calibration(kept(spark, base, ["client_id", "duration_min"]))


CRITICAL_GAP_CALIBRATION_SQL = with_sql(SQL_CURRENT, SQL_KEPT, """
pos AS (SELECT client_id, component_id, duration_min,
  row_number() OVER (PARTITION BY client_id, component_id ORDER BY epoch_us(start_ts), event_id) AS p FROM kept)""", """
cp AS (SELECT client_id, component_id, p - lag(p) OVER (PARTITION BY client_id, component_id ORDER BY p) AS d
  FROM pos WHERE duration_min >= 30)""", """
cm AS (SELECT client_id, component_id, quantile_cont(d, 0.5) AS m FROM cp WHERE d IS NOT NULL GROUP BY 1, 2)""", """
cl AS (SELECT client_id, count(*) AS n, quantile_cont(m, 0.5) AS mm FROM cm GROUP BY 1)""") + """
SELECT c.client_id, coalesce(cl.n, 0) AS n_components_used,
  CASE WHEN cl.mm IS NULL THEN 10 ELSE greatest(3, CAST(floor(cl.mm) AS INTEGER)) END AS n_window
FROM (SELECT DISTINCT client_id FROM kept) c LEFT JOIN cl USING (client_id)
"""


def approx_threshold_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Critical threshold from an approximate 70th percentile (rank error
    1e-4 * n), for logs too large for an exact quantile."""
    return event_plan.calibrated_threshold(kept(spark, base, ["client_id", "duration_min"]), ["client_id"], exact=False)


def approx_component_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per client and month: exact event count, approximate distinct
    components (HyperLogLog++, 1 % relative standard deviation)."""
    ev = kept(spark, base, ["client_id"])
    month = F.to_date(F.date_trunc("month", F.col("start_ts")))
    return (ev.groupBy("client_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("component_id", 0.01).alias("n_components")))


# ---------------------------------------------------------------- text & dims

def normalize_log_text(spark: SparkSession, base: str) -> DataFrame:
    """Canonical form of every distinct raw fault comment."""
    texts = raw_events(spark, base).where(F.col("log_text").isNotNull()).select("log_text").distinct()
    return texts.withColumn("log_text_norm", normalize_text(F.col("log_text")))


def legacy_normalize_log_text(spark: SparkSession, base: str) -> DataFrame:
    """Legacy canonical form of every distinct raw fault comment."""
    texts = raw_events(spark, base).where(F.col("log_text").isNotNull()).select("log_text").distinct()
    return texts.withColumn("log_text_norm", legacy_normalize_text(F.col("log_text")))


def category_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Fault category of every current event from the user's catalog."""
    ev = dims.attach_category(current(spark, base, ["log_text"]), catalog(spark, base))
    return ev.select("event_id", "log_text", "category")


CATEGORY_LOOKUP_SQL = with_sql(SQL_CURRENT, SQL_CATALOG) + """
SELECT cur.event_id, cur.log_text, coalesce(cat.category, 'OTHER') AS category
FROM cur LEFT JOIN cat ON cur.log_text = cat.log_text
"""


def safe_encode(spark: SparkSession, base: str) -> DataFrame:
    """Category and panel codes from each client's training vocabulary."""
    ev = dims.attach_category(valid(spark, base, CORE), catalog(spark, base))
    train = ev.where(F.col("start_ts") < cutoff_lit())
    out = dims.safe_encode(ev, train, catalog(spark, base), ["client_id"])
    return out.select("event_id", "client_id", "category", "panel", "category_code", "panel_code")


SAFE_ENCODE_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, """
ev AS (SELECT val.*, coalesce(cat.category, 'OTHER') AS category FROM val LEFT JOIN cat ON val.log_text = cat.log_text)""", f"""
tr AS (SELECT * FROM ev WHERE start_ts < {SQL_CUTOFF})""", """
allc AS (SELECT DISTINCT category FROM fault_catalog UNION SELECT 'OTHER')""", """
clients AS (SELECT DISTINCT client_id FROM ev)""", """
seen AS (SELECT DISTINCT client_id, category FROM tr)""", """
cv AS (SELECT client_id, category, row_number() OVER (PARTITION BY client_id ORDER BY grp, category) - 1 AS code FROM (
  SELECT client_id, category, 0 AS grp FROM seen
  UNION ALL
  SELECT c.client_id, a.category, 1 FROM clients c, allc a
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.client_id = c.client_id AND s.category = a.category)))""", """
pv AS (SELECT client_id, panel, row_number() OVER (PARTITION BY client_id ORDER BY panel) - 1 AS code
  FROM (SELECT DISTINCT client_id, panel FROM tr WHERE panel IS NOT NULL))""") + """
SELECT ev.event_id, ev.client_id, ev.category, ev.panel,
  CAST(coalesce(cv.code, -1) AS DOUBLE) AS category_code, CAST(coalesce(pv.code, -1) AS DOUBLE) AS panel_code
FROM ev LEFT JOIN cv ON ev.client_id = cv.client_id AND ev.category = cv.category
LEFT JOIN pv ON ev.client_id = pv.client_id AND ev.panel = pv.panel
"""


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    """Legacy category codes rebuilt from the data being encoded."""
    ev = dims.attach_category(kept(spark, base, ["client_id", "log_text"]), catalog(spark, base))
    return dims.label_encode(ev, ["client_id"]).select("event_id", "client_id", "category", "category_code")


LABEL_ENCODE_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_CATALOG, """
ev AS (SELECT kept.*, coalesce(cat.category, 'OTHER') AS category FROM kept LEFT JOIN cat ON kept.log_text = cat.log_text)""") + """
SELECT event_id, client_id, category,
  CAST(dense_rank() OVER (PARTITION BY client_id ORDER BY category) - 1 AS INTEGER) AS category_code
FROM ev
"""


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Hour, Monday-based weekday, weekend flag, month and shift of each event."""
    ev = current(spark, base, ["start_ts"]).where(F.col("start_ts").isNotNull())
    return ev.select("event_id", "start_ts", *[c.alias(n) for n, c in calendar_columns(F.col("start_ts")).items()])


CALENDAR_FEATURES_SQL = with_sql(SQL_CURRENT, """
c AS (SELECT event_id, start_ts, timezone('UTC', start_ts) AS u FROM cur WHERE start_ts IS NOT NULL)""") + """
SELECT event_id, start_ts, CAST(hour(u) AS INTEGER) AS hour, CAST(isodow(u) - 1 AS INTEGER) AS weekday,
  CASE WHEN isodow(u) >= 6 THEN 1 ELSE 0 END AS is_weekend, CAST(month(u) AS INTEGER) AS month,
  CASE WHEN hour(u) >= 6 AND hour(u) < 14 THEN 0 WHEN hour(u) >= 14 AND hour(u) < 22 THEN 1 ELSE 2 END AS shift
FROM c
"""


# ---------------------------------------------------------------- history windows

SQL_HISTORY = """
h AS (SELECT *, CASE WHEN duration_min >= 30 THEN 1 ELSE 0 END AS is_critical,
  (t - lag(t) OVER w) / 3600000000.0 AS gap
  FROM val WINDOW w AS (PARTITION BY client_id, component_id ORDER BY t, event_id))"""


def lookahead_target(spark: SparkSession, base: str) -> DataFrame:
    """Whether a critical fault of the same component follows within 7 days."""
    h = history_table(spark, base, with_category=False)
    return h.select("event_id", "client_id", "component_id", "start_ts", "is_critical", "target")


LOOKAHEAD_TARGET_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, """
v AS (SELECT *, CASE WHEN duration_min >= 30 THEN 1 ELSE 0 END AS is_critical FROM val)""") + """
SELECT a.event_id, a.client_id, a.component_id, a.start_ts, a.is_critical,
  CASE WHEN EXISTS (SELECT 1 FROM v b WHERE b.client_id = a.client_id AND b.component_id = a.component_id
                    AND b.t > a.t AND b.t <= a.t + 604800000000 AND b.is_critical = 1) THEN 1 ELSE 0 END AS target
FROM v a
"""


def gap_features(spark: SparkSession, base: str) -> DataFrame:
    """Hours since the previous event, its change, and the running position."""
    h = history_table(spark, base, with_category=False)
    return h.select("event_id", "client_id", "component_id", "hours_since_prev", "gap_acceleration", "fault_ordinal")


GAP_FEATURES_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_HISTORY) + """
SELECT event_id, client_id, component_id, coalesce(gap, 0.0) AS hours_since_prev,
  coalesce(gap - lag(gap) OVER w, 0.0) AS gap_acceleration, row_number() OVER w - 1 AS fault_ordinal
FROM h WINDOW w AS (PARTITION BY client_id, component_id ORDER BY t, event_id)
"""


def rolling_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean of 3, max and min of 5, slope over 3 of the preceding durations."""
    h = history_table(spark, base, with_category=False)
    return h.select("event_id", "client_id", "component_id", "dur_mean_prev3", "dur_max_prev5", "dur_min_prev5",
                    "dur_slope_prev3")


ROLLING_DURATION_STATS_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID) + """
SELECT event_id, client_id, component_id,
  coalesce(avg(duration_min) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS dur_mean_prev3,
  coalesce(max(duration_min) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0.0) AS dur_max_prev5,
  coalesce(min(duration_min) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0.0) AS dur_min_prev5,
  coalesce((lag(duration_min, 1) OVER w - lag(duration_min, 3) OVER w) / 2.0, 0.0) AS dur_slope_prev3
FROM val WINDOW w AS (PARTITION BY client_id, component_id ORDER BY t, event_id)
"""


def critical_history(spark: SparkSession, base: str) -> DataFrame:
    """Recent critical-fault history and category repetition per event."""
    h = history_table(spark, base)
    return h.select("event_id", "client_id", "component_id", "category", "n_crit_prev_n", "rate_crit_prev_n",
                    "last_was_critical", "same_category_as_prev")


CRITICAL_HISTORY_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, """
v AS (SELECT val.*, coalesce(cat.category, 'OTHER') AS category,
  CASE WHEN duration_min >= 30 THEN 1 ELSE 0 END AS c FROM val LEFT JOIN cat ON val.log_text = cat.log_text)""") + """
SELECT event_id, client_id, component_id, category,
  CAST(coalesce(sum(c) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_crit_prev_n,
  coalesce(avg(c) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0.0) AS rate_crit_prev_n,
  CAST(coalesce(lag(c) OVER w, 0) AS INTEGER) AS last_was_critical,
  CASE WHEN lag(category) OVER w = category THEN 1 ELSE 0 END AS same_category_as_prev
FROM v WINDOW w AS (PARTITION BY client_id, component_id ORDER BY t, event_id)
"""


def recent_to_hist_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Recent (7) over historical (30) mean duration of preceding events."""
    h = history_table(spark, base, with_category=False)
    return h.select("event_id", "client_id", "component_id", "recent_to_hist_ratio")


RECENT_TO_HIST_RATIO_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID) + """
SELECT event_id, client_id, component_id,
  coalesce(least(greatest(avg(duration_min) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    / (avg(duration_min) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) + 0.000001), 0.0), 10.0), 0.0)
    AS recent_to_hist_ratio
FROM val WINDOW w AS (PARTITION BY client_id, component_id ORDER BY t, event_id)
"""


def gap_median(spark: SparkSession, base: str) -> DataFrame:
    """Median of the last ten inter-event gaps (hours)."""
    h = history_table(spark, base, with_category=False)
    return h.select("event_id", "client_id", "component_id", "gap_median_10")


GAP_MEDIAN_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_HISTORY) + """
SELECT event_id, client_id, component_id,
  coalesce(quantile_cont(gap, 0.5) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS gap_median_10
FROM h WINDOW w AS (PARTITION BY client_id, component_id ORDER BY t, event_id)
"""


def faults_7d(spark: SparkSession, base: str) -> DataFrame:
    """Other faults of the same component in the trailing 7 days."""
    h = history_table(spark, base, with_category=False)
    return h.select("event_id", "client_id", "component_id", "n_faults_7d")


FAULTS_7D_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID) + """
SELECT a.event_id, a.client_id, a.component_id,
  (SELECT count(*) FROM val b WHERE b.client_id = a.client_id AND b.component_id = a.component_id
     AND b.t > a.t - 604800000000 AND b.t <= a.t) - 1 AS n_faults_7d
FROM val a
"""


def latest_per_component(spark: SparkSession, base: str) -> DataFrame:
    """The latest valid fault of each component and its valid-event count."""
    ev = valid(spark, base, CORE)
    key = F.struct(F.unix_micros("start_ts"), F.col("event_id"))
    payload = F.struct("event_id", "start_ts", "duration_min", "log_text", "panel")
    agg = ev.groupBy(*GROUP).agg(F.max_by(payload, key).alias("l"), F.count(F.lit(1)).alias("n_events"))
    return agg.select(*GROUP, "l.event_id", "l.start_ts", "l.duration_min", "l.log_text", "l.panel", "n_events")


LATEST_PER_COMPONENT_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID) + """
SELECT client_id, component_id, event_id, start_ts, duration_min, log_text, panel, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, component_id ORDER BY t DESC, event_id DESC) AS r,
         count(*) OVER (PARTITION BY client_id, component_id) AS n_events FROM val) WHERE r = 1
"""


def event_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The per-event feature and label table failure models train on."""
    return build_feature_table(spark, base)


FEATURE_COLUMNS = [
    "hour", "weekday", "is_weekend", "month", "shift", "hours_since_prev", "dur_mean_prev3", "dur_max_prev5",
    "dur_min_prev5", "dur_slope_prev3", "n_crit_prev_n", "rate_crit_prev_n", "last_was_critical",
    "same_category_as_prev", "n_faults_7d", "fault_ordinal", "category_code", "panel_code",
    "recent_to_hist_ratio", "gap_median_10", "gap_acceleration",
]


def build_feature_table(spark: SparkSession, base: str, params: HistoryParams | None = None,
                        events: DataFrame | None = None, cutoff=None) -> DataFrame:
    """Valid events with calendar, history, codes and target columns."""
    cat = catalog(spark, base)
    ev = events if events is not None else valid(spark, base, CORE)
    ev = dims.attach_category(ev, cat)
    h = component_history(ev, params)
    h = h.withColumns(calendar_columns(F.col("start_ts")))
    # vocabularies come from the events, so the history is not worked out for them again
    train = ev.where(F.col("start_ts") < (cutoff if cutoff is not None else cutoff_lit()))
    h = dims.safe_encode(h, train, cat, ["client_id"])
    return h.select("event_id", "client_id", "component_id", "start_ts", *FEATURE_COLUMNS, "target")


# ---------------------------------------------------------------- priors & rankings

def failure_priors_frame(h: DataFrame, cutoff=None) -> DataFrame:
    train = h.where(F.col("start_ts") < (cutoff if cutoff is not None else cutoff_lit()))
    by_cat = train.groupBy("client_id", F.col("category").alias("value")).agg(
        F.avg("target").alias("prior"), F.count(F.lit(1)).alias("n")).withColumn("dim", F.lit("category"))
    by_panel = train.where(F.col("panel").isNotNull()).groupBy("client_id", F.col("panel").alias("value")).agg(
        F.avg("target").alias("prior"), F.count(F.lit(1)).alias("n")).withColumn("dim", F.lit("panel"))
    return by_cat.unionByName(by_panel).select("client_id", "dim", "value", "prior", "n")


def failure_priors(spark: SparkSession, base: str) -> DataFrame:
    """Look-ahead critical rate by category and by panel on the training period."""
    return failure_priors_frame(history_table(spark, base))


SQL_TARGET = """
v AS (SELECT val.*, coalesce(cat.category, 'OTHER') AS category,
  CASE WHEN EXISTS (SELECT 1 FROM val b WHERE b.client_id = val.client_id AND b.component_id = val.component_id
                    AND b.t > val.t AND b.t <= val.t + 604800000000 AND b.duration_min >= 30) THEN 1 ELSE 0 END AS target
  FROM val LEFT JOIN cat ON val.log_text = cat.log_text)"""

FAILURE_PRIORS_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, SQL_TARGET, f"""
tr AS (SELECT * FROM v WHERE start_ts < {SQL_CUTOFF})""") + """
SELECT client_id, 'category' AS dim, category AS value, avg(target) AS prior, count(*) AS n FROM tr GROUP BY 1, 3
UNION ALL
SELECT client_id, 'panel', panel, avg(target), count(*) FROM tr WHERE panel IS NOT NULL GROUP BY 1, 3
"""


def prior_score_frame(h: DataFrame, priors: DataFrame, max_events: int = 2) -> DataFrame:
    key = F.struct("start_us", "event_id")
    per_comp = h.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_events"),
                                     F.max_by(F.struct("category", "panel"), key).alias("l"))
    few = per_comp.where(F.col("n_events") <= max_events).select(*GROUP, "n_events", "l.category", "l.panel")
    cat_p = priors.where(F.col("dim") == "category").select("client_id", F.col("value").alias("category"),
                                                            F.col("prior").alias("_pc"))
    pan_p = priors.where(F.col("dim") == "panel").select("client_id", F.col("value").alias("panel"),
                                                         F.col("prior").alias("_pp"))
    out = join_small(few, cat_p, ["client_id", "category"], "left")
    out = join_small(out, pan_p, ["client_id", "panel"], "left")
    prob = 0.5 * F.coalesce(F.col("_pc"), F.lit(0.3)) + 0.5 * F.coalesce(F.col("_pp"), F.lit(0.3))
    return out.select(*GROUP, "n_events", prob.alias("failure_prob"), F.lit(0.5).alias("uncertainty"),
                      risk_level(prob).alias("risk_level"), F.lit("LOW").alias("confidence"),
                      F.lit("HEURISTIC").alias("model_tier"))


def prior_score(spark: SparkSession, base: str) -> DataFrame:
    """Heuristic score of components with one or two valid events."""
    h = history_table(spark, base)
    return prior_score_frame(h, failure_priors_frame(h))


PRIOR_SCORE_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, SQL_TARGET, f"""
tr AS (SELECT * FROM v WHERE start_ts < {SQL_CUTOFF})""", """
pc AS (SELECT client_id, category, avg(target) AS p FROM tr GROUP BY 1, 2)""", """
pp AS (SELECT client_id, panel, avg(target) AS p FROM tr WHERE panel IS NOT NULL GROUP BY 1, 2)""", """
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, component_id ORDER BY t DESC, event_id DESC) AS r,
  count(*) OVER (PARTITION BY client_id, component_id) AS n_events FROM v) WHERE r = 1 AND n_events <= 2)""", """
s AS (SELECT l.client_id, l.component_id, l.n_events,
  0.5 * coalesce(pc.p, 0.3) + 0.5 * coalesce(pp.p, 0.3) AS failure_prob
  FROM l LEFT JOIN pc ON l.client_id = pc.client_id AND l.category = pc.category
  LEFT JOIN pp ON l.client_id = pp.client_id AND l.panel = pp.panel)""") + """
SELECT client_id, component_id, n_events, failure_prob, CAST(0.5 AS DOUBLE) AS uncertainty,
  CASE WHEN failure_prob >= 0.6 THEN 'HIGH' WHEN failure_prob >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  'LOW' AS confidence, 'HEURISTIC' AS model_tier
FROM s
"""


def heuristic_event_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Relative event count of each component as its failure score."""
    return ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"]))


SQL_HEURISTIC = """
hr AS (SELECT client_id, component_id, panel, failure_prob, CAST(0.5 AS DOUBLE) AS uncertainty,
  CASE WHEN failure_prob >= 0.6 THEN 'HIGH' WHEN failure_prob >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  'LOW' AS confidence, 'HEURISTIC' AS model_tier, n_events FROM (
  SELECT client_id, component_id, n_events, panel,
    round_even(CAST(n_events AS DOUBLE) / max(n_events) OVER (PARTITION BY client_id), 4) AS failure_prob FROM (
    SELECT client_id, component_id, count(*) AS n_events,
      arg_min_null(panel, (epoch_us(start_ts), event_id)) AS panel FROM kept GROUP BY 1, 2)))"""

HEURISTIC_EVENT_RANKING_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_HEURISTIC) + "SELECT * FROM hr"


def panel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per client and panel: ranked components, mean score, high-risk count."""
    return ranking.panel_summary(ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"])))


PANEL_SUMMARY_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_HEURISTIC) + """
SELECT client_id, panel, count(*) AS n_components, avg(failure_prob) AS mean_prob,
  count(*) FILTER (WHERE risk_level = 'HIGH') AS n_high FROM hr GROUP BY 1, 2 ORDER BY mean_prob DESC, panel
"""


def top_n_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The report's top-20 risk table per client."""
    return ranking.top_n(ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"])), 20)


TOP_N_RANKING_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_HEURISTIC) + """
SELECT client_id, rank, component_id, panel, failure_prob, risk_level, confidence, model_tier, n_events FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY failure_prob DESC, component_id) AS INTEGER) AS rank
  FROM hr) WHERE rank <= 20
"""


def _ranking_before(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_events(spark, base).where(F.col("start_ts") < cutoff_lit())
    return ranking.heuristic_ranking(kept_events(current_events(raw)))


def compare_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Ranking before the cut-off (A) against the ranking on all rows (B)."""
    return ranking.compare_rankings(_ranking_before(spark, base), ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"])))


SQL_COMPARE = with_sql(
    SQL_CURRENT, SQL_KEPT, SQL_HEURISTIC,
    SQL_CURRENT.replace("cur AS", "cur_a AS").replace("FROM fault_events", f"FROM fault_events WHERE start_ts < {SQL_CUTOFF}"),
    SQL_KEPT.replace("kept AS", "kept_a AS").replace("FROM cur", "FROM cur_a"),
    SQL_HEURISTIC.replace("hr AS", "hr_a AS").replace("FROM kept", "FROM kept_a"))

COMPARE_RANKINGS_SQL = SQL_COMPARE + """
SELECT client_id, rank, component_id, prob_a, risk_a, prob_b, risk_b FROM (
  SELECT coalesce(a.client_id, b.client_id) AS client_id, coalesce(a.component_id, b.component_id) AS component_id,
    a.failure_prob AS prob_a, a.risk_level AS risk_a, b.failure_prob AS prob_b, b.risk_level AS risk_b,
    CAST(row_number() OVER (PARTITION BY coalesce(a.client_id, b.client_id)
      ORDER BY a.failure_prob DESC NULLS LAST, coalesce(a.component_id, b.component_id)) AS INTEGER) AS rank
  FROM hr_a a FULL OUTER JOIN hr b ON a.client_id = b.client_id AND a.component_id = b.component_id) WHERE rank <= 20
"""


def compare_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alert volume of the two rankings per client, with a verdict."""
    return ranking.compare_summary(_ranking_before(spark, base), ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"])))


COMPARE_SUMMARY_SQL = SQL_COMPARE + """
, ca AS (SELECT client_id, count(*) FILTER (WHERE risk_level = 'HIGH') AS h, count(*) FILTER (WHERE confidence = 'LOW') AS l FROM hr_a GROUP BY 1)
, cb AS (SELECT client_id, count(*) FILTER (WHERE risk_level = 'HIGH') AS h, count(*) FILTER (WHERE confidence = 'LOW') AS l FROM hr GROUP BY 1)
SELECT coalesce(ca.client_id, cb.client_id) AS client_id, coalesce(ca.h, 0) AS n_high_a, coalesce(cb.h, 0) AS n_high_b,
  coalesce(ca.l, 0) AS n_low_conf_a, coalesce(cb.l, 0) AS n_low_conf_b,
  CASE WHEN coalesce(cb.h, 0) < 0.5 * coalesce(ca.h, 0) THEN 'B_FEWER_ALERTS' ELSE 'SIMILAR' END AS verdict
FROM ca FULL OUTER JOIN cb ON ca.client_id = cb.client_id
"""


# ---------------------------------------------------------------- splits & evaluation

def time_split(spark: SparkSession, base: str) -> DataFrame:
    """Chronological 80/20 split of each client's valid events."""
    return split_by_time(valid(spark, base, ["client_id"])).select(
        "event_id", "client_id", "position", "split", "cutoff_ts")


SQL_TIME_SPLIT = """
ts AS (SELECT event_id, client_id, start_ts, position,
  CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM (
  SELECT event_id, client_id, start_ts, row_number() OVER (PARTITION BY client_id ORDER BY t, event_id) AS position,
    count(*) OVER (PARTITION BY client_id) AS n FROM val))"""

TIME_SPLIT_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_TIME_SPLIT) + """
SELECT event_id, client_id, position, split,
  min(CASE WHEN split = 'test' THEN start_ts END) OVER (PARTITION BY client_id) AS cutoff_ts FROM ts
"""


def entity_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 split of the component-ordered event list of each client."""
    return split_by_entity(valid(spark, base, ["client_id"])).select(
        "event_id", "client_id", "position", "split")


ENTITY_SPLIT_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID) + """
SELECT event_id, client_id, position, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM (
  SELECT event_id, client_id, row_number() OVER (PARTITION BY client_id ORDER BY component_id, t, event_id) AS position,
    count(*) OVER (PARTITION BY client_id) AS n FROM val)
"""


def baseline_metrics_frame(spark: SparkSession, base: str) -> DataFrame:
    h = history_table(spark, base, with_category=False)
    split = split_by_time(valid(spark, base, ["client_id"])).select("event_id", "split")
    test = h.join(split, "event_id").where(F.col("split") == "test")
    scored = test.select("client_id", F.col("rate_crit_prev_n").alias("score"), F.col("target").alias("label"))
    return binary_metrics(scored, ["client_id"])


def heuristic_baseline_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Held-out ROC-AUC and AP of the critical-history rate per client."""
    return baseline_metrics_frame(spark, base)


SQL_BASELINE = SQL_TIME_SPLIT + """,
sc AS (SELECT v.client_id, coalesce(avg(c) OVER (PARTITION BY client_id, component_id ORDER BY t, event_id
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0.0) AS score, v.target AS label, v.event_id FROM (
  SELECT *, CASE WHEN duration_min >= 30 THEN 1 ELSE 0 END AS c FROM v) v)""" + """,
te AS (SELECT sc.* FROM sc JOIN ts USING (event_id) WHERE ts.split = 'test'),
g AS (SELECT client_id, score, sum(label) AS pos, sum(1 - label) AS neg FROM te GROUP BY 1, 2),
g2 AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY client_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
  sum(pos) OVER (PARTITION BY client_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
  sum(pos + neg) OVER (PARTITION BY client_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS aa FROM g),
bm AS (SELECT client_id, CAST(sum(pos) + sum(neg) AS BIGINT) AS n_test, sum(pos) / (sum(pos) + sum(neg)) AS positive_rate,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * nb + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END AS roc_auc,
  CASE WHEN sum(pos) > 0 THEN sum(pos * pa / aa) / sum(pos) END AS average_precision FROM g2 GROUP BY 1)"""

HEURISTIC_BASELINE_METRICS_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, SQL_TARGET, SQL_BASELINE) + \
    "SELECT * FROM bm"


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per client risk-level counts and the model's AUC band."""
    r = ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"]))
    return ranking.executive_summary(r, baseline_metrics_frame(spark, base).select("client_id", "roc_auc"))


EXECUTIVE_SUMMARY_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, SQL_TARGET, SQL_HEURISTIC,
                                 SQL_BASELINE.lstrip()) + """
SELECT c.client_id, c.n_components, c.n_high, c.n_medium, c.n_low, bm.roc_auc,
  CASE WHEN bm.roc_auc IS NULL THEN NULL WHEN bm.roc_auc >= 0.8 THEN 'good' WHEN bm.roc_auc >= 0.65 THEN 'fair' ELSE 'low' END AS auc_band
FROM (SELECT client_id, count(*) AS n_components, count(*) FILTER (WHERE risk_level = 'HIGH') AS n_high,
  count(*) FILTER (WHERE risk_level = 'MEDIUM') AS n_medium, count(*) FILTER (WHERE risk_level = 'LOW') AS n_low
  FROM hr GROUP BY 1) c LEFT JOIN bm USING (client_id)
"""


def recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Per client: five most urgent high-risk components, low-confidence count,
    weak-model flag."""
    r = ranking.heuristic_ranking(kept(spark, base, ["client_id", "panel"]))
    return ranking.recommendations(r, baseline_metrics_frame(spark, base).select("client_id", "roc_auc"))


RECOMMENDATIONS_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, SQL_CATALOG, SQL_TARGET, SQL_HEURISTIC,
                               SQL_BASELINE.lstrip()) + """
SELECT c.client_id,
  coalesce((SELECT list(component_id ORDER BY failure_prob DESC, component_id) FROM (
    SELECT component_id, failure_prob FROM hr WHERE hr.client_id = c.client_id AND risk_level = 'HIGH'
    ORDER BY failure_prob DESC, component_id LIMIT 5)), []) AS top_high,
  c.n_low_confidence, bm.roc_auc < 0.65 AS weak_model
FROM (SELECT client_id, count(*) FILTER (WHERE confidence = 'LOW') AS n_low_confidence FROM hr GROUP BY 1) c
LEFT JOIN bm USING (client_id)
"""


def component_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Outages, downtime, repair time and availability of every component."""
    return reliability.component_reliability(valid(spark, base, ["client_id"]))


COMPONENT_RELIABILITY_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_VALID, """
f AS (SELECT client_id, component_id, t AS a, t + CAST(round(duration_min * 60000000) AS BIGINT) AS b FROM val),
r AS (SELECT *, max(b) OVER (PARTITION BY client_id, component_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM f),
o AS (SELECT client_id, max(b) - min(a) AS seen FROM f GROUP BY 1),
c AS (SELECT client_id, component_id, count(*) AS n_faults, count(*) FILTER (WHERE reach IS NULL OR a > reach) AS n_outages,
  CAST(sum(greatest(b - greatest(a, coalesce(reach, a)), 0)) AS BIGINT) AS down FROM r GROUP BY 1, 2)""".lstrip()) + """
SELECT client_id, component_id, n_faults, n_outages, down / 60000000 AS downtime_min, down / 60000000 / n_outages AS mttr_min,
  (seen - down) / 3600000000 / n_outages AS mtbf_hours, 1 - down / seen AS availability
FROM c JOIN o USING (client_id)
"""
