"""Per-component event history: look-back features and the look-ahead label.

All features are window functions over one component's events ordered by
(start_us, event_id); they look only backwards, except ``target`` which looks
``horizon`` days ahead.  The ROWS frames and the RANGE frames share the same
partitioning and ordering prefix, so Spark plans one exchange and one sort for
all of them.

``mode="sliced"`` (default) runs the windows per time slice of hot components
with a halo (see :mod:`plantcast.operators.slicing`); ``mode="plain"`` runs
one window partition per component and is kept as the defining form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.scalars import US_PER_DAY, US_PER_HOUR
from plantcast.operators import slicing
from plantcast.operators.slicing import HALO, HALO_ROWS, PREV_ROWS, SLICE, SliceSpec

GROUP = ["client_id", "component_id"]

# Longest ROWS look-back used below (recent_to_hist_ratio's 30 events).
MAX_LOOKBACK_ROWS = 30


@dataclass(frozen=True)
class HistoryParams:
    threshold: float = 30.0        # critical when duration_min >= threshold
    horizon_days: int = 7          # look-ahead of the label
    trailing_days: int = 7         # trailing window of n_faults_7d
    n_window: int = 10             # critical-history window (events)


HISTORY_COLUMNS = [
    "hours_since_prev", "gap_acceleration", "fault_ordinal",
    "dur_mean_prev3", "dur_max_prev5", "dur_min_prev5", "dur_slope_prev3",
    "n_crit_prev_n", "rate_crit_prev_n", "last_was_critical", "same_category_as_prev",
    "recent_to_hist_ratio", "gap_median_10", "n_faults_7d", "target",
]


def _window_features(df: DataFrame, part: list[str], p: HistoryParams, has_category: bool) -> DataFrame:
    w = Window.partitionBy(*part).orderBy("start_us", "event_id")
    later = Window.partitionBy(*part).orderBy(F.col("start_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    d = F.col("duration_min")
    crit = F.col("is_critical")
    df = _with_open_events(df, part, p.trailing_days * US_PER_DAY)

    def prev(fn, lo):
        return fn.over(w.rowsBetween(lo, -1))

    df = df.withColumn("_gap", (F.col("start_us") - F.lag("start_us").over(w)) / US_PER_HOUR)
    cols = {
        "_rn": F.row_number().over(w),
        "hours_since_prev": F.coalesce(F.col("_gap"), F.lit(0.0)),
        "gap_acceleration": F.coalesce(F.col("_gap") - F.lag("_gap").over(w), F.lit(0.0)),
        "dur_mean_prev3": F.coalesce(prev(F.avg(d), -3), F.lit(0.0)),
        "dur_max_prev5": F.coalesce(prev(F.max(d), -5), F.lit(0.0)),
        "dur_min_prev5": F.coalesce(prev(F.min(d), -5), F.lit(0.0)),
        "dur_slope_prev3": F.coalesce((F.lag(d, 1).over(w) - F.lag(d, 3).over(w)) / 2.0, F.lit(0.0)),
        "n_crit_prev_n": F.coalesce(prev(F.sum(crit), -p.n_window), F.lit(0)).cast("long"),
        "rate_crit_prev_n": F.coalesce(prev(F.avg(crit), -p.n_window), F.lit(0.0)),
        "last_was_critical": F.coalesce(F.lag(crit, 1).over(w), F.lit(0)).cast("int"),
        "recent_to_hist_ratio": F.coalesce(
            F.least(F.greatest(prev(F.avg(d), -7) / (prev(F.avg(d), -30) + 1e-6), F.lit(0.0)), F.lit(10.0)),
            F.lit(0.0)),
        "gap_median_10": F.coalesce(F.percentile("_gap", 0.5).over(w.rowsBetween(-9, 0)), F.lit(0.0)),
        # Self excluded; peers at t count.
        "n_faults_7d": (F.col("_open") - 1).cast("long"),
        # Start of the next critical event inside this partition: a growing
        # frame in reverse order, so its cost does not depend on density.
        "_next_crit": F.min(F.when(crit == 1, F.col("start_us"))).over(later),
    }
    if has_category:
        cols["same_category_as_prev"] = F.coalesce(
            (F.col("category") == F.lag("category", 1).over(w)).cast("int"), F.lit(0))
    return df.withColumns(cols).drop("_gap", "_open")


def _with_open_events(df: DataFrame, part: list[str], trailing_us: int) -> DataFrame:
    """Add ``_open``: events of the partition that started in (t - trailing, t].

    Every event enters at its start and leaves ``trailing_us`` later, so the
    count is a running sum of entries and exits; a sliding frame would be
    summed up again for each row."""
    own = [c for c in df.columns if c not in part]
    row = F.struct(*own)
    enter = F.struct(F.col("start_us").alias("_at"), F.lit(1).alias("_step"), row.alias("_row"))
    leave = F.struct((F.col("start_us") + trailing_us).alias("_at"), F.lit(-1).alias("_step"), F.when(F.lit(False), row).alias("_row"))
    moves = df.select(*part, F.inline(F.array(enter, leave)))
    upto = Window.partitionBy(*part).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    return (moves.withColumn("_open", F.sum("_step").over(upto)).where(F.col("_step") == 1)
            .select(*part, *[F.col("_row")[c].alias(c) for c in own], "_open"))


def prepare(events: DataFrame, p: HistoryParams) -> DataFrame:
    """Add ``start_us`` and, unless the caller supplies a per-row
    ``is_critical`` (e.g. from a per-client threshold), the critical flag."""
    out = events.withColumn("start_us", F.unix_micros("start_ts"))
    if "is_critical" in events.columns:
        return out.withColumn("is_critical", F.coalesce(F.col("is_critical"), F.lit(0)).cast("int"))
    return out.withColumn("is_critical", (F.coalesce(F.col("duration_min"), F.lit(0.0)) >= p.threshold).cast("int"))


def component_history(events: DataFrame, params: HistoryParams | None = None, mode: str = "sliced",
                      spec: SliceSpec | None = None) -> DataFrame:
    """Add history features and the look-ahead ``target`` to valid events.

    ``events`` needs event_id, client_id, component_id, start_ts, duration_min
    and optionally ``category``; all other columns are carried through.

    In sliced mode hot components are cut into slices of about
    ``spec.rows_per_slice`` rows.  ROWS frames read a halo of earlier slices;
    the look-ahead label adds the first critical start of later slices; the
    trailing 7-day count is count(start <= t) - count(start <= t - 7 days),
    where the second term is looked up with one marker row per event placed
    in the slice holding t - 7 days (a second, narrow window over hot rows
    only).  No task holds more than a slice plus its halo.
    """
    p = params or HistoryParams()
    has_category = "category" in events.columns
    base = prepare(events, p)
    horizon_us = p.horizon_days * US_PER_DAY

    def plain(rows: DataFrame) -> DataFrame:
        framed = slicing.plain_frame(rows).withColumn("_fwd_after", F.lit(None).cast("long"))
        return _finish(framed, p, has_category, horizon_us)

    if mode == "plain":
        return plain(base)
    if mode != "sliced":
        raise ValueError(f"unknown mode {mode!r}")
    spec = (spec or SliceSpec()).derive(lookback_rows=MAX_LOOKBACK_ROWS)
    cold, hot = slicing.split_hot(base, GROUP, spec, store=True)
    critical_start = F.when(F.col("is_critical") == 1, F.col("start_us"))
    framed = slicing.with_halo(hot.withColumn("_crit_us", critical_start), GROUP, spec, forward_col="_crit_us").drop("_crit_us")
    # only hot rows need the as-of trailing count
    sliced = _finish(framed, p, has_category, horizon_us).drop("n_faults_7d")
    return plain(cold).unionByName(sliced.join(_trailing_counts(hot, p.trailing_days * US_PER_DAY), "event_id", "left"))


def _finish(framed: DataFrame, p: HistoryParams, has_category: bool, horizon_us: int) -> DataFrame:
    """Window features of framed rows, halo dropped, positions and label set."""
    out = _window_features(framed, [*GROUP, SLICE], p, has_category)
    ahead_later = (F.col("_fwd_after") - F.col("start_us")) <= horizon_us
    out = (out.where(~F.col(HALO))
           .withColumn("fault_ordinal", (F.col(PREV_ROWS) - F.col(HALO_ROWS) + F.col("_rn") - 1).cast("long"))
           .withColumn("target", F.when(F.coalesce(F.col("_next_crit") - F.col("start_us") <= horizon_us, F.lit(False))
                                        | F.coalesce(ahead_later, F.lit(False)), 1).otherwise(0).cast("int")))
    return out.drop(SLICE, HALO, PREV_ROWS, HALO_ROWS, "_fwd_after", "_next_crit", "_rn")


def _trailing_counts(hot: DataFrame, trailing_us: int) -> DataFrame:
    """(event_id, n_faults_7d) for rows of hot groups: events of the same
    component in (t - trailing, t], self excluded, from two as-of counts."""
    rows = hot.select(*GROUP, SLICE, "_t0", "_width", "event_id", "start_us")
    u = F.col("start_us") - F.lit(trailing_us)
    markers = (rows.withColumn("_u", u).where(F.col("_u") >= F.col("_t0"))
               .select(*GROUP, F.floor((F.col("_u") - F.col("_t0")) / F.col("_width")).cast("long").alias(SLICE),
                       F.col("_u").alias("start_us"), "event_id", F.lit(True).alias("_marker")))
    real = rows.select(*GROUP, SLICE, "start_us", "event_id", F.lit(False).alias("_marker"))
    both = real.unionByName(markers).join(slicing.dense_prev_rows(hot, GROUP), [*GROUP, SLICE], "left")
    w = Window.partitionBy(*GROUP, SLICE).orderBy("start_us").rangeBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_le", F.col(PREV_ROWS) + F.sum((~F.col("_marker")).cast("long")).over(w))
    le_t = both.where(~F.col("_marker")).select("event_id", F.col("_le").alias("_le_t"))
    le_u = both.where(F.col("_marker")).select("event_id", F.col("_le").alias("_le_u"))
    counts = le_t.join(le_u, "event_id", "left")
    return counts.select("event_id", (F.col("_le_t") - F.coalesce(F.col("_le_u"), F.lit(0)) - 1)
                         .cast("long").alias("n_faults_7d"))
