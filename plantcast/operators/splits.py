"""Train/test splits of the event log and of wear tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.operators.joins import attach_params, join_small
from plantcast.operators.slicing import SliceSpec, ordered_positions

TRAIN_SHARE = 0.8


def _with_cut(df: DataFrame, by: list[str], share: float) -> DataFrame:
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    n = n.withColumn("_n_train", F.floor(F.col("_n") * F.lit(share)).cast("long"))
    return join_small(df, n, by, "left")


def time_split(events: DataFrame, share: float = TRAIN_SHARE, spec: SliceSpec | None = None) -> DataFrame:
    """Chronological split per client: the first floor(share*n) events (by
    start, then event id) train, the rest test; ``cutoff_ts`` = start of the
    first test event.

    Positions come from time slices of each client (a client is far too large
    for one window task) plus the row counts of earlier slices.
    """
    pos = ordered_positions(events.withColumn("start_us", F.unix_micros("start_ts")), ["client_id"],
                            ["start_us", "event_id"], spec)
    pos = _with_cut(pos, ["client_id"], share)
    pos = pos.withColumn("split", F.when(F.col("position") <= F.col("_n_train"), "train").otherwise("test"))
    cut = (pos.where(F.col("position") == F.col("_n_train") + 1)
           .select("client_id", F.col("start_ts").alias("cutoff_ts")))
    return join_small(pos, cut, ["client_id"], "left").drop("_n", "_n_train", "start_us")


def entity_split(events: DataFrame, share: float = TRAIN_SHARE, spec: SliceSpec | None = None) -> DataFrame:
    """Component-ordered split per client: events sorted by component id,
    start, event id; the first floor(share*n) train.  The last components in
    id order land in the test set."""
    ev = events.withColumn("start_us", F.unix_micros("start_ts"))
    within = ordered_positions(ev, ["client_id", "component_id"], ["start_us", "event_id"], spec, name="_in_comp")
    comps = ev.groupBy("client_id", "component_id").agg(F.count(F.lit(1)).alias("_n_c"))
    w = Window.partitionBy("client_id").orderBy("component_id").rowsBetween(Window.unboundedPreceding, -1)
    comps = comps.withColumn("_before", F.coalesce(F.sum("_n_c").over(w), F.lit(0)).cast("long")).drop("_n_c")
    pos = within.join(comps, ["client_id", "component_id"], "left") \
        .withColumn("position", F.col("_before") + F.col("_in_comp")).drop("_before", "_in_comp", "start_us")
    pos = _with_cut(pos, ["client_id"], share)
    return pos.withColumn("split", F.when(F.col("position") <= F.col("_n_train"), "train").otherwise("test")) \
        .drop("_n", "_n_train")


def held_out_experiment(labelled: DataFrame, given: str | None = None) -> DataFrame:
    """One-row DataFrame ``(test_experiment)``: the given experiment when it is
    labelled, else the greatest labelled experiment; empty with fewer than two
    labelled experiments."""
    exps = labelled.select("experiment").distinct()
    agg = exps.agg(F.count(F.lit(1)).alias("_k"), F.max("experiment").alias("_max"),
                   F.max(F.when(F.col("experiment") == F.lit(given), F.col("experiment"))).alias("_given"))
    return agg.where(F.col("_k") >= 2).select(F.coalesce(F.col("_given"), F.col("_max")).alias("test_experiment"))


def loeo_split(labelled: DataFrame, given: str | None = None) -> DataFrame:
    """Leave-one-experiment-out: per labelled experiment, its split and rows."""
    test = held_out_experiment(labelled, given)
    counts = labelled.groupBy("experiment").agg(F.count(F.lit(1)).alias("n_rows"))
    out = attach_params(counts, test, how="inner")
    return out.withColumn("split", F.when(F.col("experiment") == F.col("test_experiment"), "test").otherwise("train")) \
        .select("experiment", "split", "n_rows")


def random_split(labelled: DataFrame, seed: int = 42, share: float = TRAIN_SHARE,
                 spec: SliceSpec | None = None) -> DataFrame:
    """Seeded split with exactly floor(share*n) training rows.

    Rows are ordered by a hash of (experiment, cut, seed), which depends on
    neither row order nor partitioning; the first floor(share*n) train.
    """
    # two bits shorter, so that the span of all hashes still is a 64-bit number
    keyed = labelled.withColumn("_h", F.shiftright(F.xxhash64(F.col("experiment"), F.col("cut"), F.lit(seed)), 2))
    keyed = keyed.withColumn("_all", F.lit(1))
    pos = ordered_positions(keyed, ["_all"], ["_h", "experiment", "cut"], spec, order_col="_h", name="_pos")
    pos = _with_cut(pos, ["_all"], share)
    return pos.withColumn("split", F.when(F.col("_pos") <= F.col("_n_train"), "train").otherwise("test")) \
        .drop("_h", "_all", "_pos", "_n", "_n_train")
