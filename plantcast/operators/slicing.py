"""Skew-safe ordered windows: split hot groups into time slices with a halo.

A window ``PARTITION BY client_id, component_id`` sends every event of one
component to one task.  Plant logs are dominated by a few components (one
controller address can hold a third of all rows), so that task would process a
third of the table alone.  This module splits only the *hot* groups:

1. ``groupBy(group)`` gives per-group row count and time range (map-side
   combined).  Groups above ``hot_rows`` are hot; their number is at most
   ``total_rows / hot_rows`` so the hot table is small by construction and is
   broadcast.  Rows of cold groups keep slice 0 and a plain window.
2. A hot group is cut into time slices of width
   ``max(min_width_us, span * rows_per_slice / n)``.
3. Per-slice counts (again an aggregate) give every slice the number of rows
   before it (exact positions) and, for look-back windows, the list of earlier
   slices whose rows it needs: enough whole slices to hold ``lookback_rows`` rows.
4. Those earlier rows are copied into the slice as *halo* rows.  The caller
   runs its window functions ``PARTITION BY group, _slice`` and drops the halo.

The hot table is written first (step 1 runs as a job of its own), so the rows are
grouped once for it and the steps for hot groups cost nothing where there are
none.  Results are identical to the single-partition window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
HALO = "_halo"
PREV_ROWS = "_prev_rows"
HALO_ROWS = "_halo_rows"


@dataclass(frozen=True)
class SliceSpec:
    """How hot groups are split.

    hot_rows: a group with more rows than this is split.  The windows of
        component_history hold about 1 kB per row, in one task per group.
    rows_per_slice: target rows per slice of a hot group.
    lookback_rows: rows before a slice that its windows may read (ROWS frames).
    min_width_us: smallest slice width (order-key units).
    """

    hot_rows: int = 500_000
    rows_per_slice: int = 250_000
    lookback_rows: int = 30
    min_width_us: int = 0

    def derive(self, **changes) -> "SliceSpec":
        from dataclasses import replace
        return replace(self, **changes)


def split_hot(df: DataFrame, group: list[str], spec: SliceSpec, order_col: str = "start_us", store: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows of cold groups, rows of hot groups with ``_slice`` and their
    group's ``_t0`` and ``_width``).  ``store``: write the rows of hot groups, for
    callers that read them, with all columns, more than once."""
    stats = (df.groupBy(*group)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_t0"), F.max(order_col).alias("_t1"))
             .where(F.col("_n") > spec.hot_rows))
    span = (F.col("_t1") - F.col("_t0") + F.lit(1)).cast("double")
    width = F.greatest(F.lit(float(spec.min_width_us)), span * spec.rows_per_slice / F.col("_n"))
    hot = stats.select(*group, "_t0", width.alias("_width")).checkpoint()
    if hot.isEmpty():
        hot, store = hot.limit(0), False  # known to be empty, so the optimizer drops all that is done for hot groups
    hot = F.broadcast(hot)  # at most total_rows / hot_rows groups can be hot
    index = F.floor((F.col(order_col) - F.col("_t0")) / F.col("_width")).cast("long")
    sliced = df.join(hot, group).withColumn(SLICE, index)
    return df.join(hot, group, "left_anti"), sliced.checkpoint() if store else sliced


def slice_table(sliced: DataFrame, group: list[str], forward_col: str | None = None) -> DataFrame:
    """Per (group, slice): rows, rows before it, and optionally the minimum of
    ``forward_col`` over all later slices (``_fwd_after``)."""
    aggs = [F.count(F.lit(1)).alias("_n_s")]
    if forward_col:
        aggs.append(F.min(forward_col).alias("_fwd_min"))
    counts = sliced.groupBy(*group, SLICE).agg(*aggs)
    w = Window.partitionBy(*group).orderBy(SLICE)
    out = counts.withColumn(PREV_ROWS, F.coalesce(F.sum("_n_s").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))
    if forward_col:
        # Growing frame in reverse order: linear, unlike an UNBOUNDED FOLLOWING frame.
        wrev = Window.partitionBy(*group).orderBy(F.col(SLICE).desc()).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("_fwd_after", F.min("_fwd_min").over(wrev)).drop("_fwd_min")
    return out


def halo_pairs(slices: DataFrame, group: list[str], spec: SliceSpec) -> DataFrame:
    """(group, dst slice, src slice) for every earlier slice a slice must see:
    enough slices to hold ``lookback_rows`` rows."""
    w = Window.partitionBy(*group).orderBy(SLICE)
    incl = F.col(PREV_ROWS) + F.col("_n_s")
    prev = F.collect_list(F.struct(F.col(SLICE).alias("s"), incl.alias("p"), F.col("_n_s").alias("n"))) \
        .over(w.rowsBetween(-max(spec.lookback_rows, 1), -1))
    cand = (slices.select(*group, F.col(SLICE).alias("_dst"), F.col(PREV_ROWS).alias("_dst_prev"), prev.alias("_prev"))
            .select(*group, "_dst", "_dst_prev", F.explode("_prev").alias("_src")))
    needed = F.col("_dst_prev") - F.col("_src.p") < spec.lookback_rows
    return cand.where(needed).select(*group, "_dst", F.col("_src.s").alias("_src_slice"), F.col("_src.n").alias("_src_n"))


def with_halo(hot: DataFrame, group: list[str], spec: SliceSpec, forward_col: str | None = None) -> DataFrame:
    """Rows of hot groups (from :func:`split_hot`) plus halo copies, each with
    ``_halo``, ``_prev_rows`` (rows of the group before the slice), ``_halo_rows``
    and, when asked, ``_fwd_after``.  Window over ``group + [_slice]``."""
    hot = hot.drop("_t0", "_width")
    slices = slice_table(hot, group, forward_col)
    pairs = halo_pairs(slices, group, spec)
    halo_counts = pairs.groupBy(*group, F.col("_dst").alias(SLICE)).agg(F.sum("_src_n").cast("long").alias(HALO_ROWS))
    halo = (hot.join(pairs.withColumnRenamed("_src_slice", SLICE), [*group, SLICE], "inner")
            .withColumn(SLICE, F.col("_dst")).drop("_dst", "_src_n")
            .withColumn(HALO, F.lit(True)))
    both = hot.withColumn(HALO, F.lit(False)).unionByName(halo)
    attrs = slices.join(halo_counts, [*group, SLICE], "left") \
        .withColumn(HALO_ROWS, F.coalesce(F.col(HALO_ROWS), F.lit(0)).cast("long")).drop("_n_s")
    return both.join(attrs, [*group, SLICE], "left")


def plain_frame(df: DataFrame) -> DataFrame:
    """Rows of cold groups in the layout of :func:`with_halo`: one slice, no halo."""
    out = (df.withColumn(SLICE, F.lit(0).cast("long")).withColumn(HALO, F.lit(False))
           .withColumn(PREV_ROWS, F.lit(0).cast("long")).withColumn(HALO_ROWS, F.lit(0).cast("long")))
    return out


def ordered_positions(df: DataFrame, group: list[str], order_cols: list[str], spec: SliceSpec | None = None,
                      order_col: str = "start_us", name: str = "position") -> DataFrame:
    """1-based position of every row inside its group in ``order_cols`` order
    (the first of which must be ``order_col``), without a single-task window
    on hot groups.  No halo is needed: only the counts of earlier slices."""
    cold, hot = split_hot(df, group, (spec or SliceSpec()).derive(min_width_us=1), order_col)
    earlier = slice_table(hot, group).drop("_n_s")
    rows = cold.withColumns({SLICE: F.lit(0).cast("long"), PREV_ROWS: F.lit(0).cast("long")}).unionByName(
        hot.drop("_t0", "_width").join(earlier, [*group, SLICE], "left"))
    w = Window.partitionBy(*group, SLICE).orderBy(*order_cols)
    return rows.withColumn(name, (F.col(PREV_ROWS) + F.row_number().over(w)).cast("long")).drop(SLICE, PREV_ROWS)


def running_totals(df: DataFrame, group: list[str], order_col: str, cols: list[str],
                   spec: SliceSpec | None = None) -> DataFrame:
    """Add ``_cum_<c>``: the sum of ``c`` over rows of the group up to and
    including this one in ``order_col`` order (unique within a group).
    Hot groups are cut into slices of the order key; each row adds the totals
    of earlier slices to its running sum inside the slice."""
    cold, hot = split_hot(df, group, spec or SliceSpec(), order_col)
    tab = hot.groupBy(*group, SLICE).agg(*[F.sum(c).alias(f"_s_{c}") for c in cols])
    w = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    tab = tab.select(*group, SLICE, *[F.coalesce(F.sum(f"_s_{c}").over(w), F.lit(0)).alias(f"_p_{c}") for c in cols])
    rows = cold.withColumns({SLICE: F.lit(0).cast("long"), **{f"_p_{c}": F.lit(0) for c in cols}}).unionByName(
        hot.drop("_t0", "_width").join(tab, [*group, SLICE], "left"))
    upto = Window.partitionBy(*group, SLICE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({f"_cum_{c}": F.col(f"_p_{c}") + F.sum(c).over(upto) for c in cols}).drop(SLICE, *[f"_p_{c}" for c in cols])


def dense_prev_rows(hot: DataFrame, group: list[str]) -> DataFrame:
    """(group, _slice, _prev_rows) for every slice index of every hot group,
    empty slices included: the number of the group's rows in earlier slices.
    At most total_rows / rows_per_slice entries per hot group."""
    counts = hot.groupBy(*group, SLICE).agg(F.count(F.lit(1)).alias("_n_s"))
    top = counts.groupBy(*group).agg(F.max(SLICE).alias("_max"))
    dense = top.select(*group, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_max") + 1)).alias(SLICE))
    full = dense.join(counts, [*group, SLICE], "left").fillna(0, subset=["_n_s"])
    w = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return full.select(*group, SLICE, F.coalesce(F.sum("_n_s").over(w), F.lit(0)).cast("long").alias(PREV_ROWS))
