"""Outages of components, for maintenance planning.

Faults of a component that overlap or touch are one outage.  How far earlier
faults reach is a running maximum in order of start; components with very many
faults are cut into time slices, and each slice knows how far earlier ones reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.scalars import US_PER_HOUR
from plantcast.operators.joins import join_small
from plantcast.operators.slicing import SLICE, SliceSpec, split_hot

GROUP = ["client_id", "component_id"]
US_PER_MIN = 60_000_000


def component_reliability(valid: DataFrame, spec: SliceSpec | None = None) -> DataFrame:
    """Per component: faults, outages, downtime, mean time to repair and between
    failures, and availability within the time that its client was observed.

    A fault lasts ``duration_min`` from ``start_ts``, to the microsecond."""
    start = F.unix_micros("start_ts")
    faults = valid.select(*GROUP, start.alias("start_us"), (start + F.round(F.col("duration_min") * US_PER_MIN).cast("long")).alias("end_us"))
    cold, hot = split_hot(faults, GROUP, (spec or SliceSpec()).derive(min_width_us=1))
    earlier = Window.partitionBy(*GROUP).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    reach = hot.groupBy(*GROUP, SLICE).agg(F.max("end_us").alias("_end")).select(*GROUP, SLICE, F.max("_end").over(earlier).alias("_reach"))
    rows = cold.withColumns({SLICE: F.lit(0).cast("long"), "_reach": F.lit(None).cast("long")}).unionByName(
        hot.drop("_t0", "_width").join(reach, [*GROUP, SLICE], "left"))
    before = Window.partitionBy(*GROUP, SLICE).orderBy("start_us", "end_us").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_reach", F.greatest("_reach", F.max("end_us").over(before)))  # null for the first fault
    down = F.greatest(F.col("end_us") - F.greatest("start_us", "_reach"), F.lit(0))
    sums = rows.groupBy(*GROUP).agg(
        F.count("*").alias("n_faults"), F.count_if(F.col("_reach").isNull() | (F.col("start_us") > F.col("_reach"))).alias("n_outages"),
        F.sum(down).alias("_down"))
    observed = faults.groupBy("client_id").agg((F.max("end_us") - F.min("start_us")).alias("_observed"))
    n, down_us, seen_us = F.col("n_outages"), F.col("_down"), F.col("_observed")
    return join_small(sums, observed, ["client_id"]).select(
        *GROUP, "n_faults", "n_outages", (down_us / US_PER_MIN).alias("downtime_min"), (down_us / US_PER_MIN / n).alias("mttr_min"),
        ((seen_us - down_us) / US_PER_HOUR / n).alias("mtbf_hours"), (1 - down_us / seen_us).alias("availability"))
