"""Exact quantiles without holding a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here values are counted first, which is combined before the
shuffle, and running totals over the distinct values, split where a group has
very many, tell which of them hold the wanted ranks.  Linear interpolation
between the order statistics around (n - 1) q gives the same value as
``percentile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.operators.joins import join_small
from plantcast.operators.slicing import SliceSpec, running_totals


def exact_percentiles(df: DataFrame, by: list[str], value: str, qs: list[float], prefix: str = "p", spec: SliceSpec | None = None) -> DataFrame:
    """(by..., n, p0, p1, ...): exact interpolated quantiles of non-null
    ``value`` per group, for each q in ``qs``."""
    x = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    counts = x.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c")).checkpoint()  # read three times
    placed = join_small(running_totals(counts, by, "_x", ["_c"], spec), counts.groupBy(*by).agg(F.sum("_c").alias("_n")), by)
    first, last = F.col("_cum__c") - F.col("_c"), F.col("_cum__c") - 1
    found = []
    for i, q in enumerate(qs):
        rank = (F.col("_n") - 1) * F.lit(float(q))
        for side, at in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            found.append(F.max(F.when((first <= at) & (at <= last), F.col("_x"))).alias(f"_{side}{i}"))
    ranks = placed.groupBy(*by).agg(F.first("_n").cast("long").alias("n"), *found)

    def between(i: int, q: float):
        rank = (F.col("n") - 1) * F.lit(float(q))
        return F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (rank - F.floor(rank))

    return ranks.select(*by, "n", *[between(i, q).alias(f"{prefix}{i}") for i, q in enumerate(qs)])
