"""Replay the failure run at past dates, to see what its alerts would have caught."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.models import events as EM
from plantcast.operators.current import current_events, kept_events
from plantcast.operators.joins import join_small


def known_at(raw: DataFrame, date) -> DataFrame:
    """Latest versions of the events that had started and arrived before ``date``."""
    return current_events(raw.where(F.col("ingest_ts") < date)).where(F.col("start_ts") < date)


def replay(spark: SparkSession, raw: DataFrame, catalog: DataFrame, store: str, dates: list[dt.datetime],
           cfg: EM.EventModelConfig = EM.EventModelConfig()) -> DataFrame:
    """Per client and date: ranked components, those with a critical fault in the
    label's horizon from that date on, high-risk alerts, and alerts that were right.

    Each run sees only what was known at its date; the faults that followed are
    taken from the whole log.  A client without events before a date has no row."""
    truth = kept_events(current_events(raw)).select("client_id", "component_id", "start_ts", "duration_min")

    def at_date(date: dt.datetime) -> DataFrame:
        at = F.lit(date.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        name = date.strftime("%Y%m%d")
        run = EM.run(spark, known_at(raw, at), catalog, os.path.join(store, name), name, cfg)
        limits = run.plan.select("client_id", "threshold")
        soon = truth.where((F.col("start_ts") >= at) & (F.col("start_ts") < at + F.expr(f"INTERVAL {cfg.horizon_days * 24} HOURS")))
        failed = join_small(soon, limits, ["client_id"], "inner").where("duration_min >= threshold").select(
            "client_id", "component_id", F.lit(True).alias("failed")).distinct()
        alert = F.col("risk_level") == "HIGH"
        counts = run.ranking.join(failed, ["client_id", "component_id"], "left").groupBy("client_id").agg(
            F.count("*").alias("n_components"), F.count("failed").alias("n_failed"),
            F.count_if(alert).alias("n_alerts"), F.count_if(alert & F.col("failed").isNotNull()).alias("n_hits"))
        return join_small(counts, limits, ["client_id"]).select(
            "client_id", at.alias("cutoff"), "threshold", "n_components", "n_failed", "n_alerts", "n_hits",
            F.try_divide("n_hits", "n_alerts").alias("precision"), F.try_divide("n_hits", "n_failed").alias("recall"))

    with ThreadPoolExecutor(max_workers=max(1, len(dates))) as pool:
        return reduce(DataFrame.unionByName, pool.map(at_date, dates))
