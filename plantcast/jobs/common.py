"""Shared inputs of the event jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.operators.current import current_events, kept_events, valid_events
from plantcast.session import ensure_utc
from plantcast.sources.tables import read_table

# Training cut-off used by encoders and priors when no split is given.
DEFAULT_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def cutoff_lit(cutoff: dt.datetime = DEFAULT_CUTOFF):
    return F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "fault_events")


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fault_catalog")


# Columns the event jobs need most: enough for history, encoders and rankings.
CORE = ["client_id", "component_id", "panel", "start_ts", "duration_min", "log_text"]


def current(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return current_events(raw_events(spark, base), columns)


def kept(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    need = None if columns is None else sorted(set(columns) | {"component_id", "start_ts"})
    return kept_events(current(spark, base, need))


def valid(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    need = None if columns is None else sorted(set(columns) | {"component_id", "start_ts", "duration_min"})
    return valid_events(current(spark, base, need))


# DuckDB building blocks of the SQL statements that restate the jobs (tables registered as views).
SQL_CURRENT = """cur AS (
  SELECT event_id, client_id, component_id, panel, start_ts, end_ts, duration_min, log_text, ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts DESC) AS rn_ FROM fault_events)
  WHERE rn_ = 1)"""
SQL_KEPT = "kept AS (SELECT * FROM cur WHERE component_id IS NOT NULL AND start_ts IS NOT NULL)"
SQL_VALID = "val AS (SELECT *, epoch_us(start_ts) AS t FROM kept WHERE duration_min > 0)"
SQL_CATALOG = "cat AS (SELECT log_text, min(category) AS category FROM fault_catalog GROUP BY log_text)"
SQL_CUTOFF = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"


def with_sql(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
