"""Current-state view of the fault log.

The collector may deliver an event several times: exact re-deliveries and later
corrections share ``event_id``.  The current version of an event is the row
with the greatest ``ingest_ts`` (rows equal in (event_id, ingest_ts) are
identical).  We express it as a ``max_by`` aggregate so Spark combines
map-side before the shuffle on ``event_id``; an event id has a handful of
versions at most, so this key never skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "client_id", "component_id", "panel", "start_ts", "end_ts",
                 "duration_min", "log_text", "ingest_ts"]


def current_events(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: its latest delivered version, values unchanged.

    ``columns`` limits the carried columns to what the caller needs, so the
    Parquet scan reads only those (the aggregate's struct argument would
    otherwise keep every column alive, long texts included)."""
    keep = raw.columns if columns is None else [c for c in raw.columns if c in set(columns) | {"ingest_ts"}]
    payload = [c for c in keep if c != "event_id"]
    latest = F.max_by(F.struct(*payload), F.col("ingest_ts")).alias("v")
    return raw.groupBy("event_id").agg(latest).select("event_id", "v.*")


def kept_events(current: DataFrame) -> DataFrame:
    """Current events that can be placed: component and start are known."""
    return current.where(F.col("component_id").isNotNull() & F.col("start_ts").isNotNull())


def valid_events(current: DataFrame) -> DataFrame:
    """Kept events with a positive duration: the rows history features use."""
    return kept_events(current).where(F.col("duration_min") > 0)


def with_start_us(df: DataFrame) -> DataFrame:
    return df.withColumn("start_us", F.unix_micros("start_ts"))
