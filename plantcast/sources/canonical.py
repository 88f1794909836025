"""Reading event sources of any shape and mapping them to canonical columns.

A source is a Spark DataFrame, or a path to a CSV/TXT (delimiter sniffed from
the first lines), JSON (a record list, or an object whose data/records/rows/
items field holds it) or Parquet file.  Column roles are inferred from the
column names with the same ordered hints as the export parser; a caller's
``column_map`` overrides any role.  The schema decisions look at column names
only (driver-side, metadata); every row-level step is a column expression.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.sources.exports import (
    DELIMITERS, MANDATORY_ROLES, ROLES, TIMESTAMP_FORMATS, WRAPPER_KEYS, assign_roles, split_fields, unquote,
)

CANONICAL = {"start": "start_ts", "end": "end_ts", "component": "component_id", "text": "log_text",
             "panel": "panel", "duration": "duration_min"}
DEFAULT_PANEL = "UNKNOWN"
DEFAULT_TEXT = ""
SNIFF_LINES = 20


@dataclass
class Canonical:
    df: DataFrame | None
    roles: dict[str, str | None]
    warnings: list[str] = field(default_factory=list)

    @property
    def valid(self) -> bool:
        return self.df is not None


def sniff_delimiter(lines: list[str]) -> str:
    """The delimiter giving the most fields on the header line, ties in
    order , ; TAB |; comma when nothing splits."""
    header = next((line for line in lines if line.strip()), "")
    counts = [(len(header.split(d)), -i, d) for i, d in enumerate(DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 1 else ","


def read_source(spark: SparkSession, source, fmt: str | None = None) -> tuple[DataFrame, list[str]]:
    """Load a DataFrame or a file path; returns (df, warnings)."""
    warnings: list[str] = []
    if isinstance(source, DataFrame):
        return source, warnings
    path = str(source)
    suffix = (fmt or os.path.splitext(path)[1].lstrip(".")).lower()
    if suffix in ("parquet", "pq"):
        return spark.read.parquet(path), warnings
    if suffix == "json":
        raw = spark.read.option("multiLine", True).json(path)
        for key in WRAPPER_KEYS:
            if key in raw.columns and isinstance(raw.schema[key].dataType, T.ArrayType):
                raw = raw.select(F.explode(key).alias("_r")).select("_r.*")
                break
        return flattened(raw), warnings
    if suffix not in ("csv", "txt"):
        warnings.append(f"unknown file type '{suffix}', read as delimited text")
    names, rows = _delimited(spark, path)
    fields = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)]
    return rows.where(F.size("fields") == len(names)).select(*fields), warnings


def _delimited(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Column names of a text file or folder, and ``line`` and ``fields`` of all
    lines but headers and empty ones."""
    head = [r[0] for r in spark.read.text(path).limit(SNIFF_LINES).collect()]
    sep = sniff_delimiter(head)
    header = next((line for line in head if line.strip()), "")
    names = spark.read.option("header", True).option("sep", sep).csv(path).columns
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    lines = lines.where((F.trim("line") != "") & (F.col("line") != header))
    return names, lines.withColumn("fields", F.transform(split_fields(F.col("line"), F.lit(sep)), unquote))


def rejected_lines(spark: SparkSession, source) -> DataFrame | None:
    """(file_name, line, reason) of lines that :func:`read_source` leaves out of a
    delimited file; None for sources of other kinds."""
    if isinstance(source, DataFrame) or str(source).lower().endswith((".parquet", ".pq", ".json")):
        return None
    names, rows = _delimited(spark, str(source))
    return rows.where(F.size("fields") != len(names)).select("file_name", "line", F.lit("FIELD_COUNT").alias("reason"))


def flattened(df: DataFrame) -> DataFrame:
    """Fields of nested objects as columns with dotted names, at any depth."""
    def leaves(kind: T.StructType, column, prefix: str) -> list[Column]:
        out = []
        for f in kind:
            value, name = column(f.name), prefix + f.name
            if isinstance(f.dataType, T.StructType):
                out += leaves(f.dataType, value.getField, name + ".")
            else:
                out.append(value.alias(name))
        return out
    return df.select(*leaves(df.schema, named, ""))


def parse_timestamp(col: Column) -> Column:
    """Timestamps pass through; text parses with the accepted formats, else null."""
    text = F.regexp_replace(F.trim(col.cast("string")), "Z$", "")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in TIMESTAMP_FORMATS])


def infer_roles(columns: list[str], column_map: dict[str, str] | None = None) -> dict[str, str | None]:
    """Role -> source column name; ``column_map`` entries win."""
    found = assign_roles(columns)
    roles = {r: (columns[i] if i is not None else None) for r, i in found.items()}
    for role, col in (column_map or {}).items():
        role = role.removeprefix("col_")
        if role in roles and col in columns:
            taken = [r for r, c in roles.items() if c == col and r != role]
            for r in taken:
                roles[r] = None
            roles[role] = col
    return roles


def named(column: str) -> Column:
    """The column of that name, dots and all."""
    return F.col("`" + column.replace("`", "``") + "`")


def canonicalize(df: DataFrame, column_map: dict[str, str] | None = None, duration_unit: str = "minutes",
                 client_id: str | None = None) -> Canonical:
    """Rename to canonical columns, coerce timestamps and durations.

    Invalid (no component or start role): ``df`` is None and the warnings say
    which roles are missing.  Duration: an existing numeric duration column as
    is, a text one parsed (decimal comma accepted, bad values 0), both scaled
    by ``duration_unit``; else end - start in minutes; else 1.0 with a
    warning.  Missing panel and text columns become constants.
    """
    roles = infer_roles(df.columns, column_map)
    missing = [r for r in MANDATORY_ROLES if roles[r] is None]
    warnings = [f"unrecognized column '{c}'" for c in df.columns
                if c not in roles.values() and c not in ("event_id", "client_id", "ingest_ts")]
    if missing:
        return Canonical(None, roles, warnings + [f"missing mandatory role: {r}" for r in missing])
    def ts(name: str) -> Column:
        kind = df.schema[name].dataType
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return named(name).cast("timestamp")
        return parse_timestamp(named(name))
    start = ts(roles["start"])
    end = ts(roles["end"]) if roles["end"] else F.lit(None).cast("timestamp")
    scale = {"minutes": 1.0, "seconds": 1 / 60.0, "hours": 60.0}[duration_unit]
    if roles["duration"] and isinstance(df.schema[roles["duration"]].dataType, T.NumericType):
        duration = named(roles["duration"]).cast("double") * scale
    elif roles["duration"]:
        text = F.regexp_replace(named(roles["duration"]).cast("string"), ",", ".")
        duration = F.coalesce(text.try_cast("double"), F.lit(0.0)) * scale
    elif roles["end"]:
        duration = (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0
    else:
        duration = F.lit(1.0)
        warnings.append("no duration or end column: every event counts 1 minute")
    cols = {
        "event_id": F.col("event_id") if "event_id" in df.columns else F.xxhash64(*map(named, df.columns)),
        "client_id": F.col("client_id") if "client_id" in df.columns else F.lit(client_id),
        "component_id": named(roles["component"]).cast("string"),
        "panel": named(roles["panel"]).cast("string") if roles["panel"] else F.lit(DEFAULT_PANEL),
        "start_ts": start, "end_ts": end, "duration_min": duration.cast("double"),
        "log_text": named(roles["text"]).cast("string") if roles["text"] else F.lit(DEFAULT_TEXT),
        # without arrival times every row is its only version
        "ingest_ts": F.col("ingest_ts") if "ingest_ts" in df.columns else F.lit("1970-01-01 00:00:00").cast("timestamp"),
    }
    out = df.select(*[c.alias(n) for n, c in cols.items()])
    return Canonical(out, roles, warnings)
