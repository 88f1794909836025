"""Jobs over raw export files and input routing: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantcast.session import ensure_utc, ship_package
from plantcast.sources import exports
from plantcast.sources.tables import read_table


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "log_exports")


def export_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """Format, delimiter, event-role columns and validity of every export."""
    return exports.schema_inference(log_lines(spark, base))


def export_canonical_events(spark: SparkSession, base: str) -> DataFrame:
    """Canonical event rows parsed from every valid export."""
    events, _report = exports.canonical_events(log_lines(spark, base))
    return events


def export_parse_report(spark: SparkSession, base: str) -> DataFrame:
    """Per export: status, missing roles, malformed lines, rows without start."""
    _events, report = exports.canonical_events(log_lines(spark, base))
    return report


def export_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines and records that did not become events, with the reason, so that
    they can be mended and loaded again."""
    return exports.rejected_lines(log_lines(spark, base))


def json_export_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One flat row per record of every JSON export."""
    ship_package(spark)
    return exports.flatten_json_exports(log_lines(spark, base))


def source_routing(spark: SparkSession, base: str) -> DataFrame:
    """Analysis domain of every input table and export file."""
    ensure_utc(spark)
    tables = {name: read_table(spark, base, name)
              for name in ["fault_events", "cut_signals", "wear_feature_sets", "wear_readings"]}
    return exports.route_tables(spark, tables, log_lines(spark, base))
