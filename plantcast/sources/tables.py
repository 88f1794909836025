"""Parquet table access.

Every job reads its inputs through :func:`read_table` so that Catalyst sees a
plain Parquet scan: projections and filters applied later are pushed into the
scan (``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
