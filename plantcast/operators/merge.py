"""Upsert of arriving fault rows into a persistent current-state table.

The table is stored as numbered snapshot folders plus a ``_CURRENT`` pointer
written last (atomic rename), so a reader never sees a half-written merge and
a crashed merge leaves the previous snapshot current.  Merging keeps, per
event_id, the version with the greatest ``ingest_ts``; merging a batch twice,
or batches in any order, yields the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantcast.operators.current import EVENT_COLUMNS, current_events


class EventTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _pointer(self) -> str:
        return os.path.join(self.root, "_CURRENT")

    def read(self) -> DataFrame | None:
        if not os.path.exists(self._pointer()):
            return None
        with open(self._pointer()) as fh:
            return self.spark.read.parquet(os.path.join(self.root, fh.read().strip()))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert ``batch`` and return the new current table."""
        current = self.read()
        rows = batch.select(*EVENT_COLUMNS)
        if current is not None:
            rows = current.select(*EVENT_COLUMNS).unionByName(rows)
        merged = current_events(rows).select(*EVENT_COLUMNS)
        os.makedirs(self.root, exist_ok=True)
        n = len([d for d in os.listdir(self.root) if d.startswith("snapshot=")])
        name = f"snapshot={n:06d}"
        merged.repartition("event_id").write.mode("errorifexists").parquet(os.path.join(self.root, name))
        tmp = self._pointer() + ".tmp"
        with open(tmp, "w") as fh:
            fh.write(name)
        os.replace(tmp, self._pointer())
        return self.read()
