"""One table for results of both domains: failing components and worn tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = {2: ("HIGH", "FAIL"), 1: ("MEDIUM", "ALERT"), 0: ("LOW", "OK")}


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in its group, by ``order``.

    Rows are range-partitioned by group and order and numbered inside each
    partition; the rows of a group in earlier partitions are added from a table
    of counts.  A group with most of the rows is thus spread over many tasks.
    The columns of ``group`` must not be null."""
    dealt = df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return dealt.withColumn(name, inside).join(before, [*group, "_part"]).withColumn(
        name, (F.col(name) + F.col("_before")).cast("long")).drop("_part", "_before")


def common_view(ranking: DataFrame, wear: DataFrame) -> DataFrame:
    """A component ranking and classified wear readings with the same columns,
    the worst of each client first."""
    events = ranking.select(
        F.lit("EVENTS").alias("domain"), "client_id", F.col("component_id").alias("entity"), F.col("panel").alias("group_value"),
        F.col("failure_prob").alias("metric"), F.col("risk_level").alias("status"), "confidence", F.lit(None).cast("int").alias("_cut"))
    passes = wear.select(
        F.lit("WEAR").alias("domain"), F.lit("default").alias("client_id"), F.col("experiment").alias("entity"),
        F.col("cut").cast("string").alias("group_value"), F.bround("vb", 5).alias("metric"), F.col("wear_status").alias("status"),
        F.lit(None).cast("string").alias("confidence"), F.col("cut").cast("int").alias("_cut"))
    severity = F.coalesce(*[F.when(F.col("status").isin(*names), level) for level, names in SEVERITIES.items()])
    placed = number_rows(events.unionByName(passes), ["domain", "client_id"], [F.col("metric").desc_nulls_last(), F.col("entity"), F.col("_cut")])
    return placed.select("domain", "client_id", "position", "entity", "group_value", "metric", "status", severity.alias("severity"), "confidence")
