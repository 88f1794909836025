"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_col: str,
                    rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order`` and number them.

    Phase 1 ranks inside (group, salt) sub-groups and keeps k rows each; phase 2
    ranks the at most ``k * salt_buckets`` survivors of every group.  A group
    with a third of all rows is therefore spread over ``salt_buckets`` tasks.
    ``order`` must be a total order (end it with a unique key) so that the
    result is deterministic.  ``salt_col`` is a column of the row (not a random
    number) so that a recomputed task puts every row in the same sub-group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
