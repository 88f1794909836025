"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we ship to every executor after an explicit row count.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1).
    Use on cheap inputs (a dimension file), not on aggregates of big tables:
    the count would compute the aggregate once more."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a small side (per-client or per-group parameters, vocabularies).

    No hint is given: with adaptive execution the small side's stage runs
    first and the join becomes a broadcast only when its measured size is
    under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it
    stays a shuffled join whose skewed partitions adaptive execution splits.
    The size check therefore costs no extra job.
    """
    return big.join(small, on, how)


def attach_params(df: DataFrame, params: DataFrame, how: str = "left") -> DataFrame:
    """Attach the columns of a one-row parameter DataFrame (an aggregate) to
    every row: a broadcast equi-join on a constant key, bounded by one row."""
    left = df.withColumn("_param_key", F.lit(1))
    right = params.withColumn("_param_key", F.lit(1))
    return left.join(F.broadcast(right), "_param_key", how).drop("_param_key")
