"""How far the inputs of a model have moved since it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.operators.joins import join_small
from plantcast.operators.slicing import SliceSpec, running_totals

KEY = ["client_id", "feature"]


def feature_drift(rows: DataFrame, features: list[str], spec: SliceSpec | None = None) -> DataFrame:
    """Per client and feature, the rows whose ``split`` is train against the others.

    ``distance`` is the largest difference between the two distribution functions,
    ``outside_range`` the share of newer rows beyond all training values; both on
    values rounded to 9 decimals.  Rows are counted by value first, so only distinct
    values are put in order.  Clients without rows on both sides are left out."""
    is_train = F.col("split") == "train"
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = rows.select("client_id", is_train.alias("_train"), F.inline(values))
    new = ~F.col("_train")
    counted = long.groupBy(*KEY, F.round("x", 9).alias("value")).agg(
        F.count_if("_train").alias("train"), F.count_if(new).alias("new"),
        F.sum(F.when(F.col("_train"), F.col("x"))).alias("sum_train"), F.sum(F.when(new, F.col("x"))).alias("sum_new")).checkpoint()
    totals = counted.groupBy(*KEY).agg(F.sum("train").alias("n_train"), F.sum("new").alias("n_new"), F.sum("sum_train").alias("sum_train"),
                                       F.sum("sum_new").alias("sum_new")).where("n_train > 0 AND n_new > 0")
    upto = join_small(running_totals(counted.drop("sum_train", "sum_new"), KEY, "value", ["train", "new"], spec), totals, KEY, "inner")
    gap = F.abs(F.col("_cum_train") / F.col("n_train") - F.col("_cum_new") / F.col("n_new"))
    below, above = F.col("_cum_train") == 0, F.col("_cum_train") - F.col("train") == F.col("n_train")
    found = upto.groupBy(*KEY).agg(F.max(gap).alias("distance"), F.sum(F.when(below | above, F.col("new")).otherwise(0)).alias("_outside"))
    return totals.join(found, KEY).select(
        *KEY, "n_train", "n_new", (F.col("sum_train") / F.col("n_train")).alias("mean_train"), (F.col("sum_new") / F.col("n_new")).alias("mean_new"),
        "distance", (F.col("_outside") / F.col("n_new")).alias("outside_range"))
