"""Evaluation metrics as aggregates (no driver-side loops).

ROC-AUC uses the rank-sum form with ties counting one half; average precision
sums (recall step) x precision over distinct score values in descending
order.  Both first collapse rows to one row per (group, distinct score) with
positive/negative counts (map-side combined), then take running totals over
that collapsed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.operators.slicing import SliceSpec, running_totals


def binary_metrics(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
                   spec: SliceSpec | None = None) -> DataFrame:
    """Per group: n_test, positive_rate, roc_auc (null with one class) and
    average_precision (null without positives).

    Running totals over distinct scores come from :func:`running_totals`, so
    a group with many distinct scores is split by score range instead of
    being sorted in one task."""
    grouped = scored.groupBy(*by, score).agg(
        F.sum(F.col(label)).cast("long").alias("_pos"),
        F.sum(1 - F.col(label)).cast("long").alias("_neg")).checkpoint()  # read three times
    totals = grouped.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    g = running_totals(grouped, by, score, ["_pos", "_neg"], spec).join(totals, by, "left")
    neg_below = F.col("_cum__neg") - F.col("_neg")
    pos_above = F.col("_P") - (F.col("_cum__pos") - F.col("_pos"))
    all_above = (F.col("_P") + F.col("_N")) - (F.col("_cum__pos") + F.col("_cum__neg") - F.col("_pos") - F.col("_neg"))
    agg = g.groupBy(*by).agg(
        F.first("_P").alias("_P"), F.first("_N").alias("_N"),
        F.sum(F.col("_pos") * neg_below + 0.5 * F.col("_pos") * F.col("_neg")).alias("_auc_num"),
        F.sum(F.col("_pos") * pos_above / all_above).alias("_ap_num"))
    n = F.col("_P") + F.col("_N")
    return agg.select(
        *by,
        n.cast("long").alias("n_test"),
        (F.col("_P") / n).alias("positive_rate"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc_num") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_ap_num") / F.col("_P")).alias("average_precision"))


def regression_metrics(pred: DataFrame, by: list[str], y: str = "vb", yhat: str = "vb_pred") -> DataFrame:
    """RMSE, MAE and R2 per group in one aggregate."""
    err = F.col(yhat) - F.col(y)
    agg = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.sum(F.col(y) * F.col(y)) - F.sum(F.col(y)) * F.sum(F.col(y)) / F.count(F.lit(1))).alias("_sst"))
    return agg.withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))).drop("_sse", "_sst")
