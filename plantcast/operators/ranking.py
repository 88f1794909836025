"""Component rankings and the report tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.scalars import risk_level
from plantcast.operators.joins import join_small
from plantcast.operators.topk import top_k_per_group

RANKING_COLUMNS = ["client_id", "component_id", "panel", "failure_prob", "uncertainty", "risk_level",
                   "confidence", "model_tier", "n_events"]


def heuristic_ranking(kept: DataFrame) -> DataFrame:
    """Frequency ranking: a component's share of the client's busiest one.

    One aggregate per (client, component) with map-side combine; the client
    maximum is a second aggregate over that result joined back (clients are a
    small dimension), never a window over a whole client.
    """
    order_key = F.struct(F.unix_micros("start_ts"), F.col("event_id"))
    per_comp = kept.groupBy("client_id", "component_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min_by("panel", order_key).alias("panel"))
    top = per_comp.groupBy("client_id").agg(F.max("n_events").alias("_n_max"))
    out = join_small(per_comp, top, ["client_id"], "left")
    prob = F.bround(F.col("n_events") / F.col("_n_max"), 4)
    return (out.withColumn("failure_prob", prob)
            .withColumn("uncertainty", F.lit(0.5))
            .withColumn("risk_level", risk_level(F.col("failure_prob")))
            .withColumn("confidence", F.lit("LOW"))
            .withColumn("model_tier", F.lit("HEURISTIC"))
            .select(*RANKING_COLUMNS))


def panel_summary(ranking: DataFrame) -> DataFrame:
    """Per (client, panel): ranked components, mean score, high-risk count."""
    return (ranking.groupBy("client_id", "panel")
            .agg(F.count(F.lit(1)).alias("n_components"),
                 F.avg("failure_prob").alias("mean_prob"),
                 F.count_if(F.col("risk_level") == "HIGH").alias("n_high"))
            .orderBy(F.col("mean_prob").desc(), F.col("panel").asc_nulls_first()))


def top_n(ranking: DataFrame, n: int = 20) -> DataFrame:
    """The N highest-scoring components of each client, ranked 1..N."""
    order = [F.col("failure_prob").desc(), F.col("component_id").asc()]
    top = top_k_per_group(ranking, ["client_id"], order, n, salt_col="component_id")
    return top.select("client_id", "rank", "component_id", "panel", "failure_prob", "risk_level",
                      "confidence", "model_tier", "n_events")


def compare_rankings(a: DataFrame, b: DataFrame, n: int = 20) -> DataFrame:
    """Full outer match of two rankings; first N per client by A's score
    (nulls last), then component id."""
    left = a.select("client_id", "component_id", F.col("failure_prob").alias("prob_a"), F.col("risk_level").alias("risk_a"))
    right = b.select("client_id", "component_id", F.col("failure_prob").alias("prob_b"), F.col("risk_level").alias("risk_b"))
    both = left.join(right, ["client_id", "component_id"], "full_outer")
    order = [F.col("prob_a").desc_nulls_last(), F.col("component_id").asc()]
    top = top_k_per_group(both, ["client_id"], order, n, salt_col="component_id")
    return top.select("client_id", "rank", "component_id", "prob_a", "risk_a", "prob_b", "risk_b")


def compare_summary(a: DataFrame, b: DataFrame) -> DataFrame:
    """Alert volume of two rankings per client, with a verdict."""
    def counts(r: DataFrame, suffix: str) -> DataFrame:
        return r.groupBy("client_id").agg(
            F.count_if(F.col("risk_level") == "HIGH").alias(f"n_high_{suffix}"),
            F.count_if(F.col("confidence") == "LOW").alias(f"n_low_conf_{suffix}"))
    both = counts(a, "a").join(counts(b, "b"), "client_id", "full_outer")
    both = both.fillna(0, subset=["n_high_a", "n_high_b", "n_low_conf_a", "n_low_conf_b"])
    verdict = F.when(F.col("n_high_b") < 0.5 * F.col("n_high_a"), "B_FEWER_ALERTS").otherwise("SIMILAR")
    return both.withColumn("verdict", verdict).select(
        "client_id", "n_high_a", "n_high_b", "n_low_conf_a", "n_low_conf_b", "verdict")


def executive_summary(ranking: DataFrame, auc: DataFrame) -> DataFrame:
    """Per client: components at each risk level, and the quality band of the
    model's ROC-AUC (``auc``: client_id, roc_auc)."""
    counts = ranking.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.count_if(F.col("risk_level") == "HIGH").alias("n_high"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("n_medium"),
        F.count_if(F.col("risk_level") == "LOW").alias("n_low"))
    out = counts.join(auc, "client_id", "left")
    band = (F.when(F.col("roc_auc").isNull(), F.lit(None).cast("string")).when(F.col("roc_auc") >= 0.80, "good")
            .when(F.col("roc_auc") >= 0.65, "fair").otherwise("low"))
    return out.withColumn("auc_band", band)


def recommendations(ranking: DataFrame, auc: DataFrame) -> DataFrame:
    """Per client: five most urgent high-risk components, low-confidence count,
    weak-model flag."""
    high = ranking.where(F.col("risk_level") == "HIGH")
    top = top_k_per_group(high, ["client_id"], [F.col("failure_prob").desc(), F.col("component_id")], 5,
                          salt_col="component_id")
    lists = top.groupBy("client_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "component_id"))), lambda s: s["component_id"])
        .alias("top_high"))
    counts = ranking.groupBy("client_id").agg(F.count_if(F.col("confidence") == "LOW").alias("n_low_confidence"))
    out = counts.join(lists, "client_id", "left").join(auc, "client_id", "left")
    return out.select("client_id",
                      F.coalesce(F.col("top_high"), F.array().cast("array<string>")).alias("top_high"),
                      "n_low_confidence", (F.col("roc_auc") < 0.65).alias("weak_model"))
