"""What the meaning of fault comments adds to a plant's failure forest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.models import ensembles
from plantcast.models import events as EM
from plantcast.models import text

GROUP = ["client_id"]


def compare_text_features(spark: SparkSession, feats: DataFrame, store: str, cfg: EM.EventModelConfig, encoder=text.TfidfEncoder()) -> DataFrame:
    """Two rows per client, ``features`` without_text and with_text: held-out
    quality of its forest and the share of importance that falls on the text.

    ``feats`` has the features of each event, its ``split`` and ``log_text_norm``.
    The forest with text is saved beside its encoder and components."""
    is_train = F.col("split") == "train"
    texts = feats.groupBy(*GROUP, "log_text_norm").agg(F.count_if(is_train).alias("n_train"))
    with_text = os.path.join(store, "with_text")
    text.fit_text_model(texts, GROUP, with_text, encoder)
    path = os.path.join(with_text, "features")
    text.with_text_features(feats, GROUP, with_text, encoder).write.parquet(path)
    rows = spark.read.parquet(path)
    n_train = rows.where(is_train).groupBy(*GROUP).agg(F.count("*").alias("n_train"))
    out = []
    for name, features in (("without_text", EM.FEATURES), ("with_text", [*EM.FEATURES, *text.TEXT_FEATURES])):
        forests = EM.fit_global_models(spark, rows.where(is_train), os.path.join(store, name), cfg, features)
        quality = EM.evaluate(spark, rows.where(~is_train), forests, cfg, features=features)
        shares = ensembles.importances(forests, GROUP, features).groupBy(*GROUP).agg(
            F.sum(F.when(F.col("feature").isin(text.TEXT_FEATURES), F.col("importance")).otherwise(0.0)).alias("text_importance"))
        out.append(quality.join(n_train, GROUP).join(shares, GROUP).select(
            *GROUP, F.lit(name).alias("features"), F.lit(len(features)).alias("n_features"), "n_train", "n_test", "positive_rate",
            "roc_auc", "average_precision", "text_importance"))
    return out[0].unionByName(out[1])
