"""Fault comments as numbers: principal components of text vectors.

Plants write the same few comments over and over, so all work is done once for
each distinct normalized text.  Means and covariances weigh a text by the training
events that carry it; the components are those of the repeated rows.

An encoder turns texts into sparse vectors and can be replaced.  It has a ``width``
and two methods: ``fit(texts, group)`` returns a table with a row per group, and
``encode(texts, model, group)`` adds ``dims`` (array<int>) and ``values``
(array<double>).  ``texts`` has ``log_text_norm`` and ``n_train``, the number of
training events with that text; texts with 0 must not change the fit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.text import normalize_text
from plantcast.jobs.common import cutoff_lit
from plantcast.operators.current import current_events, kept_events
from plantcast.operators.joins import join_small

MAX_COMPONENTS = 15
TEXT_FEATURES = [f"emb_{i}" for i in range(MAX_COMPONENTS)]
HELD_GROUPS = 32  # covariances that a task adds up at the same time


def normalized(log_text: str = "log_text") -> Column:
    return normalize_text(F.coalesce(F.col(log_text), F.lit(""))).alias("log_text_norm")


@dataclass(frozen=True)
class TfidfEncoder:
    """Words hashed to ``width`` places, weighted by how rare they are in training."""

    width: int = 256

    def _places(self) -> Column:
        words = F.filter(F.split(F.lower("log_text_norm"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(self.width)).cast("int"))

    def fit(self, texts: DataFrame, group: list[str]) -> DataFrame:
        seen = texts.where(F.col("n_train") > 0)
        total = seen.groupBy(*group).agg(F.sum("n_train").alias("n"))
        holding = seen.select(*group, "n_train", F.explode(F.array_distinct(self._places())).alias("place"))
        holding = holding.groupBy(*group, "place").agg(F.sum("n_train").alias("n_with"))
        found = holding.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("place", "n_with"))).alias("n_with"))
        rarity = lambda i: F.coalesce(F.log((F.col("n") + 1) / (F.col("n_with")[i] + 1)), F.lit(0.0))
        return total.join(found, group, "left").select(*group, F.transform(F.sequence(F.lit(0), F.lit(self.width - 1)), rarity).alias("idf"))

    def encode(self, texts: DataFrame, model: DataFrame, group: list[str]) -> DataFrame:
        out = join_small(texts.withColumn("_places", self._places()), model, group, "inner")
        out = out.withColumn("dims", F.array_sort(F.array_distinct("_places")))
        value = lambda d: F.size(F.filter("_places", lambda p: p == d)) * F.get("idf", d)
        return out.withColumn("values", F.transform("dims", value)).drop("_places", "idf")


def principal_components(vectors: DataFrame, group: list[str], width: int, k: int = MAX_COMPONENTS) -> DataFrame:
    """A row per group: ``weights`` (for each place, its share in each of the ``k``
    components) and ``center``, what the mean vector scores.

    Vectors count ``n_train`` times.  Components without variance are 0; of the
    two directions of a component, the one whose largest weight is positive counts."""
    kinds = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in group)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}

        def entries() -> pd.DataFrame:
            parts = []
            for key, total in held.items():
                i, j = np.nonzero(np.triu(total))
                parts.append(pd.DataFrame({**dict(zip(group, key)), "i": i, "j": j, "v": total[i, j]}))
            held.clear()
            return pd.concat(parts)

        for batch in batches:
            for key, part in batch.groupby(group, dropna=False):
                X = np.zeros((len(part), width + 1))
                X[:, 0] = 1.0  # so that counts and sums are entries too
                rows = np.repeat(np.arange(len(part)), part["dims"].map(len))
                X[rows, np.concatenate(part["dims"].to_list()).astype(int) + 1] = np.concatenate(part["values"].to_list())
                held[key] = held.get(key, 0.0) + (X * part["n_train"].to_numpy()[:, None]).T @ X
                if len(held) >= HELD_GROUPS:
                    yield entries()
        if held:
            yield entries()

    def directions(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((width + 1, width + 1))
        total[pdf["i"], pdf["j"]] = pdf["v"]
        total[pdf["j"], pdf["i"]] = pdf["v"]
        mean = total[0, 1:] / total[0, 0]
        variance, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
        weights = np.zeros((width, k))
        for c, at in enumerate(np.argsort(-variance)[:k]):
            if variance[at] > 1e-9:
                weights[:, c] = axes[:, at] * np.sign(axes[np.argmax(np.abs(axes[:, at])), at])
        return pdf[group].head(1).assign(weights=[weights.tolist()], center=[(mean @ weights).tolist()])

    seen = vectors.where(F.col("n_train") > 0).select(*group, "n_train", "dims", "values")
    sums = seen.mapInPandas(moments, f"{kinds}i int, j int, v double").groupBy(*group, "i", "j").agg(F.sum("v").alias("v"))
    return sums.groupBy(*group).applyInPandas(directions, f"{kinds}weights array<array<double>>, center array<double>")


def _projected(vectors: DataFrame, components: DataFrame, group: list[str], k: int) -> DataFrame:
    """Texts with ``embedding``, rounded so that the order of sums does not show."""
    both = F.arrays_zip("dims", "values")
    score = lambda c: F.round(F.aggregate(both, F.lit(0.0), lambda acc, x: acc + x["values"] * F.get(F.get("weights", x["dims"]), F.lit(c)))
                              - F.get("center", F.lit(c)), 9)
    out = join_small(vectors, components, group, "inner")
    return out.withColumn("embedding", F.array(*[score(c) for c in range(k)])).drop("dims", "values", "weights", "center")


def fit_text_model(texts: DataFrame, group: list[str], store: str, encoder=TfidfEncoder()) -> None:
    """Fit encoder and components per group on the training events of ``texts``
    (``log_text_norm``, ``n_train``) and save both in ``store``."""
    spark = texts.sparkSession
    encoder.fit(texts, group).write.parquet(os.path.join(store, "text_encoder"))
    vectors = encoder.encode(texts, spark.read.parquet(os.path.join(store, "text_encoder")), group)
    principal_components(vectors, group, encoder.width).write.parquet(os.path.join(store, "text_components"))


def embed(texts: DataFrame, group: list[str], store: str, encoder=TfidfEncoder()) -> DataFrame:
    """Distinct texts with their ``embedding``, by the saved encoder and components.
    Texts of groups that had no training events are left out."""
    spark = texts.sparkSession
    vectors = encoder.encode(texts, spark.read.parquet(os.path.join(store, "text_encoder")), group)
    return _projected(vectors, spark.read.parquet(os.path.join(store, "text_components")), group, MAX_COMPONENTS)


def with_text_features(events: DataFrame, group: list[str], store: str, encoder=TfidfEncoder()) -> DataFrame:
    """Events that have ``log_text_norm``, with emb_0 to emb_14; 0 where no model is saved."""
    found = embed(events.select(*group, "log_text_norm").distinct(), group, store, encoder)
    out = join_small(events, found, [*group, "log_text_norm"], "left")
    return out.withColumns({name: F.coalesce(F.get("embedding", F.lit(i)), F.lit(0.0)) for i, name in enumerate(TEXT_FEATURES)}).drop("embedding")


def embed_texts(spark: SparkSession, raw: DataFrame, store: str, encoder=TfidfEncoder(), cutoff: Column | None = None) -> DataFrame:
    """(log_text_norm, n_events, embedding) per distinct normalized text of all
    plants; encoder and components are fitted on events before ``cutoff``."""
    before = F.col("start_ts") < (cutoff if cutoff is not None else cutoff_lit())
    events = kept_events(current_events(raw)).select(normalized(), before.alias("_train"))
    texts = events.groupBy("log_text_norm").agg(F.count("*").alias("n_events"), F.count_if("_train").alias("n_train"))
    texts = texts.withColumn("_all", F.lit(0)).checkpoint()
    fit_text_model(texts, ["_all"], store, encoder)
    return embed(texts, ["_all"], store, encoder).select("log_text_norm", "n_events", "embedding")
