"""Settings of the tree ensembles, and their importances ranked."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 300
    max_depth: int = 20
    min_instances_per_node: int = 3
    feature_subset: str = "sqrt"
    seed: int = 42
    max_bins: int = 32


FAILURE_FOREST = ForestParams()
WEAR_FOREST = ForestParams(num_trees=300, max_depth=10, min_instances_per_node=2)


@dataclass(frozen=True)
class BoostingParams:
    max_iter: int = 500
    max_depth: int = 6
    step_size: float = 0.04
    subsampling_rate: float = 0.8
    feature_share: float = 0.8
    min_instances_per_node: int = 3
    l1: float = 0.0
    l2: float = 1.0
    seed: int = 42


def rank_importances(table: DataFrame, key: str) -> DataFrame:
    """Features of each model (``key``) with their share of its top one and their
    rank; a model without splits has shares of 0."""
    model = Window.partitionBy(key)  # a row per feature
    top = F.max("importance").over(model)
    return table.select(
        key, "feature", "importance", F.when(top > 0, F.col("importance") / top).otherwise(0.0).alias("share_of_max"),
        F.row_number().over(model.orderBy(F.col("importance").desc(), "feature")).cast("int").alias("rank"))
