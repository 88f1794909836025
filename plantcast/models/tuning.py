"""Random search over forest settings with k-fold cross-validation.

Only clients whose plan asks for tuning and that have enough training rows of
both outcomes are searched.  All clients, settings and folds are fitted in one
job, the way the models themselves are: the rows of a large client are dealt into
blocks, every tree grows on one of them, and every block has trees.  Each held-out
row is then scored by the whole forest, whatever block its trees come from.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantcast.models import ensembles, trees
from plantcast.models import events as EM
from plantcast.models.events import FEATURES
from plantcast.models.forest import ForestParams
from plantcast.operators.joins import join_small
from plantcast.plans.event_plan import event_run_plan
from plantcast.session import ship_package

SEARCH_SPACE = {
    "num_trees": [20, 50, 100],
    "max_depth": [5, 10, 15, 20],
    "min_instances_per_node": [1, 3, 5, 10],
    "feature_subset": ["sqrt", "log2", "0.5"],
}
MIN_ROWS = 200
SEARCH_ROWS = 100_000    # the search goes through a block for every setting and fold


def draws(n: int = 10, seed: int = 42) -> list[tuple]:
    """Different settings from SEARCH_SPACE, in its order of names."""
    every = list(itertools.product(*SEARCH_SPACE.values()))
    return random.Random(seed).sample(every, min(n, len(every)))


def roc_auc(score: np.ndarray, label: np.ndarray) -> float:
    """Chance that a positive row scores higher than a negative one, ties half; nan without either."""
    ones = label.sum()
    if not 0 < ones < len(label):
        return float("nan")
    ranks = pd.Series(score).rank().to_numpy()
    return float((ranks[label == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(label) - ones)))


def trees_of_block(n_trees: int, blocks: int, block: int) -> int:
    """How many trees of a forest grow on a block: at least one."""
    share, more = divmod(max(n_trees, blocks), blocks)
    return int(share + (block < more))


def random_search(spark: SparkSession, feats: DataFrame, kept: DataFrame, n_draws: int = 10, folds: int = 3,
                  seed: int = 42, block_rows: int = SEARCH_ROWS) -> DataFrame:
    """(client_id, draw, num_trees, max_depth, min_instances_per_node,
    feature_subset, mean_auc, best) per searched client."""
    ship_package(spark)
    settings = draws(n_draws, seed)
    train = feats.where(F.col("split") == "train")
    sizes = train.groupBy("client_id").agg(F.count("*").alias("_n"), F.min("target").alias("_lo"), F.max("target").alias("_hi"))
    tuned = event_run_plan(kept).where("tune").select("client_id")
    blocks = F.ceil(F.col("_n") / block_rows)
    sizes = sizes.where((F.col("_n") >= MIN_ROWS) & (F.col("_lo") < F.col("_hi"))).join(tuned, "client_id").select(
        "client_id", blocks.alias("_blocks"), F.ceil(blocks / folds).alias("_chunks")).checkpoint()
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    fold = F.pmod(F.xxhash64("event_id", F.lit(seed)), F.lit(folds)).cast("int").alias("fold")
    rows = join_small(train, sizes, ["client_id"], "inner").select("client_id", "event_id", "target", *values, fold, "_blocks", "_chunks")

    # the settings of a client with few blocks are dealt to several tasks
    lanes = F.ceil(F.lit(len(settings)) / F.col("_blocks"))
    dealt = rows.drop("_chunks").select("*", F.pmod(F.xxhash64("event_id"), "_blocks").alias("block"), lanes.alias("lanes"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), lanes - 1)).alias("lane"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_id")
        X, y, fold = pdf[FEATURES].to_numpy(np.float64), pdf["target"].to_numpy(np.float64), pdf["fold"].to_numpy()
        client, block, blocks, lane, lanes = pdf[["client_id", "block", "_blocks", "lane", "lanes"]].iloc[0]
        found = []
        for held in range(folds):
            rest = fold != held
            if not 0 < y[rest].sum() < rest.sum():
                continue
            for draw in range(lane, len(settings), lanes):
                n_trees, depth, leaf, subset = settings[draw]
                growth = trees.Growth(depth, leaf, ensembles.features_tried(subset, len(FEATURES)))
                model = trees.fit_forest(X[rest], y[rest], trees_of_block(n_trees, blocks, block), growth, balanced=True, seed=[seed, block])
                found.append((client, held, draw + 1, model.to_bytes()))
        return pd.DataFrame(found, columns=["client_id", "fold", "draw", "trees"])

    def quality(held: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        X, y = held[FEATURES].to_numpy(np.float64), held["target"].to_numpy(np.float64)
        said, n_trees = {}, {}
        for draw, model in zip(models["draw"], models["trees"]):
            scores = trees.Trees.from_bytes(model).scores(X)
            said[draw] = said.get(draw, 0) + scores.sum(axis=1)
            n_trees[draw] = n_trees.get(draw, 0) + scores.shape[1]
        found = [(held["client_id"].iloc[0], held["fold"].iloc[0], draw, roc_auc(said[draw] / n_trees[draw], y), len(y)) for draw in said if len(y)]
        return pd.DataFrame(found, columns=["client_id", "fold", "draw", "auc", "n"])

    key = ["client_id", "fold", "_chunk"]
    models = ensembles.for_learning(dealt, ["client_id", "block", "lane"]).groupBy("client_id", "block", "lane").applyInPandas(fit, "client_id string, fold int, draw int, trees binary")
    models = ensembles.for_chunks(models, sizes.select("client_id", "_chunks"), ["client_id"])
    held = rows.select("client_id", "fold", "target", *FEATURES, F.pmod(F.xxhash64("event_id", F.lit(seed), F.lit("chunk")), "_chunks").alias("_chunk"))
    parts = held.groupBy(*key).cogroup(models.groupBy(*key)).applyInPandas(quality, "client_id string, fold int, draw int, auc double, n long")
    by_fold = parts.where("auc IS NOT NULL AND NOT isnan(auc)").groupBy("client_id", "draw", "fold").agg((F.sum(F.col("auc") * F.col("n")) / F.sum("n")).alias("auc"))
    scored = by_fold.groupBy("client_id", "draw").agg(F.avg("auc").alias("mean_auc"))
    names = spark.createDataFrame([(i, *s) for i, s in enumerate(settings, 1)], "draw int, num_trees int, max_depth int, min_instances_per_node int, feature_subset string")
    first = F.row_number().over(Window.partitionBy("client_id").orderBy(F.desc("mean_auc"), "draw"))  # a row per draw
    return scored.join(names, "draw").select("client_id", "draw", *SEARCH_SPACE, "mean_auc", (first == 1).alias("best"))


def _params(p: ForestParams):
    """The settings in use, name to value as text."""
    return F.create_map(*[F.lit(x) for name in SEARCH_SPACE for x in (name, str(getattr(p, name)))])


def fit_tuned(spark: SparkSession, train: DataFrame, found: DataFrame, store: str, cfg: EM.EventModelConfig) -> DataFrame:
    """Fits each searched client's forest with its best settings and saves it as
    the client's global model; returns ``client_id`` and ``params``.

    There is a job for each setting that won somewhere, not for each client."""
    best = found.where("best").select("client_id", *SEARCH_SPACE).checkpoint()
    used = None
    for row in best.select(*SEARCH_SPACE).distinct().collect():  # at most a row per draw
        p = ForestParams(**row.asDict(), seed=cfg.global_forest.seed)
        own = best.where(" AND ".join(f"{name} = '{value}'" for name, value in row.asDict().items())).select("client_id")
        EM.fit_global_models(spark, train.join(own, "client_id", "left_semi"), store, cfg.derive(global_forest=p))
        named = own.withColumn("params", _params(p))
        used = named if used is None else used.unionByName(named)
    return used if used is not None else spark.createDataFrame([], "client_id string, params map<string,string>")


def compare_with_defaults(spark: SparkSession, feats: DataFrame, kept: DataFrame, store: str, cfg: EM.EventModelConfig, **options) -> DataFrame:
    """Two rows per searched client, ``settings`` default and tuned: held-out
    quality of its forest.  The tuned forest stays in ``store``."""
    found = random_search(spark, feats, kept, seed=cfg.global_forest.seed, **options).checkpoint()
    rows = feats.join(found.select("client_id").distinct(), "client_id", "left_semi")
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    n_train = train.groupBy("client_id").agg(F.count("*").alias("n_train"))
    out = []
    for settings in ("default", "tuned"):  # the second one replaces the models of the first
        if settings == "default":
            models = EM.fit_global_models(spark, train, store, cfg)
            used = found.select("client_id").distinct().withColumn("params", _params(cfg.global_forest))
        else:
            used = fit_tuned(spark, train, found, store, cfg)
            models = EM.load_global_models(spark, store)
        quality = EM.evaluate(spark, test, models, cfg).checkpoint()
        out.append(used.join(quality, "client_id").join(n_train, "client_id").select(
            "client_id", F.lit(settings).alias("settings"), "params", "n_train", F.col("n_test").cast("long").alias("n_test"),
            "positive_rate", "roc_auc", "average_precision"))
    return out[0].unionByName(out[1])
