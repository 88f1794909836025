"""Tree ensembles for all groups of a table (clients, or the table as one
group), trained in one Spark job.

A group's rows are dealt into blocks that fit one task.  Every tree grows on one
block, and every block has trees, so all rows are learned from, however many
there are; a group of up to ``BLOCK_ROWS`` rows (fewer where a row has many
features: a block holds at most ``BLOCK_VALUES``) is a single block, and its
ensemble is the usual one.  Small groups spread their trees over ``SPREAD`` tasks.
The number of jobs depends neither on the rows nor on the number of groups.

An ensemble is a set of rows of a model table, each with some of its trees.
To score, rows are packed into chunks, a large group into many.  Each chunk meets
all parts of its group's ensemble, and what the parts say is added up by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.models import trees
from plantcast.models.forest import BoostingParams, ForestParams
from plantcast.operators.joins import join_small
from plantcast.operators.signals import limit_arrow_batch
from plantcast.session import ship_package

BLOCK_ROWS = 250_000
BOOST_ROWS = 50_000       # boosting goes through a block hundreds of times
SPREAD = 8
TASKS_PER_CORE = 8        # groups differ in size, and some share a task
BLOCK_VALUES = 5_250_000
SCORE_VALUES = 2_500_000  # rows times features that are scored together
SUM_ROWS = 16_384         # of them, rows whose scores by single trees are held at a time
MODEL = "part int, n_rows long, trees binary, importance array<double>"


def features_tried(share: str, n: int) -> int:
    """Features tried per split: 'sqrt', 'log2' or a share of all."""
    tried = {"sqrt": np.sqrt(n), "log2": np.log2(n)}
    return max(1, int(np.ceil(tried[share] if share in tried else float(share) * n)))


def packed(features: list[str]) -> Column:
    """The features of a row as one array, 0 for null."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])


def for_learning(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows of a group side by side, the groups spread over all cores.

    Adaptive execution merges tasks that read little; learning takes long even
    from few rows, so the number of tasks is given."""
    return rows.repartition(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism, *group)


def _dealt(rows: DataFrame, group: list[str], row_id: list[str], n_trees: int, block_rows: int, spread: int) -> DataFrame:
    """Rows with each ``part`` that learns from them, and its ``n_trees``."""
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_n"))
    blocks = F.ceil(F.col("_n") / block_rows)
    parts = F.greatest(blocks, F.lit(min(spread, n_trees)))
    sizes = sizes.select(*group, blocks.alias("_blocks"), parts.alias("_parts"), F.greatest(parts, F.lit(n_trees)).alias("_trees"))
    own = F.pmod(F.xxhash64(*row_id), F.col("_blocks"))
    part = F.explode(F.sequence(own, F.col("_parts") - 1, F.col("_blocks"))).alias("part")
    share = F.floor(F.col("_trees") / F.col("_parts")) + (F.col("part") < F.col("_trees") % F.col("_parts")).cast("int")
    return join_small(rows, sizes, group, "inner").select("*", part).withColumn("n_trees", share.cast("int")).drop("_blocks", "_parts", "_trees")


def _fit(rows: DataFrame, group: list[str], row_id: list[str], features: list[str], label: Column, n_trees: int, block_rows: int,
         spread: int, learn) -> DataFrame:
    """Model table: the group, ``part``, ``n_rows`` it learned from, its ``trees``
    and the ``importance`` of each feature, summed over them."""
    ship_package(rows.sparkSession)
    block_rows = max(1, min(block_rows, BLOCK_VALUES // len(features)))
    rows = _dealt(rows.select(*group, *row_id, label.cast("double").alias("_y"), packed(features).alias("_x")), group, row_id, n_trees, block_rows, spread)

    def fit(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [(c, "ascending") for c in row_id]).to_numpy()  # trees do not depend on the order of arrival
        part = table["part"][0].as_py()
        model = learn(trees.matrix(table["_x"])[order], table["_y"].to_numpy()[order], table["n_trees"][0].as_py(), part)
        own = [pa.array([part], pa.int32()), pa.array([len(order)], pa.int64()), pa.array([model.to_bytes()], pa.binary()),
               pa.array([model.importances(len(features))], pa.list_(pa.float64()))]
        return pa.table([*(table[c].slice(0, 1) for c in group), *own], [*group, "part", "n_rows", "trees", "importance"])

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in group)
    return for_learning(rows, [*group, "part"]).groupBy(*group, "part").applyInArrow(fit, f"{kinds}{MODEL}")


def fit_forests(rows: DataFrame, group: list[str], row_id: list[str], features: list[str], label: Column, p: ForestParams,
                balanced: bool = False, block_rows: int = BLOCK_ROWS, spread: int = SPREAD) -> DataFrame:
    """A forest per group.  ``balanced``: both values of a 0/1 label weigh the same."""
    growth = trees.Growth(p.max_depth, p.min_instances_per_node, features_tried(p.feature_subset, len(features)))
    learn = lambda X, y, n_trees, part: trees.fit_forest(X, y, n_trees, growth, balanced, p.max_bins, seed=[p.seed, part])
    return _fit(rows, group, row_id, features, label, p.num_trees, block_rows, spread, learn)


def fit_boosting(rows: DataFrame, group: list[str], row_id: list[str], features: list[str], label: Column, p: BoostingParams,
                 block_rows: int = BOOST_ROWS) -> DataFrame:
    """Boosted trees per group; the blocks of a large group boost on their own,
    and their predictions are averaged."""
    growth = trees.Growth(p.max_depth, p.min_instances_per_node, features_tried(str(p.feature_share), len(features)), p.l1, p.l2)
    learn = lambda X, y, n_trees, part: trees.fit_boosting(X, y, p.max_iter, growth, p.step_size, p.subsampling_rate, seed=[p.seed, part])
    return _fit(rows, group, row_id, features, label, 1, block_rows, 1, learn)


def for_chunks(models: DataFrame, sizes: DataFrame, group: list[str]) -> DataFrame:
    """The models once for each ``_chunk`` of their group, so that its chunks are scored side by side."""
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_chunks") - 1)).alias("_chunk")
    return join_small(models, sizes, group, "inner").select(*models.columns, chunk)


def score(rows: DataFrame, models: DataFrame, group: list[str], row_id: list[str], features: list[str], boosted: bool = False,
          chunk_rows: int | None = None) -> DataFrame:
    """``row_id``, ``_mean`` and ``_std`` (population standard deviation) of what
    the trees of the row's group say, or the blocks of a boosted ensemble.

    Rows of groups without a model are left out."""
    spark = rows.sparkSession
    ship_package(spark)
    limit_arrow_batch(spark)
    chunk_rows = chunk_rows or max(1, SCORE_VALUES // len(features))
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / chunk_rows).alias("_chunks"))
    dealt = join_small(rows.select(*group, F.struct(*row_id).alias("id"), packed(features).alias("x")), sizes, group, "inner")
    chunk = F.pmod(F.xxhash64("id"), F.col("_chunks")).alias("_chunk")
    chunks = dealt.groupBy(*group, chunk).agg(F.collect_list("id").alias("id"), F.flatten(F.collect_list("x")).alias("x"))
    pairs = chunks.join(for_chunks(models.select(*group, "trees"), sizes, group), [*group, "_chunk"]).select("id", "x", "trees")
    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in row_id)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                X = batch["x"][i].values.to_numpy(zero_copy_only=False).reshape(-1, len(features))
                model, sums = trees.Trees.from_bytes(batch["trees"][i].as_py()), np.empty((3, len(X)))
                for lo in range(0, len(X), SUM_ROWS):
                    said = model.scores(X[lo:lo + SUM_ROWS])
                    if boosted:
                        said = said.sum(axis=1, keepdims=True)
                    sums[:, lo:lo + SUM_ROWS] = said.sum(axis=1), (said**2).sum(axis=1), np.full(len(said), said.shape[1])
                yield pa.record_batch([*batch["id"][i].values.flatten(), *map(pa.array, sums)], [*row_id, "_s", "_ss", "_t"])

    said = pairs.mapInArrow(add_up, f"{kinds}_s double, _ss double, _t double").groupBy(*row_id).agg(*[F.sum(c).alias(c) for c in ("_s", "_ss", "_t")])
    mean = F.col("_s") / F.col("_t")
    return said.select(*row_id, mean.alias("_mean"), F.sqrt(F.greatest(F.col("_ss") / F.col("_t") - mean * mean, F.lit(0.0))).alias("_std"))


def importances(models: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """The group, ``feature``, ``importance``: shares of the gains of all trees, 0 if none splits."""
    places = models.select(*group, F.posexplode("importance").alias("place", "gain")).groupBy(*group, "place").agg(F.sum("gain").alias("gain"))
    total = places.groupBy(*group).agg(F.sum("gain").alias("total"))
    names = F.get(F.array(*map(F.lit, features)), F.col("place"))
    share = F.when(F.col("total") > 0, F.col("gain") / F.col("total")).otherwise(0.0)
    return places.join(total, group).select(*group, names.alias("feature"), share.alias("importance"))
