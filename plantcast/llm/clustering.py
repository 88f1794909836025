"""K-means in whole numbers, with bounds that tell which vectors to look at.

Every vector has a lower bound of how much nearer its own centroid is than any
other.  When centroids move, the gaps of all vectors of a cluster shrink by
the same amount.  So each cluster keeps its vectors in a heap ordered by gap,
and adds up the shrinkage instead of touching them.  Only vectors whose gap is
used up are taken from the heap and compared with all centroids again.

Vectors lie in blocks that are written once.  The heaps of a block are a
small row of their own, which every round writes anew.
"""

from __future__ import annotations

import heapq
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.operators.signals import limit_arrow_batch
from plantcast.session import ship_package

STATE = "block long, cluster array<int>, heaps array<array<struct<gap: double, row: int>>>, sums array<long>, counts array<long>"
LARGEST = 2**27  # distances of larger numbers could leave 64 bits


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact, one column per centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number), and how much farther the next one is."""
    exact = squared_distances(vectors, centroids)
    cluster = exact.argmin(axis=1)
    if len(centroids) == 1:
        return cluster, np.full(len(vectors), np.inf)
    nearest = np.sqrt(np.partition(exact, 1, axis=1)[:, :2].astype(np.float64))
    return cluster, nearest[:, 1] - nearest[:, 0]


def regroup(vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray, cluster: np.ndarray, heaps: list[list[tuple[float, int]]]) -> list[int]:
    """Brings clusters and heaps up to date; returns the rows that were compared.

    ``drift`` is what the gaps of each cluster have lost since the start.  Gaps
    in the heaps count from there, so they never change."""
    slack = 1e-6 * (1 + drift.max())  # of rounding in gaps and drift; a tie is always compared
    expired = []
    for own, heap in enumerate(heaps):
        while heap and heap[0][0] - drift[own] <= slack:
            expired.append(heapq.heappop(heap)[1])
    if expired:
        cluster[expired], gaps = scan(vectors[expired], centroids)
        for row, own, gap in zip(expired, cluster[expired].tolist(), gaps.tolist()):
            heapq.heappush(heaps[own], (gap + float(drift[own]), row))
    return expired


def lost(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster shrink when centroids move: its own
    way and the longest way of another."""
    moved = np.sqrt(((after - before) ** 2).sum(axis=1).astype(np.float64))
    others = [max(np.delete(moved, i), default=0.0) for i in range(len(moved))]
    return moved + others


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """floor(scale * x) of each component, but no further from 0 than one past
    LARGEST; null unless there are ``size`` finite components."""
    number = lambda x: x.cast("double")
    held = lambda x: F.greatest(F.least(x, F.lit(float(LARGEST + 1))), F.lit(float(-LARGEST - 1)))
    sound = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(held(number(x) * scale)).cast("int")))


def _matrix(vectors: pa.ListScalar, width: int) -> np.ndarray:
    return vectors.values.to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per Arrow batch, numbered by task and order."""
    first = TaskContext.get().partitionId() << 33
    for number, batch in enumerate(b for b in batches if b.num_rows):
        together = [pa.ListArray.from_arrays([0, len(values)], values) for values in (batch["id"], batch["vector"].flatten())]
        yield pa.record_batch([pa.array([first + number]), *together], ["block", "ids", "vectors"])


def _step(centroids: np.ndarray, drift: np.ndarray, start: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """New state of each block; ``sums`` and ``counts`` say what each cluster has gained since the last one."""
    k, width = centroids.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = _matrix(batch["vectors"][i], width)
                if start:
                    cluster, gaps = scan(vectors, centroids)
                    heaps = [list(zip(gaps[cluster == own].tolist(), np.flatnonzero(cluster == own).tolist())) for own in range(k)]
                    for heap in heaps:
                        heapq.heapify(heap)
                    before, changed = np.full(len(vectors), k), np.arange(len(vectors))
                else:
                    cluster = batch["cluster"][i].values.to_numpy(zero_copy_only=False).copy()
                    heaps = [list(zip(h.values.field("gap").to_pylist(), h.values.field("row").to_pylist())) for h in batch["heaps"][i]]
                    before = cluster.copy()
                    changed = np.array(regroup(vectors, centroids, drift, cluster, heaps), np.int64)
                    changed = changed[cluster[changed] != before[changed]]
                sums, counts = np.zeros((k + 1, width), np.int64), np.zeros(k + 1, np.int64)
                for side, sign in ((cluster, 1), (before, -1)):
                    np.add.at(sums, side[changed], sign * vectors[changed])
                    np.add.at(counts, side[changed], sign)
                rows = [[{"gap": gap, "row": row} for gap, row in heap] for heap in heaps]
                yield pa.record_batch(
                    [batch["block"].slice(i, 1), pa.array([cluster.astype(np.int32)]), pa.array([rows], pa.list_(pa.list_(pa.struct([("gap", pa.float64()), ("row", pa.int32())])))),
                     pa.array([sums[:k].ravel()]), pa.array([counts[:k]])], ["block", "cluster", "heaps", "sums", "counts"])
    return step


def _totals(state: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum of each place of an array column."""
    total = np.zeros(size, np.int64)
    for place, value in state.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total


def clusters(table: DataFrame, k: int, size: int, rounds: int, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster of each vector after ``rounds`` moves of the centroids.

    Columns: the id, ``cluster``, ``distance`` (squared, in whole numbers),
    ``cluster_inertia`` and ``inertia`` (summed over the cluster and over all),
    ``centroid_sha256``.

    Vectors without exactly ``size`` finite components take no part; the others
    are counted in whole numbers of 1/``scale``, so that results do not depend
    on the order of sums.  The first centroids are the ``k`` vectors whose ids
    have the smallest hashes (all, if there are fewer; vectors without an id
    last).  Repeated rows count as often as they are there.  Numbers too large
    for exact distances raise an error."""
    spark = table.sparkSession
    ship_package(spark)
    limit_arrow_batch(spark)
    rows = table.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), size, scale).alias("vector")).filter("vector IS NOT NULL")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "vector").limit(k).collect()
    kind = table.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r["vector"] for r in first], np.int64)

    blocks = rows.mapInArrow(_pack, f"block long, ids array<{kind}>, vectors array<int>")
    blocks = blocks.checkpoint()
    largest = blocks.agg(F.max(F.greatest(F.array_max("vectors"), -F.array_min("vectors")))).first()[0]
    if largest > LARGEST:
        raise ValueError(f"components up to {largest / scale:g} are too large for exact distances")
    blocks = blocks.repartition("block").persist()  # stays dealt by block, so that the rounds do not move vectors
    drift = np.zeros(len(centroids))
    state = blocks.select("block", "vectors").mapInArrow(_step(centroids, drift, True), STATE).checkpoint()
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for _ in range(rounds):
        sums += _totals(state, "sums", sums.size).reshape(sums.shape)
        counts += _totals(state, "counts", len(counts))
        filled = counts > 0
        moved = centroids.copy()
        moved[filled] = sums[filled] // counts[filled, None]
        drift = drift + lost(centroids, moved)
        centroids = moved
        joined = blocks.select("block", "vectors").join(state.hint("shuffle_hash"), "block")
        state = joined.mapInArrow(_step(centroids, drift, False), STATE).checkpoint()

    final = centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = _matrix(batch["vectors"][i], size)
                cluster = batch["cluster"][i].values.to_numpy(zero_copy_only=False)
                distance = ((vectors - final[cluster]) ** 2).sum(axis=1)
                yield pa.record_batch([batch["ids"][i].values, pa.array(cluster, pa.int32()), pa.array(distance)], [id_col, "cluster", "distance"])

    joined = blocks.join(state.select("block", "cluster").hint("shuffle_hash"), "block")
    placed = joined.select("ids", "vectors", "cluster").mapInArrow(measure, f"`{id_col}` {kind}, cluster int, distance long").checkpoint()
    blocks.unpersist()
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    known = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # k rows
