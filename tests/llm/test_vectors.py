"""Clusters and neighbours against plain versions.  All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from plantcast.llm import clustering, neighbours

ODD = [None, [], [1.0], [0.0] * 4, [1.0, None, 2.0, 3.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 0.0, 0.0, 0.0]]


def _table(spark, rows):
    """Columns with names that the operators use themselves are there too."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, id string")


def _vectors(n, seed=4):
    """Loose groups, with many copies of one vector."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 4)) * 0.2 + rng.integers(-2, 3, (n, 1))
    vectors[: n // 3] = vectors[0]
    return vectors


def _lloyd(ids, vectors, k, rounds):
    whole = np.floor(vectors * 1024).astype(np.int64)
    centroids = whole[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]].copy()
    for left in range(rounds, -1, -1):
        cluster = ((whole[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for c in range(len(centroids)) if left else ():
            if (cluster == c).any():
                centroids[c] = whole[cluster == c].sum(axis=0) // (cluster == c).sum()
    distance = ((whole - centroids[cluster]) ** 2).sum(axis=1)
    return {(i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum())) for i, c, d in zip(ids, cluster, distance)}


@pytest.mark.parametrize("n, k", [(600, 7), (5, 8), (1, 1)])
def test_clusters_equal_plain_rounds(spark, n, k):
    vectors = _vectors(n)
    rows = [*enumerate(vectors), *((1000 + i, v) for i, v in enumerate(ODD) if v != [0.0] * 4)]
    found = clustering.clusters(_table(spark, rows).repartition(3), k=k, size=4, rounds=6).collect()
    assert {tuple(r)[:5] for r in found} == _lloyd(range(n), vectors, k, 6) and len(found) == n


def test_odd_vectors_for_clusters(spark):
    assert clustering.clusters(_table(spark, enumerate(ODD)), k=3, size=4, rounds=2).count() == 1  # the zero vector
    assert clustering.clusters(_table(spark, []), k=3, size=4, rounds=2).count() == 0
    twice = clustering.clusters(_table(spark, [(None, [1, 1, 1, 1]), (2, [0, 0, 0, 0]), (2, [0, 0, 0, 0])]), k=2, size=4, rounds=2)
    assert sorted((r.vec_id or 0, r.distance) for r in twice.collect()) == [(0, 0), (2, 0), (2, 0)]
    with pytest.raises(ValueError, match="too large"):
        clustering.clusters(_table(spark, [(1, [1e300, 0, 0, 0])]), k=1, size=4, rounds=1)


def test_only_expired_vectors_are_compared():
    vectors = np.array([[0], [10], [40], [100], [110]])
    centroids = np.array([[5], [105]])
    cluster, gaps = clustering.scan(vectors, centroids)
    heaps = [sorted((g, i) for i, g in enumerate(gaps.tolist()) if cluster[i] == own) for own in (0, 1)]
    moved = np.array([[5], [70]])  # 35 nearer: only the vector at 40 has so small a gap
    assert clustering.regroup(vectors, moved, clustering.lost(centroids, moved), cluster, heaps) == [2]
    assert cluster.tolist() == [0, 0, 1, 1, 1] and [len(h) for h in heaps] == [2, 3]


def _brute(rows, k):
    wanted = set()
    for q, v in rows:
        if q % 5 == 0:
            others = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q)[:k]
            wanted |= {(q, rank + 1, i) for rank, (_, i) in enumerate(others)}
    return wanted


@pytest.mark.parametrize("shard_rows", [50, 1000])
def test_exact_neighbours(spark, shard_rows):
    vectors = np.round(_vectors(400), 2)
    rows = [*enumerate(vectors.tolist())]
    table = _table(spark, rows + [(1000 + 5 * i, v) for i, v in enumerate(ODD) if v != [1.0]] + [(None, [1.0] * 4)])
    found = neighbours.nearest(table, F.col("vec_id") % 5 == 0, k=6, shard_rows=shard_rows, block_rows=30).collect()
    wanted = _brute(rows, 6)
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == wanted and len(found) == len(wanted)
    assert all(r.score == pytest.approx(np.dot(vectors[r.query_id], vectors[r.vec_id])) for r in found)


def test_few_and_repeated_candidates(spark):
    ask = F.col("vec_id") % 5 == 0
    assert neighbours.nearest(_table(spark, []), ask, k=3).count() == 0
    assert neighbours.nearest(_table(spark, [(5, [1, 0])]), ask, k=3).count() == 0
    rows = [(5, [1, 0]), (5, [1, 0]), (6, [1, 0]), (7, [1, 0]), (7, [9, 0]), (8, [1, 0, 0])]  # 7 counts with its least vector
    assert [tuple(r) for r in neighbours.nearest(_table(spark, rows), ask, k=3).collect()] == [(5, 1, 6, 1.0), (5, 2, 7, 1.0)]


@pytest.mark.parametrize("relax, least", [(1.0, 1.0), (1.25, 0.95)])
def test_recall_of_relaxed_search(relax, least):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(0, 20, 5000)]
    ids = np.arange(5000)
    query, found, _ = neighbours.VantageTree(ids, vectors, 20, relax, leaf=64).search(ids[::20], vectors[::20])
    scores = vectors[::20] @ vectors.T
    scores[np.arange(250), ids[::20]] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(found[query == q]) & set(best[q])) / 20 for q in range(250)]) >= least
