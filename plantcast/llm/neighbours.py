"""Nearest neighbours by inner product, with vantage-point trees.

All vectors are dealt into shards of a bounded size.  Each shard meets the
queries block by block and looks for their neighbours in a vantage-point tree:
every inner node splits its vectors by their distance from one of them, and the
triangle inequality tells which parts cannot hold a neighbour.

One more component makes all vectors of a shard equally long; the nearest by
distance is then the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.operators.signals import limit_arrow_batch
from plantcast.session import ship_package


class VantageTree:
    """Vectors of one shard, equal ones held once with the ids of all.

    ``relax`` 1 finds exactly the neighbours; larger values also leave out
    parts that are only likely to hold none."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, relax: float = 1.0, leaf: int = 512):
        self.k, self.relax = k, relax
        vectors = np.ascontiguousarray(vectors, np.float64) + 0.0  # no negative zeros
        _, first, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        order = np.lexsort((ids, group))
        starts = np.searchsorted(group[order], np.arange(len(first) + 1))
        self.ids = [ids[order[a : min(b, a + k + 1)]] for a, b in zip(starts, starts[1:])]  # no query has room for more of them
        points = vectors[first]
        norms = np.einsum("ij,ij->i", points, points)
        self.length = norms.max()
        self.points, self.filler = points, np.sqrt(np.maximum(self.length - norms, 0))
        self.order, self.leaves, self.nodes = np.arange(len(points)), [], []
        self.root = self._split(0, len(points), leaf)
        self.sorted_points = points[self.order]

    def _split(self, start: int, end: int, leaf: int) -> int:
        """Number of the node; leaves count from -1 downwards."""
        if end - start <= leaf:
            self.leaves.append((start, end))
            return -len(self.leaves)
        own = self.order[start:end]
        vantage = own[np.argmax(self._between(own[0], own))]
        away = self._between(vantage, own)
        rank = np.argsort(away, kind="stable")
        self.order[start:end], away = own[rank], away[rank]
        half = (end - start) // 2
        number = len(self.nodes)
        self.nodes.append(None)
        parts = [(self._split(a, b, leaf), away[a - start], away[b - start - 1]) for a, b in ((start, start + half), (start + half, end))]
        self.nodes[number] = (vantage, parts)
        return number

    def _between(self, one: int, others: np.ndarray) -> np.ndarray:
        apart = self.points[others] - self.points[one]
        return np.sqrt(np.einsum("ij,ij->i", apart, apart) + (self.filler[others] - self.filler[one]) ** 2)

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and inner product of the ``k`` best of the shard."""
        self.queries = np.ascontiguousarray(queries, np.float64)
        self.reach = np.einsum("ij,ij->i", self.queries, self.queries) + self.length
        wanted = min(self.k + 1, len(self.points))  # one more, as a query may meet itself
        self.best = np.full((len(queries), wanted), -np.inf)
        self.found = np.zeros((len(queries), wanted), np.int64)
        everyone = np.arange(len(queries))
        home = np.zeros(len(queries), np.int64)
        self._descend(self.root, everyone, home)
        for leaf in np.unique(home):
            self._offer(leaf, everyone[home == leaf])
        self._visit(self.root, everyone, home)
        return self._expand(query_ids, wanted)

    def _away(self, vantage: int, who: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.reach[who] - 2 * (self.queries[who] @ self.points[vantage]), 0))

    def _descend(self, node: int, who: np.ndarray, home: np.ndarray) -> None:
        """The leaf on whose side of every split a query lies."""
        if node < 0:
            home[who] = node
        elif len(who):
            vantage, (inner, outer) = self.nodes[node]
            inside = self._away(vantage, who) < (inner[2] + outer[1]) / 2
            self._descend(inner[0], who[inside], home)
            self._descend(outer[0], who[~inside], home)

    def _visit(self, node: int, who: np.ndarray, home: np.ndarray) -> None:
        if node < 0:
            self._offer(node, who[home[who] != node])
        elif len(who):
            vantage, parts = self.nodes[node]
            away = self._away(vantage, who)
            for part, least, most in parts:
                gap = np.maximum(least - away, away - most)
                worst = np.sqrt(np.maximum(self.reach[who] - 2 * self.best[who, 0], 0))  # infinite while there is room
                slack = 1e-6 * np.sqrt(self.reach[who])
                self._visit(part, who[gap * self.relax <= worst + slack], home)

    def _offer(self, leaf: int, who: np.ndarray) -> None:
        """Compares queries with the vectors of a leaf; ``best`` keeps the worst of the best in front."""
        if not len(who):
            return
        start, end = self.leaves[-leaf - 1]
        scores = np.hstack([self.best[who], self.queries[who] @ self.sorted_points[start:end].T])
        names = np.hstack([self.found[who], np.broadcast_to(self.order[start:end], (len(who), end - start))])
        wanted = self.best.shape[1]
        chosen = np.argpartition(scores, -wanted, axis=1)[:, -wanted:]
        scores, names = np.take_along_axis(scores, chosen, 1), np.take_along_axis(names, chosen, 1)
        least = scores.argmin(axis=1)
        rows = np.arange(len(who))
        for values in (scores, names):
            values[rows, 0], values[rows, least] = values[rows, least], values[rows, 0].copy()
        self.best[who], self.found[who] = scores, names

    def _expand(self, query_ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query = np.repeat(np.arange(len(self.queries)), wanted)
        name = self.found.ravel()
        # summed in one order whatever the block, so that equal vectors have equal scores
        score = np.concatenate([(self.queries[query[i : i + 8192]] * self.points[name[i : i + 8192]]).sum(axis=1) for i in range(0, len(query), 8192)])
        copies = np.array([len(self.ids[n]) for n in name])
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        ids = np.concatenate([self.ids[n] for n in name])
        other = ids != query_ids[query]
        query, score, ids = query[other], score[other], ids[other]
        rank = np.lexsort((ids, -score, query))
        query, score, ids = query[rank], score[rank], ids[rank]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return tuple(values[place < self.k] for values in (query, ids, score))


def _vectors(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one list of (id, vector) structs."""
    return lists.field("id").to_numpy(zero_copy_only=False), np.stack(lists.field("vector").to_numpy(zero_copy_only=False)).astype(np.float64)


def nearest(table: DataFrame, is_query, k: int, relax: float = 1.0, shard_rows: int = 8192, block_rows: int = 2048,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where
    ``is_query`` holds: ``query_id``, ``rank`` (from 1), the id, ``score``.

    Ties go to the smaller id.  Rows without an id or a vector, and vectors
    that are empty, all zero or hold a null or a number that is not finite take
    no part; vectors meet only those of their own length.  Of rows that repeat
    an id, the one with the least vector counts.

    Every block of queries meets every shard, and passes on ``k`` rows a query."""
    spark = table.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & usable)
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("size", F.size("vector")).checkpoint()
    counted = {r["size"]: (r["n"], r["q"]) for r in rows.groupBy("size").agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).collect()}
    shards = max([-(-n // shard_rows) for n, _ in counted.values()], default=1)
    blocks = max([-(-q // block_rows) for _, q in counted.values()], default=1)

    item = F.collect_list(F.struct("id", "vector"))
    deal = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(max(n, 1)))
    shard = rows.groupBy("size", deal(shards, 1).alias("shard")).agg(item.alias("members"))
    block = rows.filter("asks").groupBy("size", deal(blocks, 2).alias("block")).agg(item.alias("queries"))
    block = block.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                name = (batch["size"][i].as_py(), batch["shard"][i].as_py())
                if name != of:
                    tree, of = VantageTree(*_vectors(batch["members"][i].values), k, relax), name
                query_ids, queries = _vectors(batch["queries"][i].values)
                query, ids, score = tree.search(query_ids, queries)
                yield pa.record_batch([pa.array(query_ids[query]), pa.array(ids), pa.array(score)], ["query_id", "id", "score"])

    limit_arrow_batch(spark)
    kind = table.schema[id_col].dataType.simpleString()
    found = shard.join(block, ["size", "shard"]).select("size", "shard", "members", "queries").mapInArrow(search, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
