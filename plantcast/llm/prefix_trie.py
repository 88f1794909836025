"""Prefix trie of conversations: which of them begin with the same turns.

Every distinct sequence of first turns is a node.  Conversations are cut into
blocks of eight turns, one row with eight turn ids each, and a SQL ROLLUP over
these columns counts all prefixes that end in the block.  Rows of later blocks
are keyed by the node that the block before ends in, so conversations of any
length take part.

A node is named by a digest of its turns: every turn is hashed with its
position, and the hashes of a prefix are combined by XOR.  The name of any
prefix is therefore a running aggregate, which can be cut anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.text import wide_hash
from plantcast.operators.slicing import SliceSpec, ordered_positions
from plantcast.session import ship_package

WIDTH = 8
STEPS = [f"step{i}" for i in range(1, WIDTH + 1)]


def numbered_turns(turns: DataFrame, *ties: str, spec: SliceSpec | None = None) -> DataFrame:
    """Turns with ``position``, from 1 in each conversation, in the order of
    ``turn`` (null first), then of the columns ``ties``."""
    least = turns.agg(F.min("turn").cast("long")).first()[0] or 0
    rows = turns.withColumn("_at", F.coalesce(F.col("turn").cast("long"), F.lit(least - 1)))
    return ordered_positions(rows, ["conv_id"], ["_at", *ties], spec, order_col="_at").drop("_at")


def _running(rows: DataFrame, order: str, cols: list[str], total, add, stretch: int) -> DataFrame:
    """Replaces ``cols`` by their aggregate over the conversation's earlier rows.

    ``order`` counts from 0 without much of a gap.  Stretches of it are
    aggregated first, so that no task has to go through a long conversation."""
    rows = rows.withColumn("_stretch", F.floor(F.col(order) / stretch))
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "_stretch").agg(*[total(c).alias(c) for c in cols])
    carried = sums.select("conv_id", "_stretch", *[total(c).over(across).alias(f"_{c}") for c in cols]).filter("_stretch > 0")
    zero = F.lit(0).cast("long")
    rows = rows.withColumns({c: F.coalesce(total(c).over(inside), zero) for c in cols}).join(carried, ["conv_id", "_stretch"], "left")
    return rows.withColumns({c: add(F.col(c), F.coalesce(f"_{c}", zero)) for c in cols}).drop("_stretch", *[f"_{c}" for c in cols])


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _rollup(blocks: DataFrame, aggregates: str) -> DataFrame:
    """One row per node: ``node``, ``parent``, ``depth``, ``n_bytes`` of its last text, and the aggregates."""
    steps = ", ".join(STEPS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, before_a, before_b, {steps}, {WIDTH} - bit_count(grouping_id()) AS used, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, before_a, before_b, ROLLUP ({steps})", blocks=blocks)
    last = F.get(F.array(*STEPS), F.col("used").cast("int") - 1)
    # a conversation that ends inside the block has no step here; the first turns of a later block follow the block before
    nodes = rolled.withColumn("last", last).filter("last IS NOT NULL OR used = 0 AND block = 0")
    name = {h: reduce(_xor, [F.coalesce(F.col(f"{s}.{h}"), F.lit(0).cast("long")) for s in STEPS], F.col(f"before_{h}")) for h in "ab"}
    parent = F.struct(*[_xor(name[h], F.col(f"last.{h}")).alias(h) for h in "ab"])
    return nodes.select(
        F.struct(*[name[h].alias(h) for h in "ab"]).alias("node"), F.when(F.col("last").isNotNull(), parent).alias("parent"),
        (F.col("block") * WIDTH + F.col("used")).cast("long").alias("depth"), F.coalesce("last.n_bytes", F.lit(0).cast("long")).alias("n_bytes"),
        *[c for c in rolled.columns if c not in {"block", "before_a", "before_b", "used", *STEPS}])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = 4096, spec: SliceSpec | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes, and the node in which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are like empty ones, and turns of equal number are ordered by their
    content.  Rows without a ``conv_id`` take no part; repeated rows are
    repeated turns.  ``conversations`` names conversations (``conv_id``) that
    may have no turn; they belong to the root.

    Nodes: ``node``, ``depth``, ``conv_id`` (smallest conversation that begins
    so), ``parent_conv_id`` (that of the parent; root: null), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_bytes``: bytes of text in the
    subtree that would not be stored again if each node were stored once.
    Ends: ``conv_id``, ``node``."""
    empty = F.lit("")
    first, second = wide_hash(F.coalesce("role", empty), F.coalesce("text", empty))
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", first.alias("first"), second.alias("second"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    at = F.col("position")
    steps = numbered_turns(rows, "first", "second", spec=spec).select(
        "conv_id", F.floor((at - 1) / WIDTH).alias("block"), ((at - 1) % WIDTH).alias("slot"), "n_bytes",
        F.xxhash64(at, "first", "second").alias("a"), F.xxhash64("second", "first", at).alias("b"))
    slots = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i}") for i in range(WIDTH) for c in ("a", "b", "n_bytes")]
    blocks = steps.groupBy("conv_id", "block").agg(*slots, F.bit_xor("a").alias("before_a"), F.bit_xor("b").alias("before_b"))
    filled = [F.when(F.col(f"a{i}").isNotNull(), F.struct(*[F.col(f"{c}{i}").alias(c) for c in ("a", "b", "n_bytes")])).alias(STEPS[i]) for i in range(WIDTH)]
    blocks = blocks.select("conv_id", "block", "before_a", "before_b", *filled).checkpoint()
    whole = blocks.groupBy("conv_id").agg(F.bit_xor("before_a").alias("a"), F.bit_xor("before_b").alias("b"))
    blocks = _running(blocks, "block", ["before_a", "before_b"], F.bit_xor, _xor, stretch)
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(whole, "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        blocks = blocks.unionByName(silent.select("conv_id", *[zero.alias(c) for c in ("block", "before_a", "before_b")]), allowMissingColumns=True)
        whole = whole.unionByName(silent.select("conv_id", zero.alias("a"), zero.alias("b")))
    blocks = blocks.checkpoint()

    nodes = _rollup(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id")
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")).drop("n_bytes").checkpoint()
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation owns the nodes it is the smallest member of: the end of its path.  All that a node's members own
    # lies below the node, but for what the node's own owner has above it.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _rollup(blocks.join(owned, "conv_id", "left"), "coalesce(sum(owned), 0) AS owned, coalesce(sum(leaves), 0) AS n_leaves")
    above = _running(nodes.withColumn("above", F.col("saved")), "depth", ["above"], F.sum, Column.__add__, stretch * WIDTH)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    done = above.join(below.select("node", "owned", "n_leaves"), "node").join(parents, "parent", "left")
    saved = (F.col("owned") - F.col("above")).alias("saved_bytes")
    return (done.select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved),
            whole.select("conv_id", F.struct("a", "b").alias("node")))


def end_digests(ends: DataFrame, chunk: int = 4096) -> DataFrame:
    """Per ``node`` in which conversations end, ``ends_sha256``: SHA-256 of their
    ids, ascending and joined by commas.

    Ids are sorted and joined in chunks of the id range; only the finished
    chunks of a node pass one task, one after another."""
    ship_package(ends.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield _rows(done)
            done = []
        if node:
            yield _rows([(*node, sha.hexdigest())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        a, b, sha = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())], ["a", "b", "ends_sha256"])

    parts = ends.groupBy("node", F.floor(F.col("conv_id") / chunk).alias("chunk")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    parts = parts.select("node.a", "node.b", "chunk", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    parts = parts.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
    return parts.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")
