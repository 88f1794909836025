"""Shared prefixes of conversations against a plain version.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from plantcast.llm import prefix_trie
from plantcast.operators.slicing import SliceSpec

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def _rows(conversations):
    """The last two columns have names that the operator uses itself."""
    return [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def _plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple((role or "", text or "") for role, text in conversations[c])
        ends[turns].append(str(c))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += node not in children
    return sorted((who[0], len(node), members[node[:-1]][0] if node else None, len(who), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(ends[node]).encode()).hexdigest() if node in ends else None) for node, who in members.items())


def _found(turns, *args, **options):
    nodes, ends = prefix_trie.prefix_trie(turns, *args, **options)
    joined = nodes.join(prefix_trie.end_digests(ends, chunk=3), "node", "left")
    return sorted(tuple(r) for r in joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect())


@pytest.mark.parametrize("spec", [None, SliceSpec(hot_rows=20, rows_per_slice=7)])
def test_trie_equals_plain_version(spark, spec):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["ja", "né", "", None]))
    conversations = {c: [turn() for _ in range(rng.choice([1, 2, 3, 8, 9, 17]))] for c in range(60)}
    conversations |= {100 + c: [("user", "hi")] * n for c, n in enumerate([1, 8, 8, 16, 16, 40, 41, 75])}  # one long path
    conversations |= {200: [], 201: []}
    turns = spark.createDataFrame(_rows(conversations), SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert _found(turns, everyone, stretch=2, spec=spec) == _plain(conversations)


def test_order_of_turns(spark):
    rows = [(1, None, "user", "first", "", 0), (1, 7, "user", "last", "", 0), (1, -3, "user", "second", "", 0), (None, 1, "user", "x", "", 0),
            (2, 0, "user", "first", "", 0), (2, 1, "user", "second", "", 0), (2, 1, "user", "second", "", 0)]
    plain = _plain({1: [("user", "first"), ("user", "second"), ("user", "last")], 2: [("user", "first"), ("user", "second"), ("user", "second")]})
    assert _found(spark.createDataFrame(rows, SCHEMA)) == plain


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert _found(turns) == []
    assert _found(turns, spark.createDataFrame([(4,), (2,)], "conv_id long")) == _plain({2: [], 4: []})
