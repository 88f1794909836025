"""Tree ensembles trained inside one task, on binned features.

Spark trains many of them at a time: one per component, or one per part of a
larger table (see :mod:`plantcast.models.ensembles`).  All trees
of a forest grow together, one level at a time: a level costs a few histogram
sums over its rows, whatever the number of nodes.  Splits minimise the weighted
squared error, which for 0/1 labels ranks splits as the Gini impurity does.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Histogram cells and row entries handled at a time (bounds memory).
MAX_CELLS = 500_000
# Those of them that are compared at a time: few enough for a core's cache.
SPLIT_CELLS = 1 << 17
SCORE_ROWS = 8192     # rows that go down a tree together, for the same reason
SCORE_STEPS = 4       # levels that they go down before those at a leaf are left out


@dataclass(frozen=True)
class Growth:
    max_depth: int
    min_leaf: int
    features_per_split: int
    l1: float = 0.0     # penalties on the value of a leaf
    l2: float = 0.0

    def value(self, w: np.ndarray, wy: np.ndarray) -> np.ndarray:
        """Value of a node from its weight and weighted sum of labels."""
        return self._held(wy) / np.maximum(w + self.l2, 1e-300)

    def fit(self, w: np.ndarray, wy: np.ndarray) -> np.ndarray:
        """By how much a node's value lowers the squared error."""
        held = self._held(wy)
        return held * held / np.maximum(w + self.l2, 1e-300)

    def _held(self, wy: np.ndarray) -> np.ndarray:
        return np.sign(wy) * np.maximum(np.abs(wy) - self.l1, 0) if self.l1 else wy


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees in flat arrays.  A leaf has feature -1; the children
    of a split are ``child`` (value <= threshold) and ``child + 1``."""
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray      # fall of the squared error by the node's split
    roots: np.ndarray

    def scores(self, X: np.ndarray) -> np.ndarray:
        """(rows, trees) matrix of leaf values."""
        X = np.nan_to_num(X)
        out = np.empty((len(X), len(self.roots)))
        # a row that has come to a leaf stays there, so several steps are taken before such rows are sorted out
        leaf = self.feature < 0
        child = np.where(leaf, np.arange(len(leaf)), self.child)
        threshold = np.where(leaf, np.inf, self.threshold)
        feature = np.where(leaf, 0, self.feature).astype(np.intp)
        for lo in range(0, len(X), SCORE_ROWS):
            part = X[lo:lo + SCORE_ROWS]
            values, together = part.ravel(), SCORE_ROWS // len(part)  # few rows go down several trees at a time
            for tree in range(0, len(self.roots), together):
                roots = self.roots[tree:tree + together]
                end = np.tile(roots, len(part))
                start = np.repeat(np.arange(len(part)) * X.shape[1], len(roots))
                row = np.flatnonzero(~leaf.take(end))
                at, start = end.take(row), start.take(row)
                while len(row):
                    for _ in range(SCORE_STEPS):
                        right = values.take(feature.take(at, mode="clip") + start, mode="clip") > threshold.take(at, mode="clip")
                        at = child.take(at, mode="clip") + right
                    end[row] = at
                    inner = np.flatnonzero(~leaf.take(at))
                    row, at, start = row.take(inner), at.take(inner), start.take(inner)
                out[lo:lo + SCORE_ROWS, tree:tree + together] = self.value.take(end).reshape(len(part), -1)
        return out

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez_compressed(buf, feature=self.feature, threshold=self.threshold, child=self.child, value=self.value,
                            gain=self.gain, roots=self.roots)
        return buf.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Trees:
        with np.load(io.BytesIO(data)) as z:
            return Trees(**{k: z[k] for k in ("feature", "threshold", "child", "value", "gain", "roots")})

    def importances(self, n_features: int) -> np.ndarray:
        """Share of each feature in a tree's gains, summed over the trees that split."""
        tree = np.empty(len(self.feature), np.int64)
        tree[self.roots] = np.arange(len(self.roots))
        for inner in _levels(self):
            for side in (0, 1):
                tree[self.child[inner] + side] = tree[inner]
        split = self.feature >= 0
        gains = np.bincount(tree[split] * n_features + self.feature[split], self.gain[split], len(self.roots) * n_features).reshape(-1, n_features)
        total = gains.sum(axis=1, keepdims=True)
        return (gains / np.where(total > 0, total, 1)).sum(axis=0)


def _levels(trees: Trees):
    """Split nodes, from the roots down."""
    at = trees.roots
    while len(at := at[trees.feature[at] >= 0]):
        yield at
        at = np.concatenate([trees.child[at], trees.child[at] + 1])


def join_trees(parts: list[Trees]) -> Trees:
    """One ensemble of all trees of ``parts``."""
    start = np.cumsum([0] + [len(p.feature) for p in parts[:-1]])
    return Trees(np.concatenate([p.feature for p in parts]), np.concatenate([p.threshold for p in parts]),
                 np.concatenate([p.child + s for p, s in zip(parts, start)]), np.concatenate([p.value for p in parts]),
                 np.concatenate([p.gain for p in parts]), np.concatenate([p.roots + s for p, s in zip(parts, start)]))


def matrix(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows whose features are packed into arrays of one length, as a matrix."""
    values = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    return values.flatten().to_numpy().reshape(len(values), -1)


class Binned:
    """Feature matrix as bin numbers: ``code <= b`` exactly where
    ``x <= cuts[feature, b]``.  Up to ``max_bins`` distinct values are all kept
    apart; features with more are cut at quantiles."""

    def __init__(self, X: np.ndarray, max_bins: int):
        self.cuts = np.full((X.shape[1], max_bins - 1), np.inf)
        self.codes = np.empty(X.shape, np.min_scalar_type(max_bins - 1))
        for f, x in enumerate(X.T):
            x = np.nan_to_num(x)
            values = np.unique(x)
            if len(values) > max_bins:
                cuts = np.unique(np.quantile(x, np.linspace(0, 1, max_bins + 1)[1:-1]))
            else:
                cuts = (values[:-1] + values[1:]) / 2
            self.cuts[f, :len(cuts)] = cuts
            self.codes[:, f] = np.searchsorted(cuts, x)
        self.bins = int(self.codes.max(initial=0)) + 1


def _best_splits(data: Binned, node: np.ndarray, n_nodes: int, row: np.ndarray, n: np.ndarray, wy: np.ndarray,
                 mix: tuple[float, float], g: Growth, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature or -1, bin, gain) of each node's best split; entries are sorted by node."""
    n_feat, bins = data.codes.shape[1], data.bins
    m = min(g.features_per_split, n_feat)
    feature, cut, gains = np.full(n_nodes, -1, np.int32), np.zeros(n_nodes, np.int32), np.zeros(n_nodes)
    ends = np.searchsorted(node, np.arange(n_nodes), side="right")
    lo = 0
    while lo < n_nodes:
        first = ends[lo - 1] if lo else 0
        hi = min(lo + max(1, SPLIT_CELLS // (m * bins)),
                 max(lo + 1, int(np.searchsorted(ends, first + SPLIT_CELLS // m, side="right"))))
        part, k = slice(first, ends[hi - 1]), hi - lo
        at = node[part] - lo
        tried = np.argpartition(rng.random((k, n_feat)), m - 1, axis=1)[:, :m]
        rows_l, wy_l = np.empty((k, m, bins)), np.empty((k, m, bins))
        codes = data.codes.take(row[part], axis=0).ravel()  # side by side, as each is read several times
        start, cell = np.arange(len(at)) * n_feat, at * bins
        for j in range(m):
            place = cell + codes.take(start + tried[:, j].take(at))
            rows_l[:, j] = np.bincount(place, n[part], k * bins).reshape(k, bins)
            wy_l[:, j] = np.bincount(place, wy[part], k * bins).reshape(k, bins)
        filled = rows_l > 0  # a cut after an empty bin parts the rows as the one before it
        rows_l, wy_l = rows_l.cumsum(axis=2), wy_l.cumsum(axis=2)
        rows, total = rows_l[:, 0, -1], wy_l[:, 0, -1]
        able = np.flatnonzero(filled & (rows_l >= g.min_leaf) & (rows_l[:, :, -1:] - rows_l >= g.min_leaf))
        side = able // bins * bins + bins - 1
        rows_a, wy_a = rows_l.ravel().take(able), wy_l.ravel().take(able)
        rows_b, wy_b = rows_l.ravel().take(side) - rows_a, wy_l.ravel().take(side) - wy_a
        gain = np.full(k * m * bins, -np.inf)
        gain[able] = g.fit(_weight(mix, rows_a, wy_a), wy_a) + g.fit(_weight(mix, rows_b, wy_b), wy_b)
        gain = gain.reshape(k, -1)
        best = gain.argmax(axis=1)
        place = np.arange(k)
        won = gain[place, best] - g.fit(_weight(mix, rows, total), total)
        found = won > 1e-12
        feature[lo:hi] = np.where(found, tried[place, best // bins], -1)
        cut[lo:hi] = best % bins
        gains[lo:hi] = np.where(found, won, 0)
        lo = hi
    return feature, cut, gains


def _weight(mix: tuple[float, float], n: np.ndarray, wy: np.ndarray) -> np.ndarray:
    return n if mix == (1.0, 0.0) else mix[0] * n + mix[1] * wy


def grow(data: Binned, tree: np.ndarray, row: np.ndarray, n: np.ndarray, wy: np.ndarray, n_trees: int, g: Growth,
         rng: np.random.Generator, mix: tuple[float, float] = (1.0, 0.0)) -> Trees:
    """Grow ``n_trees`` trees from entries (tree, row, times drawn, weighted
    label), sorted by tree.

    The weight of entries is ``mix[0] * n + mix[1] * wy``, which covers equal
    weights and one weight per value of a 0/1 label."""
    node, y = tree, wy / n
    codes = data.codes.ravel()
    levels = []
    start, count = 0, n_trees
    for depth in range(g.max_depth + 1):
        rows, total = np.bincount(node, n, count), np.bincount(node, wy, count)
        value = g.value(_weight(mix, rows, total), total)
        feature, cut, gain = np.full(count, -1, np.int32), np.zeros(count, np.int32), np.zeros(count)
        if depth < g.max_depth:
            # nodes that are large enough, and whose labels differ
            mean = total / np.maximum(rows, 1)
            mixed = np.bincount(node, np.abs(y - mean[node]), count) > 1e-12
            still = np.flatnonzero(mixed & (rows >= 2 * g.min_leaf))
            place = np.full(count, -1)
            place[still] = np.arange(len(still))
            stay = np.flatnonzero(place[node] >= 0)
            node, row, n, wy, y = node[stay], row[stay], n[stay], wy[stay], y[stay]
            feature[still], cut[still], gain[still] = _best_splits(data, place[node], len(still), row, n, wy, mix, g, rng)
        split = feature >= 0
        below = 2 * (np.cumsum(split) - 1)
        levels.append((feature, np.where(split, data.cuts[feature, np.minimum(cut, data.cuts.shape[1] - 1)], 0.0),
                       np.where(split, start + count + below, -1), value, gain))
        if not split.any():
            break
        going = np.flatnonzero(split[node])
        at = node[going]
        right = codes.take(row.take(going) * data.codes.shape[1] + feature.take(at)) > cut.take(at)
        to = below[at] + right
        # entries stay sorted by node: each goes behind the earlier ones of its child
        place = np.where(right, np.cumsum(right), np.cumsum(~right)) - 1
        sizes = np.bincount(to, minlength=2 * int(split.sum()))
        before = np.cumsum(sizes) - sizes
        before[0::2] -= np.cumsum(sizes[0::2]) - sizes[0::2]
        before[1::2] -= np.cumsum(sizes[1::2]) - sizes[1::2]
        order = np.empty(len(going), np.int64)
        order[place + before[to]] = going
        node = np.repeat(np.arange(len(sizes)), sizes)
        row, n, wy, y = row[order], n[order], wy[order], y[order]
        start, count = start + count, 2 * int(split.sum())
    return Trees(*(np.concatenate(c) for c in zip(*levels)), np.arange(n_trees))


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int, g: Growth, balanced: bool = False, max_bins: int = 32, seed=42) -> Trees:
    """Bootstrap forest.  ``balanced``: both values of a 0/1 label weigh the same in all."""
    rng = np.random.default_rng(seed)
    data = Binned(X, max_bins)
    ones, zeros = (max(y.sum(), 1), max(len(y) - y.sum(), 1)) if balanced else (1, 1)
    w1, w0 = (len(y) / (2 * ones), len(y) / (2 * zeros)) if balanced else (1.0, 1.0)
    mix = (w0, 1 - w0 / w1)
    parts = []
    block = max(1, MAX_CELLS // len(y))
    for first in range(0, n_trees, block):
        k = min(block, n_trees - first)
        drawn = rng.multinomial(len(y), np.full(len(y), 1.0 / len(y)), size=k)
        tree, row = np.nonzero(drawn)
        n = drawn[tree, row].astype(float)
        parts.append(grow(data, tree, row, n, n * w1 * y[row], k, g, rng, mix))
    forest = join_trees(parts)
    return replace(forest, value=np.clip(forest.value, 0, 1)) if balanced else forest  # rounding


def fit_boosting(X: np.ndarray, y: np.ndarray, rounds: int, g: Growth, step: float, row_share: float = 1.0,
                 max_bins: int = 32, seed=42) -> Trees:
    """Trees whose values add up to the prediction: each one fits what the
    earlier ones leave over, on a fresh draw of the rows."""
    rng = np.random.default_rng(seed)
    data = Binned(X, max_bins)
    start = y.mean()
    left = y - start
    parts = []
    for _ in range(rounds):
        row = np.flatnonzero(rng.random(len(y)) < row_share) if row_share < 1 else np.arange(len(y))
        tree = grow(data, np.zeros(len(row), np.int64), row, np.ones(len(row)), left[row], 1, g, rng)
        tree = replace(tree, value=step * tree.value)
        left = left - tree.scores(X)[:, 0]
        parts.append(tree)
    parts[0] = replace(parts[0], value=parts[0].value + start)
    return join_trees(parts)
