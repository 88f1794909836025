"""Per-component ("local") failure models trained inside grouped-map tasks.

``pyspark.ml`` fits one distributed model per call, which would mean one job
per component.  Components are many and each history is small, so every
eligible component's training rows go to one ``applyInArrow`` group and a
random forest is trained there.  It travels as bytes in a model table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plantcast.models import trees


@dataclass(frozen=True)
class LocalForestParams:
    num_trees: int = 100
    max_depth: int = 15
    min_leaf: int = 3
    seed: int = 42


def fit_forest(X: np.ndarray, y: np.ndarray, p: LocalForestParams = LocalForestParams()) -> bytes:
    """Bootstrap forest with balanced class weights, serialized to bytes."""
    growth = trees.Growth(p.max_depth, p.min_leaf, max(1, int(np.sqrt(X.shape[1]))))
    return trees.fit_forest(X, y, p.num_trees, growth, balanced=True, seed=p.seed).to_bytes()


def tree_scores(model: bytes, X: np.ndarray) -> np.ndarray:
    """(rows, trees) matrix of per-tree class-1 probabilities."""
    return trees.Trees.from_bytes(model).scores(X)


def train_group(p: LocalForestParams = LocalForestParams()):
    """``applyInArrow`` function: one component's training rows -> one model row."""
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["event_id"].to_numpy(), kind="stable")
        model = fit_forest(trees.matrix(table["x"])[order], table["label"].to_numpy()[order], p)
        first = table.select(["client_id", "component_id", "n_rows", "n_pos"]).slice(0, 1)
        return first.append_column("model", pa.array([model], pa.binary()))
    return run


def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` function over rows that each carry their component's model."""
    for batch in batches:
        X = trees.matrix(batch["x"])
        scores = [tree_scores(model.as_py(), X[i:i + 1])[0] for i, model in enumerate(batch["model"])]
        yield pa.record_batch([batch["event_id"], pa.array([s.mean() for s in scores], pa.float64()), pa.array([s.std() for s in scores], pa.float64())],
                              ["event_id", "_mean", "_std"])
