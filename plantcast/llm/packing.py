"""Best-fit packing of tokenised documents into training sequences.

Documents become token pieces in one pass.  Pieces are then dealt evenly into
groups of a bounded size, and each group is packed on its own: longest first,
into the open sequence whose remaining capacity vector (tokens, documents,
attention cost) fits best.  A group wastes at most a few part-filled sequences
out of thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.vocabulary import vocabulary
from plantcast.session import ship_package

PIECES = "piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold.  ``attention`` bounds the sum of squared
    piece lengths; None leaves documents or attention unbounded."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    @classmethod
    def full(cls, tokens: int) -> Capacity:
        """Limits of documents and attention that no ``tokens`` tokens exceed: they
        help to choose a sequence and keep nothing out."""
        return cls(tokens, tokens, tokens**2)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens of each document, ``end_id`` after its
    last token.  Null and empty texts are the end token alone.

    ``tokenizer`` is a vocabulary file (.json) that every worker can read."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = vocabulary(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = tokens.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32"]).astype({id_col: batch["id"].dtype})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, f"`{id_col}` {id_type}, {PIECES}")


def best_fit(lengths: np.ndarray, capacity: Capacity, weights: tuple[float, float, float] = (1.0, 0.1, 0.1), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Among the open sequences with room in every dimension, ``norm`` takes the
    one with the smallest weighted norm of what would remain, ``dot`` the one
    whose remaining room has the largest weighted dot product with the
    piece.  Rooms and pieces count as shares of the capacity."""
    full = np.array([capacity.tokens, capacity.documents or 2**40, capacity.attention or 2**60], float)
    used_dims = [0, *([1] if capacity.documents else []), *([2] if capacity.attention else [])]
    weight = np.array(weights)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=capacity.tokens)
    room = np.empty((3, 1024))
    names, n, made = np.empty(1024, int), 0, 0
    sequence, offset = np.empty(len(lengths), int), np.empty(len(lengths), int)
    for i in order:
        size = float(lengths[i])
        item = np.array([size, 1.0, size * size])
        fits = room[0, :n] >= size
        for d in used_dims[1:]:
            fits &= room[d, :n] >= item[d]
        at = np.flatnonzero(fits)
        if len(at):
            if rule == "dot":
                score = -sum(weight[d] * item[d] * room[d, at] / full[d] ** 2 for d in used_dims)
            else:
                score = sum(weight[d] * ((room[d, at] - item[d]) / full[d]) ** 2 for d in used_dims)
            j = at[np.argmin(score)]
        else:
            if n == room.shape[1]:
                room, names = np.concatenate([room, np.empty_like(room)], axis=1), np.concatenate([names, np.empty_like(names)])
            j, n = n, n + 1
            room[:, j], names[j], made = full, made, made + 1
        sequence[i], offset[i] = names[j], full[0] - room[0, j]
        room[:, j] -= item
        if room[0, j] < least:  # nothing fits any more: the last open one takes its place
            n -= 1
            room[:, j], names[j] = room[:, n], names[n]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_size: int = 8192, **options) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``.

    ``length`` must not exceed the token capacity, and one piece alone must
    fit the other ones.  An empty table gives an empty table."""
    ship_package(pieces.sparkSession)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*kept).checkpoint()  # tokenising is done once, and numbers below stay the same
    groups = -(-pieces.count() // group_size) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, **options)
        return group.assign(sequence_id=(int(group["_group"].iloc[0]) << 32) + sequence, offset=offset)[[*kept, "sequence_id", "offset"]]

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return dealt.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")
