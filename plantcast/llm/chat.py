"""Chat formatting: recover who says what in a plain transcript.

Each line of a transcript shows a few things: a speaker marker, if any, and
whether it is the marker of the first speaker, an empty line before it, its
length and its last character.  A hidden Markov model, whose states are a role
that begins or continues a turn, is counted from labelled transcripts.
Viterbi decoding gives the likeliest roles, and turns are written in one format.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.session import ship_package

ROLES = ("system", "user", "assistant")
# state 2 * r begins a turn of ROLES[r], state 2 * r + 1 continues it
STATES = 2 * len(ROLES)
MARKER = re.compile(r"\s*(?:[#>*\[(<|]+\s*)?([^\W\d_][\w .-]{0,23}?)\s*(?:[\])>|]+\s*:?|\*+:?|:\*+|:)(?:\s+|$)")
# words that name a role in a marker
NAMES = {
    "system": 0, "context": 0, "instructions": 0,
    "user": 1, "human": 1, "question": 1, "q": 1, "customer": 1, "prompter": 1,
    "assistant": 2, "ai": 2, "bot": 2, "answer": 2, "a": 2, "agent": 2, "model": 2,
}
# markers: none, one for each role, first unknown name, other unknown name
FEATURES = {"marker": 6, "after_blank": 2, "length": 4, "end": 3}


def first_name(text: str | None) -> str | None:
    """The first name in a speaker marker that does not tell a role."""
    names = (found[1].strip().lower() for line in (text or "").split("\n") if (found := MARKER.match(line)))
    return next((name for name in names if name not in NAMES), None)


def line_features(lines: list[str], first: str | None = None) -> np.ndarray:
    """FEATURES of each line.  ``first`` is the first unknown name of the
    conversation, if earlier lines have one."""
    out, blank = [], True
    for line in lines:
        found = MARKER.match(line)
        name = found[1].strip().lower() if found else None
        text = line[found.end() :] if found else line
        if name is None:
            marker = 0
        elif name in NAMES:
            marker = 1 + NAMES[name]
        else:
            first = first or name
            marker = 4 if name == first else 5
        end = 0 if text.rstrip().endswith("?") else 1 if text.rstrip().endswith((".", "!", ":")) else 2
        out.append((marker, int(blank), min(3, len(text) // 80), end))
        blank = not line.strip()
    return np.array(out, int).reshape(-1, len(FEATURES))


def without_markers(starts: list[str]) -> list[str]:
    """First lines of turns without the names of their speakers.

    A word with a colon is a speaker where it names a role, begins several
    turns, or where each of several turns begins with one; else it is text."""
    found = [MARKER.match(line) for line in starts]
    names = [m[1].strip().lower() if m else None for m in found]
    listed = len(starts) > 1 and all(found)
    speaks = [name is not None and (listed or name in NAMES or names.count(name) > 1) for name in names]
    return [line[m.end() :] if speaker else line for line, m, speaker in zip(starts, found, speaks)]


class RoleModel:
    """Log-probabilities of first states, next states and line features."""

    def __init__(self, labelled: Iterable[tuple], prior: float = 0.5):
        """``labelled``: a transcript and the role of each turn's lines, as
        ``role`` at the first line of a turn and ``+role`` at the others, and
        the first unknown name of the conversation, if it is known."""
        start, move = np.full(STATES, prior), np.full((STATES, STATES), prior)
        seen = [np.full((STATES, size), prior) for size in FEATURES.values()]
        for text, roles, *first in labelled:
            states = [2 * ROLES.index(r.lstrip("+")) + r.startswith("+") for r in roles]
            features = line_features(text.split("\n"), *first)
            if not states:
                continue
            start[states[0]] += 1
            np.add.at(move, (states[:-1], states[1:]), 1)
            for i, table in enumerate(seen):
                np.add.at(table, (states, features[:, i]), 1)
        # a turn is continued by its own role only, and a transcript begins with a turn
        start[1::2] = 0
        for a in range(STATES):
            for b in range(1, STATES, 2):
                if b // 2 != a // 2:
                    move[a, b] = 0
        with np.errstate(divide="ignore"):
            self.start, self.move = np.log(start / start.sum()), np.log(move / move.sum(axis=1, keepdims=True))
            self.seen = [np.log(t / t.sum(axis=1, keepdims=True)) for t in seen]

    def roles(self, features: np.ndarray) -> np.ndarray:
        """The likeliest states (Viterbi)."""
        shown = sum(table[:, features[:, i]] for i, table in enumerate(self.seen)).T
        best, back = self.start + shown[0], np.empty((len(shown), STATES), int)
        for t in range(1, len(shown)):
            through = best[:, None] + self.move
            back[t] = through.argmax(axis=0)
            best = through.max(axis=0) + shown[t]
        path = [int(best.argmax())]
        for t in range(len(shown) - 1, 0, -1):
            path.append(int(back[t][path[-1]]))
        return np.array(path[::-1])

    def turns(self, text: str | None, first: str | None = None) -> list[tuple[str, str]]:
        """Role and text of each turn; none for null and blank transcripts."""
        if not text or not text.strip():
            return []
        lines = text.split("\n")
        states = self.roles(line_features(lines, first))
        out = [(ROLES[state // 2], []) for state in states if state % 2 == 0]
        starts = iter(without_markers([line for state, line in zip(states, lines) if state % 2 == 0]))
        turn = -1
        for state, line in zip(states, lines):
            turn += state % 2 == 0
            out[turn][1].append(line if state % 2 else next(starts))
        return [(role, "\n".join(part).strip()) for role, part in out]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in one canonical format.  A text cannot end its turn: each ``<|`` in
    it gets a backslash between, and those with backslashes one more."""
    escaped = lambda text: re.sub(r"<(\\*)\|", r"<\\\1|", text)
    return "".join(f"<|{role}|>\n{escaped(text)}\n<|end|>\n" for role, text in turns)


def with_first_names(parts: DataFrame, id_col: str, part_col: str, text_col: str = "text") -> DataFrame:
    """Parts of conversations with ``first_name``, the first unknown name of the
    whole conversation, so that a speaker counts the same in all its parts."""
    ship_package(parts.sparkSession)

    @F.pandas_udf("string")
    def name(text: pd.Series) -> pd.Series:
        return text.map(first_name).astype(object)

    named = parts.select(F.col(id_col).alias("_id"), F.col(part_col).alias("_part"), name(text_col).alias("_name"))
    firsts = named.groupBy("_id").agg(F.min_by("_name", F.when(F.col("_name").isNotNull(), F.col("_part"))).alias("first_name"))
    return parts.drop("first_name").join(firsts.filter("first_name IS NOT NULL"), F.col(id_col).eqNullSafe(F.col("_id")), "left").drop("_id")


def fit_roles(labelled: DataFrame, sample: int = 2000) -> RoleModel:
    """A model from about ``sample`` rows of ``text``, ``roles`` and, if there, ``first_name``, and never more, picked by hash.
    Transcripts with a line of unknown role (null) teach nothing."""
    known = labelled.filter("text IS NOT NULL AND forall(roles, r -> r IS NOT NULL)")
    share = sample / max(sample, known.count())
    picked = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= share * (1 << 20)).limit(sample)
    return RoleModel(picked.select("text", "roles", *(c for c in picked.columns if c == "first_name")).collect())


def format_transcripts(transcripts: DataFrame, model: RoleModel, text_col: str = "text", first_col: str | None = None) -> DataFrame:
    """Transcripts with ``turns`` (role and text) and ``formatted``, instead of
    their text and ``first_col``, the first unknown name of the conversation.  Null and blank transcripts have no turns and an empty format."""
    ship_package(transcripts.sparkSession)
    kept = [c for c in transcripts.columns if c not in (text_col, first_col, "turns", "formatted")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [model.turns(t, first) for t, first in zip(batch.pop("_text"), batch.pop("_first"))]
            yield batch.assign(turns=[[{"role": r, "text": t} for r, t in x] for x in turns], formatted=[render(x) for x in turns])

    rows = transcripts.select(*kept, F.col(text_col).alias("_text"), (F.col(first_col) if first_col else F.lit(None).cast("string")).alias("_first"))
    schema = "".join(f"`{c}` {t}, " for c, t in rows.dtypes if c not in ("_text", "_first"))
    return rows.mapInPandas(parse, f"{schema}turns array<struct<role:string,text:string>>, formatted string")
