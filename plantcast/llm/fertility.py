"""Tokeniser fertility: text that a public vocabulary splits oddly is odd text.

Each document is measured with a vocabulary that falls back to bytes:
characters per token, share of fallback tokens, and entropy of its tokens.
The usual value of a measure at a given length, and its spread, are computed over
all documents of a language (or of a script, where no language is given), and
documents outside the band are rejected.  Counts of symbols and repeats
give a plain verdict before that.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.vocabulary import vocabulary
from plantcast.session import ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# measure: least half-width of its band
MEASURES = {"chars_per_token": 0.1, "fallback_share": 0.02, "entropy": 0.05}
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# with the scripts there are fewer than 20,000 kinds of text, so tables by kind can be broadcast
LANGUAGE = re.compile("[a-z]{2,3}")


def words(text: str) -> list[str]:
    """Words between ASCII white space; other white space is part of a word."""
    return [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").split()]


def repeated_words(text_words: list[str], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur twice or more in the text."""
    grams = list(zip(*(text_words[i:] for i in range(window))))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    again = np.fromiter((counts[g] > 1 for g in grams), bool, len(grams))
    covered = np.zeros(len(text_words), bool)
    for i in range(window):
        covered[i : i + len(grams)] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def script(text: str) -> str:
    """Script of most letters; ``NONE`` without letters."""
    found = Counter()
    for char, n in Counter(text).items():
        if char.isalpha():
            found[unicodedata.name(char, "UNKNOWN").split()[0]] += n
    return min(found, key=lambda s: (-found[s], s), default="NONE")


def measure(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per document: COUNTS, ``n_tokens``, MEASURES and ``kind``, its language
    code of two or three letters, or else its script.  Null texts are empty; a
    text without tokens has null measures."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [*COUNTS, "n_tokens", *MEASURES, "kind"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = vocabulary(tokenizer)
        for batch in (whole[i : i + 500] for whole in batches for i in range(0, len(whole), 500)):  # words take much more room than texts
            texts = [t or "" for t in batch["text"]]
            split = [words(t) for t in texts]
            pieces.prepare(split)
            rows = []
            for text, own, lang in zip(texts, split, batch["lang"]):
                ids = pieces.encode(own)
                n, chars = len(ids), sum(map(len, own))
                share = np.unique(ids, return_counts=True)[1] / max(n, 1)
                measures = (chars / n, pieces.is_byte[ids].mean(), -(share * np.log2(share)).sum() / max(np.log2(n), 1)) if n else (None,) * 3
                rows.append((len(own), chars, sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_words(own), n, *measures, lang if lang and LANGUAGE.fullmatch(lang) else script(text)))
            yield pd.DataFrame(rows, columns=names).assign(id=batch["id"].to_numpy())[["id", *names]]

    schema = f"id {id_type}, {', '.join(f'{c} long' for c in [*COUNTS, 'n_tokens'])}, {', '.join(f'{c} double' for c in MEASURES)}, kind string"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return rows.mapInPandas(count, schema).withColumnRenamed("id", id_col)


def bands(measured: DataFrame, width: float = 3.0) -> DataFrame:
    """Per ``kind`` and measure: the line through its values over the logarithm
    of the token count, and the half-width of the band around it.

    The half-width is ``width`` interquartile ranges of the distances from the line."""
    size = F.log2("n_tokens")
    lines = measured.groupBy("kind").agg(
        *[F.coalesce(F.regr_slope(m, size), F.lit(0.0)).alias(f"{m}_slope") for m in MEASURES],
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES],
        F.avg(F.when(F.col("n_tokens") > 0, size)).alias("size_mean"), F.expr("percentile_approx(n_tokens, 0.5)").alias("usual_tokens"),
    )
    apart = measured.join(F.broadcast(lines), "kind")
    spread = apart.groupBy("kind").agg(*[F.percentile_approx(_distance(m), [0.25, 0.5, 0.75], 10000).alias(m) for m in MEASURES])
    return lines.join(spread.select(
        "kind", *[F.col(m)[1].alias(f"{m}_middle") for m in MEASURES],
        *[F.greatest(F.lit(least), width * (F.col(m)[2] - F.col(m)[0])).alias(f"{m}_width") for m, least in MEASURES.items()],
    ), "kind")


def _distance(name: str) -> Column:
    return F.col(name) - F.col(f"{name}_mean") - F.col(f"{name}_slope") * (F.log2("n_tokens") - F.col("size_mean"))


def judge(docs: DataFrame, tokenizer: str, width: float = 3.0, min_words: int = 10, max_repeat_percent: int = 20, **columns) -> DataFrame:
    """Measures with ``base_failed`` and ``kept``.

    Texts shorter than usual vary more, so their band is wider by the square
    root of how much shorter they are.  Documents without tokens fail."""
    measured = measure(docs, tokenizer, **columns).checkpoint()  # read three times
    stretch = F.greatest(F.lit(1.0), F.sqrt(F.col("usual_tokens") / F.greatest("n_tokens", F.lit(1))))
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.abs(_distance(m) - F.col(f"{m}_middle")) <= F.col(f"{m}_width") * stretch
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    done = measured.join(F.broadcast(bands(measured, width)), "kind", "left")
    return done.select(*measured.columns, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))
