"""Language identification from several kinds of evidence.

A document's language is the likeliest one given its text, the language its
markup declares, the suffix of its address and the other documents of its host.
Text models are letter-trigram counts over all documents that declare a
language.  A host's prior is its share of declared languages, smoothed by that
of its domain, which is smoothed by its suffix and that one by all documents.
A text that is no more like any language than like random bytes is ``und``.

The languages are those that enough documents declare.  A document that declares
another one keeps it, unless a known language fits its text about as well as
it fits its own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.text import wide_hash
from plantcast.session import ship_package

UNKNOWN = "und"
MOST_LANGUAGES = 200  # bounds the models; declared ones beyond are kept as above
# by how much less likely than in its own language a trigram is if the text is in another one, at least
FOREIGN = 1.0
# trigrams are hashed to this many codes, so a text model has a fixed size
CODES = 1 << 14
LETTERS = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint32)
# chance that a declared language, or a suffix that is a language code, is right
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
# neighbouring trigrams say the same thing in part
TEXT_WEIGHT = 0.3


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed trigrams with a letter; all other characters are blanks."""
    data = LETTERS[np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)]
    whole = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    whole = whole[whole != 0x202020]
    return np.bincount((whole * np.uint32(2654435761)) >> np.uint32(18), minlength=CODES)


def known_languages(docs: DataFrame, min_docs: int = 10) -> tuple[str, ...]:
    """Tags that at least ``min_docs`` rows of ``declared`` have; ``und`` alone if none has."""
    counts = docs.filter("declared IS NOT NULL").groupBy("declared").count().filter(F.col("count") >= min_docs)
    return tuple(sorted(r.declared for r in counts.orderBy(F.desc("count"), "declared").limit(MOST_LANGUAGES).collect())) or (UNKNOWN,)


def text_models(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probabilities (CODES x languages and ``und``) from all rows of
    ``text`` and ``declared``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), CODES), np.int64)
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"]):
                total[languages.index(declared)] += trigram_counts(text)
        language, code = np.nonzero(total)
        yield pd.DataFrame({"language": language, "code": code, "n": total[language, code]})

    known = docs.select("text", "declared").filter(F.col("declared").isin(*languages))
    rows = known.mapInPandas(count, "language int, code int, n long").groupBy("language", "code").agg(F.sum("n").alias("n")).collect()  # CODES * languages at most
    counts = np.full((CODES, len(languages)), 0.5)
    for language, code, n in rows:
        counts[code, language] += n
    return np.hstack([np.log(counts / counts.sum(axis=0)), np.full((CODES, 1), -np.log(CODES))])


def host_priors(docs: DataFrame, languages: tuple[str, ...] | None = None, strength: float = 10.0) -> DataFrame:
    """``host`` and ``prior``, the share of each language (by default all that are
    declared), from all rows of ``host`` and ``declared``."""
    languages = languages or known_languages(docs, min_docs=1)
    n = [F.count_if(F.col("declared") == x).cast("double") for x in languages]
    hosts = docs.groupBy("host").agg(F.array(*n).alias("own"))
    labels = F.split("host", r"\.")
    levels = {"domain": F.concat_ws(".", F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2)), "suffix": F.element_at(labels, -1)}
    whole = hosts.agg(*[F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)) for i in range(len(languages))]).first()
    shares = [(k + strength / len(languages)) / (sum(whole) + strength) for k in whole]
    table = hosts.withColumns(levels).withColumn("prior", F.array(*map(F.lit, shares)))
    for level in ("suffix", "domain", "host"):
        sums = table.groupBy(level).agg(F.array(*[F.sum(F.col("own")[i]) for i in range(len(languages))]).alias("sums"))
        total = F.aggregate("sums", F.lit(0.0), lambda a, x: a + x)
        smoothed = F.zip_with("sums", "prior", lambda k, p: (k + strength * p) / (total + strength))
        table = table.join(sums, level).withColumn("prior", smoothed).drop("sums")
    return table.select("host", "prior")


def host_of(address: Column) -> Column:
    """Lower-case host of a URL; anything else is a host as it is."""
    return F.lower(F.coalesce(F.regexp_extract(F.concat(F.lit("//"), F.regexp_replace(address, r"\A[^/?#]*://", "")), r"\A//([^/?#]*)", 1), F.lit("")))


def identify(
    docs: DataFrame, text: Column, declared: Column, address: Column, languages: tuple[str, ...] | None = None, min_confidence: float = 0.5, drop: tuple[str, ...] = (),
) -> DataFrame:
    """Documents with ``language``, ``confidence`` and ``accepted``, without the columns in ``drop``.

    ``declared`` counts by its primary subtag; null, it says
    nothing.  A null address belongs to the empty host.  Texts without
    letters, null ones included, are ``und``, and ``und`` and doubtful texts are
    not accepted."""
    added = ("language", "confidence", "accepted")
    kept = [c for c in docs.columns if c not in added and c not in drop]
    tag = F.lower(F.regexp_extract(declared, r"\A\s*([A-Za-z]+)", 1))
    rows = docs.withColumns({"_text": text, "_declared": F.when(tag != "", tag), "_host": host_of(address)})
    evidence = rows.select(F.col("_text").alias("text"), F.col("_declared").alias("declared"), F.col("_host").alias("host"))
    languages = languages or known_languages(evidence)
    models = text_models(evidence, languages)
    typical = float((np.exp(models) * models).sum(axis=0)[:-1].mean()) if languages != (UNKNOWN,) else 2 - float(np.log(CODES))
    priors = host_priors(evidence.drop("text"), languages).checkpoint()  # a table of its own, so that the join below may split a very common host

    def likelihoods(text: str | None) -> list[float] | None:
        counts = trigram_counts(text)
        return [*(counts @ models).tolist(), float(counts.sum() * (typical - FOREIGN))] if counts.any() else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(_scores=[*map(likelihoods, batch.pop("_text"))])

    carried = rows.select(*kept, "_declared", "_host", "_text")
    schema = ", ".join(f"`{c}` {t}" for c, t in carried.dtypes if c != "_text")
    scored = carried.mapInPandas(score, f"{schema}, _scores array<double>").join(priors.withColumnRenamed("host", "_host"), "_host", "left")
    suffix, others = F.element_at(F.split("_host", r"\."), -1), max(1, len(languages) - 1)
    says = lambda given, x, right: F.coalesce(F.when(given == x, np.log(right)).when(given.isNotNull(), np.log((1 - right) / others)), F.lit(0.0))
    foreign = ~F.col("_declared").isin(*languages)
    suffix = F.when(suffix.isin(*languages), suffix)
    total = [
        TEXT_WEIGHT * F.col("_scores")[i] + F.log(F.col("prior")[i]) + says(F.col("_declared"), x, DECLARED_RIGHT) + says(suffix, x, SUFFIX_RIGHT)
        for i, x in enumerate(languages)
    ]
    total.append(TEXT_WEIGHT * F.col("_scores")[len(languages)] + float(np.log(0.01)))
    total.append(F.when(foreign, TEXT_WEIGHT * F.col("_scores")[len(languages) + 1] + float(np.log(DECLARED_RIGHT / 10))).otherwise(float("-inf")))
    names = [*map(F.lit, [*languages, UNKNOWN]), F.coalesce("_declared", F.lit(UNKNOWN))]
    best = F.array_max(F.array(*[F.struct(t.alias("score"), x.alias("language")) for t, x in zip(total, names)]))
    done = scored.withColumn("_total", F.array(*total)).withColumn("_best", best)
    confidence = 1 / F.aggregate("_total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_best.score")))
    language = F.when(F.col("_scores").isNull(), UNKNOWN).otherwise(F.col("_best.language"))
    done = done.select(*kept, language.alias("language"), F.when(F.col("_scores").isNotNull(), confidence).otherwise(1.0).alias("confidence"))
    return done.withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("confidence") >= min_confidence))


def keep_accepted(docs: DataFrame, text: Column, declared: Column, address: Column, **options) -> DataFrame:
    """Documents in an accepted language, with their own columns.

    Verdicts are made without moving texts by host, and rows meet their
    verdict by a hash of what it depends on."""
    k1, k2 = wide_hash(text, declared, address)
    keyed = docs.withColumns({"_k1": k1, "_k2": k2})
    judged = identify(keyed, text, declared, address, drop=tuple(docs.columns), **options)
    return keyed.join(judged.filter("accepted").select("_k1", "_k2").distinct(), ["_k1", "_k2"], "left_semi").select(*docs.columns)


def markup_language(html: Column) -> Column:
    """Language that a page's ``html`` element declares; empty if none."""
    return F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z-]+)", 1)


def markup_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
