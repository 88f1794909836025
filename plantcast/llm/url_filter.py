"""URL filter: explicit rules first, a character language model for the rest.

URLs that an allow or block rule decides are the training data.  Two
variable-order Markov models (contexts of two, one and no characters, each
smoothed by the shorter one) give the log-likelihood of a URL as accepted and
as rejected; the difference per character, against a threshold calibrated on
the accepted URLs, decides where no rule does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.text import lower_ascii

# every character outside this set counts as one and the same symbol, so there
# are at most 48 ** 3 contexts with their next character
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789/:.-_?=&%#^"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-case;
    empty for null and for a URL without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, else null."""
    out = F
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        out = out.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return out if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def _trigrams(urls: DataFrame) -> DataFrame:
    """One row for each character of each URL, with the two before it."""
    folded = F.concat(F.lit("^^"), F.regexp_replace(lower_ascii(F.col("url")), rf"[^{SYMBOLS[:-1]}]".replace("-", r"\-"), "^"))
    every = F.transform(F.sequence(F.lit(1), F.length("_text") - 2), lambda i: F.substring("_text", i, F.lit(3)))
    return urls.withColumn("_text", folded).filter("length(_text) > 2").withColumn("gram", F.explode(every)).drop("_text")


def log_ratios(urls: DataFrame, strength: float = 4.0) -> DataFrame:
    """``gram``, ``ratio``: log P(accepted) - log P(rejected) of a character
    after the two before it, for every gram of ``urls`` (url, verdict, n).

    Each probability is (count + strength * P of the shorter context) /
    (context count + strength); the shortest one is uniform."""
    n = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)).cast("double")
    counts = _trigrams(urls).groupBy("gram").agg(n("allow").alias("a3"), n("block").alias("r3")).checkpoint()  # read once for each context length
    table = counts.select("*", F.substring("gram", 1, 2).alias("c3"), F.substring("gram", 2, 2).alias("g2"), F.substring("gram", 2, 1).alias("c2"), F.substring("gram", 3, 1).alias("g1"))
    for key, order in (("c3", "c3"), ("g2", "2"), ("c2", "c2"), ("g1", "1")):
        sums = table.groupBy(key).agg(F.sum("a3").alias(f"a{order}"), F.sum("r3").alias(f"r{order}"))
        table = table.join(sums, key)
    total = counts.agg(F.sum("a3").alias("a"), F.sum("r3").alias("r")).first()

    def p(side: str) -> Column:
        out = (F.col(f"{side}1") + strength / len(SYMBOLS)) / ((total[side] or 0.0) + strength)
        out = (F.col(f"{side}2") + strength * out) / (F.col(f"{side}c2") + strength)
        return (F.col(f"{side}3") + strength * out) / (F.col(f"{side}c3") + strength)

    return table.select("gram", (F.log(p("a")) - F.log(p("r"))).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule], miss: float = 0.02, strength: float = 4.0) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``score`` is the mean log ratio per character.  A URL without a rule is
    blocked when it is likelier as a rejected one and also below the threshold
    that only a share ``miss`` of the accepted URLs falls short of.  Null and empty URLs have no score and are allowed, as is
    every URL when the rules accept or reject nothing to learn from."""
    added = ("host", "path", "rule", "score", "verdict")
    kept = [c for c in pages.columns if c not in added]
    df = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    df = df.withColumn("_rule", matching_rule(rules))
    urls = df.groupBy("url", F.col("_rule.verdict").alias("verdict")).agg(F.count("*").alias("n"))
    ratios = log_ratios(urls, strength)  # at most len(SYMBOLS) ** 3 rows
    scores = _trigrams(urls).join(F.broadcast(ratios), "gram").groupBy("url", "verdict", "n").agg(F.avg("ratio").alias("score")).checkpoint()
    learned = scores.agg(
        F.expr(f"percentile_approx(score, {miss}, 10000) FILTER (WHERE verdict = 'allow')").alias("threshold"),
        F.expr("count_if(verdict = 'block')").alias("blocked"),
    ).first()
    too_low = F.lit(False) if learned.threshold is None or not learned.blocked else F.coalesce(F.col("score") < min(learned.threshold, 0.0), F.lit(False))
    return df.join(scores.select("url", "score"), "url", "left").select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"), "score",
        F.coalesce(F.col("_rule.verdict"), F.when(too_low, "block").otherwise("allow")).alias("verdict"),
    )
