"""Benchmark decontamination: find test-set n-grams in training documents.

The normalised word n-grams of a benchmark form a hash set that travels with
the plan.  One narrow pass over the documents hashes every word window, looks
it up, and compares the words of each hit, so documents are not shuffled.  A
benchmark with more n-grams than ``max_set`` is matched by a join instead,
with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.text import lower_ascii

# runs of digits, lower-case ASCII letters and non-ASCII characters
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# a word of the original text with the separators before it
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
HITS = "array<struct<pos:int,len:int,gram:string>>"


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _with_gram_hashes(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``_g{n}``: the hash of the n words from each position of ``_words``.

    Hashes of 2, 4 and 8 words are built from pairs of shorter ones, and any
    other length from two overlapping ones, so the work for each word does
    not depend on the length.  Entries past the last full window are
    meaningless."""
    df = df.withColumn("_h1", F.transform("_words", lambda w: F.xxhash64(w)))
    power = 1

    def joined(name: str, shift: int) -> Column:
        later = F.slice(name, shift + 1, F.size(name))
        return F.zip_with(name, later, lambda a, b: F.xxhash64(a, b))

    while 2 * power <= max(lengths, default=1):
        df = df.withColumn(f"_h{2 * power}", joined(f"_h{power}", power))
        power *= 2
    for n in lengths:
        p = 1 << (n.bit_length() - 1)
        df = df.withColumn(f"_g{n}", joined(f"_h{p}", n - p) if n > p else F.col(f"_h{p}"))
    return df


def benchmark_grams(benchmark: DataFrame, n: int = 13, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct n-grams of a benchmark: ``gram``, ``len``, ``hash``, ``items``.

    An item of fewer than n words, but not none, is one window.  Items
    without words or with null text have none.  Null ids are left out of
    ``items``, but their windows count."""
    base = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("_words"))
    base = base.filter(F.size("_words") > 0).withColumn("len", F.least(F.size("_words"), F.lit(n)))
    lengths = sorted(r.len for r in base.select("len").distinct().collect())  # n values at most
    hashed = _with_gram_hashes(base, lengths)
    by_length = F.coalesce(*[F.when(F.col("len") == k, F.col(f"_g{k}")) for k in lengths]) if lengths else F.array(F.lit(0).cast("long"))
    return (
        hashed.select("item", "len", "_words", F.posexplode(by_length).alias("pos", "hash"))
        .filter("pos <= size(_words) - len")
        .groupBy(F.array_join(F.slice("_words", F.col("pos") + 1, F.col("len")), " ").alias("gram"), "len", "hash")
        .agg(F.collect_set("item").alias("items"))
    )


def find_grams(docs: DataFrame, grams: DataFrame, text_col: str = "text", max_set: int = 100_000) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside any benchmark window) and
    ``hits`` (position, length and words of every window found).

    Null and empty texts have no words and no hits.  Names with a leading
    underscore are used inside; the other columns pass through."""
    rows = grams.select("gram", "len", "hash").limit(max_set + 1).collect()  # bounded by the limit
    small = len(rows) <= max_set
    lengths = sorted({r.len for r in (rows if small else grams.select("len").distinct().collect())})
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "hits")]
    df = docs.select(*kept).withColumn("_words", words(F.col(text_col)))
    if small:
        df = _with_gram_hashes(df, lengths)
        found = []
        for n in lengths:
            of = [r for r in rows if r.len == n]
            hashes, texts = ",".join(f"{r.hash}L" if r.hash > -(2**63) else "(-9223372036854775807L - 1L)" for r in of), ",".join(f"'{r.gram}'" for r in of)
            found.append(F.expr(
                f"array_compact(transform(_g{n}, (x, i) -> CASE WHEN x IN ({hashes}) AND i <= size(_words) - {n} "
                f"AND array_join(slice(_words, i + 1, {n}), ' ') IN ({texts}) "
                f"THEN named_struct('pos', i, 'len', {n}, 'gram', array_join(slice(_words, i + 1, {n}), ' ')) END))"
            ).cast(HITS))
        hits = F.array().cast(HITS) if not found else found[0] if len(found) == 1 else F.array_sort(F.concat(*found))
        df = df.withColumn("hits", hits)
    else:
        df = _by_join(df, grams, lengths)
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, h: F.struct(
            (a.n + F.greatest(F.lit(0), h.pos + h.len - F.greatest(a.upto, h.pos))).alias("n"),
            F.greatest(a.upto, h.pos + h.len).alias("upto"),
        ),
        lambda a: a.n.cast("long"),
    )
    return df.select(*kept, F.size("_words").cast("long").alias("n_words"), covered.alias("n_hit"), "hits")


def _by_join(df: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """The same hits for a benchmark too large for a set in the plan."""
    df = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()  # row numbers must not change between the two reads
    hashed = _with_gram_hashes(df.select("_row", "_words"), lengths)
    windows = None
    for n in lengths:
        one = hashed.select("_row", "_words", F.posexplode(f"_g{n}").alias("pos", "hash")).filter(f"pos <= size(_words) - {n}")
        one = one.select("_row", "pos", F.lit(n).alias("len"), "hash", F.array_join(F.slice("_words", F.col("pos") + 1, n), " ").alias("gram"))
        windows = one if windows is None else windows.unionByName(one)
    hits = windows.join(grams.select("hash", "gram"), ["hash", "gram"]).groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("pos", "len", "gram"))).alias("hits"))
    return df.join(hits, "_row", "left").withColumn("hits", F.coalesce(F.col("hits").cast(HITS), F.array().cast(HITS)))


def is_contaminated(min_share: int = 20) -> Column:
    """True when at least one word in ``min_share`` lies inside a benchmark window."""
    return (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words"))


def remove_documents(docs: DataFrame, grams: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Documents that are not contaminated, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("_own"), F.col(text_col).alias("_text"))
    found = find_grams(rows, grams, "_text", **options).withColumn("_row", F.monotonically_increasing_id())
    # reading the row number keeps the filter above the windows, which would else be hashed again for it
    return found.filter(~is_contaminated() & (F.col("_row") >= 0)).select("_own.*")


def remove_spans(docs: DataFrame, grams: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, each without the words that benchmark windows cover.

    The separators before a removed word go with it.  Texts without hits,
    null ones included, stay as they are."""
    found = find_grams(docs.select(F.struct(*docs.columns).alias("_own"), F.col(text_col).alias("_text")), grams, "_text", **options)
    pieces = F.regexp_extract_all("_text", F.lit(PIECE), F.lit(0))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.pos, h.pos + h.len - 1))))
    found = found.withColumns({"_pieces": pieces, "_tail": F.regexp_extract("_text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0), "_covered": covered})
    left = F.array_join(F.transform(F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "_covered")), lambda i: F.get("_pieces", i)), "")
    text = F.when(F.size("hits") > 0, F.concat(left, "_tail")).otherwise(F.col("_text"))
    return found.select(*[text.alias(c) if c == text_col else F.col("_own")[c].alias(c) for c in docs.columns])


def document_hits(docs: DataFrame, benchmark: DataFrame, n: int = 13, **options) -> DataFrame:
    """Per document: its words, the hit ones, and the benchmark items behind them."""
    grams = benchmark_grams(benchmark, n)
    found = find_grams(docs.select("doc_id", "text"), grams, **options)
    found = found.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "n_words", "n_hit",
        F.explode_outer(F.array_distinct(F.transform("hits", lambda h: h.gram))).alias("gram"),
    )
    return (
        found.join(grams.select("gram", "items"), "gram", "left")
        .groupBy("row", "doc_id", "n_words", "n_hit")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        )
    )
