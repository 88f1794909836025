"""Line dedup: drop lines that many documents share.

Line hashes are range-partitioned by line and document, so a very common line
is spread over several tasks.  A hash aggregate gives the first position of
each line in a document; small sums over these give the number of documents
and the first occurrence of all.  The result for a document is a bitmap with one
bit for each line, 1 for kept, in 64-bit words; texts are not moved to make it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.text import BLANKS, lower_ascii, wide_hash


def lines(text: Column) -> Column:
    """Lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _doc_key(id_col: str, text_col: str) -> list[Column]:
    a, b = wide_hash(F.col(id_col), F.col(text_col))
    return [a.alias("_d1"), b.alias("_d2")]


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
) -> DataFrame:
    """Per document (``_d1``, ``_d2``): ``keep``, the bitmap of its kept lines.

    A line's key is the line without white space at its ends, A-Z in lower
    case.  Keys of at least ``min_chars`` code points found in at least
    ``min_docs`` documents lose all lines, or all but the first one (by
    document id and position) with ``keep_first``.  Rows equal in id and text
    are one document.  A null id sorts before the others."""
    key = F.transform(lines(F.col(text_col)), lambda x: lower_ascii(F.btrim(x, F.lit(BLANKS))))
    each = docs.select(F.col(id_col).alias("_id"), *_doc_key(id_col, text_col), F.posexplode(key).alias("_pos", "_key"))
    k1, k2 = wide_hash(F.col("_key"))
    long_enough = F.length("_key") >= min_chars
    # lines without a key get a hash of their own, which spreads them, and match nothing
    each = each.select(
        "_id", "_d1", "_d2", "_pos",
        F.when(long_enough, k1).otherwise(F.xxhash64("_d1", "_pos")).alias("_k1"), F.when(long_enough, k2).alias("_k2"),
    )
    spread = each.filter("_k2 IS NOT NULL").repartitionByRange("_k1", "_k2", "_id", "_d1", "_d2")
    firsts = spread.groupBy("_k1", "_k2", "_id", "_d1", "_d2").agg(F.min("_pos").alias("_pos"))
    common = (
        firsts.groupBy("_k1", "_k2")
        .agg(F.count("*").alias("n"), F.min(F.struct("_id", "_d1", "_d2", "_pos")).alias("_first"))
        .filter(F.col("n") >= min_docs).drop("n")
        .checkpoint()  # a table of its own, so that the join below may split the lines of a very common key
    )
    is_first = F.struct("_id", "_d1", "_d2", "_pos").eqNullSafe(F.col("_first")) if keep_first else F.lit(False)
    bit = F.when(F.col("_first").isNull() | is_first, F.expr("shiftleft(1L, _pos % 64)")).otherwise(F.lit(0).cast("long"))
    return (
        each.join(common, ["_k1", "_k2"], "left")
        .groupBy("_d1", "_d2", F.expr("_pos DIV 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("_d1", "_d2").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select("_d1", "_d2", F.transform("words", lambda w: w.bits).alias("keep"))
    )


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Documents with their kept lines joined again, and the columns
    ``n_lines`` and ``n_dropped``.  A null text stays null."""
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, id_col, text_col, **options)
    df = docs.select(*kept, *_doc_key(id_col, text_col)).join(bitmaps, ["_d1", "_d2"], "left").withColumn("_lines", lines(F.col(text_col)))
    df = df.withColumn("_left", F.filter("_lines", lambda x, i: F.expr("1") == F.getbit(F.get("keep", F.floor(i / 64).cast("int")), i % 64)))
    text = F.when(F.col(text_col).isNotNull(), F.array_join("_left", "\n"))
    out = {"n_lines": F.size("_lines").cast("long"), "n_dropped": (F.size("_lines") - F.size("_left")).cast("long"), text_col: text}
    return df.withColumns(out).select(*kept, "n_lines", "n_dropped")


def document_lines(docs: DataFrame, **options) -> DataFrame:
    """Per document: lines before dropping, dropped ones, hash of what is left."""
    done = drop_common_lines(docs.select("doc_id", "text"), **options)
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
