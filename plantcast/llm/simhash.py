"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Two 64-bit fingerprints at most three bits apart have a half that differs in
at most one bit.  Each distinct fingerprint is therefore indexed under both
halves as they are and with each bit left out, equal keys meet in a join, and
full distances are checked inside each bucket, which passes on only the links
that hold its members together.  Buckets of more than ``bucket_size`` members are
indexed once more in the same way, on the two quarters of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.components import connected_components
from plantcast.session import ship_package

MAX_DISTANCE = 3  # the halves and quarters below rely on it


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z only, ASCII white space only
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    else:
        shingles, n = ([b" ".join(words)], 1) if words else ([], 0)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(hashes[i : i + 4096].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """Documents with ``_fp``, the fingerprint as a signed 64-bit number.

    Texts without words, null ones included, have fingerprint zero."""
    ship_package(docs.sparkSession)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(_fp=[fingerprint(t, shingle) for t in batch.pop("_text")])

    kept = [c for c in docs.columns if c != text_col]
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInPandas(add, f"{schema}_fp long")


def _variants(part: Column, bits: int, number: int) -> Column:
    """Keys of a segment: itself, and itself without each of its bits."""
    first = number * (bits + 1)
    holes = F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: F.lit(1).cast("long") * F.call_function("shiftleft", F.lit(1).cast("long"), i))
    cut = F.transform(holes, lambda hole, i: (first + 1 + i).cast("long") * (1 << bits) + part.bitwiseAND(F.bitwise_not(hole)))
    return F.concat(F.array(F.lit(first << bits).cast("long") + part), cut)


def _part(value: Column, at: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << bits) - 1))


def linked(members: np.ndarray) -> list[tuple[int, int]]:
    """Links at most MAX_DISTANCE bits long that join the members as all such links would."""
    left, links = np.asarray(members, np.int64), []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            one = todo.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= MAX_DISTANCE
            found, left = left[near], left[~near]
            links += [(int(one), int(x)) for x in found]
            todo.extend(found)
    return links


def _verify(buckets: DataFrame) -> DataFrame:
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = set()
            for members in batch["members"]:
                if len(members) == 2:
                    a, b = map(int, members)
                    if ((a ^ b) & (2**64 - 1)).bit_count() <= MAX_DISTANCE:
                        links.add((min(a, b), max(a, b)))
                else:
                    links.update(linked(members))
            yield pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")

    return buckets.select("members").mapInPandas(check, "a long, b long").distinct()


def links(distinct: DataFrame, bucket_size: int = 1024) -> DataFrame:
    """Links between distinct fingerprints (column ``_fp``) that connect all
    those within MAX_DISTANCE bits of each other."""
    fp = F.col("_fp")
    keyed = distinct.select("_fp", F.explode(F.concat(_variants(_part(fp, 0, 32), 32, 0), _variants(_part(fp, 32, 32), 32, 1))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keyed.join(sizes, "key")
    small = shared.filter(F.col("n") <= bucket_size).groupBy("key").agg(F.collect_list("_fp").alias("members"))
    # the half that the key leaves open
    other = F.when(F.col("key") < (33 << 32), F.shiftrightunsigned("_fp", 32)).otherwise(_part(fp, 0, 32))
    finer = F.explode(F.concat(_variants(_part(other, 0, 16), 16, 0), _variants(_part(other, 16, 16), 16, 1))).alias("finer")
    large = shared.filter(F.col("n") > bucket_size).select("_fp", "key", finer)
    # at most 18 bits are open here, so a bucket holds 2 ** 18 members at the very most
    large = large.groupBy("key", "finer").agg(F.collect_list("_fp").alias("members")).filter("size(members) > 1")
    return _verify(small.select("members").unionByName(large.select("members")))


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of at most MAX_DISTANCE bits
    lead to.  Equal rows give equal results; null ids never name a component
    that has another id."""
    prints = fingerprints(docs.select(F.col(id_col), F.col(text_col)), shingle, text_col).checkpoint()
    distinct = prints.groupBy("_fp").agg(F.min(id_col).alias("_least")).checkpoint()
    roots = connected_components(links(distinct, **options))
    named = distinct.join(roots, F.col("_fp") == F.col("node"), "left").select("_fp", "_least", F.coalesce("root", "_fp").alias("_root"))
    least = named.groupBy("_root").agg(F.min("_least").alias("component_id"))
    members = named.select("_fp", "_root").join(least, "_root").select("_fp", "component_id")
    return prints.join(members, "_fp").select(id_col, F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without an id come after all others.  Different texts with one id
    are different documents; equal rows leave one.  The columns stay as they are."""
    number = F.col(id_col).cast("long")
    keyed = docs.withColumn("_key", F.struct(number.isNull().alias("last"), F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64(text_col).alias("text")))
    chosen = near_duplicates(keyed, id_col="_key", text_col=text_col, **options).select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(chosen, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
