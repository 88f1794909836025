"""Repeated-passage dedup: remove every byte of a passage that occurs before.

Sorting all suffixes of a corpus through ``length`` bytes, most significant
digit first, leaves equal groups that are exactly its repeated windows.  Here
the digits are wide and only a sparse set of suffixes is sorted.  The
smallest hash of 24 bytes inside a window marks its anchor, so equal windows
have equal anchors, and one anchor stands for about forty windows.

First pass: anchors are dealt and sorted by their 24 bytes, then by a hash of
all bytes that their windows cover.  Anchors equal in both repeat all windows
of the first one.  Second pass: where equal 24 bytes have different
surroundings, the windows themselves are compared, first occurrence first.
All other anchors drop out after the first digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.storage import shared_path
from plantcast.session import ship_package

GRAM = 24
# starts of windows that are looked at in one go; their places fit the low 24 bits of a hash
BLOCK = 1 << 22
LOW = np.uint64((1 << 24) - 1)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, first window start and end of the last window of each anchor."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - GRAM + 1
    h = words[:n] * MIX[0]
    for at, mix in ((8, MIX[1]), (16, MIX[2])):
        h ^= h >> np.uint64(29)
        h += words[at : at + n]
        h *= mix
    h ^= h >> np.uint64(32)
    h *= MIX[0]
    least, width, full = (h & ~LOW) | np.arange(n, dtype=np.uint64), 1, length - GRAM + 1
    while 2 * width <= full:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < full:
        least = np.minimum(least[: width - full], least[full - width :])
    place = (least & LOW).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return h[place[start]].view(np.int64), start, np.append(start[1:], len(place)) + length - 1


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, hash of the covered bytes, start and size of the covered
    bytes, for each anchor of a text; nothing for texts below ``length``."""
    parts = []
    for at in range(0, len(data) - length + 1, BLOCK):
        block = data[at : at + BLOCK + length - 1]
        gram, start, end = _anchors(block, length)
        covered = np.fromiter((xxhash.xxh3_64_intdigest(block[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
        parts.append((gram, covered.view(np.int64), start + at, end - start))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 4


def _first_digit(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges whose windows all repeat (``check`` false) or may do so (true)."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(doc, *anchors(text.encode("utf-8", "surrogatepass"), length)) for doc, text in zip(batch["doc"], batch["text"])]
            doc = np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) for p in parts])
            gram, covered, start, size = (np.concatenate([p[i] for p in parts] or [np.empty(0, np.int64)]) for i in range(1, 5))
            # an anchor that repeats within the batch is settled here, and dealt by a number of its own
            order = np.lexsort((start, doc, covered, gram))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (gram[order[1:]] == gram[order[:-1]]) & (covered[order[1:]] == covered[order[:-1]])
            gram = np.where(again, (doc * 1000003 + start) * int(MIX[2] >> np.uint64(2)), gram)
            yield pd.DataFrame({"gram": gram, "covered": covered, "doc": doc, "span": start * 1024 + size, "again": again})

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last first anchor: whether it has company shows in the next one
        last = None

        def out(rows: pd.DataFrame, check: bool) -> pd.DataFrame:
            return rows[["doc", "span", "gram"]].assign(check=check)

        for batch in batches:
            done = batch["again"].to_numpy()
            if done.any():
                yield out(batch[done], False)
                batch = batch[~done]
            if batch.empty:
                continue
            gram, covered = batch["gram"].to_numpy(), batch["covered"].to_numpy()
            first = np.ones(len(batch), bool)
            first[1:] = (gram[1:] != gram[:-1]) | (covered[1:] != covered[:-1])
            if last is not None:
                first[0] = (gram[0], covered[0]) != last
            last = (gram[-1], covered[-1])
            yield out(batch[~first], False)
            firsts = batch[first].assign(mixed=False)
            if held is not None:
                firsts = pd.concat([held, firsts])
            same = firsts["gram"].to_numpy()[1:] == firsts["gram"].to_numpy()[:-1]
            mixed = firsts["mixed"].to_numpy(copy=True)
            mixed[1:] |= same
            mixed[:-1] |= same
            firsts["mixed"] = mixed
            held = firsts.iloc[-1:]
            firsts = firsts.iloc[:-1]
            yield out(firsts[firsts["mixed"]], True)
        if held is not None:
            yield out(held[held["mixed"]], True)

    found = docs.mapInPandas(sample, "gram long, covered long, doc long, span long, again boolean")
    dealt = found.repartition("gram").sortWithinPartitions("gram", "covered", "doc", "span")
    return dealt.mapInPandas(settle, "doc long, span long, gram long, check boolean")


def _windows(packed: DataFrame, checks: DataFrame, length: int, group_size: int) -> DataFrame:
    """Byte ranges whose windows occur before, out of those to check."""
    sizes = checks.groupBy("gram").agg(F.count("*").alias("n"))
    listed = checks.join(sizes, "gram").groupBy("doc").agg(F.collect_list(F.struct("span", "gram", (F.col("n") > group_size).alias("many"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, packed_text, spans in zip(batch["doc"], batch["data"], batch["spans"]):
                data = zstandard.decompress(packed_text)
                for x in spans:
                    start, size = divmod(x["span"], 1024)
                    if x["many"]:  # too many surroundings for one group: each window is a group
                        parts = (data[i : i + length] for i in range(start, start + size - length + 1))
                        rows += [(xxhash.xxh3_64_intdigest(w) - (1 << 63), doc, start + i, w) for i, w in enumerate(parts)]
                    else:
                        rows.append((x["gram"], doc, start, data[start : start + size]))
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=["key", "doc", "start", "part"])
                    rows = []
            yield pd.DataFrame(rows, columns=["key", "doc", "start", "part"]).astype({"key": "int64", "doc": "int64", "start": "int64"})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, seen = None, set()
        for batch in batches:
            rows = []
            for now, doc, start, part in zip(batch["key"], batch["doc"], batch["start"], batch["part"]):
                if now != key:
                    key, seen = now, set()
                begun = None
                for i in range(len(part) - length + 1):
                    window = part[i : i + length]
                    if window not in seen:
                        seen.add(window)
                        if begun is not None:
                            rows.append((doc, start + begun, start + i - 1 + length))
                            begun = None
                    elif begun is None:
                        begun = i
                if begun is not None:
                    rows.append((doc, start + begun, start + len(part)))
            yield pd.DataFrame(rows, columns=["doc", "start", "end"], dtype="int64")

    parts = packed.join(listed, "doc").mapInPandas(cut, "key long, doc long, start long, part binary")
    return parts.repartition("key").sortWithinPartitions("key", "doc", "start").mapInPandas(compare, "doc long, start long, end long")


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``id``, ``doc`` (a number in the order of the ids) and ``text``; the
    same without ids and repeated rows."""
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = docs.agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids")).first()
    if rows.n == rows.ids and docs.schema["id"].dataType.simpleString() in ("int", "bigint"):
        docs = docs.withColumn("doc", F.col("id").cast("long"))
        return docs, docs.select("doc", "text")
    spark, path = docs.sparkSession, shared_path(docs.sparkSession, "document-numbers")
    docs = docs.withColumn("hash", F.xxhash64("text"))
    keys = docs.select("id", "hash").distinct().orderBy(F.col("id").asc_nulls_last(), "hash")
    keys.withColumn("doc", F.monotonically_increasing_id()).write.parquet(path)  # grows along the sorted rows
    keys = spark.read.parquet(path).withColumnsRenamed({"id": "_id", "hash": "_hash"})
    docs = docs.join(keys, docs["id"].eqNullSafe(keys["_id"]) & (docs["hash"] == keys["_hash"])).select("id", "doc", "text")
    return docs, docs.dropDuplicates(["doc"]).select("doc", "text")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", group_size: int = 4096) -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the UTF-8 bytes that are left.

    A byte goes when a string of ``length`` bytes over it also starts earlier:
    in a document with a smaller id, or before in the same one.  Null ids come
    last.  Rows that share an id are ordered by a hash of their text, and rows
    equal in both are one document.  Null texts are empty.  ``length`` is 31
    to 500."""
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    numbered, single = _numbered(docs, id_col, text_col)
    id_type = numbered.schema["id"].dataType.simpleString()

    def squeeze(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield batch.drop(columns="text").assign(data=[pack.compress(t.encode("utf-8", "surrogatepass")) for t in batch["text"]])

    packed = numbered.select("id", "doc", "text").mapInPandas(squeeze, f"id {id_type}, doc long, data binary")
    path = shared_path(spark, "repeats")
    _first_digit(single, length).write.parquet(path)
    ranges = spark.read.parquet(path)
    start = F.shiftright("span", 10)
    settled = ranges.filter("NOT check").select("doc", start.alias("start"), (start + F.col("span").bitwiseAND(F.lit(1023))).alias("end"))
    repeated = _windows(single.mapInPandas(squeeze, "doc long, data binary"), ranges.filter("check").select("doc", "span", "gram"), length, group_size)
    removed = settled.unionByName(repeated).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, packed_text, spans in zip(batch["id"], batch["data"], batch["spans"]):
                data, kept, upto, n = zstandard.decompress(packed_text), [], 0, 0
                for x in spans if spans is not None else ():
                    if x["start"] > upto or not n:
                        kept.append(data[upto : x["start"]])
                        n += 1
                    upto = max(upto, x["end"])
                kept = b"".join([*kept, data[upto:]])
                rows.append((key, len(data), len(data) - len(kept), n, kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": batch["id"].dtype})

    done = packed.join(removed, "doc", "left").mapInPandas(keep, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)


def document_repeats(docs: DataFrame, **options) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs, hash of what is left."""
    return remove_repeats(docs, **options).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
