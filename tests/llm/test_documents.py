"""Operators on documents against plain statements of what they compute.
All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from plantcast.llm import decontaminate, line_dedup, repeats, simhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def prose(seed, n, words="river stone über tree Light no. wind-mill 42 sea, Éclair salt".split()):
    return " ".join(random.Random(seed).choices(words, k=n))


SHARED = prose(1, 40)
TEXTS = [
    (1, None), (2, ""), (3, "\n\n"), (4, "one"), (5, SHARED), (6, SHARED), (7, f"{prose(2, 30)} {SHARED.upper()}\n{prose(3, 5)}"),
    (8, "a" * 400), (9, prose(4, 300)), (10, prose(4, 299) + " end"), (11, "Same line\nother\n  SAME LINE \n"), (12, "same line"), (13, "same line\n漢字 text"), (13, "same line\n漢字 text"),
]


@pytest.mark.parametrize("max_set", [100_000, 0])
def test_benchmark_windows(spark, docs, max_set):
    items = [(1, SHARED), (2, " ".join(SHARED.split()[5:20])), (3, "one"), (4, None), (5, ""), (None, "two three")]
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text or ""))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    expected = []
    for doc, text in TEXTS:
        words, hit, found = WORD.findall(lower(text or "")), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.document_hits(docs(TEXTS), benchmark, max_set=max_set)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_benchmark_removal(spark, docs):
    grams = decontaminate.benchmark_grams(spark.createDataFrame([(1, SHARED)], "item_id long, text string"))
    table = docs([(1, None), (2, f"Keep this. {SHARED}, and that."), (3, "clean")]).withColumn("n_hit", F.lit("own"))
    assert sorted(decontaminate.remove_documents(table, grams).collect()) == [(1, None, "own"), (3, "clean", "own")]
    assert sorted(r.text or "" for r in decontaminate.remove_spans(table, grams).collect()) == ["", "Keep this, and that.", "clean"]
    nothing = decontaminate.benchmark_grams(spark.createDataFrame([], "item_id long, text string"))
    assert decontaminate.remove_documents(table, nothing).count() == 3


@pytest.mark.parametrize("first", [False, True])
def test_common_lines(docs, first):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    distinct = sorted(set(TEXTS), key=lambda r: r[0])
    count = Counter(k for _, t in distinct for k in {key(x) for x in (t or "").split("\n")} if k)
    seen, left = set(), {}
    for doc, text in distinct:
        kept = []
        for line in (text or "").split("\n"):
            if count[key(line)] < 3 or first and key(line) not in seen:
                kept.append(line)
            seen.add(key(line))
        left[doc] = None if text is None else "\n".join(kept)
    found = line_dedup.drop_common_lines(docs(TEXTS).withColumn("n_lines", F.lit("x")), min_docs=3, keep_first=first).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert row.text == left[row.doc_id]
        assert row.n_lines - row.n_dropped == (len(left[row.doc_id].split("\n")) if left[row.doc_id] else int(row.n_dropped == 0))


def test_many_lines_fill_several_bitmap_words(docs):
    text = "\n".join("common" if i % 3 == 0 else f"own {i}" for i in range(500))
    row = line_dedup.drop_common_lines(docs([(1, text), (2, "common")]), min_docs=2).filter("doc_id = 1").first()
    assert row.n_dropped == 167 and row.text == "\n".join(f"own {i}" for i in range(500) if i % 3)


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 3 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id that links of at most three bits lead to."""
    name = dict(zip(prints, prints))
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and name[b] > name[a]:
                    name[b], changed = name[a], True
    return name


def test_texts_that_share_an_id_stay_apart(docs):
    texts = ["the river runs slowly under the old stone bridge", "bright morning light fills the quiet winter garden"]
    kept = simhash.keep_one(docs([(1, texts[0]), (1, texts[1]), (2, texts[0]), (None, texts[1])])).collect()
    assert sorted(map(tuple, kept)) == sorted((1, t) for t in texts)


@pytest.mark.parametrize("bucket_size", [1024, 2])
def test_near_duplicate_groups(docs, bucket_size):
    rows = dict(TEXTS) | {100 + i: f"{prose(9, 400)} {'x' * (i % 7)} {prose(i // 5, 3)}" for i in range(60)}
    prints = {doc: slow_fingerprint(text) for doc, text in rows.items()}
    groups = components(prints)
    found = simhash.near_duplicates(docs([*rows.items()]), bucket_size=bucket_size).collect()
    assert sorted(map(tuple, found)) == sorted((doc, f"{prints[doc]:016x}", groups[doc]) for doc in rows)
    kept = simhash.keep_one(docs([*rows.items(), *rows.items()])).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups.values()))


def test_links_join_all_near_fingerprints(spark):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(20):
        chain = rng.getrandbits(64) - (1 << 63)
        for _ in range(12):
            chain ^= sum({1 << b for b in rng.sample(range(63), rng.choice((1, 3, 4)))})
            prints.add(chain)
    as_bits = {p: p & (1 << 64) - 1 for p in sorted(prints)}
    expected = components(as_bits)
    for size in (1024, 1):
        found = simhash.links(spark.createDataFrame([(p,) for p in prints], "_fp long"), bucket_size=size).collect()
        name = {p: p for p in as_bits}
        for _ in prints:
            for a, b in found:
                name[a] = name[b] = min(name[a], name[b])
        assert name == expected


@pytest.mark.parametrize("group_size", [4096, 1])
def test_repeated_passages(docs, group_size):
    rows = [*dict(TEXTS).items(), (20, "ab" * 300), (21, prose(1, 35) + " new " + prose(4, 100)), (22, "é" * 60 + prose(1, 30))]
    seen, expected = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    found = repeats.document_repeats(docs(rows), group_size=group_size)
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_rows_are_one_document(docs):
    rows = [(None, SHARED), (None, SHARED), (3, SHARED + " more"), (3, SHARED + " more")]
    found = {(r.doc_id, r.n_removed) for r in repeats.document_repeats(docs(rows)).collect()}
    assert found == {(3, 0), (None, len(SHARED.encode()))}


def test_empty_tables(spark, docs):
    none = docs([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for made in (decontaminate.document_hits(none, benchmark), line_dedup.document_lines(none), simhash.near_duplicates(none), repeats.document_repeats(none)):
        assert made.count() == 0
