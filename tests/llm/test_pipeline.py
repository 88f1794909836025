"""The stages keep columns, clean documents and one of each copy.  Texts are made up."""

import random

import corpus_pipeline
import pytest


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(8)
    words = "river stone light winter garden under bridge slow bright morning".split()
    text = lambda n: " ".join(rng.choices(words, k=n))
    item, copy = text(40), text(200)
    rows = [(i, text(150 + i), "en", f"site{i % 3}") for i in range(40)] + [(50 + i, copy, "en", "site0") for i in range(15)]
    rows += [(80, item, "en", "site1"), (81, None, "en", "site1"), (82, "", None, None), (None, text(90), "en", "site2")]
    table = spark.createDataFrame([(*r, len(r[1] or ""), "own", 1.5) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, accepted string, n_hit double")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and {(r.accepted, r.n_hit) for r in docs.collect()} == {("own", 1.5)}
        ids.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    language, lines, near, clean = ids
    assert language == [-1, *range(40), *range(50, 65), 80]
    assert lines == near == [-1, *range(40), 50, 80]  # the first copy holds the only text of all
    assert clean == [-1, *range(40), 50]


def test_no_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
