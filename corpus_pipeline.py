"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, base_dir).  Its result is written as
a table, and the next stage reads that.  All stages but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm import decontaminate, language, line_dedup, packing, simhash
from plantcast.llm.storage import shared_path


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _aside(docs: DataFrame) -> DataFrame:
    """Documents with any further columns under names that no operator uses."""
    return docs.withColumnsRenamed({c: f"{c} (aside)" for c in docs.columns if c not in COLUMNS})


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c if c in COLUMNS else f"`{c} (aside)`").alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that is known and certain."""
    return language.keep_accepted(docs, F.col("text"), F.col("lang"), F.col("source"))


def first_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of lines that ten or more documents share, only the first one stays, so
    a text with many copies is still there once.  Documents left without text go."""
    done = line_dedup.drop_common_lines(_aside(docs), min_docs=10, keep_first=True).filter(F.col("text").rlike(r"\S"))
    return _back(done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=3)


def no_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark passages."""
    grams = decontaminate.benchmark_grams(spark.read.parquet(f"{base_dir}/benchmark.parquet"), n=13)
    return decontaminate.remove_documents(docs, grams)


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, size=2048), packing.Capacity.full(2048))


STAGES = [
    ("language", known_language),
    ("lines", first_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
