"""Ready-made jobs over a folder of Parquet tables: ``job(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm import (
    clustering, decontaminate, fertility, language, line_dedup, neighbours, packing, prefix_trie, repeats, simhash, url_filter, warc,
)
from plantcast.llm.storage import shared_path

URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie inside 13-word passages of the benchmark."""
    return decontaminate.document_hits(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"), n=13)


def common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.document_lines(_read(spark, base_dir, "documents"), min_docs=10, min_chars=1)


def token_fertility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdicts from repeats, symbols and the way texts split into tokens."""
    return fertility.judge(_read(spark, base_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document from its text, declared language and source."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return language.identify(docs, F.col("text"), F.col("lang"), F.col("source"), drop=("text", "lang", "source"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each web page from its text, markup, address and host."""
    html = F.col("html")
    pages = _read(spark, base_dir, "pages").select("page_id", "url", "html")
    return language.identify(pages, language.markup_text(html), language.markup_language(html), F.col("url"), drop=("html", "url"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by fingerprints at most three bits apart."""
    return simhash.near_duplicates(_read(spark, base_dir, "documents"), shingle=3)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_read(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"), size=2048)
    return packing.pack(pieces, packing.Capacity.full(2048))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written to web archives and read back, equal ones stored once."""
    return warc.archive_round_trip(_read(spark, base_dir, "pages"), shared_path(spark, "warc"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages allowed or blocked by the rules for their address, or by its characters."""
    return url_filter.judge_urls(_read(spark, base_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occur before."""
    return repeats.document_repeats(_read(spark, base_dir, "documents"), length=100)


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings in eight clusters, after ten moves of the centroids."""
    return clustering.clusters(_read(spark, base_dir, "embeddings"), k=8, size=64, rounds=10)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest of all embeddings for every twentieth id."""
    return neighbours.nearest(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, relax=1.25)


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every sequence of first turns: who begins with it, what follows, and the
    text that storing it once would save."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = nodes.join(prefix_trie.end_digests(ends), "node", "left")
    return digests.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                          F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
