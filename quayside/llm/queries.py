"""Jobs over a folder of ``<name>.parquet`` tables: each applies one operator
to a whole table and returns one digest row per document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    byte_bpe,
    jaccard_join,
    license_scan,
    mixing,
    nearest,
    quality_rules,
    repeated_passages,
    token_counts,
    token_files,
    url_filter,
)
from quayside.llm.tables import store
from quayside.session import work_path


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document."""
    docs = _read(spark, folder, "documents", "doc_id", "source", "text")
    return mixing.plan_mix(docs).drop("source", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, distances from the language and verdict per document."""
    docs = _read(spark, folder, "documents", "doc_id", "lang", "text")
    measured = store(quality_rules.measure_documents(docs).drop("text"), "measured")
    return quality_rules.judge_documents(measured).drop("lang")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page by its URL."""
    pages = _read(spark, folder, "pages", "page_id", "url", "html")
    title = F.regexp_extract("html", "<title>([^<]*)</title>", 1)
    texts = pages.select(F.concat_ws(" ", title, url_filter.url_parts(F.col("url"))[1]).alias("text"))
    return url_filter.judge_urls(pages.drop("html"), url_filter.word_counts(texts)).drop("url")


def token_table(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as a token table; position and checksum per document."""
    path = work_path(spark, "tokens")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_read(spark, folder, "documents", "doc_id", "text"), path, tokenizer)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the byte-level ids and of the decoded text per document."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encoding_digests(_read(spark, folder, "documents", "doc_id", "text"), ranks)


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 1,024."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_read(spark, folder, "documents", "doc_id", "text"), tokenizer)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _read(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License families that every document states."""
    return license_scan.scan_licenses(_read(spark, folder, "documents", "doc_id", "text")).drop("text")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of linked near copies that every document belongs to."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    return jaccard_join.similar_documents(docs).drop("component", "text_key")


def without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    left = repeated_passages.remove_repeated(_read(spark, folder, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
