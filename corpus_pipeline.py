"""From raw documents to encoded training text.

Poor documents go, one of each group of near copies stays, repeated passages
are cut, sources are mixed to their weights, and the mix is encoded. Every
stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.byte_bpe import encode_documents
from quayside.llm.jaccard_join import drop_similar
from quayside.llm.mixing import mix_sources
from quayside.llm.quality_rules import passing_documents
from quayside.llm.repeated_passages import drop_repeated
from quayside.llm.tables import store

RANKS = "byte_bpe_multi_50k.tiktoken"


def _measured(docs: DataFrame) -> DataFrame:
    """Keep the length column true after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return _measured(drop_repeated(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources repeated or cut to their weights."""
    return mix_sources(docs, shard_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mixed documents."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).drop("decoded")


STAGES = [("quality", quality), ("near copies", near_copies), ("passages", passages), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
