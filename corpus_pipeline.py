"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, acts on its own
decisions and hands on the same columns; the last one returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import exact_dedup, language, packing, secrets, simhash
from gridlens.llm.shared import staged

#: Near copies: words in a shingle and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that can't be in any language: those with no text or no letter.

    ``lang`` stays as it is where it is known and is filled in where it can be told.
    """
    return language.with_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs, SHINGLE_WORDS, MAX_DISTANCE)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all documents."""
    return secrets.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of power-of-two length."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing the result of each and reading it for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
