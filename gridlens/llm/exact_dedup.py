"""Exact deduplication of documents that stays even when one text fills much of the corpus.

Texts count as equal when they are identical after lower-casing A to Z.  The
groups are built in three steps, and each compares whole texts, never digests
alone:

1. every task combines the equal texts it has read, before anything is shuffled;
2. the partial groups of one digest meet by digest and salt, so copies of one
   very frequent text are spread over several tasks;
3. the few winners of the salts are combined into the final groups.

Only digests and ids travel back to the documents, and only of texts that occur
more than once.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.shared import lower_ascii

SALTS = 16


def sha256_of(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def equal_text_groups(docs: DataFrame, digest=sha256_of, salts: int = SALTS) -> DataFrame:
    """One row per text that occurs more than once: digest, keep_id and group_size.

    ``docs`` has doc_id, body (the normalised text) and digest.  If two
    different texts ever had one digest, the job fails instead of mixing them.
    """
    salted = docs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    winners = salted.groupBy("digest", "salt", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    texts = winners.groupBy("digest", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = texts.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"),
    )
    one_text = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("different texts share a digest")).cast("long")
    )
    return groups.select("digest", "keep_id", one_text.alias("group_size")).where("group_size > 1")


def deduplicate(docs: DataFrame, digest=sha256_of, salts: int = SALTS) -> DataFrame:
    """Decide for each document row whether it stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row of
    ``docs`` (needs doc_id and text; other columns are ignored).  A null text
    counts as empty.  The largest doc_id of a group stays.  Rows that share that
    doc_id are one document delivered again and share its decision.  A null
    doc_id never wins over another id.
    """
    bodies = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("body"))
    bodies = bodies.withColumn("digest", digest(F.col("body")))
    groups = equal_text_groups(bodies, digest, salts)
    found = bodies.select("doc_id", "digest").join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that deduplication keeps, with all their columns.

    Where a doc_id stands for several texts, each text is kept or dropped by itself.
    """
    dropped = deduplicate(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    digest = F.sha2(lower_ascii(F.coalesce(docs["text"], F.lit(""))), 256)
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_id"]) & (digest == dropped["_digest"]), "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which copy of its text stays and how many there are."""
    return deduplicate(spark.read.parquet(f"{folder}/documents.parquet"))
