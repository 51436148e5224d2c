"""Quality rules for documents, with the frequency of their lines on each host.

Base rules judge a document by itself.  The line rule looks across documents: it
counts in how many different documents of a host each line stands, takes lines
above a limit as boilerplate, and rejects documents that are depleted once those
lines are gone.  The limit is the same number of documents on small and on large
hosts, as a share of the host would let a large one repeat its lines freely.  Copies of one text count as one document, so a text that is
published often does not turn its own lines into boilerplate.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.shared import let, line_hashes, words_of

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
WORD = HAS_WORD + "+"
#: A line is boilerplate if it stands in more different documents of its host than this.
LINE_DOCUMENTS = 20
#: A document is depleted if less than this share of its words stands outside boilerplate lines.
LEFT_SHARE = 0.3


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words stand in a window of ``width`` words that occurs more than once."""

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(hashes) - width, F.lit(0)))
        return F.transform(places, lambda at: F.xxhash64(*(F.get(hashes, at + n) for n in range(width))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return let(let(ordered, repeated), total)

    def repeated(ordered: Column) -> Column:
        same = lambda one, other: F.get(ordered, other)["window"] == one["window"]
        found = F.filter(ordered, lambda one, at: F.coalesce(same(one, at - 1), F.lit(False)) | F.coalesce(same(one, at + 1), F.lit(False)))
        return F.sort_array(F.transform(found, lambda one: one["at"]))

    def total(places: Column) -> Column:
        until_next = F.transform(places, lambda place, at: F.least(F.lit(width), F.coalesce(F.get(places, at + 1) - place, F.lit(width))))
        return F.aggregate(until_next, F.lit(0).cast("long"), lambda total, more: total + more)

    # most texts repeat nothing, which shows without sorting their windows
    all_differ = lambda found: F.size(F.array_distinct(found)) == F.size(found)
    none = F.lit(0).cast("long")
    counted = let(let(F.transform(words, lambda word: F.xxhash64(word)), windows), lambda found: F.when(all_differ(found), none).otherwise(covered(found)))
    return F.when(F.size(words) > width, counted).otherwise(none)


def base_rules(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether they rule it out.

    Needs doc_id, text and source; a null text has no words.
    """
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", words_of(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(HAS_WORD))
    counted = texts.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("host"),
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return counted.withColumn("base_failed", failed)


def host_texts(docs: DataFrame) -> DataFrame:
    """doc_id, host, text and text_hash of every document with a word."""
    host = F.coalesce("source", F.lit("")).alias("host")
    return docs.where(F.col("text").rlike(HAS_WORD)).select("doc_id", host, "text", F.xxhash64("text").alias("text_hash"))


def boilerplate_lines(texts: DataFrame, documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Lines (host, line) that stand in too many different documents of their host."""
    lines = texts.select("host", "text_hash", F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line")).where("line is not null")
    counts = lines.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    return counts.where(F.col("documents") > documents).select("host", "line")


def boilerplate_words(texts: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """How many words of each text stand in boilerplate lines: doc_id, text_hash, boilerplate_words."""
    sizes = F.transform(F.split("text", "\n"), lambda line: F.regexp_count(line, F.lit(WORD)))
    found = F.posexplode(F.arrays_zip(line_hashes(F.col("text")).alias("line"), sizes.alias("words"))).alias("place", "found")
    lines = texts.select("doc_id", "host", "text_hash", found).select("doc_id", "host", "text_hash", "place", "found.*")
    removed = lines.join(boilerplate, ["host", "line"]).select("doc_id", "text_hash", "place", "words").distinct()
    return removed.groupBy("doc_id", "text_hash").agg(F.sum("words").alias("boilerplate_words"))


def judge(docs: DataFrame, documents: int = LINE_DOCUMENTS, left: float = LEFT_SHARE) -> DataFrame:
    """Counts, base verdict and final verdict for every row of ``docs``.

    Needs doc_id, text and source; a null source is a host of its own.  Returns
    the base counts, base_failed, boilerplate_words (words in lines above the
    limit) and kept.  Repeated rows get the same verdict.
    """
    texts = host_texts(docs)
    removed = boilerplate_words(texts, boilerplate_lines(texts, documents))
    judged = base_rules(docs).join(removed, ["doc_id", "text_hash"], "left")
    judged = judged.withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)).cast("long"))
    depleted = F.col("n_words") - F.col("boilerplate_words") < F.col("n_words") * left
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("text_hash", "host")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
