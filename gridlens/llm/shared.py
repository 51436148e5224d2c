"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from gridlens.session import work_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters that separate words: space and the five control characters from tab to carriage return.
WORD_BREAKS = " \t\n\x0b\f\r"


#: Rows that Python gets at a time; long texts make large batches, and workers keep the memory of the largest.
BATCH_ROWS = 1000


def in_small_batches(frame: DataFrame) -> DataFrame:
    """Have the session hand texts to Python in small batches; returns the frame."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return frame


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the session's shared checkpoint folder and read it back.

    What follows reads the written rows, so nothing before them is worked out
    again when it is used twice or when an executor is lost.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def words_of(text: Column) -> Column:
    """The words of a text as an array, in order; null for a null text."""
    return F.array_remove(F.split(text, f"[{WORD_BREAKS}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, where ``value`` is worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def line_hashes(text: Column) -> Column:
    """One hash for each line of a text, null for lines without a word.

    Lines that differ only in case or in their white space have the same hash.
    """
    even = F.lower(F.regexp_replace(text, r"[ \t\x0B\f\r]+", " "))
    return F.transform(F.split(even, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
