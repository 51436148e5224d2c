"""Packing documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are powers of two: full
sequences first, then the binary digits of the rest from high to low.  Each
piece is a sequence of its own, so no sequence crosses documents, nothing is
padded, and sequences of one length form a bucket that trains as one batch shape.
"""

from __future__ import annotations

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.byte_bpe import default_ranks, token_library
from gridlens.llm.shared import in_small_batches

SEQUENCE_TOKENS = 1024
DOCUMENT_END = 0
#: Sequence ids hold the bucket above this bit and a row number below it.
BUCKET_BIT = 59


def token_ids(text: Column, ranks_file: str | None = None, end: int = DOCUMENT_END) -> Column:
    """Ids of a text and the closing id, as little-endian unsigned 32-bit integers."""
    path = ranks_file or default_ranks()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        library, closing = token_library(path), end.to_bytes(4, "little")
        return pa.array(
            (library.encode_to_numpy(t.as_py(), disallowed_special=()).astype("<u4").tobytes() + closing for t in texts),
            pa.binary(),
        )

    return encode(F.coalesce(text, F.lit("")))


def binary_pieces(tokens: Column, longest: int = SEQUENCE_TOKENS) -> Column:
    """Start and length of the pieces that ``tokens`` ids are cut into, longest first."""
    whole = F.floor(tokens / longest).cast("long")
    full = F.transform(
        F.when(whole > 0, F.sequence(F.lit(0).cast("long"), whole - 1)).otherwise(F.array().cast("array<long>")),
        lambda i: F.struct((i * longest).alias("start"), F.lit(longest).cast("long").alias("length")),
    )
    sizes = F.array(*(F.lit(1 << bit).cast("long") for bit in reversed(range(longest.bit_length() - 1))))
    used = F.filter(sizes, lambda size: tokens.bitwiseAND(size) > 0)
    # what lies before a piece is the count of tokens without its own and all lower digits
    rest = F.transform(used, lambda size: F.struct((tokens - F.pmod(tokens, size * 2)).alias("start"), size.alias("length")))
    return F.concat(full, rest)


def pack(docs: DataFrame, ranks_file: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into sequences of power-of-two length.

    Returns one row per sequence: doc_id, start, length, ids (packed integers),
    doc_tokens, sequence_id and offset.  ``longest`` must be a power of two.
    Null and empty texts give one sequence with the closing id alone.  Repeated
    rows are packed again.  Sequences of one length have neighbouring ids.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    encoded = in_small_batches(docs).select("doc_id", token_ids(F.col("text"), ranks_file).alias("all_ids"))
    counted = encoded.withColumn("doc_tokens", (F.octet_length("all_ids") / 4).cast("long"))
    pieces = F.transform(
        binary_pieces(F.col("doc_tokens"), longest),
        lambda piece: F.struct(
            piece["start"].alias("start"),
            piece["length"].alias("length"),
            F.substring(F.col("all_ids"), (piece["start"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")).alias("ids"),
        ),
    )
    rows = counted.select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"))
    bucket = F.log2(F.col("piece.length")).cast("long")
    return rows.select(
        "doc_id",
        "piece.start",
        "piece.length",
        "piece.ids",
        "doc_tokens",
        (F.shiftleft(bucket, BUCKET_BIT) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as one partition per length, ready to be batched without padding."""
    sequences.write.partitionBy("length").parquet(path)


def packed_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The layout of all sequences, with a checksum in place of their ids."""
    return pack(docs, ranks_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document and list the sequences."""
    return packed_digests(spark.read.parquet(f"{folder}/documents.parquet"))
