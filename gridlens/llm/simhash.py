"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Equal fingerprints are counted once, so thousands of copies cost as
much as one.  Two fingerprints within the distance limit must agree on several
of a fixed number of bit blocks; each choice of blocks deals the fingerprints
into shards, and every close pair meets in at least one shard.

A shard is cut into trees of bounded size.  In a BK-tree the children of a node
hang on edges that carry their Hamming distance to it, and a search follows only
edges within the radius of its own distance.  All trees together grow with the
corpus, so none is sent to every task: each goes only to the tasks that search
its shard, one bounded slice of fingerprints at a time.  A task reports only the
links that join what it has not joined yet, never all pairs of a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.shared import CAPITALS, in_small_batches, staged

BITS = 64
ALL_BITS = (1 << BITS) - 1
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Bit blocks beyond the distance limit; close fingerprints agree on at least this many blocks.
SPARE_BLOCKS = 2
TREE_NODES = 2048
LINKS_AT_ONCE = 10_000
WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans(CAPITALS, CAPITALS.lower())
#: Shingles hashed before their bits are added up, which bounds memory for very long texts.
SLICE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; 0 if it has no words."""
    found = WORD.findall((text or "").translate(LOWER))
    if not found:
        return 0
    joined = " ".join(found).encode("utf-8", "replace")
    starts, at = [], 0
    for word in found:
        starts.append(at)
        at += len(word.encode("utf-8", "replace")) + 1 if not word.isascii() else len(word) + 1
    starts.append(at)
    count = max(1, len(found) - words + 1)
    width = min(words, len(found))
    set_bits = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, count, SLICE):
        last = min(count, first + SLICE)
        hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts[first:last], starts[first + width : last + width])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > count, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit integers; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(text)


class Tree:
    """A BK-tree over 64-bit fingerprints."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        new = len(self.values) - 1
        at = 0
        while at != new:
            distance = (self.values[at] ^ value).bit_count()
            at = self.children[at].setdefault(distance, new)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all fingerprints within ``radius`` of ``value``."""
        waiting = [0] if self.values else []
        while waiting:
            at = waiting.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            for edge, child in self.children[at].items():
                if abs(edge - distance) <= radius:
                    waiting.append(child)


def _root(parents: list[int], at: int) -> int:
    while parents[at] != at:
        parents[at] = parents[parents[at]]
        at = parents[at]
    return at


def tree_links(group: list[tuple[int, bool]], radius: int) -> list[tuple[int, int]]:
    """Links within one tree and into it.

    ``group`` has fingerprints, each with whether the tree holds it; the others
    only search it.  Each fingerprint is linked once to each set of fingerprints
    that was already joined.
    """
    tree, links, parents = Tree(), [], []
    members = [value for value, member in group if member]
    for at, value in enumerate(members):
        touched = {_root(parents, found) for found in tree.near(value & ALL_BITS, radius)}
        tree.add(value & ALL_BITS)
        parents.append(at)
        for root in touched:
            links.append((value, members[root]))
            parents[root] = at
    for value in (value for value, member in group if not member):
        for root in {_root(parents, found) for found in tree.near(value & ALL_BITS, radius)}:
            links.append((value, members[root]))
    return links


def block_keys(fp: Column, radius: int) -> Column:
    """Shard keys: for every choice of SPARE_BLOCKS blocks, which choice it is and the bits in them."""
    blocks = radius + SPARE_BLOCKS
    borders = [BITS * n // blocks for n in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(borders, borders[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, SPARE_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("choice"), fp.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has distinct fingerprints ``fp``.
    """
    dealt = prints.select("fp", F.explode(block_keys(F.col("fp"), radius)).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = dealt.join(sizes, "shard")
    # the fingerprints of a shard are dealt over its trees; each tree meets each later tree's fingerprints in one group
    trees = F.ceil(F.col("size") / tree_nodes).cast("int")
    shared = shared.withColumn("own", F.pmod(F.xxhash64("fp"), trees).cast("int"))
    met = shared.withColumn("other", F.explode(F.sequence(F.lit(0), trees - 1)))
    tree = F.least("own", "other")
    group = F.xxhash64("shard", tree, F.greatest("own", "other"))
    dealt = met.select(group.alias("group"), "fp", (tree == F.col("own")).alias("member"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        found: list[tuple[int, int]] = []
        for _, group_rows in groupby(rows, itemgetter(0)):
            found += tree_links([row[1:] for row in group_rows], radius)
            if len(found) >= LINKS_AT_ONCE:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(links, "a long, b long").distinct()


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    Large and small stars take turns until nothing changes.  The links shrink to
    one per node; each round is written to the shared folder.
    """
    higher = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current, seen = staged(higher, "links"), None
    while True:
        measure = current.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        if measure == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = measure
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        current = staged(small.distinct(), "links")


def near_groups(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """doc_id, _text_hash, fp and component_id (the smallest doc_id of the group) for every row of ``docs``."""
    fingerprints = fingerprint_column(F.col("text"), words).alias("fp")
    marked = staged(in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("_text_hash"), fingerprints), "fingerprints")
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = components(near_links(prints.select("fp"), radius))
    grouped = prints.join(joined.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fp"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = grouped.join(lowest, "component").select("fp", "component_id")
    return marked.join(answers, "fp")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group, for every row of ``docs`` (needs doc_id and text).
    Texts without words have fingerprint zero and are linked like any other.
    """
    return near_groups(docs, words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest doc_id of their group, with all their columns.

    Where one doc_id stands for several texts, only those that are near copies go.
    """
    dropped = near_groups(docs, words, radius).where("doc_id != component_id").select(F.col("doc_id").alias("_id"), "_text_hash")
    same = (docs["doc_id"] == dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_text_hash"])
    return docs.join(dropped, same, "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
