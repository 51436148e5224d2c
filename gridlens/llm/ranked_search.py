"""Ranked search by terms, with blocks of similar documents that are skipped by exact bounds.

Each task turns its documents into posting lists, one per term of the query set.
Documents of a list are clustered by similarity into blocks, and a block stores the
largest value that any of its documents has for each term, coordinate by coordinate.
The sum of those values over a query's terms is a bound that no document in the
block exceeds, so a block is skipped only if that bound is below the worst of the
best documents found so far.

Lists are searched from the rarest term on.  A document is judged in the list of
the first query term it holds, so later lists only count the terms from there on,
and most of a frequent term's list is never looked at.  Results are the same as from
scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W

from gridlens.llm.shared import in_small_batches, staged

BEST = 10
#: Queries that are searched together; their terms go to every task.
QUERIES_AT_ONCE = 2_000
#: Documents whose lists a task holds at a time.
SHARD_DOCUMENTS = 16_384
#: Mean number of documents in a block.
BLOCK_DOCUMENTS = 64
#: Numbers that stand for a document when its list is clustered.
SKETCH = 16

#: Letters A to Z become small, digits and all bytes above 127 stay, everything else separates terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


@dataclass
class QuerySet:
    """Queries as terms in order of falling weight; ``rank`` turns a term's number into its place there."""

    terms: list[np.ndarray]
    weights: np.ndarray
    rank: np.ndarray
    documents: int
    length: int


def forward_lists(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, n (its terms with repeats), and packed terms of the vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py() or b"")
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "n", "terms", "counts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms binary, counts binary")


def _joined(column: pa.Array, kind=np.int32) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in a binary column, all in a row, and how many each value has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.array([len(v) // np.dtype(kind).itemsize for v in values], np.int64)


def document_frequencies(forward: DataFrame) -> DataFrame:
    """term, df: how many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(_joined(batch.column("terms"))[0], minlength=len(found))
            more[: len(found)] += found
            found = more
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(found[terms], pa.int64())], ["term", "df"])

    return forward.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


class Shard:
    """Posting lists over some documents, and the blocks of a list when they are asked for."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, sizes: np.ndarray, vocabulary: int):
        self.terms, self.values, self.sizes = terms, values, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(terms, kind="stable")
        self.postings = rows[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.largest = np.zeros(vocabulary)
        np.maximum.at(self.largest, terms, values)
        signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (vocabulary, SKETCH))
        sums = [np.bincount(rows, values * signs[terms, at], len(sizes)) for at in range(SKETCH)]
        self.sketch = np.stack(sums, axis=1).astype(np.float32)
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all terms and values of some documents, and which of the documents each belongs to."""
        sizes = self.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return np.arange(len(owner)) + (self.starts[rows] - np.cumsum(sizes) + sizes)[owner], owner

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a term's list, and the block of each: that of the most similar of some evenly spread ones."""
        rows = self.postings[self.lists[term] : self.lists[term + 1]]
        number = -(-len(rows) // BLOCK_DOCUMENTS)
        if number < 2:
            return rows, np.zeros(len(rows), np.int64)
        centres = self.sketch[rows[:: BLOCK_DOCUMENTS]]
        return rows, (self.sketch[rows] @ centres.T).argmax(axis=1)

    def bounds(self, term: int, queries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents of a list, their blocks, and the bound of each block for each query (terms from ``term`` on)."""
        rows, block = self.blocks(term)
        wanted = np.unique(np.concatenate(queries))
        column = np.full(len(self.largest), -1)
        column[wanted] = np.arange(len(wanted))
        at, owner = self.entries(rows)
        places = column[self.terms[at]]
        held = places >= 0
        summary = np.zeros((int(block.max()) + 1, len(wanted)))
        np.maximum.at(summary.reshape(-1), block[owner[held]] * len(wanted) + places[held], self.values[at[held]])
        asked = np.zeros((len(wanted), len(queries)))
        for number, terms in enumerate(queries):
            asked[column[terms], number] = 1
        return rows, block, summary @ asked  # whole numbers below 2**53, so the sums are exact

    def scores(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query."""
        at, owner = self.entries(rows)
        held = np.isin(self.terms[at], terms)
        return np.bincount(owner[held], self.values[at[held]], len(rows))


class Ranking:
    """The best documents for one query so far: highest score first, then lowest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0), np.zeros(0, np.int64)
        self.limit = 1.0  # a score of 0 is no match

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.limit
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        best = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.size:
            self.limit = float(self.scores[-1])


def search_shard(shard: Shard, ids: np.ndarray, queries: list[np.ndarray], best: list[Ranking]) -> int:
    """Bring the rankings up to date with a shard's documents; returns how many scores were worked out."""
    having: dict[int, list[int]] = {}
    for number, terms in enumerate(queries):
        for term in terms.tolist():
            having.setdefault(term, []).append(number)
    # what the terms from each one on can add up to
    rest = [np.cumsum(shard.largest[terms][::-1])[::-1] for terms in queries]
    scored = 0
    judged = [np.zeros(0, np.int64)] * len(queries)
    for term in sorted(having):
        if shard.lists[term] == shard.lists[term + 1]:
            continue
        asked, later = [], []
        for number in having[term]:
            place = int(np.searchsorted(queries[number], term))
            if rest[number][place] >= best[number].limit:
                asked.append(number)
                later.append(queries[number][place:])
        if not asked:
            continue
        rows, block, bounds = shard.bounds(term, later)
        for at, number in enumerate(asked):
            open_blocks = bounds[:, at] >= best[number].limit
            found = np.setdiff1d(rows[open_blocks[block]], judged[number])
            if len(found):
                best[number].add(shard.scores(found, queries[number]), ids[found])
                judged[number] = np.concatenate([judged[number], found])
                scored += len(found)
    return scored


def best_documents(forward: DataFrame, queries: QuerySet, best: int) -> DataFrame:
    """query (its number), doc_id and score of the best documents in each task's part of ``forward``."""
    shared = forward.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        rankings = [Ranking(best) for _ in own.terms]
        held: list[pa.RecordBatch] = []

        def finish() -> None:
            table = pa.Table.from_batches(held)
            held.clear()
            terms, sizes = _joined(table.column("terms"))
            counts = _joined(table.column("counts"))[0].astype(np.int64)
            terms = own.rank[terms]
            norm = 10 + (90 * table.column("n").to_numpy() * own.documents) // own.length
            parts = (1_000_000_000 * counts) // (1000 * counts + 8 * np.repeat(norm, sizes))
            shard = Shard(terms, (own.weights[terms] * parts).astype(np.float64), sizes, len(own.weights))
            search_shard(shard, table.column("doc_id").to_numpy(), own.terms, rankings)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD_DOCUMENTS:
                finish()
        if held:
            finish()
        numbers = np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings])
        ids, scores = (np.concatenate([getattr(r, name) for r in rankings] or [np.zeros(0)]) for name in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int64()), pa.array(ids.astype(np.int64)), pa.array(scores.astype(np.int64))], ["query", "doc_id", "score"]
        )

    found = forward.where("octet_length(terms) > 0 and doc_id is not null")
    return found.mapInArrow(search, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Rank all documents for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id (a whole number) and text, ``items`` item_id and text; other
    columns are ignored.  Terms are runs of letters, digits and characters beyond
    ASCII.  Equal scores rank by doc_id.  Null and empty texts have no terms and are
    never found; documents without an id can't be named, but count in the statistics.
    Each row of a repeated document is ranked; a repeated item is searched once.
    Items without a match, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    distinct = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().orderBy("item_id", "text")
    results = None
    waiting = distinct.toLocalIterator()
    while True:
        block = [(row.item_id, sorted({*terms_of(bytes(row.text or b""))})) for _, row in zip(range(at_once), waiting)]
        if results is not None and not block:
            return results
        vocabulary = {term: number for number, term in enumerate(sorted({term for _, terms in block for term in terms}))}
        forward = staged(forward_lists(docs, vocabulary), "forward-lists")
        documents, length = forward.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        for term, number in document_frequencies(forward).collect():
            df[term] = number
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        order = np.argsort(-weights, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        terms = [np.sort(rank[[vocabulary[term] for term in own]]) if own else np.zeros(0, np.int64) for _, own in block]
        queries = QuerySet(terms, weights[order], rank, documents, max(1, length))
        names = spark.createDataFrame(
            [(number, item) for number, (item, _) in enumerate(block)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        top = best_documents(forward, queries, best).withColumn("rank", place).where(F.col("rank") <= best)
        found = top.join(names, "query").select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.unionByName(found)
        if len(block) < at_once:
            return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
