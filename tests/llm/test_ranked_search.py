"""Ranked search against scoring every document, and how much its bounds skip."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyspark.sql.functions as F

from gridlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, found) for doc, found in counted if found]
    number, length = len(counted), sum(found.total() for _, found in counted)
    df = Counter(term for _, found in counted for term in found)
    rows = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, found in counted:
            norm = 10 + 90 * found.total() * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * norm))
                for t in set(terms(text)) if t in found
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(rows)


def test_same_as_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 150)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 8)
    draw = random.Random(5)
    words = [f"w{n}" for n in range(300)] + ["Élan", "ÉLAN", "naïve", "x_y", "日本"]
    text = lambda size: " ".join(draw.choices(words, [1 / (n + 1) for n in range(len(words))], k=size))
    docs = [(n, text(draw.randint(1, 60))) for n in range(800)]
    docs += [(900 + n, docs[7][1]) for n in range(30)]  # ties
    docs += [(1000, None), (1001, ""), (1002, "... !"), (None, "w1 w2"), (3, docs[3][1]), (1003, "w5 " * 30_000)]
    items = [(n, text(8)) for n in range(12)] + [(12, docs[7][1]), (13, None), (14, "unheard of"), (12, docs[7][1]), (15, "W5-w5")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n": F.lit("?"), "score": F.lit("?"), "item_id": F.lit(0)})
    wanted = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    expected = plain_search(docs, items, 10)
    for at_once in (2_000, 5):
        found = ranked_search.search(frame, wanted, at_once=at_once).collect()
        assert sorted(map(tuple, found)) == expected


def test_bounds_skip_most_documents_of_frequent_terms():
    draw = np.random.default_rng(2)
    number, vocabulary = 4_000, 40
    held = draw.random((number, vocabulary)) < np.linspace(0.01, 0.9, vocabulary)
    rows, found = np.nonzero(held)
    values = np.floor(1000 * (1.5 - np.linspace(0.01, 0.9, vocabulary))[found] * draw.uniform(0.2, 1, len(found)))
    shard = ranked_search.Shard(found, values, held.sum(axis=1), vocabulary)
    queries = [np.array([0, 1, 2, 30, 35, 39])]
    best = [ranked_search.Ranking(10)]
    scored = ranked_search.search_shard(shard, np.arange(number), queries, best)
    dense = np.zeros((number, vocabulary))
    dense[rows, found] = values
    scores = dense[:, queries[0]].sum(axis=1)
    order = np.lexsort((np.arange(number), -scores))[:10]
    assert best[0].ids.tolist() == order.tolist() and best[0].scores.tolist() == scores[order].tolist()
    assert scored < number / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).count() == 0
