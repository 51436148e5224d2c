"""Best-fit packing: every id in one place, few sequences, odd rows."""

import random
import zlib

import pyspark.sql.functions as F
import pytest

from gridlens.llm import best_fit
from gridlens.llm.packing import token_ids


def fewest(lengths: list[int], longest: int) -> int:
    """Sequences that best fit needs when it places one document after another, longest first."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, at) for at, room in enumerate(free) if room >= length]
        if fitting:
            free[min(fitting)[1]] -= length
        else:
            free.append(longest - length)
    return len(free)


@pytest.mark.parametrize("low, high, number", [(1, 1023, 600), (342, 400, 90), (2, 30, 400), (300, 300, 50)])
def test_places_are_gapless_and_sequences_few(spark, low, high, number):
    draw = random.Random(high)
    lengths = [draw.randint(low, high) for _ in range(number)]
    items = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    held: dict[int, list] = {}
    for row in best_fit.place(items).collect():
        held.setdefault(row.sequence_id, []).append((row.offset, lengths[row.piece_id]))
    assert sum(map(len, held.values())) == number
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(held) <= fewest(lengths, 1024) * 1.05 + 2


def test_whole_documents_and_odd_rows(spark):
    texts = [(1, "one two three"), (1, "one two three"), (2, None), (3, ""), (None, "no id"), (5, "word " * 700), (6, "x y " * 20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"length": F.lit("?"), "piece_id": F.lit(0), "ids": F.lit(1)})
    rows = best_fit.pack(docs, longest=64).collect()
    encoded = docs.select("doc_id", token_ids(F.col("text"), end=best_fit.DOCUMENT_END).alias("all")).collect()
    expected = sorted(bytes(row["all"]) for row in encoded)
    found: dict[tuple, list] = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        found.setdefault((row.doc_id, row.piece), []).append(row)
    assert len(found[1, 0]) == 2 and sum(len(r) for r in found.values()) == len(rows)
    long = sorted((row for row in rows if row.doc_id == 5), key=lambda row: row.piece)
    assert b"".join(bytes(row.ids) for row in long) in expected
    assert all(row.length == 64 for row in long[1:]) and [row.start for row in long[1:]] == [long[0].length + 64 * at for at in range(len(long) - 1)]
    assert {row.length for row in rows if row.doc_id in (2, 3)} == {1}
    taken: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == taken.get(row.sequence_id, 0)
        taken[row.sequence_id] = row.offset + row.length
    assert max(taken.values()) <= 64


def test_empty_table_and_table_query(spark, small, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack(empty).count() == 0
    rows = best_fit.document_best_fit(spark, small).collect()
    docs = spark.read.parquet(f"{small}/documents.parquet")
    whole = {row.doc_id: bytes(row.ids) for row in docs.select("doc_id", token_ids(F.col("text"), end=2).alias("ids")).collect()}
    assert sum(row.length * 4 for row in rows) == sum(map(len, whole.values()))
    for row in rows:
        assert zlib.crc32(whole[row.doc_id][4 * row.start : 4 * (row.start + row.length)]) == row.ids_crc32
