"""Merkle manifest against trees built in one piece."""

import random
from hashlib import sha256

import pyspark.sql.functions as F
import pytest

from gridlens.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def layers(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][at : at + 3]) for at in range(0, len(found[-1]), 3)])
    return found


def way(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for nodes in tree[:-1]:
        first = at // 3 * 3
        found.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
        at //= 3
    return found


def plain(rows: list[dict]) -> list[tuple]:
    order = lambda name: (name is not None, (name or "").encode())
    sources = sorted({row["source"] for row in rows}, key=order)
    own = {s: sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"]), r["received"] or "", n) for n, r in enumerate(rows) if r["source"] == s) for s in sources}
    trees = {s: layers([entry[2] for entry in own[s]]) for s in sources}
    top = layers([trees[s][-1][0] for s in sources])
    found = []
    for number, source in enumerate(sources):
        for at, (*_, n) in enumerate(own[source]):
            steps = way(trees[source], at) + way(top, number)
            reached = leaf(rows[n], rows[n]["received"])
            for before, after in steps:
                reached = digest(before, reached, after)
            found.append((rows[n]["doc_id"], trees[source][0][at], trees[source][-1][0], top[-1][0], digest(*(b + a for b, a in steps)), reached, reached == top[-1][0]))
    return sorted(found, key=str)


@pytest.mark.parametrize("step", [1, 2, 7])
def test_same_as_whole_trees(spark, monkeypatch, step):
    monkeypatch.setattr(manifest, "STEP", step)
    monkeypatch.setattr(manifest, "PART", 3**step)
    sources = ["hot"] * 90 + [None] * 4 + ["", "é", "a", "b", "b", "~"] + [f"s{n}" for n in range(7)]
    rows = [
        {"doc_id": n, "source": s, "lang": None if n % 5 == 0 else "ü", "n_chars": n, "text": None if n % 11 == 0 else f"line {n}\nend", "received": None}
        for n, s in enumerate(sources)
    ]
    for row in rows:
        row["received"] = row["text"] if row["doc_id"] % 3 or row["text"] is None else row["text"].replace("\n", "")
    rows += [dict(rows[40]), {**rows[1], "doc_id": None}, {**rows[2], "doc_id": 500, "text": "long " * 50_000, "received": ""}]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    docs = docs.withColumns({"leaf": F.lit(1), "tree": F.lit("?"), "place": F.lit("?"), "node": F.lit(0)})
    found = manifest.prove(docs, "received").collect()
    assert sorted(map(tuple, found), key=str) == plain(rows)
    assert all(row.verified for row in manifest.prove(docs).collect())


def test_missing_nodes_are_fewest_and_enough():
    draw = random.Random(3)
    for count in (1, 2, 3, 4, 9, 10, 28, 100):
        tree = layers([digest(str(n)) for n in range(count)])
        for _ in range(5):
            held = sorted(draw.sample(range(count), draw.randint(1, count)))
            lacking = manifest.missing_nodes(held, count)
            part = manifest.Partition({n: tree[0][n] for n in held}, {(level, at): tree[level][at] for level, at in lacking}, count)
            for n in held:
                assert part.way(0, n) == way(tree, n)
                assert manifest.fold(tree[0][n], part.way(0, n)) == tree[-1][0]
            above = {(level, n // 3**level) for n in held for level in range(len(tree))}
            assert not above & set(lacking) and len(set(lacking)) == len(lacking)


def test_empty_and_single(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.prove(spark.createDataFrame([], columns)).count() == 0
    (only,) = manifest.prove(spark.createDataFrame([(1, "s", "en", 1, "x")], columns)).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest() and only.verified
