"""A Merkle manifest of a dataset: one root that vouches for every document, and a proof for each.

Documents of a source are the leaves of a tree in which each node is the digest of
up to three nodes below it; the roots of all sources are the leaves of one more
tree.  A proof holds the siblings on the way from a leaf to the root, so whoever has
the root can check a document without the others.

Proofs are made for a whole partition of leaves at once.  The partition works out the
smallest set of nodes that it can't derive from its own leaves, fetches those in one
join, derives the nodes that its leaves share once, and then writes the proof of
each leaf from what it holds.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from gridlens.llm.shared import staged
from gridlens.operators.numbering import numbered

WIDTH = 3
#: Levels that one task builds from the leaves of its partition.
STEP = 7
PART = WIDTH**STEP
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Node = tuple[int, int]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """Digest of a row: each field is a dash if null, otherwise its length in bytes, a colon and its value."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


@lru_cache(maxsize=1024)
def height(leaves: int) -> int:
    """Levels above the leaves of a tree; a lone leaf is its own root."""
    return 0 if leaves <= 1 else 1 + height(-(-leaves // WIDTH))


def missing_nodes(held: Iterable[int], leaves: int) -> list[Node]:
    """The fewest nodes (level, place) that, with some leaves, give every proof of those leaves."""
    known, missing = set(held), []
    for level in range(height(leaves)):
        parents = {place // WIDTH for place in known}
        children = (c for p in sorted(parents) for c in range(p * WIDTH, min(p * WIDTH + WIDTH, leaves)))
        missing += [(level, child) for child in children if child not in known]
        known, leaves = parents, -(-leaves // WIDTH)
    return missing


class Partition:
    """All nodes on the ways from some leaves to their root, and beside them."""

    def __init__(self, own: dict[int, str], fetched: dict[Node, str], leaves: int):
        self.nodes: dict[Node, str] = {(0, place): value for place, value in own.items()} | fetched
        self.steps: dict[Node, list[tuple[str, str]]] = {}
        self.widths = [leaves]
        places = set(own)
        for level in range(height(leaves)):
            places = {place // WIDTH for place in places}
            for place in places:
                self.nodes[level + 1, place] = digest(*(self.nodes[level, child] for child in self.run(level, place)))
            self.widths.append(-(-self.widths[-1] // WIDTH))

    def run(self, level: int, parent: int) -> range:
        return range(parent * WIDTH, min(parent * WIDTH + WIDTH, self.widths[level]))

    def way(self, level: int, place: int) -> list[tuple[str, str]]:
        """The siblings before and after a node and each node above it, up to the root."""
        if level == len(self.widths) - 1:
            return []
        if (level, place) not in self.steps:
            run = self.run(level, place // WIDTH)
            before, after = ("".join(self.nodes[level, c] for c in run if (c < place) == left and c != place) for left in (True, False))
            self.steps[level, place] = [(before, after), *self.way(level + 1, place // WIDTH)]
        return self.steps[level, place]


def fold(leaf: str, way: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings on its way."""
    for before, after in way:
        leaf = digest(before, leaf, after)
    return leaf


def grow(leaves: DataFrame) -> DataFrame:
    """Nodes of all trees from the tops of leaf partitions to the roots: tree, leaves, level, place, node.

    ``leaves`` has tree, place, leaves (how many the tree has) and node.
    """

    def build(level: int, every: bool):
        def layers(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            tree, count, first = rows["tree"].iat[0], int(rows["leaves"].iat[0]), int(rows["place"].iat[0])
            nodes, found = rows["node"].tolist(), []
            steps = min(STEP, height(count) - level)
            for up in range(1, steps + 1):
                nodes, first = [digest(*nodes[at : at + WIDTH]) for at in range(0, len(nodes), WIDTH)], first // WIDTH
                if every or up == steps:
                    found += [(tree, count, level + up, first + at, node) for at, node in enumerate(nodes)]
            if not steps and not level:
                found = [(tree, count, 0, first, nodes[0])]
            return pd.DataFrame(found, columns=["tree", "leaves", "level", "place", "node"])

        return layers

    part = F.floor(F.col("place") / PART).cast("long").alias("part")
    columns = "tree string, leaves long, level int, place long, node string"
    latest = staged(leaves.groupBy("tree", part).applyInPandas(build(0, False), columns), "manifest-nodes")
    nodes, level = latest, STEP
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    while height(largest) > level:
        below = latest.where((F.col("level") == level) & (F.col("leaves") > WIDTH**level))
        latest = staged(below.groupBy("tree", part).applyInPandas(build(level, True), columns), "manifest-nodes")
        nodes, level = nodes.unionByName(latest), level + STEP
    return nodes


def roots(nodes: DataFrame) -> DataFrame:
    """The root of each tree."""
    return nodes.where("place = 0").groupBy("tree").agg(F.max_by("node", "level").alias("root"))


def fetched(nodes: DataFrame) -> DataFrame:
    """For each leaf partition the nodes that it lacks: tree, part and fetched."""

    @F.udf("array<struct<level: int, place: long>>")
    def lacks(part, leaves):
        return missing_nodes(range(part * PART, min(leaves, part * PART + PART)), leaves)

    tops = (F.col("level") == STEP) | (F.col("leaves") <= PART)  # a small tree has its root alone
    parts = nodes.where(tops).select("tree", F.col("place").alias("part"), "leaves")
    asked = parts.withColumn("lack", F.explode_outer(lacks("part", "leaves"))).select("tree", "part", "lack.level", "lack.place")
    found = asked.join(nodes.select("tree", "level", "place", "node"), ["tree", "level", "place"], "left")
    node = F.when(F.col("node").isNotNull(), F.struct("level", "place", "node"))
    return found.groupBy("tree", "part").agg(F.collect_list(node).alias("fetched"))


def partition_of(rows: pd.DataFrame, others) -> Partition:
    own = dict(zip(rows["place"].tolist(), rows["node"].tolist()))
    return Partition(own, {(n["level"], n["place"]): n["node"] for n in others}, int(rows["leaves"].iat[0]))


def source_ways(subroots: DataFrame) -> DataFrame:
    """For each source's tree: its root, the root of all, and the siblings between them (source_tree, subroot, root, before, after)."""
    ordered = numbered(subroots, ["tree"], name="place", total="leaves")
    leaves = ordered.select(F.lit("").alias("tree"), "place", "leaves", F.col("root").alias("node"), F.col("tree").alias("source_tree"))
    leaves = staged(leaves, "manifest-sources")

    def ways(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        held = partition_of(rows, others["fetched"].iat[0])
        root = held.nodes[len(held.widths) - 1, 0]
        found = [
            (tree, node, root, [b for b, _ in held.way(0, place)], [a for _, a in held.way(0, place)])
            for tree, node, place in zip(rows["source_tree"], rows["node"], rows["place"])
        ]
        return pd.DataFrame(found, columns=["source_tree", "subroot", "root", "before", "after"])

    part = F.floor(F.col("place") / PART).cast("long")
    return (
        leaves.withColumn("part", part).groupBy("tree", "part").cogroup(fetched(grow(leaves)).groupBy("tree", "part"))
        .applyInPandas(ways, "source_tree string, subroot string, root string, before array<string>, after array<string>")
    )


def prove(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Digest, proof and check of every document.

    Needs doc_id, source, lang, n_chars and text; other columns are ignored.
    ``received`` names a column with the text as it arrived somewhere else; without
    it, texts are checked against themselves.  Returns doc_id, leaf, subroot (of the
    source), root, proof_sha256 (digest of all siblings from the leaf up),
    folded_root (what the received text leads to) and verified.

    Nulls in any column are digested as such; documents without a source form the first tree.
    Repeated rows are leaves side by side, and rows with one doc_id are ordered by
    digest.  Texts of any length are digested whole.  An empty table gives no rows.
    """
    leaf = leaf_digest(F.col(name) for name in FIELDS)
    arrived = leaf_digest(F.col(received if name == "text" and received else name) for name in FIELDS)
    changed = ~F.col(received or "text").eqNullSafe(F.col("text"))
    rows = docs.select(
        "doc_id",
        # never null, and in the order of the sources
        F.coalesce(F.concat(F.lit("/"), "source"), F.lit("")).alias("tree"),
        leaf.alias("node"),
        F.when(changed, arrived).alias("arrived"),
    )
    leaves = numbered(staged(rows, "manifest-rows"), ["doc_id", "node"], by=("tree",), name="place", total="leaves")
    leaves = staged(leaves, "manifest-leaves")
    nodes = grow(leaves.select("tree", "place", "leaves", "node"))
    ways = source_ways(staged(roots(nodes), "manifest-roots"))
    lacking = fetched(nodes).join(ways, F.col("tree") == F.col("source_tree")).drop("source_tree")

    def proofs(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        other = others.iloc[0]
        held = partition_of(rows, other["fetched"])
        above = list(zip(other["before"], other["after"]))
        top = "".join(before + after for before, after in above)
        found = []
        for doc, node, arrived, place in zip(rows["doc_id"], rows["node"], rows["arrived"], rows["place"]):
            way = held.way(0, place)
            proof = digest(*(before + after for before, after in way), top)
            reached = fold(arrived or node, way + above)
            found.append((doc, node, other["subroot"], other["root"], proof, reached, reached == other["root"]))
        names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
        return pd.DataFrame(found, columns=names).astype({"doc_id": rows["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    part = F.floor(F.col("place") / PART).cast("long")
    return (
        leaves.withColumn("part", part).groupBy("tree", "part").cogroup(lacking.groupBy("tree", "part"))
        .applyInPandas(
            proofs,
            f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        )
    )
