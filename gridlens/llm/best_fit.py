"""Best-fit packing of documents into sequences of one length, in bulk rounds.

Only documents longer than a sequence are cut, so nearly every document stays
whole.  All pieces that don't fill a sequence look for a place in rounds.  In a
round, documents and the gaps of open sequences are ordered by size, and every
document takes the smallest gap that is still free and holds it.  Going down the
sizes, a gap opens a level and a document closes the highest open one, so a
document's gap is the row before it on its own level: levels are matched side by
side, and each has no more rows than there are sizes.  Documents and gaps of one
size are told apart by rank.  Then gaps shrink, some of the documents that found no
place open sequences, and the next round begins.

The driver sees counts by size, never documents.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W

from gridlens.llm.packing import SEQUENCE_TOKENS, token_ids
from gridlens.llm.shared import in_small_batches, staged

DOCUMENT_END = 2
#: Very short pieces of equal length are laid side by side up to this many tokens and placed together.
BUNDLE_TOKENS = 64
#: Rows of one size are ranked in this many parts, so that a very common size isn't ranked by one task.
SALTS = 16
#: If there is room, but fewer than this share of the gaps found a document that fits, more sequences are opened ...
STALLED = 0.02
#: ... for this share of the documents.
OPENED = 1 / 16


def cut(tokens: Column, longest: int) -> Column:
    """Start and length of a document's pieces: what exceeds whole sequences comes first."""
    first = F.when(tokens % longest == 0, F.lit(longest)).otherwise(tokens % longest).cast("long")
    starts = F.when(tokens <= longest, F.array(F.lit(0).cast("long"))).otherwise(
        F.concat(F.array(F.lit(0).cast("long")), F.sequence(first, tokens - longest, F.lit(longest).cast("long")))
    )
    return F.transform(
        starts, lambda start: F.struct(start.alias("start"), F.when(start == 0, first).otherwise(F.lit(longest)).alias("length"))
    )


def counted(rows: DataFrame, keys: list[str], order: str) -> tuple[DataFrame, dict[tuple, int]]:
    """Add a ``salt`` to the rows; also returns their count for each salt and value of ``keys``.

    ``keys`` must have a small fixed number of values.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(order), F.lit(SALTS)).cast("int"))
    return salted, {tuple(key): number for *key, number in salted.groupBy(*keys, "salt").count().collect()}


def ranked(salted: DataFrame, counts: dict[tuple, int], keys: list[str], order: str, facts: dict[tuple, tuple], names: str) -> DataFrame:
    """Add ``rank``, from 0 among rows with equal ``keys``, and what ``facts`` has about those keys (typed ``names``)."""
    before: dict[tuple, int] = {}
    table = []
    for (*key, salt), number in sorted(counts.items()):
        key = tuple(key)
        table.append((*key, salt, before.get(key, 0), *facts.get(key, ())))
        before[key] = before.get(key, 0) + number
    kinds = ", ".join(f"{key} {salted.schema[key].dataType.simpleString()}" for key in keys)
    offsets = salted.sparkSession.createDataFrame(table, f"{kinds}, salt int, skipped long{names}")
    place = F.row_number().over(W.partitionBy(*keys, "salt").orderBy(order)) - 1
    found = salted.withColumn("place", place).join(F.broadcast(offsets), [*keys, "salt"])
    return found.withColumn("rank", F.col("skipped") + F.col("place")).drop("salt", "place", "skipped")


def bundled(pieces: DataFrame, most: int = BUNDLE_TOKENS) -> DataFrame:
    """Members of what is placed together: item, piece_id, length and the offset inside the item."""
    longer = pieces.where(F.col("length") * 2 > most)
    alone = longer.select(F.col("piece_id").alias("item"), "piece_id", "length", F.lit(0).cast("long").alias("inside"))
    short, counts = counted(pieces.where(F.col("length") * 2 <= most), ["length"], "piece_id")
    short = ranked(short, counts, ["length"], "piece_id", {}, "")
    each = F.floor(F.lit(most) / F.col("length")).cast("long")
    # below zero, so that these numbers differ from those of pieces
    item = -1 - (F.shiftleft(F.floor(F.col("rank") / each).cast("long"), 10) + F.col("length"))
    return alone.unionByName(short.select(item.alias("item"), "piece_id", "length", (F.col("rank") % each * F.col("length")).alias("inside")))


def sweep(gaps: dict[int, int], docs: dict[int, int], longest: int) -> tuple[dict[tuple, tuple], int, int]:
    """Go down the sizes: which levels the gaps (kind 0) and documents (kind 1) of each size get.

    Returns for each kind and size the first level, how many documents are matched
    and how many open a sequence; then the count of documents still without a
    place, and the smallest of them.
    """
    rows, left, open_now, matched = [], {}, 0, 0
    free: list[list[int]] = []  # size and count of gaps, the smallest last
    after: list[tuple[int, int]] = []
    for size in sorted({*gaps, *docs}, reverse=True):
        if size in gaps:
            rows.append([0, size, open_now, 0, 0])
            open_now += gaps[size]
            free.append([size, gaps[size]])
        if size in docs:
            fits = min(docs[size], open_now)
            rows.append([1, size, open_now, fits, 0])
            open_now, matched, left[size] = open_now - fits, matched + fits, docs[size] - fits
            while fits:
                used = min(fits, free[-1][1])
                after.append((free[-1][0] - size, used))
                free[-1][1] -= used
                fits -= used
                if not free[-1][1]:
                    free.pop()
    waiting = sum(left.values())
    if waiting:
        smallest = min(size for size, number in left.items() if number)
        room = sum(size * number for size, number in [*after, *free] if size >= smallest)
        needed = sum(size * number for size, number in left.items()) - room
        opened = max(0, -(-needed // longest))
        if not opened and matched <= STALLED * sum(number for size, number in gaps.items() if size >= smallest):
            opened = max(1, int(waiting * OPENED))
        for row in rows:  # the longest documents without a place open sequences
            if row[0]:
                row[4] = min(opened, left[row[1]])
                opened -= row[4]
                left[row[1]] -= row[4]
    left = {size: number for size, number in left.items() if number}
    return {(kind, size): tuple(facts) for kind, size, *facts in rows}, sum(left.values()), min(left, default=0)


def best_fit(items: DataFrame, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Find a sequence for each item (``item``, ``length`` below ``longest``): item, sequence_id, offset.

    The sequence has the number of the item that opened it.
    """
    number, none = F.lit(None).cast("long"), F.lit(None).cast("int")
    size = F.col("length").cast("int")
    # documents over half a sequence never share one, so each opens its own
    begun = items.select(
        "item",
        F.when(size * 2 > longest, F.col("item")).alias("sequence_id"),
        F.when(size * 2 > longest, F.lit(longest)).alias("before"),
        F.when(size * 2 > longest, F.lit(longest) - size).otherwise(size).alias("size"),
    )
    state, rounds, smallest, waiting = staged(begun, "best-fit"), [], 1, 1
    while waiting:
        rounds.append(state.where("item is not null and sequence_id is not null"))
        is_doc = F.col("sequence_id").isNull().cast("int")
        rows = state.where((is_doc == 1) | (F.col("size") >= smallest)).select(
            is_doc.alias("is_doc"), "size", F.coalesce("sequence_id", "item").alias("id")
        )
        rows, counts = counted(rows, ["is_doc", "size"], "id")
        by_kind: tuple[dict, dict] = {}, {}
        for (kind, value, _), n in counts.items():
            by_kind[kind][value] = by_kind[kind].get(value, 0) + n
        if not by_kind[1]:
            break
        levels, waiting, smallest = sweep(*by_kind, longest)
        rows = ranked(rows, counts, ["is_doc", "size"], "id", levels, ", first long, fits long, opens long")
        level = F.when(F.col("is_doc") == 0, F.col("first") + F.col("rank") + 1).when(
            F.col("rank") < F.col("fits"), F.col("first") - F.col("rank")
        )
        rows = rows.withColumn("level", level)
        on_level = W.partitionBy("level").orderBy(F.desc("size"), "is_doc")
        paired = rows.where("level is not null").withColumns(
            {"gap": F.lag("id").over(on_level), "gap_size": F.lag("size").over(on_level), "taken": F.lead("id").over(on_level).isNotNull()}
        )
        placed = paired.where("is_doc = 1").select(
            F.col("id").alias("item"), F.col("gap").alias("sequence_id"), F.col("gap_size").alias("before"), (F.col("gap_size") - F.col("size")).alias("size")
        )
        kept = paired.where("is_doc = 0 and not taken").select(number.alias("item"), F.col("id").alias("sequence_id"), none.alias("before"), "size")
        opens = F.col("rank") < F.col("fits") + F.col("opens")
        others = rows.where("level is null").select(
            F.col("id").alias("item"),
            F.when(opens, F.col("id")).alias("sequence_id"),
            F.when(opens, F.lit(longest)).alias("before"),
            F.when(opens, F.lit(longest) - F.col("size")).otherwise(F.col("size")).alias("size"),
        )
        state = staged(placed.unionByName(kept).unionByName(others), "best-fit")
        if not waiting:
            rounds.append(state.where("item is not null"))
    found = rounds[0]
    for more in rounds[1:]:
        found = found.unionByName(more)
    return found.select("item", "sequence_id", (F.lit(longest) - F.col("before")).cast("long").alias("offset"))


def place(pieces: DataFrame, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Find a sequence for each piece (``piece_id``, not below 0, and ``length``): piece_id, sequence_id, offset."""
    members = bundled(pieces, min(BUNDLE_TOKENS, longest // 2))
    items = members.groupBy("item").agg(F.sum("length").alias("length"))
    return members.join(best_fit(items, longest), "item").select(
        "piece_id", "sequence_id", (F.col("offset") + F.col("inside")).alias("offset")
    )


def pack(docs: DataFrame, ranks_file: str | None = None, longest: int = SEQUENCE_TOKENS, carry=lambda ids: ids) -> DataFrame:
    """Pack documents into as few sequences of at most ``longest`` tokens as best fit finds.

    Returns one row per piece: doc_id, piece, start, length, ids (packed
    integers, or what ``carry`` makes of them), sequence_id and offset.  Null and
    empty texts are a closing id alone.  Repeated rows are packed again, a null
    doc_id like any other, and texts of any length are packed whole.  An empty table
    gives no rows.  Which of several equally long documents gets a gap doesn't matter
    to the count of sequences.  Other columns are ignored.
    """
    encoded = in_small_batches(docs).select("doc_id", token_ids(F.col("text"), ranks_file, DOCUMENT_END).alias("all_ids"))
    tokens = (F.octet_length("all_ids") / 4).cast("long")
    pieces = encoded.select("doc_id", "all_ids", F.posexplode(cut(tokens, longest)).alias("piece", "at"))
    own_ids = F.substring(F.col("all_ids"), (F.col("at.start") * 4 + 1).cast("int"), (F.col("at.length") * 4).cast("int"))
    pieces = pieces.select("doc_id", "piece", "at.start", "at.length", carry(own_ids).alias("ids"))
    pieces = staged(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")

    placed = place(pieces.where(F.col("length") < longest).select("piece_id", "length"), longest)
    found = pieces.join(placed, "piece_id", "left")
    return found.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        # pieces are numbered from 0 and bundles below 0, so a full sequence can have its piece's number
        F.coalesce("sequence_id", "piece_id").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )


def document_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document and list the pieces, with a checksum in place of their ids."""
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), carry=F.crc32)
    return packed.withColumnRenamed("ids", "ids_crc32")
