"""Language identification by prediction by partial matching.

For each language a context tree counts which byte follows the last bytes, for
contexts of up to three bytes.  A byte that a context has not seen costs an
escape and is coded by the next shorter context.  The statistics are frozen after
training, so the exact code length of every byte in every context is known
beforehand, and a text belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W

from gridlens.llm.shared import in_small_batches

ORDER = 3
#: Training sample: at most this many documents of each language, and a slice of this many characters of longer ones.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 32_768
SLOTS = 64
#: Contexts of full length that are kept, the most frequent first.
CONTEXTS = 20_000
UNKNOWN = "und"
HELD_OUT_PART = 2
#: Bytes scored at a time, which bounds memory for very long texts.
SLICE = 1 << 16


@dataclass
class Model:
    """Code lengths in bits: costs[context, byte, language]."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 for bytes not seen in training
    context_of: np.ndarray  # last ORDER symbols as one number -> deepest known context
    costs: np.ndarray

    def bits(self, text: str) -> np.ndarray:
        """Code length of a whole text in each language."""
        known = int(self.symbols.max()) + 1
        data = np.concatenate([np.zeros(ORDER, np.int64), self.symbols[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]])
        total = np.zeros(len(self.languages))
        for first in range(ORDER, len(data), SLICE):
            last = min(len(data), first + SLICE)
            context = np.zeros(last - first, np.int64)
            for back in range(ORDER, 0, -1):
                context = context * known + data[first - back : last - back]
            total += self.costs[self.context_of[context], data[first:last]].sum(axis=0, dtype=np.float64)
        return total


def train(texts: dict[str, list[str]], contexts: int = CONTEXTS) -> Model:
    """Count contexts in the texts of each language and freeze their code lengths."""
    languages = sorted(texts)
    raw = [[np.frombuffer(t.lower().encode("utf-8", "replace"), np.uint8) for t in texts[name]] for name in languages]
    seen = np.unique(np.concatenate([np.unique(t) for own in raw for t in own] or [np.zeros(0, np.uint8)]))
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    known = len(seen) + 1
    counts = [[_counts(own, symbols, known, order) for own in raw] for order in range(ORDER + 1)]

    context_of = np.zeros(known**ORDER, np.int32)
    costs = [np.full((known, len(languages)), 8.0)]  # below the empty context every byte costs eight bits
    parent_of: dict[int, int] = {}
    for order, by_language in enumerate(counts):
        totals: dict[int, int] = {}
        for grams, numbers in by_language:
            for context, number in zip(*_sums(grams // known, numbers)):
                totals[context] = totals.get(context, 0) + number
        chosen = sorted(sorted(totals, key=lambda c: (-totals[c], c))[:contexts]) if order == ORDER else sorted(totals)
        table = np.zeros((len(chosen), known, len(languages)), np.float64)
        for at, (grams, numbers) in enumerate(by_language):
            place = np.searchsorted(chosen, grams // known)
            inside = place < len(chosen)
            inside[inside] = np.asarray(chosen)[place[inside]] == (grams // known)[inside]
            table[place[inside], (grams % known)[inside], at] = numbers[inside]
        total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        shorter = np.stack([costs[parent_of[c % known ** (order - 1)] if order else 0] for c in chosen]) if chosen else table
        with np.errstate(divide="ignore", invalid="ignore"):
            found = np.log2(total + kinds) - np.log2(table)
            escape = np.where(kinds > 0, np.log2(total + kinds) - np.log2(kinds), 0.0)
        table = np.where(table > 0, found, escape + shorter)
        parent_of = {context: len(costs) + at for at, context in enumerate(chosen)}
        costs += list(table)
        # a context stands for every longer history that ends with it
        step = known**order
        for context, number in parent_of.items():
            context_of[context::step] = number
    return Model(languages, symbols, context_of, np.stack(costs).astype(np.float32))


def _counts(texts: list[np.ndarray], symbols: np.ndarray, known: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of ``order`` symbols with the symbol after them, as numbers, and how often each occurs."""
    grams = []
    for text in texts:
        data = np.concatenate([np.zeros(order, np.int64), symbols[text]])
        gram = np.zeros(len(text), np.int64)
        for back in range(order, -1, -1):
            gram = gram * known + data[order - back : len(data) - back]
        grams.append(gram)
    return np.unique(np.concatenate(grams) if grams else np.zeros(0, np.int64), return_counts=True)


def _sums(keys: np.ndarray, numbers: np.ndarray) -> tuple[list[int], list[int]]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct.tolist(), np.bincount(place, numbers, len(distinct)).astype(int).tolist()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == HELD_OUT_PART


def train_on(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit a model on a bounded sample of the documents that have a language and aren't held out."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
    chosen = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    chosen = chosen.withColumn("slot", F.pmod("draw", F.lit(SLOTS)))
    for group in (["lang", "slot"], ["lang"]):  # first within slots, so that no task gets all rows of a language
        order = W.partitionBy(*group).orderBy("draw", "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    texts: dict[str, list[str]] = {}
    # slices start anywhere in a long text, so that openings don't stand for the whole
    start = 1 + F.pmod("draw", F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1)))
    slices = labelled.select("doc_id", "text").join(chosen, "doc_id").select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    for row in slices.toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return train(texts)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score to every row of ``docs``.

    The score is the share of the best language in the likelihood of all
    languages.  Texts that are null or have no letter, and all texts when the
    model knows no language, get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            if not text.is_valid or not shared.value.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            bits = shared.value.bits(text.as_py())
            names.append(shared.value.languages[int(bits.argmin())])
            scores.append(float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = in_small_batches(docs).withColumn("_found", predict(readable))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def with_language(docs: DataFrame) -> DataFrame:
    """The documents that have a letter in their text, with all their columns.

    A missing ``lang`` is filled with the predicted one.  It stays null if no
    document is labelled, since there is then nothing to learn from.  Repeated rows
    stay, and of equally likely languages the first in alphabetical order is taken.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text").where(F.col("text").rlike(r"\p{L}"))
    found = identify(rows, train_on(docs))
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNKNOWN))).alias("lang")
    return found.select(*(lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, held-out ones included."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), train_on(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
