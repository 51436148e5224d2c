"""The stages of the corpus pipeline lose nothing but what they are meant to drop."""

import random

import pyspark.sql.functions as F
import pytest

import corpus_pipeline
from gridlens.llm import exact_dedup, language, secrets, simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score int, _id string, _values int, _text_hash string"
PASSWORD = "b4k3r7"  # made up, stands for a credential


def prose(seed: int, letters: str, size: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(60)]
    return " ".join(draw.choices(words, k=size))


@pytest.fixture(scope="module")
def texts():
    return [prose(n, "abdeilnorst", 80) for n in range(12)]


def frame(spark, rows):
    return spark.createDataFrame([(n, text, lang, "s", None, 77, "x", 1, "y") for n, text, lang in rows], COLUMNS)


def test_unlabelled_documents_stay(spark, texts):
    docs = frame(spark, [*((n, text, None) for n, text in enumerate(texts)), (50, None, None), (51, "12 34", None)])
    kept = language.with_language(docs).collect()
    assert sorted(row.doc_id for row in kept) == list(range(12))
    assert {row.score for row in kept} == {77} and {row.lang for row in kept} == {None}


def test_language_with_long_texts_only_is_learned(spark, texts):
    rows = [(n, text, "aa") for n, text in enumerate(texts)]
    rows += [(20 + n, prose(n, "fgjkpquvwxyz", 9_000), "zz") for n in range(8)]
    rows += [(40, prose(3, "fgjkpquvwxyz", 50), None), (41, texts[3], None)]
    found = {row.doc_id: row.lang for row in language.with_language(frame(spark, rows)).collect()}
    assert found[40] == "zz" and found[41] == "aa" and len(found) == len(rows)


def test_stages_keep_columns_of_any_name(spark, texts):
    docs = frame(spark, [(n, text, "aa") for n, text in enumerate([*texts, texts[0]])])
    for stage in (exact_dedup.without_copies, simhash.without_near_copies, secrets.mask_secrets, language.with_language):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {(row.score, row._id, row._values, row._text_hash) for row in kept.collect()} == {(77, "x", 1, "y")}


def test_secret_is_masked_only_where_it_stands_alone(spark):
    text = f'password = "{PASSWORD}" for the model {PASSWORD}x9, user:{PASSWORD}@host'
    labelled = secrets.featured(secrets.candidates(frame(spark, [(1, text, None)]))).withColumn("label", F.lit(1.0))
    (row,) = secrets.mask_secrets(frame(spark, [(1, text, None)]), labelled).collect()
    assert row.text.startswith('password = "[secret]"') and f"{PASSWORD}x9" in row.text and f"{PASSWORD}@" not in row.text
    assert row.n_chars == len(row.text)


def test_every_clean_document_is_packed(spark, texts, tmp_path):
    rows = [*((n, text, None) for n, text in enumerate(texts)), (30, texts[4].upper(), None), (31, None, None), (32, "77", None)]
    docs = frame(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == {0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 30}
    for doc in {row.doc_id for row in packed}:
        own = [row for row in packed if row.doc_id == doc]
        assert sum(row.length for row in own) == own[0].doc_tokens
