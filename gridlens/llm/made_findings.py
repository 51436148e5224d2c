"""Findings labelled by how they were made, to train and measure the secret scan.

Each is a value drawn at random and put into a sentence.  Whether it is a secret
follows from the two, never from the numbers that the forest looks at.  All
credentials, hosts and sentences here are made up.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

#: Sentences that give a credential away, and values that can stand in them.
SECRET = [
    ('token = "{}"', "hex40 base64 keyed"),
    ("password: {}", "password hex32"),
    ("export API_KEY={} and start the job", "base64 hex32 keyed"),
    ("Authorization: Bearer {}", "base64 hex64"),
    ("postgres://app:{}@db.internal/rows", "password hex32 hex40"),
    ('{"client_secret": "{}", "region": "north"}', "base64 hex40 hex64"),
    ("log in with the password '{}' today", "password"),
    ("aws_access_key = {} # rotate it", "base64 keyed"),
    ("<auth>{}</auth>", "hex40 base64"),
    ("DB_PASSWD='{}'", "password base64"),
    ("the signature key is secret={} for now", "hex64 base64"),
    ("private_key: {}", "hex64 base64"),
]
#: Sentences with values that only look like one.
HARMLESS = [
    ("commit {} fixes the build", "hex40"),
    ("sha256: {}", "hex64"),
    ("the md5 checksum of the file is {}", "hex32"),
    ("request {} took nine seconds", "uuid hex32"),
    ("order {} was sent", "digits"),
    ("call {} or write to us", "digits"),
    ("see {} for more", "file host slug"),
    ("someone.7@{} wrote this", "host"),
    ("published at {}", "instant slug"),
    ('token = "{}"', "placeholder"),
    ("password: {}", "placeholder plain"),
    ("export API_KEY={} and start the job", "placeholder file"),
    ("they kept the secret {} for years", "plain"),
    ("the token {} comes next", "plain"),
    ("revision {} of the sample", "hex40 uuid"),
    ("row {} has changed", "hex32 hex40 uuid digits"),
    ("auth: {}", "plain placeholder"),
    ("secret = load('{}')", "file"),
]
PLAIN_WORDS = ["garden", "string", "required", "optional", "service", "message", "between", "nothing", "morning", "reading"]


def _values(seed: Column) -> dict[str, Column]:
    """One value of each form, drawn from ``seed``."""
    digest = F.sha2(seed.cast("string"), 256)
    letters = F.translate(F.base64(F.unhex(digest)), "=+/", "")
    digits = F.lpad(F.pmod(F.xxhash64(seed), F.lit(10**16)).cast("string"), 16, "4")
    word = F.element_at(F.array(*map(F.lit, PLAIN_WORDS)), (F.pmod(F.xxhash64(seed), F.lit(len(PLAIN_WORDS))) + 1).cast("int"))
    few, two = F.substring(digits, 1, 4), F.substring(digits, 5, 2)
    return {
        "hex32": F.substring(digest, 1, 32),
        "hex40": F.substring(digest, 1, 40),
        "hex64": digest,
        "base64": F.substring(letters, 1, 36),
        "keyed": F.concat(F.lit("sk-live-"), F.substring(letters, 1, 24)),
        "password": F.concat(F.substring(letters, 1, 5), two, F.lit("-"), F.substring(letters, 9, 3)),
        "uuid": F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "digits": digits,
        "file": F.concat(F.lit("config/"), word, F.lit("/keys"), two, F.lit(".json")),
        "host": F.concat(F.lit("mail"), two, F.lit("."), word, F.lit(".example.com")),
        "slug": F.concat(F.lit("how-to-keep-a-"), word, F.lit("-in-"), few),
        "instant": F.concat(F.lit("2031-05-09T12."), two, F.lit(".00Z")),
        "placeholder": F.concat(F.lit("your-"), word, F.lit("-token-"), two),
        "plain": word,
    }


def made_texts(spark: SparkSession, count: int, part: int | None = None) -> DataFrame:
    """``count`` short documents with the ``made`` value of each and its ``label`` (1 secret, 0 not).

    ``part`` 0 or 1 takes only every other sentence, so that a forest can be
    measured on sentences it has not seen.  One secret in eight stands in a
    document of test fixtures and is none.
    """
    wordings = [(sentence, form, label) for label, group in ((1.0, SECRET), (0.0, HARMLESS))
                for number, (sentence, forms) in enumerate(group) if part is None or number % 2 == part for form in forms.split()]
    choice = F.array(*(F.struct(F.lit(s).alias("sentence"), F.lit(f).alias("form"), F.lit(y).alias("label")) for s, f, y in wordings))
    drawn = spark.range(count).select(
        "id", F.element_at(choice, (F.col("id") % len(wordings) + 1).cast("int")).alias("wording"),
        (F.floor(F.col("id") / len(wordings)) % 8 == 0).alias("fixture"),
    ).select("id", "wording.*", "fixture")
    values = F.coalesce(*(F.when(F.col("form") == form, value) for form, value in _values(F.col("id") * 2 + (part or 0)).items()))
    made = drawn.withColumn("made", values)
    return made.select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("Here is what it says. "), F.replace("sentence", F.lit("{}"), F.col("made")), F.lit(" And so it goes on.")).alias("text"),
        F.when(F.col("fixture"), "app/tests/fixtures/one.txt").otherwise("site").alias("source"),
        "made", F.when(F.col("fixture"), 0.0).otherwise(F.col("label")).alias("label"),
    )
