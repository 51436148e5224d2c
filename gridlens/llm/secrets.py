"""Secrets in documents, with a random forest that removes false positives.

Candidates are long unbroken values, and shorter ones after a word that names a
credential.  Each gets features from its length, the
transitions between its characters, how much of it common words cover, whether it
lies in a path, and the words around it.  A random forest judges all candidates.
It learns from findings that reviewers have labelled or, without any, from findings
that are labelled by how they were made.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.made_findings import made_texts
from gridlens.llm.shared import let, staged

#: What separates values: white space, quotes, brackets and the signs around them.
BREAK_SIGNS = r"\s\"'`=:,;(){}\[\]<>&?!|*#%$\\@"
BREAKS = f"[{BREAK_SIGNS}]+"
MIN_CHARS = 16
CANDIDATE = r"^[A-Za-z0-9+/_.~-]{16,}$"
#: Words before a value that name a credential, and words that name something public.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw(or)?d|pwd|api_?-?key|access_?-?key|private_?-?key|credential|auth|bearer|signature)"
#: Values right after a credential word can be this short and hold any visible character.
NAMED_CANDIDATE = r"^[\x21-\x7E]{6,}$"
#: Stands after a credential word to which the text assigns a value.
ASSIGNS = "\x01"
ASSIGNED = CREDENTIAL_WORDS + r"[\w.-]*+(?=[\"'`\]]*\s*[=:])"
#: The user in an address that holds a password as well, as in scheme://user:password@host.
URL_USER = r"://[^\s/:@]*+:(?=[^\s/@]++@)"
PUBLIC_WORDS = r"(?i)(commit|sha\d*|md5|hash|checksum|digest|uuid|guid|revision|etag|example|sample|dummy|version|isbn|phone|card|order)"
PATH_WORDS = r"(?i)(^|/)(tests?|examples?|fixtures?|samples?|docs?|mocks?)(/|$)"
#: Common words in made-up or readable values.
COMMON_WORDS = (
    "(?i)(example|sample|test|dummy|your|changeme|placeholder|secret|token|password|value|name|user|admin|default|config|client|"
    "server|service|public|private|index|image|file|data|http|https|www|com|org|net|html|json|the|and|that|with|from|for|this)"
)
LABELLED_FINDINGS = 20_000
#: Texts made to train the forest where no labelled findings are given.
MADE_TEXTS = 8_000
TREES = 20
DEPTH = 6
#: What stands in a text where a secret was.
MASK = "[secret]"
FEATURES = ["n_chars", "letter_digit", "case_changes", "vowel_changes", "kinds", "dictionary", "in_path", "credential_before", "credential_near", "public_near", "digits"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every value in the texts that can be a secret: doc_id, place, value, path and the words around it.

    Needs doc_id, text and source (the path or site of the document).
    """

    def named(word: Column, before: Column) -> Column:
        return before.rlike(CREDENTIAL_WORDS) & word.rlike(NAMED_CANDIDATE) & ~word.endswith(ASSIGNS)

    def found(words: Column) -> Column:
        marked = F.transform(
            words,
            lambda word, at: F.when(
                ((F.octet_length(word) >= MIN_CHARS) & word.rlike(CANDIDATE) & word.rlike("[0-9]")) | named(word, F.get(words, at - 1)),
                F.struct(
                    at.alias("place"),
                    word.alias("value"),
                    F.coalesce(F.get(words, at - 1), F.lit("")).alias("before"),
                    F.concat_ws(" ", F.get(words, at - 3), F.get(words, at - 2), F.get(words, at - 1), F.get(words, at + 1)).alias("near"),
                ),
            ),
        )
        return F.filter(marked, lambda one: one.isNotNull())

    text = F.regexp_replace("text", URL_USER, f"://password{ASSIGNS}:")
    text = F.regexp_replace(text, ASSIGNED, f"$0{ASSIGNS}")
    values = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("path"), F.explode(let(F.split(text, BREAKS), found)).alias("found"))
    return values.select("doc_id", "path", "found.*")


def featured(findings: DataFrame) -> DataFrame:
    """Add the numbers the forest looks at, all between 0 and 1 but for the length."""
    value = F.col("value")
    length = F.char_length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    flag = lambda condition: condition.cast("double")
    return findings.withColumns(
        {
            "n_chars": length.cast("double"),
            "letter_digit": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
            "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
            "vowel_changes": share("(?i)(?<=[aeiou])(?=[b-df-hj-np-tv-z])"),
            "kinds": sum(flag(value.rlike(kind)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")) / 4,
            "dictionary": 1 - F.char_length(F.regexp_replace(value, COMMON_WORDS, "")) / length,
            "in_path": flag(value.rlike("[A-Za-z]/[A-Za-z]") | F.col("path").rlike(PATH_WORDS)),
            # a half where the word stands before the value but no sign assigns it
            "credential_before": flag(F.col("before").rlike(CREDENTIAL_WORDS)) * (1 + flag(F.col("before").endswith(ASSIGNS))) / 2,
            "credential_near": flag(F.col("near").rlike(CREDENTIAL_WORDS)),
            "public_near": flag(F.col("near").rlike(PUBLIC_WORDS)),
            "digits": share("[0-9]"),
        }
    )


def made_findings(spark: SparkSession, count: int = MADE_TEXTS, part: int | None = None) -> DataFrame:
    """Findings in texts made for training, with their features and ``label``; see ``made_texts`` for ``part``."""
    texts = made_texts(spark, count, part)
    found = candidates(texts).join(texts.select("doc_id", "made", "label"), "doc_id")
    return featured(found.where("value = made").drop("made"))


def judged(findings: DataFrame, labelled: DataFrame, at_most: int = LABELLED_FINDINGS) -> DataFrame:
    """Add ``score``, the forest's probability that a finding is a secret.

    ``labelled`` has the features and ``label`` (1 secret, 0 not); at most
    ``at_most`` findings of each label train the forest.  Without findings of
    both kinds there is nothing to tell apart: every score is then the one
    label that occurs, or 0.
    """
    sample = None
    for label in (0.0, 1.0):
        part = labelled.where(F.col("label") == label).orderBy(F.xxhash64("value", "near")).limit(at_most)
        sample = part if sample is None else sample.unionByName(part)
    sample = staged(sample.select(*FEATURES, "label"), "labelled-findings")
    kinds = sorted(row.label for row in sample.select("label").distinct().collect())
    if len(kinds) < 2:
        return findings.withColumn("score", F.lit(kinds[0] if kinds else 0.0))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1,
        rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction",
    )
    model = forest.fit(vector.transform(sample))
    scored = model.transform(vector.transform(findings)).withColumn("score", vector_to_array("_probability")[1])
    return scored.drop("_features", "_raw", "_probability", "_prediction")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` with their features, score and verdict ``is_secret``.

    Repeated rows give repeated findings; null and empty texts give none.
    """
    findings = staged(featured(candidates(docs)), "findings")
    scored = judged(findings, labelled if labelled is not None else made_findings(docs.sparkSession))
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents with every secret replaced by a mark; all rows and other columns stay.

    ``n_chars``, if there is one, follows the text.
    """
    secrets = find_secrets(docs, labelled).where("is_secret").select("doc_id", "value").distinct()
    lists = secrets.groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_set(F.struct(F.char_length("value").alias("size"), "value")), asc=False).alias("_values")
    )
    joined = docs.join(lists, docs["doc_id"].eqNullSafe(lists["_id"]), "left")
    # only where the value stands by itself, not inside a longer word
    alone = lambda value: F.concat(F.lit(f"(?<![^{BREAK_SIGNS}])\\Q"), value, F.lit(f"\\E(?![^{BREAK_SIGNS}])"))
    masked = F.aggregate(lists["_values"], docs["text"], lambda text, one: F.regexp_replace(text, alone(one["value"]), F.lit(MASK)))
    found = lists["_values"].isNotNull()
    new = {"text": F.when(found, masked).otherwise(docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(found, F.char_length(masked).cast(docs.schema["n_chars"].dataType)).otherwise(docs["n_chars"])
    return joined.select(*(new.get(name, docs[name]).alias(name) for name in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents with its score; a digest stands for the value itself."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "place", F.sha2("value", 256).alias("value_sha256"), *FEATURES, "score", "is_secret")
