"""The forest on findings whose sentences it has not seen; all credentials are made up."""

import pyspark.sql.functions as F
import pytest

from gridlens.llm import secrets


@pytest.mark.parametrize("part", [0, 1])
def test_forest_tells_unseen_findings_apart(spark, part):
    unseen = secrets.made_findings(spark, 2_000, 1 - part)
    judged = secrets.judged(unseen, secrets.made_findings(spark, 2_000, part))
    counts = {(row.label, row.found): row["count"] for row in judged.groupBy("label", (F.col("score") >= 0.5).alias("found")).count().collect()}
    right, wrong, missed = counts[1.0, True], counts.get((0.0, True), 0), counts.get((1.0, False), 0)
    assert right >= 0.95 * (right + wrong) and right >= 0.95 * (right + missed)
    assert counts[0.0, False] > 500


def test_values_after_credential_words_can_be_harmless(spark):
    texts = {
        'token = "your-garden-token-12"': False,
        "password: required": False,
        'token = "8c1f0be27a5d4936e1f7a2b09c3d5e6f7081a2b3"': True,
    }
    docs = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {row.doc_id: row.is_secret for row in secrets.find_secrets(docs).collect()}
    assert found == dict(enumerate(texts.values()))
