"""Removal of lines that are spread over many sites.

A HyperLogLog sketch per line estimates on how many different sites it stands.
Sketches are built where lines are read and merged by aggregation, so a line that
stands everywhere costs one small sketch per task.  Only lines whose estimate is
within the sketch's error of the limit are counted exactly.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.shared import line_hashes, staged

#: Lines on more sites than this are boilerplate.
MAX_SITES = 10
#: Base-2 logarithm of the registers in a sketch, and three standard errors of its estimate.
REGISTERS = 12
ERROR = 3 * 1.04 / 2 ** (REGISTERS / 2)


def spread_lines(lines: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """Lines on more than ``max_sites`` different sites; ``lines`` has site and line."""
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", REGISTERS).alias("sites"))
    estimates = sketches.select("line", F.hll_sketch_estimate("sites").alias("sites"))
    estimates = staged(estimates.where(F.col("sites") >= (max_sites + 1) * (1 - ERROR) - 1), "line-spread")
    certain = F.col("sites") > (max_sites + 1) * (1 + ERROR)
    near = lines.join(estimates.where(~certain), "line", "left_semi")
    exact = near.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") > max_sites)
    return estimates.where(certain).select("line").unionByName(exact.select("line"))


def remove_spread_lines(docs: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """Documents without the lines that stand on more than ``max_sites`` sites.

    Needs doc_id, text and source; lines match regardless of case and spacing.
    Returns doc_id, text and n_removed for every row.  A null source is a site
    of its own, a null text stays null, and lines without a word stay.
    """
    found = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    found = found.where("line is not null")
    spread = found.join(spread_lines(found.select("site", "line"), max_sites), "line")
    drops = spread.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("drops"))
    joined = docs.select("doc_id", "text").join(drops, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), line_hashes(F.col("text")).alias("hash"))
    left = F.filter(lines, lambda one: ~F.coalesce(F.array_contains("drops", one["hash"]), F.lit(False)))
    kept = joined.withColumn("left", F.when(F.col("drops").isNotNull(), left))
    whole = F.col("left").isNull()
    return kept.select(
        "doc_id",
        F.when(whole, F.col("text")).otherwise(F.array_join("left.line", "\n")).alias("text"),
        F.when(whole, 0).otherwise(F.size(F.split("text", "\n")) - F.size("left")).cast("long").alias("n_removed"),
    )


def documents_without_spread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its cross-site boilerplate lines."""
    return remove_spread_lines(spark.read.parquet(f"{folder}/documents.parquet"))
