"""Consecutive numbers for ordered rows, given out by many tasks.

Rows are split into ranges of their order and numbered within their range; the
sizes of the ranges before it are then added.  No group is ranked by one task,
however many of the rows it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import work_dir


def numbered(rows: DataFrame, order: list[str], by: tuple[str, ...] = (), name: str = "number", total: str = "total") -> DataFrame:
    """Add ``name``, from 0 in ``order`` within equal ``by``, and ``total``, the rows with that ``by``.

    Nulls come first and form a group of their own.  Rows that are equal in
    ``order`` get different numbers.  The numbers are written down before they are
    used, so a task that runs again can't change them.  ``rows`` is read twice.
    """
    spark = rows.sparkSession
    keys = [*by, *order]
    path = work_dir(spark, "numbered")
    laid = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    laid.write.parquet(path)
    laid = spark.read.schema(laid.schema).parquet(path).withColumn("_part", F.shiftright("_row", 33))

    ranges = laid.groupBy(*by, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    ranges = ranges.select(
        *(F.col(key).alias(f"_{key}") for key in by), F.col("_part").alias("_range"), shift.alias("_shift"), F.sum("_rows").over(group).alias(total)
    )
    same = reduce(lambda a, b: a & b, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in by), F.col("_part") == F.col("_range"))
    found = laid.join(ranges, same).withColumn(name, F.col("_row") + F.col("_shift"))
    return found.select(*rows.columns, name, total)
