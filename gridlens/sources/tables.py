"""Typed scans of the declared relations.

A folder holds one Parquet dataset per relation, ``<folder>/<name>.parquet``
(a file or a partitioned directory).  Every read passes the declared schema,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read relation ``name`` from ``folder`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown relation {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the relations of one folder: ``Tables(spark, dir).sensor_readings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, self.folder, name)
        raise AttributeError(name)
