"""Session settings and the shared work folder.

Jobs that write (stores, staged partitions, stream checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``.  Only
when a session has none, as in a local test, is a fresh temporary folder set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small enough parts that a task sorts its rows in memory.  Rows are dealt to this many
    # parts whatever the cluster's default is, and small parts are joined again.  Above 200
    # parts, Spark would sort the rows before it sends them.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM never compiles methods above 8000 bytes, and exact decimal rules easily
    # exceed that when a whole stage becomes one method; such stages are split instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC, AQE, dynamic overwrite)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files are deleted as soon as their query ends, not when the driver collects its garbage.

    For jobs of many steps, whose files would pile up on disk.  A DataFrame made
    within it is best run once: a second run has to shuffle again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set here only when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gridlens-")
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
