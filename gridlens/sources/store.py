"""Partitioned Parquet stores registered as catalog tables.

A store is a Parquet dataset partitioned by a time column (``chunk`` for
readings, ``bucket`` for rollups and KPIs) and registered as an external
catalog table, so readers prune partitions through the catalog and writers
replace whole partitions:

* ``replace`` overwrites exactly the partitions its rows fall in (dynamic
  partition overwrite), so a re-run of the same input replaces rather than
  appends;
* ``clear`` empties named partitions (a static ``INSERT OVERWRITE`` with no
  rows, after which the partition is dropped from the catalog) - used for
  retention and for refreshed buckets that no longer have readings;
* rows that a write derives from the same store are staged first through a
  reliable checkpoint in the session's checkpoint folder, so no plan
  overwrites a path it reads.
"""

from __future__ import annotations

import datetime as _dt
import urllib.parse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.time import hour_start, instant_micros
from gridlens.session import checkpoint_root, configure


_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


class PartitionedStore:
    """An external Parquet table partitioned by a timestamp column.

    ``sub_partitions`` adds string partition columns below it, such as the
    load that wrote the rows, so a load can be replaced without touching
    other loads of the same hour.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_col: str, table: str | None = None,
                 sub_partitions: tuple[str, ...] = ()):
        self.spark = configure(spark)
        self.path = path
        self.partition_col = partition_col
        self.part_cols = [partition_col, *sub_partitions]
        fields = list(schema.fields)
        names = {f.name for f in fields}
        for c in sub_partitions:
            if c not in names:
                fields.append(T.StructField(c, T.StringType(), True))
        self.schema = T.StructType(fields)
        self.table = table or f"store_{uuid.uuid4().hex[:12]}"
        self.data_cols = [f.name for f in self.schema.fields if f.name not in self.part_cols]
        self._create()

    def _create(self) -> None:
        ensure_folder(self.spark, self.path)
        cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in self.schema.fields
                         if f.name not in self.part_cols)
        parts = ", ".join(f"`{c}` {_sql_type(self.schema[c].dataType)}" for c in self.part_cols)
        names = ", ".join(f"`{c}`" for c in self.part_cols)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}, {parts}) "
            f"USING parquet PARTITIONED BY ({names}) LOCATION '{self.path}'"
        )
        self.spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")

    # -- reads -----------------------------------------------------------
    def read(self) -> DataFrame:
        """The stored rows, columns in schema order."""
        return self.spark.table(self.table).select(*self.schema.fieldNames())

    def partitions(self) -> list[_dt.datetime]:
        """Partition values held by the store (catalog metadata, one entry per partition)."""
        return sorted({spec[0] for spec in self.partition_specs()})

    def partition_specs(self) -> list[tuple]:
        """Each partition as its time and the values of its sub-partitions."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect():
            time, *subs = (urllib.parse.unquote(part.split("=", 1)[1]) for part in row[0].split("/"))
            out.append((_dt.datetime.fromisoformat(time).replace(tzinfo=_dt.timezone.utc), *subs))
        return sorted(out)

    def chunk_files(self) -> DataFrame:
        """Rows and data files of each time partition, from file metadata: the partition column, rows and files."""
        found = self.spark.table(self.table).select(self.partition_col, F.col("_metadata.file_path").alias("file"))
        return found.groupBy(self.partition_col, "file").agg(F.count(F.lit(1)).alias("rows")).groupBy(self.partition_col).agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))

    # -- writes ----------------------------------------------------------
    def _ordered(self, df: DataFrame) -> DataFrame:
        return df.select(*self.data_cols, *self.part_cols)

    def _prepared(self, df: DataFrame, rebalance: bool) -> DataFrame:
        # Rebalancing by the partition columns gives each partition few
        # files instead of one per writing task; adaptive execution still
        # splits a partition that is too big for one task.  Rows already
        # laid out for reading (see ``layout_hourly``) keep their order.
        out = self._ordered(df)
        return out.hint("rebalance", *self.part_cols) if rebalance else out

    def _insert_overwrite(self, df: DataFrame, mode: str, rebalance: bool) -> None:
        # The write runs in the session of ``df``, which differs from the
        # store's own inside a stream's foreachBatch (a cloned session), so
        # the overwrite mode is set there.
        session = df.sparkSession
        before = session.conf.get(_OVERWRITE_MODE)
        session.conf.set(_OVERWRITE_MODE, mode)
        try:
            self._prepared(df, rebalance).write.insertInto(self.table, overwrite=True)
        finally:
            session.conf.set(_OVERWRITE_MODE, before)

    def replace(self, df: DataFrame, stage: bool = False, rebalance: bool = True) -> None:
        """Overwrite the partitions that ``df`` has rows in; other partitions stay."""
        if stage:
            df = stage_rows(df)
        self._insert_overwrite(df, "dynamic", rebalance)

    def overwrite(self, df: DataFrame, stage: bool = True, rebalance: bool = True) -> None:
        """Replace the whole table with ``df`` (staged first, since it may read the store)."""
        if stage:
            df = stage_rows(df)
        self._insert_overwrite(df, "static", rebalance)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        self._prepared(df, rebalance).write.mode("append").insertInto(self.table)

    def replace_loads(self, df: DataFrame, chosen: Callable[[str], bool], rebalance: bool = True) -> None:
        """Make ``df`` all that the store holds of the chosen loads (the first sub-partition); other loads stay.

        ``df`` must not read this store; it is worked out twice.  New rows are
        written before old partitions are emptied, so a run that stops in between
        is completed by running it again.
        """
        self.replace(df, rebalance=rebalance)
        written = {(micros, load) for micros, load in df.select(F.unix_micros(self.partition_col), self.part_cols[1]).distinct().collect()}
        self.empty([spec for spec in self.partition_specs() if chosen(spec[1]) and (instant_micros(spec[0]), spec[1]) not in written])

    def clear(self, values: list[_dt.datetime]) -> None:
        """Empty the named time partitions (all their sub-partitions) and drop them."""
        self.empty([(value,) for value in values])

    def empty(self, specs: list[tuple]) -> None:
        """Empty and drop the partitions under each (time, sub-partition, ...)."""
        if not specs:
            return
        before = self.spark.conf.get(_OVERWRITE_MODE)
        self.spark.conf.set(_OVERWRITE_MODE, "static")
        try:
            for spec in specs:
                open_cols = self.part_cols[len(spec):]
                nulls = ", ".join(f"CAST(NULL AS {_sql_type(self.schema[c].dataType)})" for c in self.data_cols + open_cols)
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.table} PARTITION ({', '.join([self._named(spec), *(f'`{c}`' for c in open_cols)])}) "
                    f"SELECT {nulls} WHERE false"
                )
            # one catalog call for all of them
            drops = ", ".join(f"PARTITION ({spec})" for spec in map(self._named, specs))
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {drops}")
        finally:
            self.spark.conf.set(_OVERWRITE_MODE, before)

    def _named(self, spec: tuple) -> str:
        stamp = spec[0].astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        named = [f"`{self.partition_col}` = TIMESTAMP'{stamp}+00:00'"]
        return ", ".join(named + [f"`{col}` = '{sub}'" for col, sub in zip(self.part_cols[1:], spec[1:])])


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def stage_rows(df: DataFrame) -> DataFrame:
    """Materialize rows in the session's shared checkpoint folder and cut their lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_chunk(readings: DataFrame, col: str = "time") -> DataFrame:
    """Adds ``chunk``, the UTC hour start of the reading time."""
    return readings.withColumn("chunk", hour_start(col))


def layout_hourly(readings: DataFrame) -> DataFrame:
    """Rows ready for an hour-chunked write: range-split by (chunk, meter, time) and sorted.

    Range partitioning keeps a busy hour from landing in one task: a chunk
    spans as many tasks as its size needs, each writing rows already in
    the read order (sensor_id, then newest first).
    """
    chunked = readings if "chunk" in readings.columns else with_chunk(readings)
    order = [F.col("chunk"), F.col("sensor_id"), F.col("time").desc()]
    return chunked.repartitionByRange(*order).sortWithinPartitions(*order)


def reading_store_schema(base: T.StructType) -> T.StructType:
    return T.StructType(list(base.fields) + [T.StructField("chunk", T.TimestampType(), True)])
