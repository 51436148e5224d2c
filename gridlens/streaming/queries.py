"""Structured Streaming jobs: live scoring, ingest, and rollups kept current.

All of them read a folder of Parquet files as a stream with a declared
schema, keep exactly-once results across stops and restarts through a
checkpoint, and write to partitioned stores with idempotent micro-batch
writes:

* ``stream_anomalies`` runs in ``foreachBatch``.  Each micro-batch writes its
  readings and alerts under its own batch id, so a replayed micro-batch
  overwrites what it wrote before; history is read only from earlier
  micro-batches, pruned to the chunks the batch can reach.
* ``stream_ingest_detect`` keeps what follows from the feed by hour of arrival
  (``streaming.live``), so its results don't depend on the micro-batches.
* the rollups use watermarked tumbling windows in update mode, and each
  micro-batch upserts the updated keys into the rollup store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numeric import rounded_ratio, unscaled
from gridlens.functions.time import (
    MICROS_PER_HOUR,
    instant_micros,
    interval_micros,
    micros,
    ts_lit,
)
from gridlens.operators.anomaly import classify, detect_anomalies, trailing_moments
from gridlens.plans.maintenance import replace_buckets, upsert_partitions
from gridlens.sources import schemas as S
from gridlens.sources.schemas import SCHEMAS
from gridlens.sources.store import PartitionedStore, stage_rows, with_chunk
from gridlens.streaming.live import LiveFeed


#: So many meter-hours are sent to every task, to pick out their readings.
FEW_METER_HOURS = 100_000


def read_stream(spark: SparkSession, path: str, name: str,
                max_files: int | None = None) -> DataFrame:
    """A relation's files as a stream, with its declared schema.

    ``path`` is a folder of Parquet files, or a single file, which is then
    watched within its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _load_id(epoch: int) -> str:
    return f"batch-{epoch:012d}"


def _earliest(df: DataFrame, col: str = "time"):
    return df.agg(F.min(col)).first()[0]


def _history(store: PartitionedStore, earliest_us: int, lookback_us: int, load: str) -> DataFrame:
    """Rows of earlier micro-batches in the chunks a batch starting at ``earliest_us`` can reach."""
    lo = earliest_us - lookback_us
    return (
        store.read()
        .where(F.col("chunk") >= ts_lit(lo - lo % MICROS_PER_HOUR))
        .where(F.col("load") < F.lit(load))
    )


# --------------------------------------------------------------- live scoring
ALERT_OUT = ("reading_id", "time", "sensor_id", "metric", "value", "mean_1h", "stddev_1h",
             "severity")
FEED_ALERT_COLS = ("batch_id", "record_seq", "sensor_id", "time", "metric", "value", "mean_1h",
                   "stddev_1h", "severity")


def _alert_fields() -> list[T.StructField]:
    return [S.ALERT_LOG[c] for c in ("metric", "value", "mean_1h", "stddev_1h", "severity")]


READING_ALERTS = T.StructType(
    [S.SENSOR_READINGS["reading_id"], S.SENSOR_READINGS["time"], S.SENSOR_READINGS["sensor_id"],
     *_alert_fields(), T.StructField("chunk", T.TimestampType())]
)
#: The alert log of the feed: its columns, and the record that each alert is about.
FEED_ALERTS = T.StructType(
    [*S.ALERT_LOG.fields, S.READING_FEED["batch_id"], S.READING_FEED["record_seq"], S.SENSOR_READINGS["time"],
     T.StructField("chunk", T.TimestampType())]
)


def stream_anomalies(stream: DataFrame, store: PartitionedStore, alert_store: PartitionedStore,
                     checkpoint: str, lookback: str = "1 hour") -> None:
    """Score readings against their trailing hour as they arrive; verdicts are never revised.

    Each micro-batch is scored against the readings of earlier micro-batches
    plus itself, so timestamp peers inside a batch count, and a row that
    arrives late is scored only against what had arrived by then.
    """
    width = interval_micros(lookback)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            first = _earliest(batch)
            if first is None:
                return
            load = _load_id(epoch)
            rows = batch.select(*(c for c in store.data_cols if c in batch.columns))
            hist = _history(store, instant_micros(first), width, load).select(*rows.columns)
            # of the history, only what some new reading of the meter can see
            reach = rows.groupBy("sensor_id").agg(F.min(micros("time")).alias("_lo"), F.max(micros("time")).alias("_hi"))
            seen = (micros("time") > F.col("_lo") - width) & (micros("time") <= F.col("_hi"))
            hist = hist.join(reach, "sensor_id").where(seen).select(*rows.columns)
            both = rows.withColumn("_new", F.lit(True)).unionByName(hist.withColumn("_new", F.lit(False)))
            alerts = classify(trailing_moments(both, lookback).where("_new"), ("reading_id", "time", "sensor_id"))
            store.replace(with_chunk(rows).withColumn("load", F.lit(load)))
            alert_store.replace(with_chunk(alerts).withColumn("load", F.lit(load)))
        finally:
            batch.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(handle), checkpoint)


def stream_revised_anomalies(stream: DataFrame, store: PartitionedStore, alert_store: PartitionedStore,
                             checkpoint: str, lookback: str = "1 hour") -> None:
    """Keep the alerts of all readings so far, taking verdicts back where a late reading changes them.

    A reading counts in the baselines of its meter's next ``lookback``, so only
    those meter-hours are scored again; the other alerts of the hours are carried
    over.  Where very many are touched, all readings of the hours are scored, since
    picking them out would move every reading once more.  ``alert_store`` is partitioned by hour alone.  In the end it holds what
    ``detect_anomalies`` finds in all readings at once, however the files are cut.
    """
    width = interval_micros(lookback)
    hours_on = -(-width // MICROS_PER_HOUR)

    def handle(batch: DataFrame, epoch: int) -> None:
        load = _load_id(epoch)
        store.replace(with_chunk(batch).withColumn("load", F.lit(load)))
        new = store.read().where(F.col("load") == load)
        hour = F.floor(micros("chunk") / MICROS_PER_HOUR).cast("long")
        ahead = F.explode(F.sequence(hour, hour + hours_on))
        touched = stage_rows(new.select("sensor_id", "chunk").distinct().select("sensor_id", ahead.alias("hour")).distinct())
        hours = {row.hour for row in touched.select("hour").distinct().collect()}
        if not hours:
            return
        at = lambda numbers: F.col("chunk").isin([ts_lit(number * MICROS_PER_HOUR) for number in sorted(numbers)])
        reach = {number - back for number in hours for back in range(hours_on + 1)}
        readings = store.read().where(at(reach)).withColumn("hour", hour)
        if touched.count() <= FEW_METER_HOURS:
            before = F.explode(F.sequence(F.col("hour") - hours_on, F.col("hour")))
            seen = touched.select("sensor_id", before.alias("hour")).distinct()
            readings = readings.join(F.broadcast(seen), ["sensor_id", "hour"], "left_semi")
        found = with_chunk(detect_anomalies(readings.select(*S.SENSOR_READINGS.names), lookback=lookback)).withColumn("hour", hour)
        fresh = found.join(touched, ["sensor_id", "hour"], "left_semi")
        kept = alert_store.read().where(at(hours)).withColumn("hour", hour).join(touched, ["sensor_id", "hour"], "left_anti")
        names = alert_store.schema.names
        replace_buckets(alert_store, fresh.select(*names).unionByName(kept.select(*names)),
                        lambda chunk: instant_micros(chunk) // MICROS_PER_HOUR in hours)

    run_until_caught_up(stream.writeStream.foreachBatch(handle), checkpoint)


# --------------------------------------------------------------- feed ingest
def stream_ingest_detect(stream: DataFrame, sensors: DataFrame, history: DataFrame,
                         store: PartitionedStore, alert_store: PartitionedStore,
                         checkpoint: str, lookback: str = "1 hour") -> None:
    """Ingest the feed: reject invalid batches whole, store readings, log the alerts they raise.

    Each micro-batch settles its deliveries in order of arrival and only works on
    the arrival hours that it can change (see ``streaming.live``).
    """
    feed = LiveFeed(store, sensors, checkpoint, alerts=alert_store, history=history, lookback=lookback)
    run_until_caught_up(stream.writeStream.foreachBatch(feed.absorb), checkpoint)


# --------------------------------------------------------------- rollups
def _mean_cols() -> list:
    return [
        rounded_ratio(F.col("sv"), F.col("nv"), 3, 3, "decimal(8,3)").alias("avg_voltage"),
        rounded_ratio(F.col("sc"), F.col("nc"), 3, 3, "decimal(8,3)").alias("avg_current"),
        rounded_ratio(F.col("st"), F.col("nt"), 2, 2, "decimal(6,2)").alias("avg_temperature"),
    ]


def _sums() -> list:
    return [
        F.sum(unscaled("voltage", 3)).alias("sv"), F.count("voltage").alias("nv"),
        F.sum(unscaled("current", 3)).alias("sc"), F.count("current").alias("nc"),
        F.sum(unscaled("temperature", 2)).alias("st"), F.count("temperature").alias("nt"),
    ]


def stream_hourly_summary(stream: DataFrame, store: PartitionedStore, checkpoint: str,
                          lateness: str = "3 hours") -> None:
    """Keep the hourly per-meter rollup current; rows later than ``lateness`` are not absorbed."""
    agg = (
        stream.withWatermark("time", lateness)
        .groupBy(F.window("time", "1 hour").alias("w"), "sensor_id")
        .agg(*_sums(), F.min("voltage").alias("min_voltage"), F.max("voltage").alias("max_voltage"),
             F.max("temperature").alias("max_temperature"),
             F.sum(unscaled("power_factor", 3)).alias("spf"),
             F.count("power_factor").alias("npf"), F.count(F.lit(1)).alias("reading_count"))
    )
    out = agg.select(
        F.col("w.start").alias("bucket"), "sensor_id",
        rounded_ratio(F.col("sv"), F.col("nv"), 3, 3, "decimal(8,3)").alias("avg_voltage"),
        "min_voltage", "max_voltage",
        rounded_ratio(F.col("sc"), F.col("nc"), 3, 3, "decimal(8,3)").alias("avg_current"),
        rounded_ratio(F.col("st"), F.col("nt"), 2, 2, "decimal(6,2)").alias("avg_temperature"),
        "max_temperature",
        rounded_ratio(F.col("spf"), F.col("npf"), 3, 3, "decimal(4,3)").alias("avg_power_factor"),
        F.col("reading_count").cast("long"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(store, batch, ["bucket", "sensor_id"])
        finally:
            batch.unpersist()

    run_until_caught_up(out.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def stream_zone_summary(stream: DataFrame, sensors: DataFrame, store: PartitionedStore,
                        checkpoint: str, partials_path: str, lateness: str = "3 days") -> None:
    """Keep the daily zone rollup current from a stream joined to the registry.

    The streaming state holds fixed-size partial sums per (day, zone,
    meter), never a set of meters per zone, so a zone with very many meters
    costs many small state rows rather than one huge one.  Each micro-batch
    upserts its updated partials into a store at ``partials_path`` and
    re-totals only the (day, zone) pairs it touched.
    """
    per_meter = (
        stream.withWatermark("time", lateness)
        .join(sensors.select("sensor_id", "grid_zone"), "sensor_id")
        .groupBy(F.window("time", "1 day").alias("w"), "grid_zone", "sensor_id")
        .agg(*_sums(), F.count(F.lit(1)).alias("reading_count"))
        .select(F.col("w.start").alias("bucket"), "grid_zone", "sensor_id", "sv", "nv", "sc",
                "nc", "st", "nt", "reading_count")
    )
    partials = PartitionedStore(stream.sparkSession, partials_path, per_meter.schema, "bucket")
    zone_keys = ["bucket", "grid_zone"]

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(partials, batch, [*zone_keys, "sensor_id"])
            touched = batch.select(*zone_keys).distinct()
            zones = (
                partials.read().join(touched, zone_keys, "left_semi")
                .groupBy(*zone_keys)
                .agg(*(F.sum(c).alias(c) for c in ("sv", "nv", "sc", "nc", "st", "nt")),
                     F.sum("reading_count").cast("long").alias("reading_count"),
                     F.count(F.lit(1)).cast("long").alias("active_sensors"))
                .select(*zone_keys, *_mean_cols(), "reading_count", "active_sensors")
            )
            upsert_partitions(store, zones, zone_keys)
        finally:
            batch.unpersist()

    run_until_caught_up(per_meter.writeStream.outputMode("update").foreachBatch(handle),
                        checkpoint)


def stream_anomaly_timeline(stream: DataFrame, store: PartitionedStore, checkpoint: str) -> None:
    """Keep alert counts per (hour, metric, severity) current; no alert is dropped for lateness.

    There is no watermark: the state is one count per key, bounded by the
    hours covered times the metric and severity pairs.
    """
    us = micros("detected_at")
    counts = stream.groupBy(
        F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR))).alias("bucket"),
        "metric", "severity",
    ).agg(F.count(F.lit(1)).alias("alert_count"))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(store, batch, ["bucket", "metric", "severity"])
        finally:
            batch.unpersist()

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def _timeline_sql() -> str:
    from gridlens.operators.rollups import ANOMALY_TIMELINE_SQL

    return ANOMALY_TIMELINE_SQL


# Reference SQL (DuckDB): the alerts of in-order ingest, stated with a
# dominance join over the order of arrival instead of sums over trees.
def _ingest_detect_sql(ids: str, whole_batches: bool = False) -> str:
    from gridlens.operators.anomaly import SQL_UNSCALED, classified_sql
    from gridlens.operators.validation import FEED_REASONS_SQL

    sums = ", ".join(
        f"count({{t}}.x{a}) AS n{a}, sum({{t}}.x{a}) AS s{a}, "
        f"sum(CAST({{t}}.x{a} AS HUGEINT) * {{t}}.x{a}) AS q{a}" for a in "vct"
    )
    total = ", ".join(
        f"coalesce(hb.n{a}, 0) + ob.n{a} AS n{a}, coalesce(hb.s{a}, 0) + ob.s{a} AS s{a}, "
        f"coalesce(hb.q{a}, 0) + ob.q{a} AS q{a}" for a in "vct"
    )
    arrived = "min(received_at) OVER (PARTITION BY batch_id)" if whole_batches else "received_at"
    same_batch = "TRUE" if whole_batches else "o.copy <= p.copy"
    ctes = f"""{FEED_REASONS_SQL.strip()[len("WITH "):]},
acc AS (
  SELECT *, {arrived} AS arrived, row_number() OVER (PARTITION BY batch_id, record_seq ORDER BY received_at) AS copy
  FROM v WHERE batch_id NOT IN (SELECT batch_id FROM v WHERE len(reasons) > 0)
),
p AS (SELECT acc.*, epoch_us(time) AS us, epoch_us(arrived) AS rus, {SQL_UNSCALED} FROM acc),
h AS (SELECT sensor_id, epoch_us(time) AS us, {SQL_UNSCALED} FROM sensor_readings),
hb AS (
  SELECT p.batch_id, p.record_seq, p.copy, {sums.format(t="h")}
  FROM p JOIN h ON h.sensor_id = p.sensor_id AND h.us > p.us - 3600000000
  GROUP BY 1, 2, 3
),
ob AS (
  SELECT p.batch_id, p.record_seq, p.copy, {sums.format(t="o")}
  FROM p JOIN p AS o ON o.sensor_id = p.sensor_id AND o.us > p.us - 3600000000
   AND (o.rus < p.rus OR (o.rus = p.rus AND (o.batch_id < p.batch_id
        OR (o.batch_id = p.batch_id AND {same_batch}))))
  GROUP BY 1, 2, 3
),
w AS (
  SELECT p.*, {total}
  FROM p LEFT JOIN hb USING (batch_id, record_seq, copy) JOIN ob USING (batch_id, record_seq, copy)
)"""
    return classified_sql(ctes, ids)


STREAM_INGEST_DETECT_SQL = _ingest_detect_sql("batch_id, record_seq, sensor_id, time")

STREAM_ANOMALY_TIMELINE_SQL = f"""
SELECT bucket, metric, severity, alert_count FROM ({_timeline_sql()})
"""


def _accepted_sql() -> str:
    from gridlens.operators.validation import FEED_REASONS_SQL

    return f"""{FEED_REASONS_SQL}
  SELECT time, sensor_id, voltage, current, temperature, power_factor
  FROM v WHERE batch_id NOT IN (SELECT batch_id FROM v WHERE len(reasons) > 0)"""


def _live_rollup_sql() -> str:
    from gridlens.functions.sqltext import duck_hour
    from gridlens.operators.rollups import SENSOR_HOURLY_SUMMARY_SQL

    return f"""
WITH fed AS ({_accepted_sql()}),
known AS (
  SELECT * FROM fed UNION ALL
  SELECT time, sensor_id, voltage, current, temperature, power_factor FROM sensor_readings
),
fresh AS ({SENSOR_HOURLY_SUMMARY_SQL.replace("FROM sensor_readings", "FROM known")}),
touched AS (SELECT DISTINCT {duck_hour("time")} AS bucket, sensor_id FROM fed)
SELECT f.* FROM fresh f JOIN touched USING (bucket, sensor_id)
UNION ALL
SELECT s.* FROM sensor_hourly_summary s ANTI JOIN touched USING (bucket, sensor_id)
"""


def _live_kpis_sql() -> str:
    from gridlens.operators.rollups import KPI_BACKFILL_SQL

    kpis = KPI_BACKFILL_SQL.strip().removeprefix("WITH ").replace("FROM sensor_readings", "FROM known").replace("FROM alert_log", "FROM logged")
    return f"""
WITH known AS (
  SELECT * FROM ({_accepted_sql()}) UNION ALL
  SELECT time, sensor_id, voltage, current, temperature, power_factor FROM sensor_readings
),
logged AS (
  SELECT arrived AS detected_at, sensor_id FROM ({_ingest_detect_sql("arrived, sensor_id", whole_batches=True)})
  UNION ALL SELECT detected_at, sensor_id FROM alert_log
),
{kpis}"""


#: The hourly rollup after the feed: meter-hours that it touched are worked out again, others stay.
LIVE_ROLLUP_SQL = _live_rollup_sql()
#: The KPI table after the feed, its readings and its alerts.
LIVE_KPIS_SQL = _live_kpis_sql()
