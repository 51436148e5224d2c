"""Streaming entry points: each takes a session and the folder holding the tables.

The relation's Parquet files are read as a stream (every file present is
processed, then the query stops; a restart resumes from the checkpoint).
Results are read back from the stores the stream maintains.

A micro-batch takes at most ``files_per_trigger`` new files, which bounds
the work of one micro-batch however much has piled up.  The hourly and zone
summaries have no such limit unless one is given: the watermark moves between
micro-batches, so a limit would decide which late readings they absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans.ingest import open_feed_store, open_reading_store
from gridlens.plans.maintenance import kpi_backfill
from gridlens.session import brief_shuffles, configure, work_dir
from gridlens.sources import schemas as S
from gridlens.sources.store import PartitionedStore, with_chunk
from gridlens.sources.tables import scan_table, table_path
from gridlens.streaming import live
from gridlens.streaming import queries as Q


FILES_PER_TRIGGER = 64


def _stream(spark: SparkSession, folder: str, name: str,
            files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    configure(spark)
    return Q.read_stream(spark, table_path(folder, name), name, files_per_trigger)


def stream_anomalies(spark: SparkSession, folder: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Trailing-hour alerts of readings scored as they stream in."""
    base = work_dir(spark, "stream_anomalies")
    store = open_reading_store(spark, f"{base}/readings")
    alerts = PartitionedStore(spark, f"{base}/alerts", Q.READING_ALERTS, "chunk",
                              sub_partitions=("load",))
    Q.stream_anomalies(_stream(spark, folder, "sensor_readings", files_per_trigger), store, alerts,
                       f"{base}/checkpoint")
    return alerts.read().select(*Q.ALERT_OUT)


def stream_ingest_detect(spark: SparkSession, folder: str,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Feed deliveries ingested in arrival order with the alerts they raise."""
    base = work_dir(spark, "stream_ingest")
    store = open_feed_store(spark, f"{base}/readings")
    alerts = PartitionedStore(spark, f"{base}/alerts", Q.FEED_ALERTS, "chunk",
                              sub_partitions=("load",))
    Q.stream_ingest_detect(_stream(spark, folder, "reading_feed", files_per_trigger),
                           scan_table(spark, folder, "sensors"),
                           scan_table(spark, folder, "sensor_readings"),
                           store, alerts, f"{base}/checkpoint")
    return alerts.read().select(*Q.FEED_ALERT_COLS)


def stream_hourly_summary(spark: SparkSession, folder: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    base = work_dir(spark, "stream_hourly")
    store = PartitionedStore(spark, f"{base}/rollup", S.SENSOR_HOURLY_SUMMARY, "bucket")
    Q.stream_hourly_summary(_stream(spark, folder, "sensor_readings", files_per_trigger), store,
                            f"{base}/checkpoint")
    return store.read()


def stream_zone_summary(spark: SparkSession, folder: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    base = work_dir(spark, "stream_zone")
    store = PartitionedStore(spark, f"{base}/rollup", S.ZONE_DAILY_SUMMARY, "bucket")
    Q.stream_zone_summary(_stream(spark, folder, "sensor_readings", files_per_trigger),
                          scan_table(spark, folder, "sensors"), store, f"{base}/checkpoint",
                          f"{base}/partials")
    return store.read()


def stream_anomaly_timeline(spark: SparkSession, folder: str,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    from pyspark.sql import types as T

    base = work_dir(spark, "stream_timeline")
    schema = T.StructType([T.StructField("bucket", T.TimestampType()),
                           T.StructField("metric", T.StringType()),
                           T.StructField("severity", T.StringType()),
                           T.StructField("alert_count", T.LongType())])
    store = PartitionedStore(spark, f"{base}/timeline", schema, "bucket")
    Q.stream_anomaly_timeline(_stream(spark, folder, "alert_log", files_per_trigger), store, f"{base}/checkpoint")
    return store.read()


def _stored_readings(spark: SparkSession, folder: str, path: str) -> PartitionedStore:
    """A readings store for the feed that starts with the readings stored so far."""
    store = open_feed_store(spark, path)
    known = with_chunk(scan_table(spark, folder, "sensor_readings")).withColumn("load", F.lit(live.STORED))
    fed_only = {name: F.lit(None).cast(store.schema[name].dataType) for name in store.schema.names if name not in known.columns}
    store.replace(known.withColumns(fed_only))
    return store


def live_rollup_upkeep(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The stored hourly rollup kept right while the feed streams in, however late its readings are."""
    feed = _stream(spark, folder, "reading_feed", files_per_trigger)
    base = work_dir(spark, "live_rollup")
    rollup = PartitionedStore(spark, f"{base}/rollup", S.SENSOR_HOURLY_SUMMARY, "bucket", sub_partitions=("load",))
    rollup.replace(scan_table(spark, folder, "sensor_hourly_summary").withColumn("load", F.lit(live.STORED)))
    state = live.LiveFeed(_stored_readings(spark, folder, f"{base}/readings"), scan_table(spark, folder, "sensors"),
                          f"{base}/checkpoint", rollup=rollup)
    Q.run_until_caught_up(feed.writeStream.foreachBatch(state.absorb), f"{base}/checkpoint")
    return live.current_rollup(rollup)


def live_ingest_kpis(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The KPI table after the feed's readings and the alerts they raise have joined the stored ones."""
    feed = _stream(spark, folder, "reading_feed", files_per_trigger)
    base = work_dir(spark, "live_kpis")
    alerts = PartitionedStore(spark, f"{base}/alerts", Q.FEED_ALERTS, "chunk", sub_partitions=("load",))
    logged = with_chunk(scan_table(spark, folder, "alert_log"), "detected_at").withColumn("load", F.lit(live.STORED))
    fed_only = {name: F.lit(None).cast(alerts.schema[name].dataType) for name in alerts.schema.names if name not in logged.columns}
    alerts.replace(logged.withColumns(fed_only))
    readings = _stored_readings(spark, folder, f"{base}/readings")
    state = live.LiveFeed(readings, scan_table(spark, folder, "sensors"), f"{base}/checkpoint", alerts=alerts, whole_batches=True)
    Q.run_until_caught_up(feed.writeStream.foreachBatch(state.absorb), f"{base}/checkpoint")
    kpis = PartitionedStore(spark, f"{base}/kpis", S.KPI_SUMMARY, "bucket")
    kpis.replace(scan_table(spark, folder, "kpi_summary"))
    return kpi_backfill(kpis, readings.read(), alerts.read())


def revise_anomalies(spark: SparkSession, inbox: str, base: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Take in the reading files that are new in ``inbox`` and return the alerts of all readings so far.

    ``base`` is the job's own folder; each run goes on from where the last one stopped.
    """
    configure(spark)
    store = open_reading_store(spark, f"{base}/readings")
    alerts = PartitionedStore(spark, f"{base}/alerts", Q.READING_ALERTS, "chunk")
    with brief_shuffles(spark):
        Q.stream_revised_anomalies(Q.read_stream(spark, inbox, "sensor_readings", files_per_trigger), store, alerts, f"{base}/checkpoint")
    return alerts.read().select(*Q.ALERT_OUT)


def ingest_feed(spark: SparkSession, inbox: str, sensors: DataFrame, base: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> tuple[DataFrame, DataFrame]:
    """Take in the feed files that are new in ``inbox``; returns the stored readings and the alert log.

    A batch that a new file spoils loses the readings and alerts it had stored.
    ``base`` is the job's own folder; each run goes on from where the last one stopped.
    """
    configure(spark)
    readings = open_feed_store(spark, f"{base}/readings")
    alerts = PartitionedStore(spark, f"{base}/alerts", Q.FEED_ALERTS, "chunk", sub_partitions=("load",))
    state = live.LiveFeed(readings, sensors, f"{base}/checkpoint", alerts=alerts, whole_batches=True)
    feed = Q.read_stream(spark, inbox, "reading_feed", files_per_trigger)
    Q.run_until_caught_up(feed.writeStream.foreachBatch(state.absorb), f"{base}/checkpoint")
    return readings.read(), alerts.read()
