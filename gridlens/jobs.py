"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or a user calls.  Each reads the
relations it needs with their declared schemas, runs one operator or job,
and returns a DataFrame (nothing is collected).  Jobs that write create
their stores in a new folder under the session's checkpoint directory and
return what they read back from them.  Run parameters (the reporting
instant ``as_of``, look-backs, limits, the meter of a per-meter lookup) are
keyword arguments; their defaults are the reporting instants of a standard
run over the 72-hour telemetry span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import anomaly, lookups, reports, rollups, supply, validation
from gridlens.plans import ingest, maintenance
from gridlens.session import configure, work_dir
from gridlens.sources import schemas as S
from gridlens.sources.store import PartitionedStore, layout_hourly, reading_store_schema
from gridlens.sources.tables import Tables
from gridlens.functions.time import as_instant, instant_micros, ts_lit

HOT_METER = "PMU-00-000001"
NOON = "2031-05-09 12:00:00+00:00"
HALF_PAST_NOON = "2031-05-09 12:30:00+00:00"
SPAN_END = "2031-05-10 00:00:00+00:00"


def _t(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


# --------------------------------------------------------------- detection
def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-hour 2/3-sigma alerts for every stored reading."""
    return anomaly.detect_anomalies(_t(spark, folder).sensor_readings)


def detect_anomalies_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts as one bulk insert of the whole table sees them (open-ended baseline)."""
    return anomaly.detect_anomalies(_t(spark, folder).sensor_readings, baseline=anomaly.VISIBLE)


def detect_anomalies_ungated(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-hour alerts with the voltage gate lifted."""
    return anomaly.detect_anomalies(_t(spark, folder).sensor_readings, gate=None)


def trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.trailing_stats(_t(spark, folder).sensor_readings)


def visible_stats(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.visible_stats(_t(spark, folder).sensor_readings)


def log_alerts(spark: SparkSession, folder: str, load_time: str = SPAN_END) -> DataFrame:
    """Detect over the stored readings and append the alerts to a copy of the alert log."""
    t = _t(spark, folder)
    store = ingest.open_alert_store(spark, work_dir(spark, "alert_log"))
    existing = t.alert_log
    ingest.append_alerts(store, existing, "existing")
    return ingest.log_alerts(t.sensor_readings, existing, store, load_time)


def score_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.score_feed_batches(t.reading_feed, t.sensors, t.sensor_readings)


# --------------------------------------------------------------- rollups
def sensor_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rollup, written as a table partitioned by bucket and read back."""
    t = _t(spark, folder)
    store = PartitionedStore(spark, work_dir(spark, "sensor_hourly_summary"),
                             S.SENSOR_HOURLY_SUMMARY, "bucket")
    store.replace(rollups.sensor_hourly_summary(t.sensor_readings))
    return store.read()


def zone_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily zone rollup, written as a table partitioned by bucket and read back."""
    t = _t(spark, folder)
    store = PartitionedStore(spark, work_dir(spark, "zone_daily_summary"),
                             S.ZONE_DAILY_SUMMARY, "bucket")
    store.replace(rollups.zone_daily_summary(t.sensor_readings, t.sensors))
    return store.read()


def hourly_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.hourly_alert_counts(_t(spark, folder).alert_log)


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.anomaly_timeline(_t(spark, folder).alert_log)


def zone_hourly_alert_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rollups.zone_hourly_alert_rate(t.sensor_readings, t.alert_log, t.sensors)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.load_audit(_t(spark, folder).sensor_readings)


def kpi_last_hour(spark: SparkSession, folder: str, as_of: str = HALF_PAST_NOON) -> DataFrame:
    t = _t(spark, folder)
    return rollups.hourly_kpis(t.sensor_readings, t.alert_log, rollups.last_completed_hour(as_of))


def _kpi_store(spark: SparkSession, t: Tables) -> PartitionedStore:
    store = PartitionedStore(spark, work_dir(spark, "kpi_summary"), S.KPI_SUMMARY, "bucket")
    store.replace(t.kpi_summary)
    return store


def hourly_kpi_refresh(spark: SparkSession, folder: str, as_of: str = HALF_PAST_NOON) -> DataFrame:
    t = _t(spark, folder)
    return maintenance.hourly_kpi_refresh(_kpi_store(spark, t), t.sensor_readings, t.alert_log,
                                          as_of)


def kpi_refresh_idempotent(spark: SparkSession, folder: str, as_of: str = HALF_PAST_NOON) -> DataFrame:
    """The KPI table after two refreshes at one instant, as when a scheduler retries; equals one refresh."""
    t = _t(spark, folder)
    store = _kpi_store(spark, t)
    for _ in range(2):
        kpis = maintenance.hourly_kpi_refresh(store, t.sensor_readings, t.alert_log, as_of)
    return kpis


def kpi_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return maintenance.kpi_backfill(_kpi_store(spark, t), t.sensor_readings, t.alert_log)


def approx_active_sensors_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rollups.approx_active_sensors_daily(t.sensor_readings, t.sensors)


def approx_voltage_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_voltage_quantiles_hourly(_t(spark, folder).sensor_readings)


def sensor_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.sensor_daily_coverage(_t(spark, folder).sensor_readings)


def flat_voltage_hours(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.flat_voltage_hours(_t(spark, folder).sensor_readings)


def expected_reading_slots(spark: SparkSession, folder: str,
                           start: str = "2031-05-08 00:00:00+00:00",
                           end: str = "2031-05-08 23:59:00+00:00") -> DataFrame:
    t = _t(spark, folder)
    return rollups.expected_reading_slots(t.sensor_readings, t.sensors, start, end)


# --------------------------------------------------------------- refresh / rebuild
def _rollup_store(spark: SparkSession, t: Tables, name: str) -> PartitionedStore:
    store = PartitionedStore(spark, work_dir(spark, name), S.SCHEMAS[name], "bucket")
    store.replace(getattr(t, name))
    return store


def refresh_hourly_rollup(spark: SparkSession, folder: str, as_of: str = HALF_PAST_NOON) -> DataFrame:
    t = _t(spark, folder)
    return maintenance.refresh_rollup(
        _rollup_store(spark, t, "sensor_hourly_summary"), t.sensor_readings,
        rollups.sensor_hourly_summary, as_of, "3 hours", "1 minute", "1 hour",
    )


def refresh_zone_rollup(spark: SparkSession, folder: str,
                        as_of: str = "2031-05-10 06:00:00+00:00") -> DataFrame:
    t = _t(spark, folder)
    sensors = t.sensors
    return maintenance.refresh_rollup(
        _rollup_store(spark, t, "zone_daily_summary"), t.sensor_readings,
        lambda r: rollups.zone_daily_summary(r, sensors), as_of, "3 days", "1 hour", "1 day",
    )


def rebuild_hourly_rollup(spark: SparkSession, folder: str, as_of: str = SPAN_END,
                          keep: str = "90 days") -> DataFrame:
    t = _t(spark, folder)
    return maintenance.rebuild_rollup(
        _rollup_store(spark, t, "sensor_hourly_summary"), t.sensor_readings,
        rollups.sensor_hourly_summary, as_of, keep,
    )


def rebuild_zone_rollup(spark: SparkSession, folder: str, as_of: str = SPAN_END,
                        keep: str = "90 days") -> DataFrame:
    t = _t(spark, folder)
    sensors = t.sensors
    return maintenance.rebuild_rollup(
        _rollup_store(spark, t, "zone_daily_summary"), t.sensor_readings,
        lambda r: rollups.zone_daily_summary(r, sensors), as_of, keep,
    )


def reconcile_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.reconcile_hourly_rollup(t.sensor_readings, t.sensor_hourly_summary)


# --------------------------------------------------------------- storage
def _chunked_store(spark: SparkSession, t: Tables) -> PartitionedStore:
    store = PartitionedStore(spark, work_dir(spark, "sensor_readings"),
                             reading_store_schema(S.SENSOR_READINGS), "chunk")
    store.replace(layout_hourly(t.sensor_readings), rebalance=False)
    return store


def write_hourly_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the readings out by hour chunk (sorted by meter, newest first) and read them back."""
    return _chunked_store(spark, _t(spark, folder)).read()


def apply_retention(spark: SparkSession, folder: str, as_of: str = SPAN_END,
                    keep: str = "90 days") -> DataFrame:
    """Expire whole hour chunks behind ``as_of - keep``; returns the remaining readings."""
    t = _t(spark, folder)
    store = _chunked_store(spark, t)
    maintenance.apply_retention(store, as_of, keep)
    return store.read().drop("chunk")


def chunk_stats(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    t = _t(spark, folder)
    store = _chunked_store(spark, t)
    newest = store.partitions()[-limit:]  # the others aren't read
    rows = store.read().where(F.col("chunk") >= ts_lit(instant_micros(newest[0]))) if newest else store.read()
    return rollups.chunk_stats(rows, limit)


# --------------------------------------------------------------- ingest
def conform_readings(spark: SparkSession, folder: str) -> DataFrame:
    return validation.conform_readings(_t(spark, folder).reading_feed).drop("received_at")


def check_reading_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.check_reading_constraints(t.reading_feed, t.sensors)


def feed_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.feed_batch_audit(t.reading_feed, t.sensors)


def late_feed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.late_feed_buckets(t.reading_feed, t.sensors)


def ingest_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted feed batches to an hour-partitioned store; returns the appended rows."""
    t = _t(spark, folder)
    store = ingest.open_feed_store(spark, work_dir(spark, "feed_readings"))
    return ingest.ingest_feed_batches(t.reading_feed, t.sensors, store).rows


def ingest_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    base = work_dir(spark, "feed_ingest")
    store = ingest.open_feed_store(spark, f"{base}/readings")
    return ingest.ingest_feed_quarantine(t.reading_feed, t.sensors, store, f"{base}/quarantine")


def bulk_load_readings(spark: SparkSession, folder: str, load_time: str = SPAN_END) -> DataFrame:
    t = _t(spark, folder)
    base = work_dir(spark, "bulk_load")
    store = ingest.open_reading_store(spark, f"{base}/readings")
    alert_store = ingest.open_alert_store(spark, f"{base}/alert_log")
    return ingest.bulk_load_readings(t.sensor_readings, t.sensors, store, alert_store, load_time)


# --------------------------------------------------------------- registry
def history_backfill_by_day(spark: SparkSession, folder: str, load_time: str = SPAN_END) -> DataFrame:
    """A history loaded as one insert per day: rows submitted, rows stored so far and alerts of each."""
    t = _t(spark, folder)
    base = work_dir(spark, "backfill_by_day")
    return ingest.backfill_by_day(t.sensor_readings, t.sensors, ingest.open_reading_store(spark, f"{base}/readings"),
                                  ingest.open_alert_store(spark, f"{base}/alerts"), load_time)


def check_sensor_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_sensor_registrations(_t(spark, folder).sensor_registrations)


def new_sensor_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.new_sensor_keys(t.sensor_registrations, t.sensors)


def register_sensors(spark: SparkSession, folder: str, as_of: str = SPAN_END) -> DataFrame:
    """Add newly requested meters; writes the registry and the invalid requests, reads back the registry."""
    t = _t(spark, folder)
    base = work_dir(spark, "registry")
    updated = validation.register_sensors(t.sensors, t.sensor_registrations, instant_micros(as_of))
    updated.write.mode("overwrite").parquet(f"{base}/sensors")
    validation.check_sensor_registrations(t.sensor_registrations).write.mode("overwrite").parquet(
        f"{base}/rejected_requests"
    )
    return spark.read.parquet(f"{base}/sensors")


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.registry_conflicts(t.sensor_registrations, t.sensors)


def check_alert_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.check_alert_constraints(t.alert_log, t.sensors)


def check_kpi_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.check_kpi_constraints(t.kpi_summary, t.sensors)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.orphan_rows(
        {"sensor_readings": t.sensor_readings, "alert_log": t.alert_log,
         "kpi_summary": t.kpi_summary},
        t.sensors,
    )


# --------------------------------------------------------------- lookups
def recent_readings(spark: SparkSession, folder: str, sensor_id: str = HOT_METER,
                    as_of: str = NOON, minutes: int = 10, limit: int = 100) -> DataFrame:
    return lookups.recent_readings(_t(spark, folder).sensor_readings, sensor_id, as_of,
                                   minutes, limit)


def sensor_timeline(spark: SparkSession, folder: str, sensor_id: str = HOT_METER,
                    as_of: str = NOON, minutes: int = 10) -> DataFrame:
    return lookups.sensor_timeline(_t(spark, folder).sensor_readings, sensor_id, as_of, minutes)


def active_alerts(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return lookups.active_alerts(_t(spark, folder).alert_log, limit)


def resolve_alerts(spark: SparkSession, folder: str, as_of: str = SPAN_END, quiet: str = "60 minutes") -> DataFrame:
    """The alert log after alerts whose meter is back to normal have been closed."""
    t = _t(spark, folder)
    log = ingest.open_alert_store(spark, work_dir(spark, "resolve_alerts"))
    ingest.append_alerts(log, t.alert_log, "stored")
    return maintenance.resolve_alerts(log, t.sensor_readings, as_of, quiet)


def recent_anomalies(spark: SparkSession, folder: str, as_of: str = NOON, hours: int = 1) -> DataFrame:
    return lookups.recent_anomalies(_t(spark, folder).alert_log, as_of, hours)


def recent_hourly_voltage(spark: SparkSession, folder: str, as_of: str = NOON,
                          hours: int = 24) -> DataFrame:
    return lookups.recent_hourly_voltage(_t(spark, folder).sensor_hourly_summary, as_of, hours)


def kpi_trends(spark: SparkSession, folder: str, as_of: str = NOON, hours: int = 24) -> DataFrame:
    t = _t(spark, folder)
    return lookups.kpi_trends(t.kpi_summary, t.sensors, as_of, hours)


def sensor_health(spark: SparkSession, folder: str, sensor_id: str = HOT_METER,
                  as_of: str = NOON, minutes: int = 60) -> DataFrame:
    t = _t(spark, folder)
    return lookups.sensor_health(t.sensor_readings, t.alert_log, sensor_id, as_of, minutes)


def sensor_status(spark: SparkSession, folder: str, as_of: str = NOON, minutes: int = 60) -> DataFrame:
    t = _t(spark, folder)
    return lookups.sensor_status(t.sensor_readings, t.alert_log, t.sensors, as_of, minutes)


def recent_alert_counts(spark: SparkSession, folder: str, as_of: str = NOON,
                        minutes: int = 60) -> DataFrame:
    return lookups.recent_alert_counts(_t(spark, folder).alert_log, as_of, minutes)


def silent_sensors(spark: SparkSession, folder: str, as_of: str = SPAN_END,
                   minutes: int = 60) -> DataFrame:
    t = _t(spark, folder)
    return lookups.silent_sensors(t.sensor_readings, t.sensors, as_of, minutes)


# --------------------------------------------------------------- reports
def sensor_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_alert_summary(_t(spark, folder).alert_log)


def top_alerting_sensors_daily(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    return reports.top_alerting_sensors_daily(_t(spark, folder).alert_log, top)


def alert_backlog_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.alert_backlog_by_zone(t.alert_log, t.sensors)


def inactive_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.inactive_sensor_readings(t.sensor_readings, t.sensors)


def reading_gaps(spark: SparkSession, folder: str, threshold: str = "15 minutes") -> DataFrame:
    return reports.reading_gaps(_t(spark, folder).sensor_readings, threshold)


def alert_incidents(spark: SparkSession, folder: str, gap: str = "15 minutes") -> DataFrame:
    return reports.alert_incidents(_t(spark, folder).alert_log, gap)


def zone_load_profile(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Load of each grid zone per quarter of an hour from ``start`` up to ``end``."""
    t = _t(spark, folder)
    return reports.zone_load_profile(t.sensor_readings, t.sensors, start, end)


def meter_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of each meter and day in kWh, for billing and energy balances."""
    return supply.meter_energy_daily(_t(spark, folder).sensor_readings)


def zone_supply_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Interruptions, dips and swells per day and zone, from an event log that is written first."""
    t = _t(spark, folder)
    log = PartitionedStore(spark, work_dir(spark, "supply_events"), supply.SUPPLY_EVENTS, "day")
    log.replace(supply.supply_events(t.sensor_readings))
    return supply.zone_supply_quality(t.sensor_readings, t.sensors, log.read())


def zone_load_forecast(spark: SparkSession, folder: str, start: str = "2031-05-07 00:00:00+00:00",
                       day: str = "2031-05-09 00:00:00+00:00") -> DataFrame:
    """Load to expect of each zone on ``day``, learned from the days since ``start``, and what came."""
    t = _t(spark, folder)
    end = as_instant(day) + _dt.timedelta(days=1)
    return supply.zone_load_forecast(reports.zone_load_profile(t.sensor_readings, t.sensors, start, end), day)


def zone_rollup_from_hourly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rollups.zone_rollup_from_hourly(t.sensor_hourly_partials, t.sensors)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_readings(_t(spark, folder).sensor_readings)


def sensor_health_sql(spark: SparkSession, folder: str, sensor_id: str = HOT_METER,
                   as_of: str = NOON, minutes: int = 60) -> DataFrame:
    """The health snapshot through the SQL table function over two temporary views."""
    t = _t(spark, folder)
    t.sensor_readings.createOrReplaceTempView("sensor_readings")
    t.alert_log.createOrReplaceTempView("alert_log")
    name = lookups.register_health_function(spark)
    return spark.sql(
        f"SELECT * FROM {name}(:sid, :mins, :as_of)",
        args={"sid": sensor_id, "mins": minutes, "as_of": as_instant(as_of)},
    )
