"""Dashboard and API lookups: recent readings, alerts, health snapshots.

Look-back filters are strict and have no upper bound (``col > as_of - n``),
so rows stamped after ``as_of`` (clock skew) still count.  Top-k lookups
order with a deterministic tie-break and let Spark plan a distributed top-k
(``TakeOrderedAndProject``) before numbering the few rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numeric import rounded_mean
from gridlens.functions.sqltext import duck_mean
from gridlens.functions.time import MICROS_PER_HOUR, instant_micros, interval_micros, ts_lit


def filter_lookback(df: DataFrame, col: str, as_of, interval: str | int,
                    sensor_id: str | None = None) -> DataFrame:
    """``col > as_of - interval`` (strict, no upper bound), optionally for one meter."""
    start = instant_micros(as_of) - interval_micros(interval)
    out = df.where(F.col(col) > ts_lit(start))
    if sensor_id is not None:
        out = out.where(F.col("sensor_id") == F.lit(sensor_id))
    return out


def _numbered(df: DataFrame, order: list, limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_readings(readings: DataFrame, sensor_id: str, as_of, minutes: int = 10,
                    limit: int = 100) -> DataFrame:
    """Newest ``limit`` readings of one meter in the look-back, newest first, numbered."""
    recent = filter_lookback(readings, "time", as_of, minutes * 60_000_000, sensor_id)
    order = [F.col("time").desc(), F.col("reading_id").desc()]
    return _numbered(recent, order, limit).select(
        "position", "reading_id", "time", "sensor_id", "voltage", "current", "temperature"
    ).orderBy("position")


def sensor_timeline(readings: DataFrame, sensor_id: str, as_of, minutes: int = 10) -> DataFrame:
    """All readings of one meter in the look-back, newest first, without a limit."""
    recent = filter_lookback(readings, "time", as_of, minutes * 60_000_000, sensor_id)
    return recent.select(
        "reading_id", "time", "sensor_id", "voltage", "current", "temperature"
    ).orderBy(F.col("time").desc(), F.col("reading_id").desc())


def active_alerts(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` newest unresolved alerts of any age, numbered from the newest."""
    open_ = alerts.where(F.col("resolved") == F.lit(False))
    order = [F.col("detected_at").desc(), F.col("alert_id").desc()]
    return _numbered(open_, order, limit).select(
        "position", "alert_id", "detected_at", "sensor_id", "metric", "value", "severity"
    ).orderBy("position")


def recent_anomalies(alerts: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Every alert detected in the look-back, resolved or not, newest first."""
    recent = filter_lookback(alerts, "detected_at", as_of, hours * MICROS_PER_HOUR)
    return recent.select(
        "alert_id", "detected_at", "sensor_id", "metric", "value", "severity"
    ).orderBy(F.col("detected_at").desc(), F.col("alert_id").desc())


def recent_hourly_voltage(hourly: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Stored hourly buckets starting in the look-back: bucket, sensor_id, avg_voltage."""
    recent = filter_lookback(hourly, "bucket", as_of, hours * MICROS_PER_HOUR)
    return recent.select("bucket", "sensor_id", "avg_voltage").orderBy(
        F.col("bucket").desc(), F.col("sensor_id")
    )


def kpi_trends(kpis: DataFrame, sensors: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Stored KPI rows of the look-back with their meter's zone; unregistered meters dropped."""
    recent = filter_lookback(kpis, "bucket", as_of, hours * MICROS_PER_HOUR)
    return recent.join(sensors.select("sensor_id", "grid_zone"), "sensor_id").select(
        "bucket", "sensor_id", "grid_zone", "avg_voltage", "avg_current", "avg_temperature",
        "avg_power_factor", "reading_count", "alert_count",
    )


def _health_figures(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id").agg(
        rounded_mean("voltage", 3, 2, "decimal(10,2)").alias("avg_voltage"),
        rounded_mean("current", 3, 2, "decimal(10,2)").alias("avg_current"),
        rounded_mean("temperature", 2, 2, "decimal(10,2)").alias("avg_temperature"),
        F.count(F.lit(1)).alias("reading_count"),
        F.max("time").alias("last_reading_at"),
    )


def lookback_alert_counts(alerts: DataFrame, as_of, minutes: int = 60,
                          sensor_id: str | None = None) -> DataFrame:
    """Per sensor_id: alerts (any state) and critical alerts detected in the look-back."""
    recent = filter_lookback(alerts, "detected_at", as_of, minutes * 60_000_000, sensor_id)
    return recent.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count(F.when(F.col("severity") == "critical", True)).alias("critical_count"),
    )


def sensor_health(readings: DataFrame, alerts: DataFrame, sensor_id: str, as_of,
                  minutes: int = 60) -> DataFrame:
    """Health snapshot of one meter; no row when it has no readings in the look-back."""
    window = filter_lookback(readings, "time", as_of, minutes * 60_000_000, sensor_id)
    counts = lookback_alert_counts(alerts, as_of, minutes, sensor_id).select(
        "sensor_id", "alert_count"
    )
    return _health_figures(window).join(counts, "sensor_id", "left").select(
        "sensor_id", "avg_voltage", "avg_current", "avg_temperature", "reading_count",
        F.coalesce(F.col("alert_count"), F.lit(0)).cast("long").alias("alert_count"),
        "last_reading_at",
    )


def sensor_status(readings: DataFrame, alerts: DataFrame, sensors: DataFrame, as_of,
                  minutes: int = 60) -> DataFrame:
    """A health snapshot for every registered meter, silent ones included."""
    window = filter_lookback(readings, "time", as_of, minutes * 60_000_000)
    counts = lookback_alert_counts(alerts, as_of, minutes).select("sensor_id", "alert_count")
    return (
        sensors.select("sensor_id", "location", "grid_zone", "sensor_type", "is_active")
        .join(_health_figures(window), "sensor_id", "left")
        .join(counts, "sensor_id", "left")
        .select(
            "sensor_id", "location", "grid_zone", "sensor_type", "is_active",
            "avg_voltage", "avg_current", "avg_temperature",
            F.coalesce(F.col("reading_count"), F.lit(0)).cast("long").alias("reading_count"),
            F.coalesce(F.col("alert_count"), F.lit(0)).cast("long").alias("alert_count"),
            "last_reading_at",
        )
    )


def recent_alert_counts(alerts: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Per meter with any: alerts and critical alerts in the look-back."""
    return lookback_alert_counts(alerts, as_of, minutes)


def silent_sensors(readings: DataFrame, sensors: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Active meters with no reading in the look-back, with their last reading time."""
    start = instant_micros(as_of) - minutes * 60_000_000
    last = readings.groupBy("sensor_id").agg(F.max("time").alias("last_reading_at"))
    return (
        sensors.where(F.col("is_active") == F.lit(True))
        .select("sensor_id", "grid_zone")
        .join(last, "sensor_id", "left")
        .where(F.col("last_reading_at").isNull() | (F.col("last_reading_at") <= ts_lit(start)))
    )


def _sql_mean(col: str, scale: int, out_scale: int) -> str:
    """SQL text for an exact mean of ``col`` rounded half away from zero."""
    s = f"sum(CAST({col} * {10 ** scale} AS BIGINT))"
    d = f"nullif(count({col}), 0) * {10 ** (scale - out_scale)}"
    q = f"((2 * abs({s}) + {d}) div (2 * {d}))"
    signed = f"(CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * {q}"
    return f"CAST(CAST({signed} AS DECIMAL(20,0)) / {10 ** out_scale} AS DECIMAL(10,{out_scale}))"


HEALTH_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {{name}}(
    p_sensor_id STRING,
    p_lookback_mins INT DEFAULT 60,
    p_as_of TIMESTAMP DEFAULT current_timestamp())
RETURNS TABLE (
    sensor_id STRING, avg_voltage DECIMAL(10,2), avg_current DECIMAL(10,2),
    avg_temperature DECIMAL(10,2), reading_count BIGINT, alert_count BIGINT,
    last_reading_at TIMESTAMP)
RETURN
SELECT max(r.sensor_id),
       {_sql_mean("r.voltage", 3, 2)},
       {_sql_mean("r.current", 3, 2)},
       {_sql_mean("r.temperature", 2, 2)},
       count(r.time), count(r.detected_at), max(r.time)
FROM (
  SELECT sensor_id, time, voltage, current, temperature,
         CAST(NULL AS TIMESTAMP) AS detected_at FROM {{readings}}
  UNION ALL
  SELECT sensor_id, CAST(NULL AS TIMESTAMP), CAST(NULL AS DECIMAL(8,3)),
         CAST(NULL AS DECIMAL(8,3)), CAST(NULL AS DECIMAL(6,2)), detected_at FROM {{alerts}}
) r
WHERE r.sensor_id = p_sensor_id
  AND (r.time > p_as_of - make_dt_interval(0, 0, p_lookback_mins, 0)
       OR r.detected_at > p_as_of - make_dt_interval(0, 0, p_lookback_mins, 0))
HAVING count(r.time) > 0
"""


def register_health_function(spark: SparkSession, readings_view: str = "sensor_readings",
                             alerts_view: str = "alert_log",
                             name: str = "get_sensor_health") -> str:
    """Register the health snapshot as a SQL table function over two views.

    ``SELECT * FROM get_sensor_health('PMU-00-000001')`` uses a 60-minute
    look-back ending now; both can be passed explicitly.
    """
    spark.sql(HEALTH_FUNCTION_SQL.format(name=name, readings=readings_view, alerts=alerts_view))
    return name


# Reference SQL (DuckDB, tables as views under their names), with the
# parameters of the standard run: meter PMU-00-000001, as_of 2031-05-09 12:00 UTC
# (2031-05-10 00:00 for silent meters).
_NOON = "TIMESTAMPTZ '2031-05-09 12:00:00+00'"

RECENT_READINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY time DESC, reading_id DESC) AS INTEGER) AS position,
         reading_id, time, sensor_id, voltage, current, temperature
  FROM sensor_readings
  WHERE sensor_id = 'PMU-00-000001' AND time > {_NOON} - INTERVAL 10 MINUTE
) WHERE position <= 100 ORDER BY position
"""

SENSOR_TIMELINE_SQL = f"""
SELECT reading_id, time, sensor_id, voltage, current, temperature FROM sensor_readings
WHERE sensor_id = 'PMU-00-000001' AND time > {_NOON} - INTERVAL 10 MINUTE
ORDER BY time DESC, reading_id DESC
"""

ACTIVE_ALERTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, alert_id DESC) AS INTEGER) AS position,
         alert_id, detected_at, sensor_id, metric, value, severity
  FROM alert_log WHERE NOT resolved
) WHERE position <= 20 ORDER BY position
"""

RECENT_ANOMALIES_SQL = f"""
SELECT alert_id, detected_at, sensor_id, metric, value, severity FROM alert_log
WHERE detected_at > {_NOON} - INTERVAL 1 HOUR
ORDER BY detected_at DESC, alert_id DESC
"""

RECENT_HOURLY_VOLTAGE_SQL = f"""
SELECT bucket, sensor_id, avg_voltage FROM sensor_hourly_summary
WHERE bucket > {_NOON} - INTERVAL 24 HOUR
ORDER BY bucket DESC, sensor_id
"""

KPI_TRENDS_SQL = f"""
SELECT k.bucket, k.sensor_id, s.grid_zone, k.avg_voltage, k.avg_current, k.avg_temperature,
       k.avg_power_factor, k.reading_count, k.alert_count
FROM kpi_summary k JOIN sensors s ON s.sensor_id = k.sensor_id
WHERE k.bucket > {_NOON} - INTERVAL 24 HOUR
"""

_HEALTH_COLS = f"""
  {duck_mean('r.voltage', 3, 2, 'DECIMAL(10,2)')} AS avg_voltage,
  {duck_mean('r.current', 3, 2, 'DECIMAL(10,2)')} AS avg_current,
  {duck_mean('r.temperature', 2, 2, 'DECIMAL(10,2)')} AS avg_temperature,
  count(*) AS reading_count, max(r.time) AS last_reading_at"""

SENSOR_HEALTH_SQL = f"""
SELECT r.sensor_id, avg_voltage, avg_current, avg_temperature, reading_count,
  (SELECT count(*) FROM alert_log a WHERE a.sensor_id = 'PMU-00-000001'
     AND a.detected_at > {_NOON} - INTERVAL 60 MINUTE) AS alert_count,
  last_reading_at
FROM (
  SELECT r.sensor_id, {_HEALTH_COLS}
  FROM sensor_readings r
  WHERE r.sensor_id = 'PMU-00-000001' AND r.time > {_NOON} - INTERVAL 60 MINUTE
  GROUP BY r.sensor_id
) r
"""

SENSOR_STATUS_SQL = f"""
WITH h AS (
  SELECT r.sensor_id, {_HEALTH_COLS}
  FROM sensor_readings r WHERE r.time > {_NOON} - INTERVAL 60 MINUTE GROUP BY r.sensor_id
), a AS (
  SELECT sensor_id, count(*) AS alert_count FROM alert_log
  WHERE detected_at > {_NOON} - INTERVAL 60 MINUTE GROUP BY sensor_id
)
SELECT s.sensor_id, s.location, s.grid_zone, s.sensor_type, s.is_active,
       h.avg_voltage, h.avg_current, h.avg_temperature,
       coalesce(h.reading_count, 0) AS reading_count, coalesce(a.alert_count, 0) AS alert_count,
       h.last_reading_at
FROM sensors s LEFT JOIN h ON h.sensor_id = s.sensor_id LEFT JOIN a ON a.sensor_id = s.sensor_id
"""

RECENT_ALERT_COUNTS_SQL = f"""
SELECT sensor_id, count(*) AS alert_count,
       count(*) FILTER (WHERE severity = 'critical') AS critical_count
FROM alert_log WHERE detected_at > {_NOON} - INTERVAL 60 MINUTE GROUP BY sensor_id
"""

SILENT_SENSORS_SQL = """
SELECT s.sensor_id, s.grid_zone,
       (SELECT max(r.time) FROM sensor_readings r WHERE r.sensor_id = s.sensor_id) AS last_reading_at
FROM sensors s
WHERE s.is_active AND NOT EXISTS (
  SELECT 1 FROM sensor_readings r WHERE r.sensor_id = s.sensor_id
     AND r.time > TIMESTAMPTZ '2031-05-10 00:00:00+00' - INTERVAL 60 MINUTE)
"""
