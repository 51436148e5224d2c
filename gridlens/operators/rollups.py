"""Hourly, daily and KPI rollups of readings and alerts.

Means are exact means of the non-null values, rounded half away from zero
once (never averages of averages).  Buckets are half-open UTC intervals.
Joins with the registry happen after readings are reduced to one row per
(bucket, meter), so the registry meets a table the size of the fleet times
the buckets, never the raw readings; Spark's adaptive execution then picks a
broadcast only when that side measures small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numeric import rounded_mean, rounded_ratio, unscaled
from gridlens.functions.sqltext import duck_day, duck_hour, duck_mean, duck_mean_of
from gridlens.functions.time import (
    MICROS_PER_HOUR,
    bucket_start,
    day_start,
    hour_start,
    instant_micros,
    interval_micros,
    micros,
    ts_lit,
)


def filter_bucket(df: DataFrame, col: str, start_us: int, width: str | int) -> DataFrame:
    """Rows with ``start <= col < start + width`` (half-open)."""
    end_us = start_us + interval_micros(width)
    return df.where((F.col(col) >= ts_lit(start_us)) & (F.col(col) < ts_lit(end_us)))


def sensor_hourly_summary(readings: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per (bucket, sensor_id): voltage, current, temperature and power-factor figures.

    avg_voltage, avg_current, avg_power_factor to 3 places, avg_temperature
    to 2; min/max voltage and max temperature; reading_count counts rows
    (repeated rows too, and rows with a null power factor).
    """
    return (
        readings.groupBy(bucket_start("time", width).alias("bucket"), "sensor_id")
        .agg(
            rounded_mean("voltage", 3, 3, "decimal(8,3)").alias("avg_voltage"),
            F.min("voltage").alias("min_voltage"),
            F.max("voltage").alias("max_voltage"),
            rounded_mean("current", 3, 3, "decimal(8,3)").alias("avg_current"),
            rounded_mean("temperature", 2, 2, "decimal(6,2)").alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"),
            rounded_mean("power_factor", 3, 3, "decimal(4,3)").alias("avg_power_factor"),
            F.count(F.lit(1)).alias("reading_count"),
        )
    )


def _partial_sums(readings: DataFrame, bucket) -> DataFrame:
    """Per (bucket, sensor_id): exact sums and counts, the mergeable form of a mean."""
    return readings.groupBy(bucket.alias("bucket"), "sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(unscaled("voltage", 3)).alias("sv"), F.count("voltage").alias("nv"),
        F.sum(unscaled("current", 3)).alias("sc"), F.count("current").alias("nc"),
        F.sum(unscaled("temperature", 2)).alias("st"), F.count("temperature").alias("nt"),
    )


def zone_daily_summary(readings: DataFrame, sensors: DataFrame, width: str = "1 day") -> DataFrame:
    """Per (bucket, grid_zone): means weighting each reading equally, counts and reporting meters.

    Readings of unregistered meters are left out; inactive meters count.
    active_sensors is the number of distinct meters that reported.
    """
    return _zone_figures(_partial_sums(readings, bucket_start("time", width)), sensors)


def zone_rollup_from_hourly(partials: DataFrame, sensors: DataFrame, width: str = "1 day") -> DataFrame:
    """The figures of ``zone_daily_summary`` from stored hourly partial sums instead of readings.

    A meter-hour may have a row per load; they add up.  Rows without readings are ignored.
    """
    per_sensor = (
        partials.where(F.col("reading_count") >= 1)
        .groupBy(bucket_start("bucket", width).alias("bucket"), "sensor_id")
        .agg(
            F.sum("reading_count").alias("rows"),
            F.sum(unscaled("sum_voltage", 3)).alias("sv"),
            F.sum(unscaled("sum_current", 3)).alias("sc"),
            F.sum(unscaled("sum_temperature", 2)).alias("st"),
        )
        .select("*", *(F.col("rows").alias(name) for name in ("nv", "nc", "nt")))
    )
    return _zone_figures(per_sensor, sensors)


def _zone_figures(per_sensor: DataFrame, sensors: DataFrame) -> DataFrame:
    """Partial sums per (bucket, sensor_id) merged into means and counts per (bucket, grid_zone)."""
    zones = sensors.select("sensor_id", "grid_zone")
    return (
        per_sensor.join(zones, "sensor_id")
        .groupBy("bucket", "grid_zone")
        .agg(
            F.sum("sv").alias("sv"), F.sum("nv").alias("nv"),
            F.sum("sc").alias("sc"), F.sum("nc").alias("nc"),
            F.sum("st").alias("st"), F.sum("nt").alias("nt"),
            F.sum("rows").alias("reading_count"),
            F.count("sensor_id").alias("active_sensors"),
        )
        .select(
            "bucket", "grid_zone",
            rounded_ratio(F.col("sv"), F.col("nv"), 3, 3, "decimal(8,3)").alias("avg_voltage"),
            rounded_ratio(F.col("sc"), F.col("nc"), 3, 3, "decimal(8,3)").alias("avg_current"),
            rounded_ratio(F.col("st"), F.col("nt"), 2, 2, "decimal(6,2)").alias("avg_temperature"),
            F.col("reading_count").cast("long"),
            F.col("active_sensors").cast("long"),
        )
    )


def hourly_alert_counts(alerts: DataFrame, width: str = "1 hour") -> DataFrame:
    """Alerts per (bucket of detected_at, sensor_id), all metrics, severities and states."""
    return (
        alerts.groupBy(bucket_start("detected_at", width).alias("bucket"), "sensor_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )


def hourly_kpis(readings: DataFrame, alerts: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """KPI rows per (bucket, sensor_id) with the hour's alert count.

    With ``bucket_us`` only that hour is computed (the last completed hour
    of a scheduled run); otherwise every hour with readings.  Meters with
    alerts but no readings get no row; no alerts gives alert_count 0.
    """
    if bucket_us is not None:
        readings = filter_bucket(readings, "time", bucket_us, MICROS_PER_HOUR)
        alerts = filter_bucket(alerts, "detected_at", bucket_us, MICROS_PER_HOUR)
    fresh = readings.groupBy(hour_start("time").alias("bucket"), "sensor_id").agg(
        rounded_mean("voltage", 3, 3, "decimal(8,3)").alias("avg_voltage"),
        rounded_mean("current", 3, 3, "decimal(8,3)").alias("avg_current"),
        rounded_mean("temperature", 2, 2, "decimal(6,2)").alias("avg_temperature"),
        rounded_mean("power_factor", 3, 3, "decimal(4,3)").alias("avg_power_factor"),
        F.count(F.lit(1)).cast("int").alias("reading_count"),
    )
    counts = hourly_alert_counts(alerts)
    return (
        fresh.join(counts, ["bucket", "sensor_id"], "left")
        .select(
            "bucket", "sensor_id", "avg_voltage", "avg_current", "avg_temperature",
            "avg_power_factor", "reading_count",
            F.coalesce(F.col("alert_count"), F.lit(0)).cast("int").alias("alert_count"),
        )
    )


def last_completed_hour(as_of) -> int:
    """Epoch microseconds of the hour bucket holding ``as_of - 1 hour``."""
    t = instant_micros(as_of) - MICROS_PER_HOUR
    return t - t % MICROS_PER_HOUR


def load_audit(readings: DataFrame) -> DataFrame:
    """Per sensor_id: rows stored and the earliest and latest reading, ordered by meter."""
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("readings_inserted"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
        .orderBy("sensor_id")
    )


def anomaly_timeline(alerts: DataFrame, width: str = "1 hour") -> DataFrame:
    """Alerts per (bucket, metric, severity), with the number of distinct meters."""
    per_sensor = alerts.groupBy(
        bucket_start("detected_at", width).alias("bucket"), "metric", "severity", "sensor_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_sensor.groupBy("bucket", "metric", "severity").agg(
        F.sum("n").cast("long").alias("alert_count"),
        F.count("sensor_id").alias("meters"),
    )


def zone_hourly_alert_rate(readings: DataFrame, alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per (bucket, grid_zone): readings, alerts and alerts per thousand readings."""
    zones = sensors.select("sensor_id", "grid_zone")
    r = (
        readings.groupBy(hour_start("time").alias("bucket"), "sensor_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(zones, "sensor_id")
        .groupBy("bucket", "grid_zone").agg(F.sum("n").cast("long").alias("readings"))
    )
    a = (
        hourly_alert_counts(alerts)
        .join(zones, "sensor_id")
        .groupBy("bucket", "grid_zone").agg(F.sum("alert_count").cast("long").alias("alerts"))
    )
    return r.join(a, ["bucket", "grid_zone"], "left").select(
        "bucket", "grid_zone", "readings",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
        (F.lit(1000.0) * F.coalesce(F.col("alerts"), F.lit(0)) / F.col("readings")).alias(
            "alerts_per_1000"
        ),
    )


def approx_active_sensors_daily(readings: DataFrame, sensors: DataFrame,
                                lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reporting meters per (day, grid_zone) from mergeable HLL sketches.

    Sketches are built per (day, meter partition) map-side and merged, so
    the estimate never needs the set of meters in one place.  Small counts
    are exact (the sketch keeps a list of coupons until it fills).
    """
    zones = sensors.select("sensor_id", "grid_zone")
    per_sensor = readings.groupBy(day_start("time").alias("bucket"), "sensor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_sensor.join(zones, "sensor_id")
        .groupBy("bucket", "grid_zone")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", lg_config_k)).alias(
                "approx_sensors"
            ),
            F.sum("n").cast("long").alias("reading_count"),
        )
    )


def approx_voltage_quantiles_hourly(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p95 / p99 voltage per (hour, sensor_id), values taken from the data."""
    q = F.percentile_approx("voltage", [0.5, 0.95, 0.99], accuracy)
    return (
        readings.groupBy(hour_start("time").alias("bucket"), "sensor_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "bucket", "sensor_id", "n",
            F.col("q")[0].cast("decimal(8,3)").alias("p50"),
            F.col("q")[1].cast("decimal(8,3)").alias("p95"),
            F.col("q")[2].cast("decimal(8,3)").alias("p99"),
        )
    )


def sensor_daily_coverage(readings: DataFrame) -> DataFrame:
    """Per (day, sensor_id): readings and the share of the day's 1,440 minutes that had one."""
    us = micros("time")
    per_minute = readings.groupBy(
        day_start("time").alias("day"), "sensor_id",
        (us - F.pmod(us, F.lit(60_000_000))).alias("minute"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_minute.groupBy("day", "sensor_id").agg(
        F.sum("n").cast("long").alias("reading_count"),
        F.count(F.lit(1)).alias("minutes_covered"),
    ).withColumn("coverage", F.col("minutes_covered") / F.lit(1440.0))


def flat_voltage_hours(readings: DataFrame) -> DataFrame:
    """Meter-hours with at least two readings whose voltages are all equal (zero deviation)."""
    return (
        readings.groupBy(hour_start("time").alias("bucket"), "sensor_id")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.count("voltage").alias("nv"),
            F.min("voltage").alias("lo"),
            F.max("voltage").alias("hi"),
        )
        .where((F.col("reading_count") >= 2) & (F.col("nv") == F.col("reading_count"))
               & (F.col("lo") == F.col("hi")))
        .select("bucket", "sensor_id", "reading_count", F.col("lo").alias("voltage"))
    )


def time_grid(spark, start, end, step: str = "1 minute") -> DataFrame:
    """A regular time spine from ``start`` to ``end``, both included, one row per step."""
    lo, hi, w = instant_micros(start), instant_micros(end), interval_micros(step)
    n = (hi - lo) // w
    return spark.range(n + 1).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(w)).alias("slot")
    )


def expected_reading_slots(readings: DataFrame, sensors: DataFrame, start, end,
                           step: str = "1 minute") -> DataFrame:
    """One slot per active meter and step of the grid, with the readings that fell in it.

    The grid is generated per registered meter (no cross join); readings are
    counted per (meter, slot) and joined on that key; empty slots give 0.
    """
    lo, hi, w = instant_micros(start), instant_micros(end), interval_micros(step)
    n = (hi - lo) // w
    slots = sensors.where(F.col("is_active") == F.lit(True)).select(
        "sensor_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long"))).alias("i")
    ).select("sensor_id", (F.lit(lo) + F.col("i") * F.lit(w).cast("long")).alias("slot_us"))
    us = micros("time")
    counts = (
        readings.where((F.col("time") >= ts_lit(lo)) & (F.col("time") < ts_lit(lo + (n + 1) * w)))
        .groupBy("sensor_id", (F.lit(lo) + F.floor((us - F.lit(lo)) / F.lit(w)) * F.lit(w))
                 .cast("long").alias("slot_us"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return slots.join(counts, ["sensor_id", "slot_us"], "left").select(
        F.timestamp_micros("slot_us").alias("slot"), "sensor_id",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
    )


def chunk_stats(store: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` chunks of a chunked store: rows, time range and bytes on storage.

    File sizes come from the scan's file metadata, counted once per file.
    """
    per_file = store.select(
        "chunk", "time",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
    ).groupBy("chunk", "file").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("lo"), F.max("time").alias("hi"),
        F.max("size").alias("size"),
    )
    return (
        per_file.groupBy("chunk").agg(
            F.sum("n").cast("long").alias("row_count"),
            F.min("lo").alias("min_time"), F.max("hi").alias("max_time"),
            F.sum("size").cast("long").alias("size_bytes"),
        )
        .orderBy(F.col("chunk").desc())
        .limit(limit)
    )


# Reference SQL (DuckDB, tables as views under their names); tests compare
# each job with the query that states its result directly.

_HOURLY_COLS = f"""
  {duck_mean('voltage', 3, 3, 'DECIMAL(8,3)')} AS avg_voltage,
  min(voltage) AS min_voltage, max(voltage) AS max_voltage,
  {duck_mean('current', 3, 3, 'DECIMAL(8,3)')} AS avg_current,
  {duck_mean('temperature', 2, 2, 'DECIMAL(6,2)')} AS avg_temperature,
  max(temperature) AS max_temperature,
  {duck_mean('power_factor', 3, 3, 'DECIMAL(4,3)')} AS avg_power_factor,
  count(*) AS reading_count"""

SENSOR_HOURLY_SUMMARY_SQL = f"""
SELECT {duck_hour('time')} AS bucket, sensor_id, {_HOURLY_COLS}
FROM sensor_readings GROUP BY 1, 2
"""

_ZONE_COLS = f"""
  {duck_mean('r.voltage', 3, 3, 'DECIMAL(8,3)')} AS avg_voltage,
  {duck_mean('r.current', 3, 3, 'DECIMAL(8,3)')} AS avg_current,
  {duck_mean('r.temperature', 2, 2, 'DECIMAL(6,2)')} AS avg_temperature,
  count(*) AS reading_count, count(DISTINCT r.sensor_id) AS active_sensors"""

ZONE_DAILY_SUMMARY_SQL = f"""
SELECT {duck_day('r.time')} AS bucket, s.grid_zone, {_ZONE_COLS}
FROM sensor_readings r JOIN sensors s ON s.sensor_id = r.sensor_id
GROUP BY 1, 2
"""

ZONE_ROLLUP_FROM_HOURLY_SQL = f"""
WITH p AS (
  SELECT {duck_day('p.bucket')} AS bucket, s.grid_zone, p.sensor_id, p.reading_count AS n,
         CAST(sum_voltage * 1000 AS BIGINT) AS v, CAST(sum_current * 1000 AS BIGINT) AS c,
         CAST(sum_temperature * 100 AS BIGINT) AS t
  FROM sensor_hourly_partials p JOIN sensors s ON s.sensor_id = p.sensor_id WHERE p.reading_count >= 1
)
SELECT bucket, grid_zone,
       {duck_mean_of('sum(v)', 'sum(n)', 3, 3, 'DECIMAL(8,3)')} AS avg_voltage,
       {duck_mean_of('sum(c)', 'sum(n)', 3, 3, 'DECIMAL(8,3)')} AS avg_current,
       {duck_mean_of('sum(t)', 'sum(n)', 2, 2, 'DECIMAL(6,2)')} AS avg_temperature,
       CAST(sum(n) AS BIGINT) AS reading_count, count(DISTINCT sensor_id) AS active_sensors
FROM p GROUP BY 1, 2
"""

HOURLY_ALERT_COUNTS_SQL = f"""
SELECT {duck_hour('detected_at')} AS bucket, sensor_id, count(*) AS alert_count
FROM alert_log GROUP BY 1, 2
"""

ANOMALY_TIMELINE_SQL = f"""
SELECT {duck_hour('detected_at')} AS bucket, metric, severity, count(*) AS alert_count,
       count(DISTINCT sensor_id) AS meters
FROM alert_log GROUP BY 1, 2, 3
"""

ZONE_HOURLY_ALERT_RATE_SQL = f"""
WITH r AS (
  SELECT {duck_hour('r.time')} AS bucket, s.grid_zone, count(*) AS readings
  FROM sensor_readings r JOIN sensors s ON s.sensor_id = r.sensor_id GROUP BY 1, 2
), a AS (
  SELECT {duck_hour('a.detected_at')} AS bucket, s.grid_zone, count(*) AS alerts
  FROM alert_log a JOIN sensors s ON s.sensor_id = a.sensor_id GROUP BY 1, 2
)
SELECT r.bucket, r.grid_zone, r.readings, coalesce(a.alerts, 0) AS alerts,
       1000.0 * coalesce(a.alerts, 0) / r.readings AS alerts_per_1000
FROM r LEFT JOIN a ON a.bucket = r.bucket AND a.grid_zone = r.grid_zone
"""

LOAD_AUDIT_SQL = """
SELECT sensor_id, count(*) AS readings_inserted, min(time) AS earliest, max(time) AS latest
FROM sensor_readings GROUP BY sensor_id ORDER BY sensor_id
"""


def _kpi_sql(where_r: str, where_a: str) -> str:
    return f"""
SELECT {duck_hour('r.time')} AS bucket, r.sensor_id,
  {duck_mean('r.voltage', 3, 3, 'DECIMAL(8,3)')} AS avg_voltage,
  {duck_mean('r.current', 3, 3, 'DECIMAL(8,3)')} AS avg_current,
  {duck_mean('r.temperature', 2, 2, 'DECIMAL(6,2)')} AS avg_temperature,
  {duck_mean('r.power_factor', 3, 3, 'DECIMAL(4,3)')} AS avg_power_factor,
  CAST(count(*) AS INTEGER) AS reading_count,
  CAST(coalesce(any_value(a.alert_count), 0) AS INTEGER) AS alert_count
FROM sensor_readings r
LEFT JOIN (
  SELECT {duck_hour('detected_at')} AS bucket, sensor_id, count(*) AS alert_count
  FROM alert_log {where_a} GROUP BY 1, 2
) a ON a.sensor_id = r.sensor_id AND a.bucket = {duck_hour('r.time')}
{where_r}
GROUP BY 1, 2
"""


_LAST_HOUR = "TIMESTAMPTZ '2031-05-09 11:00:00+00'"
_LAST_HOUR_END = "TIMESTAMPTZ '2031-05-09 12:00:00+00'"
KPI_LAST_HOUR_SQL = _kpi_sql(
    f"WHERE r.time >= {_LAST_HOUR} AND r.time < {_LAST_HOUR_END}",
    f"WHERE detected_at >= {_LAST_HOUR} AND detected_at < {_LAST_HOUR_END}",
)


def _upsert_sql(fresh: str) -> str:
    return f"""
WITH fresh AS ({fresh})
SELECT k.* FROM kpi_summary k
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.bucket = k.bucket AND f.sensor_id = k.sensor_id)
UNION ALL
SELECT * FROM fresh
"""


HOURLY_KPI_REFRESH_SQL = _upsert_sql(KPI_LAST_HOUR_SQL)
KPI_BACKFILL_SQL = _upsert_sql(_kpi_sql("", ""))

SENSOR_DAILY_COVERAGE_SQL = f"""
SELECT {duck_day('time')} AS day, sensor_id, count(*) AS reading_count,
       count(DISTINCT epoch_us(time) // 60000000) AS minutes_covered,
       count(DISTINCT epoch_us(time) // 60000000) / 1440.0 AS coverage
FROM sensor_readings GROUP BY 1, 2
"""

FLAT_VOLTAGE_HOURS_SQL = f"""
SELECT {duck_hour('time')} AS bucket, sensor_id, count(*) AS reading_count,
       min(voltage) AS voltage
FROM sensor_readings GROUP BY 1, 2
HAVING count(*) >= 2 AND count(voltage) = count(*) AND min(voltage) = max(voltage)
"""

EXPECTED_READING_SLOTS_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2031-05-08 00:00:00+00',
                                TIMESTAMPTZ '2031-05-08 23:59:00+00', INTERVAL 1 MINUTE)) AS slot
), active AS (SELECT sensor_id FROM sensors WHERE is_active)
SELECT g.slot, a.sensor_id,
       (SELECT count(*) FROM sensor_readings r
         WHERE r.sensor_id = a.sensor_id AND r.time >= g.slot
           AND r.time < g.slot + INTERVAL 1 MINUTE) AS readings
FROM slots g, active a
"""

_HOURLY_FRESH = f"SELECT {duck_hour('time')} AS bucket, sensor_id, {_HOURLY_COLS} FROM sensor_readings"
_ZONE_FRESH = (f"SELECT {duck_day('r.time')} AS bucket, s.grid_zone, {_ZONE_COLS} "
               "FROM sensor_readings r JOIN sensors s ON s.sensor_id = r.sensor_id")

REFRESH_HOURLY_ROLLUP_SQL = f"""
SELECT * FROM sensor_hourly_summary
WHERE bucket NOT IN (TIMESTAMPTZ '2031-05-09 10:00:00+00', TIMESTAMPTZ '2031-05-09 11:00:00+00')
UNION ALL
{_HOURLY_FRESH}
WHERE time >= TIMESTAMPTZ '2031-05-09 10:00:00+00' AND time < TIMESTAMPTZ '2031-05-09 12:00:00+00'
GROUP BY 1, 2
"""

REFRESH_ZONE_ROLLUP_SQL = f"""
SELECT * FROM zone_daily_summary
WHERE bucket NOT IN (TIMESTAMPTZ '2031-05-08 00:00:00+00', TIMESTAMPTZ '2031-05-09 00:00:00+00')
UNION ALL
{_ZONE_FRESH}
WHERE r.time >= TIMESTAMPTZ '2031-05-08 00:00:00+00' AND r.time < TIMESTAMPTZ '2031-05-10 00:00:00+00'
GROUP BY 1, 2
"""

_HORIZON = "(TIMESTAMPTZ '2031-05-10 00:00:00+00' - INTERVAL 90 DAY)"
REBUILD_HOURLY_ROLLUP_SQL = f"""
SELECT * FROM sensor_hourly_summary WHERE bucket < {_HORIZON}
UNION ALL
SELECT * FROM ({_HOURLY_FRESH} GROUP BY 1, 2) WHERE bucket >= {_HORIZON}
"""
REBUILD_ZONE_ROLLUP_SQL = f"""
SELECT * FROM zone_daily_summary WHERE bucket < {_HORIZON}
UNION ALL
SELECT * FROM ({_ZONE_FRESH} GROUP BY 1, 2) WHERE bucket >= {_HORIZON}
"""

WRITE_HOURLY_CHUNKS_SQL = f"SELECT *, {duck_hour('time')} AS chunk FROM sensor_readings"
