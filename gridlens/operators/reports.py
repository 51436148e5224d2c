"""Alert and data-quality reports over the stored tables.

Each report aggregates per meter (or per meter and bucket) before meeting
the registry, and per-meter orderings are split by time block so that one
busy meter never needs all of its history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.time import day_start, instant_micros, interval_micros, micros, ts_lit
from gridlens.functions.sqltext import duck_day, duck_hour, duck_mean
from gridlens.operators.rollups import sensor_hourly_summary


def sensor_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per meter in the alert log: totals by severity, open alerts, first and last detection."""
    return alerts.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("severity") == "critical", True)).alias("critical"),
        F.count(F.when(F.col("severity") == "warning", True)).alias("warning"),
        F.count(F.when(F.col("resolved") == F.lit(False), True)).alias("unresolved"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
    )


def top_alerting_sensors_daily(alerts: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` meters with the most alerts (ties by sensor_id)."""
    counts = alerts.groupBy(day_start("detected_at").alias("day"), "sensor_id").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    w = Window.partitionBy("day").orderBy(F.col("alerts").desc(), F.col("sensor_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "sensor_id", "alerts")
    )


def alert_backlog_by_zone(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Unresolved alerts per (grid_zone, severity); unregistered meters form a null zone."""
    per_sensor = (
        alerts.where(F.col("resolved") == F.lit(False))
        .groupBy("sensor_id", "severity")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("detected_at").alias("lo"),
            F.max("detected_at").alias("hi"),
        )
    )
    return (
        per_sensor.join(sensors.select("sensor_id", "grid_zone"), "sensor_id", "left")
        .groupBy("grid_zone", "severity")
        .agg(
            F.sum("n").cast("long").alias("open_alerts"),
            F.count("sensor_id").alias("meters"),
            F.min("lo").alias("oldest_detected_at"),
            F.max("hi").alias("newest_detected_at"),
        )
    )


def inactive_sensor_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Meters marked inactive that still report: rows, first and last reading time."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    inactive = sensors.where(F.col("is_active") == F.lit(False)).select("sensor_id")
    return per_sensor.join(inactive, "sensor_id").select(
        "sensor_id", "reading_count", "first_time", "last_time"
    )


def reading_gaps(readings: DataFrame, threshold: str = "15 minutes",
                 block: str = "1 hour") -> DataFrame:
    """Stretches longer than ``threshold`` between consecutive distinct reading times of a meter.

    Consecutive pairs inside a time block come from a window over that
    block; the pair that crosses from one non-empty block to the next comes
    from a small per-(meter, block) table of first and last times.  Either
    way no window partition spans more than one block of one meter.
    """
    width = interval_micros(block)
    limit = interval_micros(threshold)
    times = readings.select("sensor_id", micros("time").alias("us")).distinct().withColumn(
        "blk", F.floor(F.col("us") / F.lit(width)).cast("long")
    )
    inner = times.withColumn(
        "prev", F.lag("us").over(Window.partitionBy("sensor_id", "blk").orderBy("us"))
    ).select("sensor_id", F.col("prev").alias("a"), F.col("us").alias("b"))
    edges = times.groupBy("sensor_id", "blk").agg(F.min("us").alias("first"),
                                                  F.max("us").alias("last"))
    across = edges.withColumn(
        "prev", F.lag("last").over(Window.partitionBy("sensor_id").orderBy("blk"))
    ).select("sensor_id", F.col("prev").alias("a"), F.col("first").alias("b"))
    pairs = inner.unionByName(across).where(F.col("a").isNotNull())
    return pairs.where(F.col("b") - F.col("a") > F.lit(limit)).select(
        "sensor_id",
        F.timestamp_micros("a").alias("gap_start"),
        F.timestamp_micros("b").alias("gap_end"),
        F.floor((F.col("b") - F.col("a")) / F.lit(1_000_000)).cast("long").alias("gap_seconds"),
    )


def alert_incidents(alerts: DataFrame, gap: str = "15 minutes", block: str = "1 day") -> DataFrame:
    """Group each meter's alerts into incidents: runs in which no pause exceeds ``gap``.

    Alerts of one instant are combined first.  Where incidents start inside a
    time block comes from a window over that block; an incident that reaches
    into later blocks is carried there by a small per-(meter, block) table, so
    no window partition holds more than one block of a busy meter's alerts.
    """
    limit = interval_micros(gap)
    in_block = Window.partitionBy("sensor_id", "blk").orderBy("us")
    instants = (
        alerts.groupBy("sensor_id", micros("detected_at").alias("us")).agg(
            F.count(F.lit(1)).alias("alerts"),
            F.collect_set("metric").alias("metrics"),
            F.max(F.col("severity") == "critical").alias("critical"),
            F.count(F.when(F.col("resolved") == F.lit(False), True)).alias("unresolved"),
        )
        .withColumn("blk", F.floor(F.col("us") / F.lit(interval_micros(block))).cast("long"))
        .withColumn("begins", F.when(F.col("us") - F.lag("us").over(in_block) > limit, F.col("us")))
        .withColumn("start_us", F.max("begins").over(in_block))
    )
    by_block = Window.partitionBy("sensor_id").orderBy("blk")
    openings = (
        instants.groupBy("sensor_id", "blk").agg(
            F.min("us").alias("first"), F.max("us").alias("last"), F.max("begins").alias("begins")
        )
        .withColumn("before", F.lag("last").over(by_block))
        .withColumn("anew", F.when(F.col("before").isNull() | (F.col("first") - F.col("before") > limit),
                                   F.col("first")))
        .withColumn("latest", F.max(F.coalesce("begins", "anew")).over(
            by_block.rowsBetween(Window.unboundedPreceding, -1)))
        .select("sensor_id", "blk", F.coalesce("anew", "latest").alias("opening_us"))
    )
    return (
        instants.join(openings, ["sensor_id", "blk"])
        .groupBy("sensor_id", F.coalesce("start_us", "opening_us").alias("start_us"))
        .agg(
            F.max("us").alias("end_us"),
            F.sum("alerts").alias("alerts"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("metrics")))).alias("metrics"),
            F.max("critical").alias("critical"),
            F.sum("unresolved").alias("unresolved"),
        )
        .select(
            "sensor_id",
            F.timestamp_micros("start_us").alias("started_at"),
            F.timestamp_micros("end_us").alias("ended_at"),
            "alerts",
            "metrics",
            F.when(F.col("critical"), "critical").otherwise("warning").alias("severity"),
            "unresolved",
        )
    )


def zone_load_profile(readings: DataFrame, sensors: DataFrame, start, end,
                      step: str = "15 minutes", carry: str = "1 hour") -> DataFrame:
    """Apparent load (kVA) of each grid zone per time slot in ``[start, end)``, without gaps.

    An active meter's load in a slot is the mean of its readings there.  A slot
    without readings takes the load of the meter's latest measured slot that
    starts at most ``carry`` before.  ``measured``, ``carried`` and ``missing``
    count the zone's active meters by where their load came from.

    Readings reduce to one row per meter and slot before anything is joined.
    """
    lo, hi, width = instant_micros(start), instant_micros(end), interval_micros(step)
    reach = interval_micros(carry) // width
    slots = -(-(hi - lo) // width)
    active = sensors.where(F.col("is_active")).select("sensor_id", "grid_zone")
    measured = (
        readings.where((F.col("time") >= ts_lit(lo)) & (F.col("time") < ts_lit(hi)))
        .groupBy("sensor_id", F.floor((micros("time") - F.lit(lo)) / F.lit(width)).cast("long").alias("slot"))
        .agg((F.sum(F.col("voltage") * F.col("current")).cast("double") / F.count(F.lit(1)) / 1000).alias("load"))
    )
    following = F.lead("slot", 1, slots).over(Window.partitionBy("sensor_id").orderBy("slot"))
    held = (
        measured.join(active, "sensor_id")
        .withColumn("lasts", F.least(following - F.col("slot") - 1, F.lit(reach)))
        .select("grid_zone", "slot", "load", F.explode(F.sequence(F.lit(0).cast("long"), "lasts")).alias("age"))
        .groupBy("grid_zone", (F.col("slot") + F.col("age")).alias("slot"))
        .agg(
            F.sum("load").alias("load_kva"),
            F.count(F.when(F.col("age") == 0, True)).alias("measured"),
            F.count(F.when(F.col("age") > 0, True)).alias("carried"),
        )
    )
    zones = active.groupBy("grid_zone").agg(F.count(F.lit(1)).alias("meters")).withColumn(
        "slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))
    )
    return (
        zones.join(held, ["grid_zone", "slot"], "left")
        .na.fill(0, ["load_kva", "measured", "carried"])
        .select(
            F.timestamp_micros(F.lit(lo) + F.col("slot") * F.lit(width)).alias("slot"),
            "grid_zone", "load_kva", "measured", "carried",
            (F.col("meters") - F.col("measured") - F.col("carried")).alias("missing"),
        )
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading ids stored on more than one row, with their meter, time and copy count."""
    return (
        readings.groupBy("reading_id")
        .agg(
            F.min("sensor_id").alias("sensor_id"),
            F.min("time").alias("time"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def _measures_equal(a: str, b: str, cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


HOURLY_MEASURES = ["avg_voltage", "min_voltage", "max_voltage", "avg_current",
                   "avg_temperature", "max_temperature", "avg_power_factor", "reading_count"]


def reconcile_hourly_rollup(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored hourly rows that disagree with the readings: missing, extra or stale."""
    fresh = sensor_hourly_summary(readings).withColumn("_present", F.lit(True))
    kept = stored.select("bucket", "sensor_id", *HOURLY_MEASURES).withColumn(
        "_present", F.lit(True)
    )
    j = fresh.alias("f").join(kept.alias("s"), ["bucket", "sensor_id"], "full")
    status = (
        F.when(F.col("s._present").isNull(), F.lit("missing"))
        .when(F.col("f._present").isNull(), F.lit("extra"))
        .when(~_measures_equal("f", "s", HOURLY_MEASURES), F.lit("stale"))
    )
    return (
        j.select(
            "bucket", "sensor_id", status.alias("status"),
            F.col("s.reading_count").cast("long").alias("stored_count"),
            F.col("f.reading_count").cast("long").alias("fresh_count"),
        )
        .where(F.col("status").isNotNull())
    )



# Reference SQL (DuckDB, tables as views under their names).

SENSOR_ALERT_SUMMARY_SQL = """
SELECT sensor_id, count(*) AS alerts,
       count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'warning') AS warning,
       count(*) FILTER (WHERE NOT resolved) AS unresolved,
       min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM alert_log GROUP BY sensor_id
"""

TOP_ALERTING_SENSORS_DAILY_SQL = f"""
SELECT day, rank, sensor_id, alerts FROM (
  SELECT day, sensor_id, alerts,
         CAST(row_number() OVER (PARTITION BY day ORDER BY alerts DESC, sensor_id) AS INTEGER) AS rank
  FROM (SELECT {duck_day('detected_at')} AS day, sensor_id, count(*) AS alerts
        FROM alert_log GROUP BY 1, 2)
) WHERE rank <= 10
"""

ALERT_BACKLOG_BY_ZONE_SQL = """
SELECT s.grid_zone, a.severity, count(*) AS open_alerts, count(DISTINCT a.sensor_id) AS meters,
       min(a.detected_at) AS oldest_detected_at, max(a.detected_at) AS newest_detected_at
FROM alert_log a LEFT JOIN sensors s ON s.sensor_id = a.sensor_id
WHERE NOT a.resolved
GROUP BY 1, 2
"""

INACTIVE_SENSOR_READINGS_SQL = """
SELECT s.sensor_id, count(*) AS reading_count, min(r.time) AS first_time, max(r.time) AS last_time
FROM sensors s JOIN sensor_readings r ON r.sensor_id = s.sensor_id
WHERE NOT s.is_active
GROUP BY s.sensor_id
"""

READING_GAPS_SQL = """
SELECT sensor_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
  SELECT sensor_id, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS gap_start,
         time AS gap_end
  FROM (SELECT DISTINCT sensor_id, time FROM sensor_readings)
)
WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 15 MINUTE
"""

DUPLICATE_READINGS_SQL = """
SELECT reading_id, min(sensor_id) AS sensor_id, min(time) AS time, count(*) AS copies
FROM sensor_readings GROUP BY reading_id HAVING count(*) > 1
"""

RECONCILE_HOURLY_ROLLUP_SQL = f"""
WITH f AS (
  SELECT {duck_hour('time')} AS bucket, sensor_id,
    {duck_mean('voltage', 3, 3, 'DECIMAL(8,3)')} AS avg_voltage,
    min(voltage) AS min_voltage, max(voltage) AS max_voltage,
    {duck_mean('current', 3, 3, 'DECIMAL(8,3)')} AS avg_current,
    {duck_mean('temperature', 2, 2, 'DECIMAL(6,2)')} AS avg_temperature,
    max(temperature) AS max_temperature,
    {duck_mean('power_factor', 3, 3, 'DECIMAL(4,3)')} AS avg_power_factor,
    count(*) AS reading_count
  FROM sensor_readings GROUP BY 1, 2
)
SELECT coalesce(f.bucket, s.bucket) AS bucket, coalesce(f.sensor_id, s.sensor_id) AS sensor_id,
  CASE WHEN s.bucket IS NULL THEN 'missing' WHEN f.bucket IS NULL THEN 'extra' ELSE 'stale' END
    AS status,
  s.reading_count AS stored_count, f.reading_count AS fresh_count
FROM f FULL OUTER JOIN sensor_hourly_summary s ON f.bucket = s.bucket AND f.sensor_id = s.sensor_id
WHERE s.bucket IS NULL OR f.bucket IS NULL
   OR f.avg_voltage IS DISTINCT FROM s.avg_voltage OR f.min_voltage IS DISTINCT FROM s.min_voltage
   OR f.max_voltage IS DISTINCT FROM s.max_voltage OR f.avg_current IS DISTINCT FROM s.avg_current
   OR f.avg_temperature IS DISTINCT FROM s.avg_temperature
   OR f.max_temperature IS DISTINCT FROM s.max_temperature
   OR f.avg_power_factor IS DISTINCT FROM s.avg_power_factor
   OR f.reading_count IS DISTINCT FROM s.reading_count
"""

ALERT_INCIDENTS_SQL = """
WITH marked AS (
  SELECT *, detected_at > lag(detected_at) OVER w + INTERVAL 15 MINUTE AS begins
  FROM alert_log WINDOW w AS (PARTITION BY sensor_id ORDER BY detected_at)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY sensor_id ORDER BY detected_at) AS incident
  FROM marked
)
SELECT sensor_id, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS alerts,
       list_sort(list(DISTINCT metric)) AS metrics,
       CASE WHEN bool_or(severity = 'critical') THEN 'critical' ELSE 'warning' END AS severity,
       count(*) FILTER (WHERE NOT resolved) AS unresolved
FROM numbered GROUP BY sensor_id, incident
"""

#: The three days from 2031-05-07.
ZONE_LOAD_PROFILE_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2031-05-07 00:00:00+00', TIMESTAMPTZ '2031-05-09 23:45:00+00',
                                INTERVAL 15 MINUTE)) AS slot
), loads AS (
  SELECT sensor_id, to_timestamp(CAST(epoch_us(time) // 900000000 * 900 AS DOUBLE)) AS slot,
         avg(CAST(voltage AS DOUBLE) * CAST(current AS DOUBLE) / 1000) AS load
  FROM sensor_readings WHERE time >= TIMESTAMPTZ '2031-05-07 00:00:00+00' GROUP BY 1, 2
), meters AS (
  SELECT m.slot, m.grid_zone, l.load, l.slot AS source
  FROM (SELECT slot, sensor_id, grid_zone FROM slots, sensors WHERE is_active) m
  ASOF LEFT JOIN loads l ON l.sensor_id = m.sensor_id AND l.slot <= m.slot
)
SELECT slot, grid_zone,
       coalesce(sum(load) FILTER (WHERE source >= slot - INTERVAL 1 HOUR), 0) AS load_kva,
       count(*) FILTER (WHERE source = slot) AS measured,
       count(*) FILTER (WHERE source < slot AND source >= slot - INTERVAL 1 HOUR) AS carried,
       count(*) FILTER (WHERE source IS NULL OR source < slot - INTERVAL 1 HOUR) AS missing
FROM meters GROUP BY 1, 2
"""
