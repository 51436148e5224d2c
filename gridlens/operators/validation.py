"""Typing and constraint checks for feed records, the registry, alerts and KPIs.

Parquet enforces no constraints, so the declared ones (not-null, text
length, numeric range, keys, registry references, severity domain) are
operators that list violations, one row per offending row and reason.
Registry references are checked by an equi-join with the registry; key
uniqueness by a grouped count joined back, so even a key shared by a huge
number of rows is counted map-side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.time import (
    MICROS_PER_HOUR,
    hour_start,
    interval_micros,
    micros,
    parse_iso_instant,
    ts_lit,
)
from gridlens.functions.sqltext import duck_hour
from gridlens.sources.schemas import (
    GRID_ZONE_MAX,
    LOCATION_MAX,
    METRIC_MAX,
    SENSOR_ID_MAX,
    SENSOR_TYPE_MAX,
    SEVERITIES,
)

# Typed feed fields: name, decimal precision and scale of the stored column.
FEED_MEASURES = (("voltage", 8, 3), ("current", 8, 3), ("temperature", 6, 2),
                 ("power_factor", 4, 3), ("frequency", 5, 2))
REQUIRED_FIELDS = ("time", "sensor_id", "voltage", "current", "temperature")


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """A double as decimal(precision, scale), rounded half away from zero.

    NaN, infinities and values too large for the type become null.
    """
    c = F.col(col) if isinstance(col, str) else col
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c.try_cast(f"decimal({precision},{scale})"))


def conform_readings(feed: DataFrame) -> DataFrame:
    """Type raw feed records into the stored reading schema and flag untypeable ones.

    time is parsed as ISO-8601 (no offset means UTC); sensor_id is kept as
    sent; measures are rounded to their stored scale.  cast_ok is true
    exactly when no non-null input became null and the five required fields
    are present.  batch_id, record_seq (and received_at) pass through.
    """
    typed = [parse_iso_instant(F.col("time")).alias("time"), F.col("sensor_id")]
    typed += [to_decimal(m, p, s).alias(m) for m, p, s in FEED_MEASURES]
    lost = [F.col(f"_raw_{m}").isNotNull() & F.col(m).isNull()
            for m in ("time",) + tuple(m for m, _, _ in FEED_MEASURES)]
    ok = F.lit(True)
    for cond in lost:
        ok = ok & ~cond
    for r in REQUIRED_FIELDS:
        ok = ok & F.col(r).isNotNull()
    raw = [F.col(c).alias(f"_raw_{c}") for c in ("time",) + tuple(m for m, _, _ in FEED_MEASURES)]
    keep = [c for c in ("batch_id", "received_at", "record_seq") if c in feed.columns]
    staged = feed.select(*keep, *raw, *typed)
    return staged.select(*keep, "time", "sensor_id", *(m for m, _, _ in FEED_MEASURES),
                         ok.alias("cast_ok"))


def _with_registry_flag(df: DataFrame, sensors: DataFrame, col: str = "sensor_id") -> DataFrame:
    """Adds ``_registered``: the non-null id equals a registry id exactly."""
    ids = sensors.select(F.col("sensor_id").alias("_reg_id")).distinct().withColumn(
        "_registered", F.lit(True)
    )
    joined = df.join(ids, df[col] == ids["_reg_id"], "left")
    return joined.withColumn("_registered", F.coalesce(F.col("_registered"), F.lit(False))).drop(
        "_reg_id"
    )


def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    """Sorted array of the reason names whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*(F.when(c, F.lit(r)) for r, c in pairs))))


def feed_reasons(feed: DataFrame, sensors: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Feed rows typed, each with its sorted list of distinct violation reasons.

    ``carry`` names extra input columns to pass through unchanged.
    """
    staged = feed.select(
        "*",
        F.col("power_factor").alias("_in_power_factor"),
        F.col("frequency").alias("_in_frequency"),
    )
    keep = [c for c in ("batch_id", "received_at", "record_seq") if c in feed.columns]
    keep = keep + list(carry)
    typed = staged.select(
        *keep,
        parse_iso_instant(F.col("time")).alias("time"),
        F.col("sensor_id"),
        *(to_decimal(m, p, s).alias(m) for m, p, s in FEED_MEASURES),
        "_in_power_factor", "_in_frequency",
    )
    flagged = _with_registry_flag(typed, sensors)
    sid = F.col("sensor_id")
    pairs = [
        ("time_invalid", F.col("time").isNull()),
        ("sensor_missing", sid.isNull()),
        ("sensor_too_long", F.length(sid) > SENSOR_ID_MAX),
        ("sensor_unknown", (F.length(sid) >= 1) & (F.length(sid) <= SENSOR_ID_MAX)
         & ~F.col("_registered")),
        ("voltage_invalid", F.col("voltage").isNull()),
        ("current_invalid", F.col("current").isNull()),
        ("temperature_invalid", F.col("temperature").isNull()),
        ("power_factor_invalid", F.col("_in_power_factor").isNotNull()
         & F.col("power_factor").isNull()),
        ("frequency_invalid", F.col("_in_frequency").isNotNull() & F.col("frequency").isNull()),
    ]
    return flagged.select(
        *keep, "time", "sensor_id", *(m for m, _, _ in FEED_MEASURES),
        _reasons(pairs).alias("reasons"),
    )


def check_reading_constraints(feed: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per feed record and violated rule: batch_id, record_seq, reason."""
    return feed_reasons(feed, sensors).select(
        "batch_id", "record_seq", F.explode("reasons").alias("reason")
    )


def feed_batch_audit(feed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per feed batch: rows, distinct records, invalid records, acceptance, meters, time range."""
    checked = feed_reasons(feed, sensors)
    per_record = checked.groupBy("batch_id", "record_seq").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size("reasons") > 0).alias("bad"),
        F.min("time").alias("lo"),
        F.max("time").alias("hi"),
    )
    meters = (
        checked.where(F.col("sensor_id").isNotNull())
        .groupBy("batch_id", "sensor_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("meters"))
    )
    return (
        per_record.groupBy("batch_id")
        .agg(
            F.max("received_at").alias("received_at"),
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("bad"), True)).alias("invalid_records"),
            F.min("lo").alias("min_time"),
            F.max("hi").alias("max_time"),
        )
        .join(meters, "batch_id", "left")
        .select(
            "batch_id", "received_at", "rows", "records", "invalid_records",
            (F.col("invalid_records") == 0).alias("accepted"),
            F.coalesce(F.col("meters"), F.lit(0)).cast("long").alias("meters"),
            "min_time", "max_time",
        )
    )


def accepted_batches(feed: DataFrame, sensors: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Typed feed rows of batches in which no row has a violation; rows are never merged."""
    checked = feed_reasons(feed, sensors, carry)
    bad = (
        checked.where(F.size("reasons") > 0).select("batch_id").distinct()
    )
    return checked.join(bad, "batch_id", "left_anti").drop("reasons")


def late_feed_buckets(feed: DataFrame, sensors: DataFrame, lookback: str = "3 hours") -> DataFrame:
    """Meter-hours whose valid feed rows arrive after the hourly refresh look-back has passed them."""
    width = interval_micros(lookback)
    valid = feed_reasons(feed, sensors).where(F.size("reasons") == 0)
    bucket = hour_start("time")
    missed = valid.withColumn("bucket", bucket).where(
        micros("received_at") >= micros("bucket") + F.lit(width)
    )
    return missed.groupBy("sensor_id", "bucket").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.floor((micros("received_at") - micros("time")) / F.lit(1_000_000))).cast(
            "long"
        ).alias("max_delay_seconds"),
    )


def check_alert_constraints(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per alert-log row and broken rule: alert_id, reason."""
    shared = (
        alerts.groupBy("alert_id").agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1).select("alert_id", F.lit(True).alias("_dup"))
    )
    flagged = _with_registry_flag(alerts, sensors).join(shared, "alert_id", "left")
    sid = F.col("sensor_id")
    nulls = F.lit(False)
    for c in ("detected_at", "sensor_id", "metric", "value", "severity", "resolved"):
        nulls = nulls | F.col(c).isNull()
    pairs = [
        ("id_duplicate", F.coalesce(F.col("_dup"), F.lit(False))),
        ("null_field", nulls),
        ("sensor_too_long", F.length(sid) > SENSOR_ID_MAX),
        ("metric_too_long", F.length("metric") > METRIC_MAX),
        ("severity_invalid", F.col("severity").isNull()
         | ~F.col("severity").isin(*SEVERITIES)),
        ("sensor_unknown", sid.isNotNull() & ~F.col("_registered")),
    ]
    return flagged.select("alert_id", F.explode(_reasons(pairs)).alias("reason"))


def check_kpi_constraints(kpis: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per KPI row and broken rule: bucket, sensor_id, reason."""
    counts = (
        kpis.groupBy("bucket", "sensor_id").agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(F.col("bucket").alias("_b"), F.col("sensor_id").alias("_s"),
                F.lit(True).alias("_dup"))
    )
    flagged = _with_registry_flag(kpis, sensors)
    flagged = flagged.join(
        counts,
        F.col("bucket").eqNullSafe(F.col("_b")) & F.col("sensor_id").eqNullSafe(F.col("_s")),
        "left",
    )
    pairs = [
        ("key_duplicate", F.coalesce(F.col("_dup"), F.lit(False))),
        ("key_null", F.col("bucket").isNull() | F.col("sensor_id").isNull()),
        ("sensor_unknown", F.col("sensor_id").isNotNull() & ~F.col("_registered")),
        ("bucket_unaligned", F.pmod(micros("bucket"), F.lit(MICROS_PER_HOUR)) != 0),
    ]
    return flagged.select("bucket", "sensor_id", F.explode(_reasons(pairs)).alias("reason"))


def registration_reasons(requests: DataFrame) -> Column:
    """Sorted reasons a registration request breaks the registry's constraints."""
    def rule(col: str, short: str, limit: int):
        return [(f"{short}_missing", F.col(col).isNull()),
                (f"{short}_too_long", F.length(col) > limit)]
    return _reasons(
        rule("sensor_id", "sensor", SENSOR_ID_MAX)
        + rule("location", "location", LOCATION_MAX)
        + rule("grid_zone", "zone", GRID_ZONE_MAX)
        + rule("sensor_type", "type", SENSOR_TYPE_MAX)
    )


def check_sensor_registrations(requests: DataFrame) -> DataFrame:
    """One row per registration request and broken rule: request_seq, reason."""
    return requests.select("request_seq", F.explode(registration_reasons(requests)).alias("reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose id has 1-20 characters and whose other texts are present and within length."""
    return requests.where(
        (F.size(registration_reasons(requests)) == 0) & (F.length("sensor_id") >= 1)
    )


def new_keys(incoming: DataFrame, existing: DataFrame, key: str = "sensor_id",
             order: str = "request_seq") -> DataFrame:
    """Rows whose key is absent from ``existing``, the first (smallest ``order``) per key."""
    fresh = incoming.where(F.col(key).isNotNull()).join(
        existing.select(key).distinct(), key, "left_anti"
    )
    cols = list(incoming.columns)
    rest = [c for c in cols if c != order]
    first = fresh.groupBy(key).agg(F.min(F.struct(order, *rest)).alias("r"))
    return first.select(*(F.col(f"r.{c}").alias(c) for c in cols))


def new_sensor_keys(requests: DataFrame, sensors: DataFrame) -> DataFrame:
    """Registration requests for unregistered ids, the first request per id, valid or not."""
    return new_keys(requests, sensors)


def register_sensors(sensors: DataFrame, requests: DataFrame, as_of_us: int) -> DataFrame:
    """The registry after adding new meters: existing rows unchanged, first valid request per new id.

    installed_at defaults to ``as_of`` and is_active to true when null.
    """
    first = new_keys(valid_requests(requests), sensors)
    added = first.select(
        "sensor_id", "location", "grid_zone", "sensor_type",
        F.coalesce(F.col("installed_at"), ts_lit(as_of_us)).alias("installed_at"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.lit("new").alias("source"),
    )
    return sensors.select(
        "sensor_id", "location", "grid_zone", "sensor_type", "installed_at", "is_active",
        F.lit("existing").alias("source"),
    ).unionByName(added)


REGISTRY_FIELDS = ("location", "grid_zone", "sensor_type", "installed_at", "is_active")


def registry_conflicts(requests: DataFrame, sensors: DataFrame) -> DataFrame:
    """Valid requests for registered ids whose non-null details differ from the registry."""
    stored = sensors.select("sensor_id", *(F.col(c).alias(f"_old_{c}") for c in REGISTRY_FIELDS))
    joined = valid_requests(requests).join(stored, "sensor_id")
    changed = F.array_compact(F.array(*(
        F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c))
        for c in REGISTRY_FIELDS
    )))
    return joined.select("request_seq", "sensor_id", changed.alias("changed")).where(
        F.size("changed") > 0
    )


def orphan_rows(tables: dict[str, DataFrame], sensors: DataFrame) -> DataFrame:
    """Per table and unregistered non-null sensor_id: how many rows name it."""
    ids = sensors.select("sensor_id").distinct()
    parts = []
    for name, df in tables.items():
        parts.append(
            df.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("row_count"))
            .join(ids, "sensor_id", "left_anti")
            .select(F.lit(name).alias("table_name"), "sensor_id", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables as views under their names).
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

CONFORMED_FEED_SQL = f"""
SELECT batch_id, received_at, record_seq,
  time AS raw_time, voltage AS raw_voltage, current AS raw_current,
  temperature AS raw_temperature, power_factor AS raw_power_factor, frequency AS raw_frequency,
  CASE WHEN regexp_matches(time, '{_ISO}') THEN TRY_CAST(
    CASE WHEN regexp_matches(time, '{_ZONE}') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ)
  END AS time,
  sensor_id,
  TRY_CAST(CASE WHEN isfinite(voltage) THEN voltage END AS DECIMAL(8,3)) AS voltage,
  TRY_CAST(CASE WHEN isfinite(current) THEN current END AS DECIMAL(8,3)) AS current,
  TRY_CAST(CASE WHEN isfinite(temperature) THEN temperature END AS DECIMAL(6,2)) AS temperature,
  TRY_CAST(CASE WHEN isfinite(power_factor) THEN power_factor END AS DECIMAL(4,3)) AS power_factor,
  TRY_CAST(CASE WHEN isfinite(frequency) THEN frequency END AS DECIMAL(5,2)) AS frequency
FROM reading_feed
"""

CONFORM_READINGS_SQL = f"""
SELECT batch_id, record_seq, time, sensor_id, voltage, current, temperature, power_factor,
  frequency,
  (time IS NOT NULL AND sensor_id IS NOT NULL AND voltage IS NOT NULL AND current IS NOT NULL
   AND temperature IS NOT NULL AND (raw_power_factor IS NULL OR power_factor IS NOT NULL)
   AND (raw_frequency IS NULL OR frequency IS NOT NULL)) AS cast_ok
FROM ({CONFORMED_FEED_SQL})
"""

FEED_REASONS_SQL = f"""
WITH c AS ({CONFORMED_FEED_SQL}),
k AS (
  SELECT c.*, EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = c.sensor_id) AS known FROM c
),
v AS (
  SELECT k.*, list_sort(list_filter([
    CASE WHEN time IS NULL THEN 'time_invalid' END,
    CASE WHEN sensor_id IS NULL THEN 'sensor_missing' END,
    CASE WHEN length(sensor_id) > 20 THEN 'sensor_too_long' END,
    CASE WHEN length(sensor_id) BETWEEN 1 AND 20 AND NOT known THEN 'sensor_unknown' END,
    CASE WHEN voltage IS NULL THEN 'voltage_invalid' END,
    CASE WHEN current IS NULL THEN 'current_invalid' END,
    CASE WHEN temperature IS NULL THEN 'temperature_invalid' END,
    CASE WHEN raw_power_factor IS NOT NULL AND power_factor IS NULL THEN 'power_factor_invalid' END,
    CASE WHEN raw_frequency IS NOT NULL AND frequency IS NULL THEN 'frequency_invalid' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM k
)"""

CHECK_READING_CONSTRAINTS_SQL = f"""{FEED_REASONS_SQL}
SELECT batch_id, record_seq, unnest(reasons) AS reason FROM v
"""

FEED_BATCH_AUDIT_SQL = f"""{FEED_REASONS_SQL}
SELECT batch_id, max(received_at) AS received_at, count(*) AS rows,
       count(DISTINCT record_seq) AS records,
       count(DISTINCT record_seq) FILTER (WHERE len(reasons) > 0) AS invalid_records,
       count(DISTINCT record_seq) FILTER (WHERE len(reasons) > 0) = 0 AS accepted,
       count(DISTINCT sensor_id) AS meters, min(time) AS min_time, max(time) AS max_time
FROM v GROUP BY batch_id
"""

LATE_FEED_BUCKETS_SQL = f"""{FEED_REASONS_SQL}
SELECT sensor_id, bucket, count(*) AS late_rows,
       max((epoch_us(received_at) - epoch_us(time)) // 1000000) AS max_delay_seconds
FROM (SELECT *, {duck_hour('time')} AS bucket FROM v WHERE len(reasons) = 0)
WHERE received_at >= bucket + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

INGEST_FEED_BATCHES_SQL = f"""{FEED_REASONS_SQL}
SELECT batch_id, record_seq, time, sensor_id, voltage, current, temperature, power_factor,
       frequency, {duck_hour('time')} AS chunk
FROM v WHERE batch_id NOT IN (SELECT batch_id FROM v WHERE len(reasons) > 0)
"""

INGEST_FEED_QUARANTINE_SQL = f"""{FEED_REASONS_SQL}
SELECT batch_id, record_seq, len(reasons) = 0 AS accepted, reasons FROM v
"""

BULK_LOAD_READINGS_SQL = """
SELECT sensor_id, count(*) AS readings_inserted, min(time) AS earliest, max(time) AS latest
FROM sensor_readings GROUP BY sensor_id ORDER BY sensor_id
"""

_REG_REASONS = """
  CASE WHEN sensor_id IS NULL THEN 'sensor_missing' END,
  CASE WHEN length(sensor_id) > 20 THEN 'sensor_too_long' END,
  CASE WHEN location IS NULL THEN 'location_missing' END,
  CASE WHEN length(location) > 100 THEN 'location_too_long' END,
  CASE WHEN grid_zone IS NULL THEN 'zone_missing' END,
  CASE WHEN length(grid_zone) > 10 THEN 'zone_too_long' END,
  CASE WHEN sensor_type IS NULL THEN 'type_missing' END,
  CASE WHEN length(sensor_type) > 50 THEN 'type_too_long' END"""

CHECK_SENSOR_REGISTRATIONS_SQL = f"""
SELECT request_seq, unnest(list_filter([{_REG_REASONS}], lambda x: x IS NOT NULL)) AS reason
FROM sensor_registrations
"""

_VALID_REQUESTS = """
SELECT * FROM sensor_registrations
WHERE sensor_id IS NOT NULL AND length(sensor_id) BETWEEN 1 AND 20
  AND location IS NOT NULL AND length(location) <= 100
  AND grid_zone IS NOT NULL AND length(grid_zone) <= 10
  AND sensor_type IS NOT NULL AND length(sensor_type) <= 50"""

NEW_SENSOR_KEYS_SQL = """
SELECT request_seq, submitted_at, sensor_id, location, grid_zone, sensor_type, installed_at,
       is_active
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY request_seq) AS k
  FROM sensor_registrations r
  WHERE sensor_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
) WHERE k = 1
"""

REGISTER_SENSORS_SQL = f"""
SELECT sensor_id, location, grid_zone, sensor_type, installed_at, is_active, 'existing' AS source
FROM sensors
UNION ALL
SELECT sensor_id, location, grid_zone, sensor_type,
       coalesce(installed_at, TIMESTAMPTZ '2031-05-10 00:00:00+00') AS installed_at,
       coalesce(is_active, true) AS is_active, 'new' AS source
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY request_seq) AS k
  FROM ({_VALID_REQUESTS}) r
  WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
) WHERE k = 1
"""

REGISTRY_CONFLICTS_SQL = f"""
SELECT request_seq, sensor_id, changed FROM (
  SELECT r.request_seq, r.sensor_id, list_filter([
    CASE WHEN r.location IS NOT NULL AND r.location IS DISTINCT FROM s.location
         THEN 'location' END,
    CASE WHEN r.grid_zone IS NOT NULL AND r.grid_zone IS DISTINCT FROM s.grid_zone
         THEN 'grid_zone' END,
    CASE WHEN r.sensor_type IS NOT NULL AND r.sensor_type IS DISTINCT FROM s.sensor_type
         THEN 'sensor_type' END,
    CASE WHEN r.installed_at IS NOT NULL AND r.installed_at IS DISTINCT FROM s.installed_at
         THEN 'installed_at' END,
    CASE WHEN r.is_active IS NOT NULL AND r.is_active IS DISTINCT FROM s.is_active
         THEN 'is_active' END
  ], lambda x: x IS NOT NULL) AS changed
  FROM ({_VALID_REQUESTS}) r JOIN sensors s ON s.sensor_id = r.sensor_id
) WHERE len(changed) > 0
"""

CHECK_ALERT_CONSTRAINTS_SQL = """
WITH a AS (
  SELECT a.*, count(*) OVER (PARTITION BY alert_id) AS same_id,
         EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = a.sensor_id) AS known
  FROM alert_log a
)
SELECT alert_id, unnest(list_filter([
  CASE WHEN same_id > 1 THEN 'id_duplicate' END,
  CASE WHEN detected_at IS NULL OR sensor_id IS NULL OR metric IS NULL OR value IS NULL
         OR severity IS NULL OR resolved IS NULL THEN 'null_field' END,
  CASE WHEN length(sensor_id) > 20 THEN 'sensor_too_long' END,
  CASE WHEN length(metric) > 20 THEN 'metric_too_long' END,
  CASE WHEN severity IS NULL OR severity NOT IN ('warning', 'critical') THEN 'severity_invalid' END,
  CASE WHEN sensor_id IS NOT NULL AND NOT known THEN 'sensor_unknown' END
], lambda x: x IS NOT NULL)) AS reason
FROM a
"""

CHECK_KPI_CONSTRAINTS_SQL = """
WITH k AS (
  SELECT k.*, count(*) OVER (PARTITION BY bucket, sensor_id) AS same_key,
         EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = k.sensor_id) AS known
  FROM kpi_summary k
)
SELECT bucket, sensor_id, unnest(list_filter([
  CASE WHEN same_key > 1 THEN 'key_duplicate' END,
  CASE WHEN bucket IS NULL OR sensor_id IS NULL THEN 'key_null' END,
  CASE WHEN sensor_id IS NOT NULL AND NOT known THEN 'sensor_unknown' END,
  CASE WHEN epoch_us(bucket) % 3600000000 <> 0 THEN 'bucket_unaligned' END
], lambda x: x IS NOT NULL)) AS reason
FROM k
"""

ORPHAN_ROWS_SQL = """
SELECT 'sensor_readings' AS table_name, sensor_id, count(*) AS row_count FROM sensor_readings t
WHERE sensor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = t.sensor_id)
GROUP BY sensor_id
UNION ALL
SELECT 'alert_log', sensor_id, count(*) FROM alert_log t
WHERE sensor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = t.sensor_id)
GROUP BY sensor_id
UNION ALL
SELECT 'kpi_summary', sensor_id, count(*) FROM kpi_summary t
WHERE sensor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = t.sensor_id)
GROUP BY sensor_id
"""

APPLY_RETENTION_SQL = f"""
SELECT * FROM sensor_readings
WHERE {duck_hour('time')} + INTERVAL 1 HOUR > TIMESTAMPTZ '2031-05-10 00:00:00+00' - INTERVAL 36 HOUR
"""
