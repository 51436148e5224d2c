"""Ingest jobs: feed batches into the hour-chunked readings store, bulk loads, alert logging.

Every write goes to a partition keyed by the hour chunk and by the load
that wrote it, and uses dynamic partition overwrite: running the same load
again replaces its own files instead of appending them twice, and no other
load of the same hour is touched.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, day_start, hour_start, instant_micros, micros, ts_lit
from gridlens.operators.anomaly import (
    MOMENT_COLS,
    VISIBLE,
    baseline_moments,
    classify,
    detect_anomalies,
    reading_moments,
)
from gridlens.operators.numbering import numbered
from gridlens.operators.rollups import load_audit
from gridlens.operators.validation import accepted_batches, feed_reasons
from gridlens.sources import schemas as S
from gridlens.sources.store import PartitionedStore, layout_hourly, reading_store_schema, stage_rows

log = logging.getLogger(__name__)

#: Alert ids from here on belong to hours of arrival of the live feed.
ARRIVAL_IDS = 1 << 50

FEED_READING_COLS = ("batch_id", "record_seq", "time", "sensor_id", "voltage", "current",
                     "temperature", "power_factor", "frequency")


class LoadRejected(ValueError):
    """A load broke a constraint and wrote nothing."""


def load_id_for(df: DataFrame, label: str = "load") -> str:
    """A stable id for a load: a digest of its rows, whatever their order.

    A repeated run of the same load gets the same id, any other load a new one.
    """
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    total = df.agg(F.count(F.lit(1)), F.sum(row), F.bit_xor(F.xxhash64(F.lit(label), *df.columns))).first()
    digest = hashlib.sha1(repr([int(value or 0) for value in total]).encode()).hexdigest()[:16]
    return f"{label}-{digest}"


def with_file_load(feed: DataFrame) -> DataFrame:
    """Add ``load``, an id of the file each row comes from."""
    return feed.withColumn("load", F.concat(F.lit("feed-"), F.substring(F.sha2(F.input_file_name(), 256), 1, 16)))


def feed_store_schema():
    from pyspark.sql import types as T

    fields = [S.READING_FEED["batch_id"], S.READING_FEED["record_seq"]]
    fields += [S.SENSOR_READINGS[c] for c in FEED_READING_COLS[2:]]
    return reading_store_schema(T.StructType(fields))


def open_feed_store(spark: SparkSession, path: str) -> PartitionedStore:
    """The readings store fed from producers' batches, partitioned by (chunk, load)."""
    return PartitionedStore(spark, path, feed_store_schema(), "chunk", sub_partitions=("load",))


def open_reading_store(spark: SparkSession, path: str) -> PartitionedStore:
    """The stored readings, partitioned by hour chunk and load."""
    return PartitionedStore(spark, path, reading_store_schema(S.SENSOR_READINGS), "chunk",
                            sub_partitions=("load",))


@dataclass
class IngestResult:
    rows: DataFrame          # the appended rows, read back from the store
    submitted: DataFrame     # rows submitted per accepted batch


def ingest_feed_batches(feed: DataFrame, sensors: DataFrame, store: PartitionedStore,
                        load_id: str | None = None) -> IngestResult:
    """Validate each batch and append all its rows to the store, or reject it whole.

    A batch is rejected when any row has a violation; rows are never merged
    or deduplicated.  Without ``load_id``, rows are stored by the file they
    came in, so a feed folder that has grown adds only its new files' rows.  A batch
    that a new file spoils loses the rows it had stored.
    """
    labelled = feed.withColumn("load", F.lit(load_id)) if load_id else with_file_load(feed)
    accepted = stage_rows(accepted_batches(labelled, sensors, carry=["load"]).select(*FEED_READING_COLS, "load"))
    loads = {load for (load,) in labelled.select("load").distinct().collect()}
    store.replace_loads(layout_hourly(accepted), loads.__contains__, rebalance=False)
    written = store.read().where(F.col("load").isin(sorted(loads)))  # prunes partitions; a join would gather each load in one task
    submitted = written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_submitted"))
    return IngestResult(written.drop("load"), submitted)


def ingest_feed_quarantine(feed: DataFrame, sensors: DataFrame, store: PartitionedStore,
                           quarantine_path: str, load_id: str | None = None) -> DataFrame:
    """Record-by-record ingest: valid records are appended, invalid ones quarantined with reasons.

    Returns (batch_id, record_seq, accepted, reasons) per feed row.
    """
    feed = feed.withColumn("load", F.lit(load_id)) if load_id else with_file_load(feed)
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in S.READING_FEED.fieldNames()
                if c not in ("batch_id", "record_seq", "received_at")]
    staged = feed.select("*", *raw_cols)
    raw_names = [f"raw_{c}" for c in S.READING_FEED.fieldNames()
                 if c not in ("batch_id", "record_seq", "received_at")]
    checked = stage_rows(feed_reasons(staged, sensors, carry=[*raw_names, "load"]))
    good = checked.where(F.size("reasons") == 0)
    store.replace(layout_hourly(good.select(*FEED_READING_COLS, "load")), rebalance=False)
    bad = checked.where(F.size("reasons") > 0).select(
        "batch_id", "received_at", "record_seq",
        *(F.col(f"raw_{c}").alias(c) for c in ("time", "sensor_id", "voltage", "current",
                                               "temperature", "power_factor", "frequency")),
        "reasons", "load",
    )
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(quarantine_path))
    return checked.select(
        "batch_id", "record_seq", (F.size("reasons") == 0).alias("accepted"), "reasons"
    )


def reading_violations(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Stored-reading rows that break a constraint: null required field, long or unknown id."""
    ids = sensors.select(F.col("sensor_id").alias("_rid")).distinct()
    nulls = F.lit(False)
    for c in ("time", "sensor_id", "voltage", "current", "temperature"):
        nulls = nulls | F.col(c).isNull()
    flagged = readings.join(ids, readings["sensor_id"] == ids["_rid"], "left")
    return flagged.where(
        nulls | (F.length("sensor_id") > S.SENSOR_ID_MAX) | F.col("_rid").isNull()
    ).drop("_rid")


def with_alert_ids(alerts: DataFrame, log: DataFrame, load_id: str, existing: DataFrame | None = None) -> DataFrame:
    """Number a load's alerts within a range of ids that no other load has.

    The range follows the highest id in the log (and in ``existing``).  A load
    that is in the log keeps the range it has, so running it again gives the same
    ids.  Numbers come from two passes, counts per part and then offsets.
    """
    own = F.when(F.col("load") == load_id, F.col("alert_id"))
    first, top = log.where(F.col("alert_id") < ARRIVAL_IDS).agg(F.min(own), F.max("alert_id")).first()
    if first is None:
        known = existing.agg(F.max("alert_id")).first()[0] if existing is not None else None
        first = max(top or 0, known or 0) + 1
    numbers = numbered(stage_rows(alerts), ["reading_id", "metric", "time", "sensor_id", "value", "mean_1h"])
    return numbers.withColumn("alert_id", F.col("number") + F.lit(first)).drop("number", "total")


def log_rows(alerts_with_ids: DataFrame, detected_at_us: int) -> DataFrame:
    """Alert-log rows: id, detection time, the alert, and an open state."""
    return alerts_with_ids.select(
        "alert_id", ts_lit(detected_at_us).alias("detected_at"), "sensor_id", "metric",
        "value", "mean_1h", "stddev_1h", "severity", F.lit(False).alias("resolved"),
    )


def log_alerts(readings: DataFrame, existing_alerts: DataFrame, alert_store: PartitionedStore,
               load_time, load_id: str | None = None) -> DataFrame:
    """Detect anomalies over the readings and append them to the alert log.

    New ids are above every existing id and the same on every run over the
    same input; existing alerts are left unchanged.  Returns the appended rows.
    """
    detected_us = instant_micros(load_time)
    load_id = load_id or f"{load_id_for(readings, 'detect')}-{detected_us}"
    fresh = log_rows(with_alert_ids(detect_anomalies(readings), alert_store.read(), load_id, existing_alerts), detected_us)
    append_alerts(alert_store, fresh, load_id)
    return alert_store.read().where(F.col("load") == load_id).drop("load", "bucket")


def open_alert_store(spark: SparkSession, path: str) -> PartitionedStore:
    """The alert log, partitioned by the hour of detection and the load that wrote it."""
    from pyspark.sql import types as T

    schema = T.StructType(list(S.ALERT_LOG.fields) + [T.StructField("bucket", T.TimestampType())])
    return PartitionedStore(spark, path, schema, "bucket", sub_partitions=("load",))


def append_alerts(store: PartitionedStore, alerts: DataFrame, load_id: str) -> None:
    """Write a load's alerts into the log; a re-run of the load replaces its own rows."""
    store.replace(alerts.withColumn("bucket", hour_start("detected_at"))
                  .withColumn("load", F.lit(load_id)))


def bulk_load_readings(readings: DataFrame, sensors: DataFrame, store: PartitionedStore,
                       alert_store: PartitionedStore, load_time,
                       load_id: str | None = None) -> DataFrame:
    """Load readings in one insert: check, store by hour, score as one statement sees them, log alerts.

    Any violation fails the whole load before anything is written.  The
    load is scored with the open-ended baseline (later rows of the same
    insert are visible).  Returns the load audit per meter.  Loading the same
    rows again replaces them; any other load is added beside them.
    """
    bad = reading_violations(readings, sensors).limit(1).count()
    if bad:
        raise LoadRejected("bulk load rejected: a reading breaks a stored-reading constraint")
    load_id = load_id or load_id_for(readings, "bulk")
    store.replace(layout_hourly(readings).withColumn("load", F.lit(load_id)), rebalance=False)
    loaded = store.read().where(F.col("load") == load_id).drop("load")
    alerts = detect_anomalies(loaded.drop("chunk"), baseline=VISIBLE)
    append_alerts(alert_store, log_rows(with_alert_ids(alerts, alert_store.read(), load_id), instant_micros(load_time)), load_id)
    return load_audit(loaded)


def backfill_by_day(readings: DataFrame, sensors: DataFrame, store: PartitionedStore,
                    alert_store: PartitionedStore, load_time) -> DataFrame:
    """Load a history as one insert per UTC day, oldest first, scoring each day as it is loaded.

    A day with a row that breaks a constraint is rejected whole; later days still
    load.  A reading is scored against everything stored so far that is later than
    an hour before it, its own day included.  Loading a day again replaces it.
    Returns day, rows_submitted, rows_stored (after that day) and alerts_logged.
    """
    day = day_start("time")
    broken = {us for (us,) in reading_violations(readings, sensors).select(F.unix_micros(day)).distinct().collect()}
    days = sorted(us for (us,) in readings.where("time is not null").select(F.unix_micros(day)).distinct().collect())
    for start in days:
        if start in broken:
            continue
        load = f"day-{start // MICROS_PER_DAY}"
        rows = readings.where((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(start + MICROS_PER_DAY)))
        store.replace(layout_hourly(rows).withColumn("load", F.lit(load)), rebalance=False)
        # all that is stored later than this lies in the day or the hour before it
        seen = store.read().where((F.col("chunk") >= ts_lit(start - MICROS_PER_HOUR)) & (F.col("chunk") < ts_lit(start + MICROS_PER_DAY)))
        alerts = detect_anomalies(seen.drop("chunk", "load"), baseline=VISIBLE).where(F.col("time") >= ts_lit(start))
        append_alerts(alert_store, log_rows(with_alert_ids(alerts, alert_store.read(), load), instant_micros(load_time)), load)
    loads = readings.sparkSession.createDataFrame([(us, f"day-{us // MICROS_PER_DAY}") for us in days], "us long, load string")
    stored = store.read().groupBy("load").agg(F.count(F.lit(1)).alias("rows_submitted"))
    logged = alert_store.read().groupBy("load").agg(F.count(F.lit(1)).alias("alerts_logged"))
    found = loads.join(stored, "load", "left").join(logged, "load", "left").fillna(0)
    so_far = Window.orderBy("us").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return found.select(
        F.timestamp_micros("us").alias("day"), "rows_submitted", F.sum("rows_submitted").over(so_far).alias("rows_stored"), "alerts_logged"
    )


FEED_ID_COLS = ("batch_id", "record_seq", "sensor_id", "time")


def score_deliveries(rows: DataFrame, history: DataFrame, keys: tuple[str, ...] = ("batch_id",),
                     lookback: str = "1 hour", delivered: DataFrame | None = None) -> DataFrame:
    """Score delivered rows as the next insert after ``history``.

    Each delivery (rows sharing ``keys``) is scored on its own: the baseline
    of a row is every history reading of its meter with ``time > t - 1h``,
    plus the rows of its own delivery in that range (``delivered``, where
    ``rows`` lacks repeated ones).  Returns the scored
    rows with baseline moments, ready for ``classify``.
    """
    points = rows.select("sensor_id", micros("time").alias("us")).distinct()
    hist_part = baseline_moments(reading_moments(history), ("sensor_id",), lookback, VISIBLE,
                                 points=points)
    own = reading_moments(rows if delivered is None else delivered, keys=(*keys, "sensor_id"))
    own_part = baseline_moments(own, (*keys, "sensor_id"), lookback, VISIBLE)
    with_us = rows.withColumn("us", micros("time"))
    j = with_us.join(own_part, [*keys, "sensor_id", "us"]).join(
        hist_part.select("sensor_id", "us", *(F.col(c).alias(f"h_{c}") for c in MOMENT_COLS)),
        ["sensor_id", "us"], "left",
    )
    for c in MOMENT_COLS:
        j = j.withColumn(c, F.col(c) + F.coalesce(F.col(f"h_{c}"), F.lit(0).cast(
            "decimal(38,0)" if c.startswith("q_") else "long")))
    return j.drop(*(f"h_{c}" for c in MOMENT_COLS), "us")


def score_feed_batches(feed: DataFrame, sensors: DataFrame, history: DataFrame) -> DataFrame:
    """Alerts of every accepted feed batch, each scored as the next insert after ``history``.

    A batch is all feed rows with its id, so every repeated row counts in the
    baseline.  Equal records are scored once and their alerts repeated.
    """
    accepted = accepted_batches(feed, sensors)
    distinct = accepted.groupBy(*FEED_READING_COLS).agg(F.count(F.lit(1)).alias("_deliveries"))
    scored = score_deliveries(distinct, history, delivered=accepted)
    alerts = classify(scored, (*FEED_ID_COLS, "_deliveries"))
    return alerts.select(
        F.explode(F.sequence(F.lit(1), F.col("_deliveries"))).alias("_k"),
        "batch_id", "record_seq", "sensor_id", "time", "metric", "value", "mean_1h",
        "stddev_1h", "severity",
    ).drop("_k")



# Reference SQL (DuckDB): every accepted record scored against all stored
# readings plus all rows of its batch, by inequality joins rather than block windows.
def _score_feed_sql() -> str:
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
    ctes = f"""{FEED_REASONS_SQL.strip()[len("WITH "):]},
acc AS (SELECT * FROM v WHERE batch_id NOT IN (SELECT batch_id FROM v WHERE len(reasons) > 0)),
d AS (
  SELECT batch_id, record_seq, time, sensor_id, voltage, current, temperature,
         count(*) AS deliveries
  FROM acc GROUP BY ALL
),
p AS (SELECT d.*, epoch_us(time) AS us, {SQL_UNSCALED} FROM d),
r AS (SELECT batch_id, sensor_id, epoch_us(time) AS us, {SQL_UNSCALED} FROM acc),
h AS (SELECT sensor_id, epoch_us(time) AS us, {SQL_UNSCALED} FROM sensor_readings),
hb AS (
  SELECT p.batch_id, p.record_seq, {sums.format(t="h")}
  FROM p JOIN h ON h.sensor_id = p.sensor_id AND h.us > p.us - 3600000000
  GROUP BY 1, 2
),
ob AS (
  SELECT p.batch_id, p.record_seq, {sums.format(t="o")}
  FROM p JOIN r AS o ON o.batch_id = p.batch_id AND o.sensor_id = p.sensor_id
                    AND o.us > p.us - 3600000000
  GROUP BY 1, 2
),
w AS (
  SELECT p.*, {total}
  FROM p LEFT JOIN hb USING (batch_id, record_seq) JOIN ob USING (batch_id, record_seq)
)"""
    ids = "batch_id, record_seq, sensor_id, time, deliveries"
    inner = classified_sql(ctes, ids)
    return f"""
SELECT batch_id, record_seq, sensor_id, time, metric, value, mean_1h, stddev_1h, severity
FROM (SELECT *, unnest(range(deliveries)) AS copy FROM ({inner}))
"""


SCORE_FEED_BATCHES_SQL = _score_feed_sql()


# Reference SQL (DuckDB): each reading against all readings of its meter up to the
# end of its day, by an inequality join.
def _backfill_sql() -> str:
    from gridlens.functions.sqltext import duck_day
    from gridlens.operators.anomaly import SQL_UNSCALED, classified_sql

    sums = ", ".join(
        f"count(b.x{a}) AS n{a}, sum(b.x{a}) AS s{a}, sum(CAST(b.x{a} AS HUGEINT) * b.x{a}) AS q{a}" for a in "vct"
    )
    ctes = f"""checked AS (
  SELECT *, {duck_day("time")} AS day,
         voltage IS NULL OR current IS NULL OR temperature IS NULL OR sensor_id IS NULL OR length(sensor_id) > 20
         OR sensor_id NOT IN (SELECT sensor_id FROM sensors) AS bad
  FROM sensor_readings WHERE time IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER () AS id, epoch_us(time) AS us, {SQL_UNSCALED}
  FROM checked WHERE day NOT IN (SELECT day FROM checked WHERE bad)
),
m AS (
  SELECT a.id, {sums} FROM r a JOIN r b ON b.sensor_id = a.sensor_id AND b.us > a.us - 3600000000 AND b.day <= a.day GROUP BY 1
),
w AS (SELECT * FROM r JOIN m USING (id))"""
    return f"""
WITH days AS (
  SELECT {duck_day("time")} AS day, count(*) AS n,
         bool_or(voltage IS NULL OR current IS NULL OR temperature IS NULL OR sensor_id IS NULL OR length(sensor_id) > 20
                 OR sensor_id NOT IN (SELECT sensor_id FROM sensors)) AS bad
  FROM sensor_readings WHERE time IS NOT NULL GROUP BY 1
),
found AS (SELECT day, count(*) AS alerts FROM ({classified_sql(ctes, "day")}) GROUP BY 1)
SELECT day, CASE WHEN bad THEN 0 ELSE n END AS rows_submitted,
       CAST(sum(CASE WHEN bad THEN 0 ELSE n END) OVER (ORDER BY day) AS BIGINT) AS rows_stored,
       coalesce(alerts, 0) AS alerts_logged
FROM days LEFT JOIN found USING (day)
"""


BACKFILL_BY_DAY_SQL = _backfill_sql()
