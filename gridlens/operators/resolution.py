"""Which open alerts can be closed: their meter reports again and raises no more alerts of the kind.

Whether something follows an instant within a quiet time is answered from the least
and greatest instant per block of that width.  What follows lies in the alert's own
block or in the next one, so no alert is ever compared with single readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.time import instant_micros, interval_micros, micros
from gridlens.operators.anomaly import block_of


def with_follower(rows: DataFrame, events: DataFrame, keys: list[str], width: int, name: str) -> DataFrame:
    """Add ``name``: whether ``events`` (keys, at) has one in ``(at, at + width]`` of a row with equal keys."""
    spans = events.groupBy(*keys, block_of(F.col("at"), width).alias("block")).agg(F.min("at").alias("least"), F.max("at").alias("most"))
    here = spans.select(*keys, "block", "most")
    ahead = spans.select(*keys, (F.col("block") - 1).alias("block"), "least")
    found = rows.withColumn("block", block_of(F.col("at"), width)).join(here, [*keys, "block"], "left").join(ahead, [*keys, "block"], "left")
    follows = F.coalesce(F.col("most") > F.col("at"), F.lit(False)) | F.coalesce(F.col("least") <= F.col("at") + F.lit(width), F.lit(False))
    return found.withColumn(name, follows).drop("block", "most", "least")


def mark_resolved(alerts: DataFrame, readings: DataFrame, as_of, quiet: str = "60 minutes") -> DataFrame:
    """Close alerts after a quiet time, and add ``just_resolved`` where this run did so.

    An open alert closes once its quiet time has passed with a reading of its
    meter in it and no further alert of the same meter and metric.  Alerts of one
    instant don't keep each other open.  All rows and other columns stay.
    """
    width = interval_micros(quiet)
    rows = alerts.withColumn("at", micros("detected_at"))
    rows = with_follower(rows, readings.select("sensor_id", micros("time").alias("at")), ["sensor_id"], width, "reports")
    rows = with_follower(rows, alerts.select("sensor_id", "metric", micros("detected_at").alias("at")), ["sensor_id", "metric"], width, "again")
    over = F.col("at") + F.lit(width) <= F.lit(instant_micros(as_of))
    closes: Column = F.coalesce(~F.col("resolved") & over & F.col("reports") & ~F.col("again"), F.lit(False))
    marked = rows.withColumn("just_resolved", closes).withColumn("resolved", F.col("resolved") | F.col("just_resolved"))
    return marked.select(*alerts.columns, "just_resolved")


# Reference SQL (DuckDB), with one look at the readings and alerts for each alert.
RESOLVED_ALERTS_SQL = """
SELECT * REPLACE (resolved OR just_resolved AS resolved) FROM (
  SELECT a.*, coalesce(NOT resolved AND detected_at + INTERVAL 60 MINUTE <= TIMESTAMPTZ '2031-05-10 00:00:00+00'
    AND EXISTS (SELECT 1 FROM sensor_readings r WHERE r.sensor_id = a.sensor_id
                AND r.time > a.detected_at AND r.time <= a.detected_at + INTERVAL 60 MINUTE)
    AND NOT EXISTS (SELECT 1 FROM alert_log b WHERE b.sensor_id = a.sensor_id AND b.metric = a.metric
                    AND b.detected_at > a.detected_at AND b.detected_at <= a.detected_at + INTERVAL 60 MINUTE), FALSE) AS just_resolved
  FROM alert_log a
)"""
