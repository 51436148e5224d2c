"""Energy and supply quality of meters, and the load to expect of a grid zone.

Readings are irregular and may repeat, so they first become one row per meter
and instant.  Orderings are split by meter and UTC day: a busy meter's history is
spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numeric import unscaled
from gridlens.functions.sqltext import duck_bucket, duck_day
from gridlens.functions.time import MICROS_PER_HOUR, floor_micros, instant_micros, interval_micros, micros

MICROS_PER_DAY = 24 * MICROS_PER_HOUR

SUPPLY_EVENTS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("day", T.TimestampType()),
])


def meter_energy_daily(readings: DataFrame, hold: str = "15 minutes") -> DataFrame:
    """Energy (kWh) of each meter and UTC day, and the hours that its readings cover.

    The mean power at an instant holds until the meter's next one, for ``hold`` (at
    most a day) at the longest.  What reaches past midnight counts for the next day.  Without a
    power factor, the meter's mean of that day stands in, or 1 if it has none.
    """
    width = interval_micros(hold)
    apparent = F.col("voltage") * F.col("current")
    known = F.col("power_factor").isNotNull()
    day = floor_micros(F.col("us"), MICROS_PER_DAY)
    instants = readings.groupBy("sensor_id", micros("time").alias("us")).agg(
        F.sum(apparent * F.col("power_factor")).alias("active"),
        F.sum(F.when(~known, apparent)).alias("unrated"),
        F.sum("power_factor").alias("factors"), F.count("power_factor").alias("rated"),
        F.count(F.lit(1)).alias("n"),
    )
    # the first instants of a day also end what the day before left open
    early = F.col("us") - day < width
    placed = instants.withColumn("block", F.explode(F.when(early, F.array(day, day - MICROS_PER_DAY)).otherwise(F.array(day))))
    whole = Window.partitionBy("sensor_id", "block")
    own = F.col("block") == day
    total = lambda name: F.sum(F.when(own, F.col(name))).over(whole).cast("double")
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    held = placed.select(
        "sensor_id", "us", own.alias("own"),
        ((number("active") + number("unrated") * F.coalesce(total("factors") / F.nullif(total("rated"), F.lit(0.0)), F.lit(1.0)))
         / F.col("n") / 1000).alias("kw"),
        F.least(F.lead("us").over(whole.orderBy("us")), F.col("us") + width).alias("until"),
    ).where("own")
    midnight = day + MICROS_PER_DAY
    parts = F.array(
        F.struct(day.alias("day"), (F.least("until", midnight) - F.col("us")).alias("length")),
        F.struct(midnight.alias("day"), (F.col("until") - midnight).alias("length")),
    )
    return (
        held.select("sensor_id", "kw", F.inline(parts))
        .where("length > 0")
        .groupBy("day", "sensor_id")
        .agg((F.sum(F.col("kw") * F.col("length")) / MICROS_PER_HOUR).alias("energy_kwh"),
             (F.sum("length") / MICROS_PER_HOUR).alias("covered_hours"))
        .withColumn("day", F.timestamp_micros("day"))
    )


def _kind(total: Column, n: Column, nominal: Column) -> Column:
    """What the mean voltage ``total / n`` is against the nominal one, in whole numbers."""
    share = lambda percent: nominal * n * percent
    return F.when(nominal <= 0, "normal").when(total * 100 < share(5), "interruption").when(
        total * 100 < share(90), "dip").when(total * 100 > share(110), "swell").otherwise("normal")


def supply_events(readings: DataFrame) -> DataFrame:
    """Interruptions, dips and swells of each meter: longest runs of readings outside its normal voltage.

    Nominal is the lower median of a meter's voltages.  An event ends at the first
    reading after it, or with the meter's last reading.

    Each day of a meter first shrinks to the instants where the kind changes; only
    these, and the last instant of the meter, meet in an order over all its days.
    """
    volts = readings.select("sensor_id", micros("time").alias("us"), unscaled("voltage", 3).alias("mv"))
    nominal = volts.groupBy("sensor_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY mv)").cast("long").alias("nominal"))
    day = floor_micros(F.col("us"), MICROS_PER_DAY)
    kinds = (
        volts.groupBy("sensor_id", "us").agg(F.sum("mv").alias("total"), F.count(F.lit(1)).alias("n"))
        .join(nominal, "sensor_id")
        .select("sensor_id", "us", day.alias("day"), _kind(F.col("total"), F.col("n"), F.col("nominal")).alias("kind"))
    )
    within = Window.partitionBy("sensor_id", "day").orderBy("us")
    turns = kinds.select(
        "*", F.lag("kind").over(within).alias("before"), F.lead("us").over(within).isNull().alias("closes"),
    ).where("closes OR before IS NULL OR kind <> before")
    along = Window.partitionBy("sensor_id").orderBy("us")
    last = F.lead("us").over(along).isNull()
    starts = turns.withColumn("before", F.lag("kind").over(along)).withColumn("last", last).where(
        "last OR before IS NULL OR kind <> before")
    begins = F.col("before").isNull() | (F.col("kind") != F.col("before"))
    return (
        starts.withColumn("until", F.coalesce(F.lead("us").over(along), F.col("us")))
        .where(begins & (F.col("kind") != "normal"))
        .select("sensor_id", "kind", F.timestamp_micros("us").alias("started_at"),
                F.timestamp_micros("until").alias("ended_at"), F.timestamp_micros("day").alias("day"))
    )


def zone_supply_quality(readings: DataFrame, sensors: DataFrame, events: DataFrame) -> DataFrame:
    """Reporting meters, events and reliability indices per UTC day and grid zone.

    ``saifi`` is the number of interruptions and ``saidi_minutes`` their total
    length, both per reporting meter.  An event counts for the day it starts on.
    """
    count = lambda kind: F.count(F.when(F.col("kind") == kind, True))
    length = F.when(F.col("kind") == "interruption", micros("ended_at") - micros("started_at"))
    per_meter = events.groupBy("sensor_id", "day").agg(
        count("interruption").alias("interruptions"), count("dip").alias("dips"), count("swell").alias("swells"),
        F.sum(length).alias("out"),
    )
    reporting = readings.select("sensor_id", F.timestamp_micros(floor_micros(micros("time"), MICROS_PER_DAY)).alias("day")).distinct()
    sums = (
        reporting.join(per_meter, ["sensor_id", "day"], "left")
        .na.fill(0, ["interruptions", "dips", "swells", "out"])
        .join(sensors.select("sensor_id", "grid_zone"), "sensor_id")
        .groupBy("day", "grid_zone")
        .agg(F.count(F.lit(1)).alias("meters"),
             *(F.sum(name).alias(name) for name in ("interruptions", "dips", "swells", "out")))
    )
    return sums.select("day", "grid_zone", "meters", "interruptions", "dips", "swells",
                       (F.col("interruptions") / F.col("meters")).alias("saifi"),
                       (F.col("out") / 60_000_000 / F.col("meters")).alias("saidi_minutes"))


def zone_load_forecast(load: DataFrame, day, step: str = "15 minutes", around: str = "1 hour") -> DataFrame:
    """Forecast the load of each zone and slot of ``day``, next to what came and the day before.

    ``load`` is a zone load profile (slot, grid_zone, load_kva) of that day and those
    before it.  The forecast is the mean of all earlier days' loads within ``around``
    of the same time of day, so that one day's chance swings don't carry over.  Only
    slots before ``day`` enter it.
    """
    start, width = instant_micros(day), interval_micros(step)
    us = micros("slot")
    slots = load.select("grid_zone", "load_kva", us.alias("us"), F.pmod(us - F.lit(start), F.lit(MICROS_PER_DAY)).alias("of_day"))
    near = interval_micros(around) // width
    shifts = F.sequence(F.lit(-near).cast("long"), F.lit(near).cast("long"))
    expected = (
        slots.where(F.col("us") < start)
        .withColumn("shift", F.explode(shifts))
        .groupBy("grid_zone", F.pmod(F.col("of_day") + F.col("shift") * width, F.lit(MICROS_PER_DAY)).alias("of_day"))
        .agg(F.avg("load_kva").alias("forecast_kva"))
    )
    previous = slots.where((F.col("us") < start) & (F.col("us") >= start - MICROS_PER_DAY)).select(
        "grid_zone", "of_day", F.col("load_kva").alias("previous_kva"))
    return (
        slots.where((F.col("us") >= start) & (F.col("us") < start + MICROS_PER_DAY))
        .join(expected, ["grid_zone", "of_day"])
        .join(previous, ["grid_zone", "of_day"])
        .select(F.timestamp_micros("us").alias("slot"), "grid_zone", "forecast_kva",
                F.col("load_kva").alias("actual_kva"), "previous_kva")
    )


#: Energy per meter and day, from one ordered list of instants per meter.
METER_ENERGY_DAILY_SQL = f"""
WITH factor AS (
  SELECT sensor_id, {duck_day("time")} AS day, avg(CAST(power_factor AS DOUBLE)) AS pf FROM sensor_readings GROUP BY 1, 2
),
power AS (
  SELECT r.sensor_id, epoch_us(r.time) AS us,
         avg(CAST(voltage AS DOUBLE) * current * coalesce(power_factor, pf, 1) / 1000) AS kw
  FROM sensor_readings r JOIN factor f ON f.sensor_id = r.sensor_id AND f.day = {duck_day("r.time")}
  GROUP BY 1, 2
),
held AS (
  SELECT *, least(coalesce(lead(us) OVER (PARTITION BY sensor_id ORDER BY us), us + 900000000), us + 900000000) AS until,
         (us // {MICROS_PER_DAY} + 1) * {MICROS_PER_DAY} AS midnight
  FROM power
),
parts AS (
  SELECT sensor_id, us AS since, kw, least(until, midnight) - us AS length FROM held
  UNION ALL SELECT sensor_id, midnight, kw, until - midnight FROM held WHERE until > midnight
)
SELECT {duck_bucket("make_timestamp(since)", MICROS_PER_DAY)} AS day, sensor_id,
       sum(kw * length) / 3600000000 AS energy_kwh, sum(length) / 3600000000 AS covered_hours
FROM parts GROUP BY 1, 2
"""

#: Supply quality per day and zone; runs are numbered by counting the changes before them.
ZONE_SUPPLY_QUALITY_SQL = f"""
WITH nominal AS (SELECT sensor_id, quantile_disc(voltage, 0.5) AS nominal FROM sensor_readings GROUP BY 1),
instants AS (
  SELECT sensor_id, epoch_us(time) AS us, CAST(sum(voltage) AS DECIMAL(18,3)) AS total, count(*) AS n FROM sensor_readings GROUP BY 1, 2
),
kinds AS (
  SELECT sensor_id, us, CASE WHEN nominal <= 0 THEN 'normal' WHEN total * 100 < nominal * n * 5 THEN 'interruption'
    WHEN total * 100 < nominal * n * 90 THEN 'dip' WHEN total * 100 > nominal * n * 110 THEN 'swell' ELSE 'normal' END AS kind,
    lead(us, 1, us) OVER (PARTITION BY sensor_id ORDER BY us) AS following
  FROM instants JOIN nominal USING (sensor_id)
),
changes AS (
  SELECT *, CASE WHEN kind = lag(kind) OVER (PARTITION BY sensor_id ORDER BY us) THEN 0 ELSE 1 END AS change FROM kinds
),
runs AS (SELECT *, sum(change) OVER (PARTITION BY sensor_id ORDER BY us) AS run FROM changes),
events AS (
  SELECT sensor_id, kind, min(us) // {MICROS_PER_DAY} AS day, max(following) - min(us) AS length
  FROM runs WHERE kind <> 'normal' GROUP BY sensor_id, kind, run
),
reporting AS (
  SELECT grid_zone, epoch_us(time) // {MICROS_PER_DAY} AS day, count(DISTINCT sensor_id) AS meters
  FROM sensor_readings JOIN sensors USING (sensor_id) GROUP BY 1, 2
),
counted AS (
  SELECT grid_zone, day, count(*) FILTER (kind = 'interruption') AS interruptions, count(*) FILTER (kind = 'dip') AS dips,
         count(*) FILTER (kind = 'swell') AS swells, coalesce(sum(length) FILTER (kind = 'interruption'), 0) AS out
  FROM events JOIN sensors USING (sensor_id) GROUP BY 1, 2
)
SELECT to_timestamp(CAST(day * 86400 AS DOUBLE)) AS day, grid_zone, meters, coalesce(interruptions, 0) AS interruptions,
       coalesce(dips, 0) AS dips, coalesce(swells, 0) AS swells, coalesce(interruptions, 0) / meters AS saifi,
       coalesce(out, 0) / 60000000 / meters AS saidi_minutes
FROM reporting LEFT JOIN counted USING (grid_zone, day)
"""
