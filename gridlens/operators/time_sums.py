"""Baselines from stored sums over a binary tree of hours.

An open-ended baseline sums everything after an instant, so scoring one new
reading against years of history would read all of it.  Here history is kept as
sums per meter and block, with blocks of 1, 2, 4, ... hours.  What follows an hour
is the union of at most one block of each width, the right-hand siblings on the way
up the tree, so a baseline costs a few stored rows plus the readings of one hour.
Only right-hand blocks are ever asked for, so only those are stored.

The same tree over delivery numbers, with left-hand siblings, answers which
readings had arrived before: ``moments_in_order``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.time import MICROS_PER_HOUR, micros
from gridlens.operators.anomaly import MOMENT_COLS, _zero, block_of, reading_moments, summed_moments

#: 2^24 hours, from the year 1013 to 2927.
LEVELS = 24
#: A meter can have up to 2^36 deliveries in one run.
DELIVERY_LEVELS = 36
FIRST_HOUR = -(1 << (LEVELS - 1))


def hour_index(us: Column) -> Column:
    """Number of the hour that holds an instant, counted from the first one in the tree."""
    return block_of(us, MICROS_PER_HOUR) - F.lit(FIRST_HOUR).cast("long")


def _at_levels(place: Column, block: Callable[[Column, int], Column], levels: int = LEVELS) -> Column:
    """Structs (level, block) for the levels at which ``block(place >> level, level)`` isn't null."""
    every = (F.struct(F.lit(k).alias("level"), block(F.shiftright(place, k), k).alias("block")) for k in range(levels))
    return F.filter(F.array(*every), lambda one: one["block"].isNotNull())


def _odd(number: Column) -> Column:
    return number.bitwiseAND(F.lit(1).cast("long")) == 1


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in MOMENT_COLS))


def block_sums(readings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Moments per ``keys``, meter and tree block: keys, sensor_id, level, block and the moment columns."""
    own = [*keys, "sensor_id"]
    # by hour at once, so that tasks send sums of hours and not of instants
    hourly = summed_moments(readings.withColumn("hour", hour_index(micros("time"))), [*own, "hour"])
    blocks = _at_levels(F.col("hour"), lambda block, _: F.when(_odd(block), block))
    placed = hourly.select(*own, *MOMENT_COLS, F.explode(blocks).alias("at")).select(*own, "at.level", "at.block", *MOMENT_COLS)
    return _summed(placed, [*own, "level", "block"])


def _after_edge(moments: DataFrame, points: DataFrame, keys: list[str], ids: list[str]) -> DataFrame:
    """For each point (keys, ids, edge) the sum of the moments with equal keys and a later instant than its edge."""
    kinds = dict(points.dtypes)
    rows = moments.select(
        *keys, *(F.lit(None).cast(kinds[c]).alias(c) for c in ids), F.col("us").alias("edge"), F.lit(0).alias("asks"), *MOMENT_COLS
    ).unionByName(points.select(*keys, *ids, "edge", F.lit(1).alias("asks"), *(_zero(c).alias(c) for c in MOMENT_COLS)))
    # latest first; a point comes before readings of the instant of its edge, which don't count
    so_far = Window.partitionBy(*keys).orderBy(F.desc("edge"), F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(c).over(so_far).cast(moments.schema[c].dataType).alias(c) for c in MOMENT_COLS]
    return rows.select(*keys, *ids, "asks", *sums).where("asks = 1").drop("asks")


def edges(points: DataFrame, lookback: int) -> DataFrame:
    """Distinct (sensor_id, us) with the ``edge`` their baseline starts after, and that edge's ``hour``."""
    edge = F.col("us") - F.lit(lookback).cast("long")
    return points.select("sensor_id", "us").distinct().withColumn("edge", edge).withColumn("hour", hour_index(F.col("edge")))


def moments_since(points: DataFrame, sums: DataFrame, readings: DataFrame) -> DataFrame:
    """Moments of all known readings later than each point's edge: sensor_id, us and the moment columns.

    ``points`` comes from ``edges``, ``sums`` from ``block_sums``.  ``readings``
    needs to hold only the hours in which edges lie.
    """
    hours = points.select("sensor_id", "hour").distinct()
    after = _at_levels(F.col("hour"), lambda block, _: F.when(~_odd(block), block + 1))
    asked = hours.select("sensor_id", "hour", F.explode(after).alias("at")).select("sensor_id", "hour", "at.level", "at.block")
    later = _summed(asked.join(sums, ["sensor_id", "level", "block"]), ["sensor_id", "hour"])
    near = readings.withColumn("hour", hour_index(micros("time"))).join(hours, ["sensor_id", "hour"], "left_semi")
    within = reading_moments(near, ["sensor_id", "hour"])
    both = _after_edge(within, points, ["sensor_id", "hour"], ["us"]).join(
        later.select("sensor_id", "hour", *(F.col(c).alias(f"later_{c}") for c in MOMENT_COLS)), ["sensor_id", "hour"], "left"
    )
    return both.select("sensor_id", "us", *((F.col(c) + F.coalesce(f"later_{c}", _zero(c))).alias(c) for c in MOMENT_COLS))


def moments_in_order(rows: DataFrame, order: tuple[str, ...], lookback: int) -> DataFrame:
    """Moments of what had arrived up to each row's own delivery and is later than ``time - lookback``.

    ``order`` names the columns that put deliveries in order; rows that agree in
    them arrive together.  Returns sensor_id, the order columns, us and the moments.
    Work grows with the rows times the logarithm of a meter's deliveries.
    """
    by_meter = Window.partitionBy("sensor_id")
    deliveries = rows.select("sensor_id", *order).distinct().select(
        "sensor_id",
        *order,
        F.row_number().over(by_meter.orderBy(*order)).cast("long").alias("upto"),
        F.count(F.lit(1)).over(by_meter).alias("deliveries"),
    )
    moments = reading_moments(rows.join(deliveries, ["sensor_id", *order]), ["sensor_id", *order, "upto", "deliveries"])
    # a block of 2^level deliveries is of use only if there are that many
    fits = lambda level: F.col("deliveries") >= (1 << level)
    given = _at_levels(F.col("upto") - 1, lambda block, level: F.when(~_odd(block) & fits(level), block), DELIVERY_LEVELS)
    asked = _at_levels(F.col("upto"), lambda block, _: F.when(_odd(block), block - 1), DELIVERY_LEVELS)
    given = moments.select("sensor_id", "us", *MOMENT_COLS, F.explode(given).alias("at"))
    asked = moments.select("sensor_id", "us", "upto", (F.col("us") - F.lit(lookback).cast("long")).alias("edge"), F.explode(asked).alias("at"))
    keys, point = ["sensor_id", "level", "block"], ["sensor_id", "upto", "us"]
    parts = _after_edge(given.select("*", "at.*").drop("at"), asked.select("*", "at.*").drop("at"), keys, ["upto", "us"])
    return _summed(parts, point).join(deliveries.drop("deliveries"), ["sensor_id", "upto"]).select("sensor_id", *order, "us", *MOMENT_COLS)
