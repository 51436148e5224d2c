"""One-hour baselines and sigma-based anomaly detection.

A reading is judged against its meter's readings of the past hour: the
mean and sample standard deviation of voltage, current and temperature over
``(t - 1 hour, t]`` (the trailing baseline, what in-order live ingest sees),
or over every reading with ``time > t - 1 hour`` (the open-ended baseline
that a single bulk insert sees, since later rows of the same statement are
already visible).  A reading whose value deviates by more than 3 sample
deviations is critical, by more than 2 a warning.  A null or zero voltage
deviation silences all three metrics (the voltage gate).

How it runs
-----------
1. Each reading is sent once to its (meter, block), a block being several
   look-backs long.  Readings of a block's last look-back are also sent to the
   next block, so every window lies inside one block.  A busy meter is split by
   time instead of landing in a single task.
2. Within a block, ``(t - 1h, t]`` is the difference of two running sums, so the
   cost is linear (no sliding re-aggregation).  Values are summed exactly, as
   whole numbers of their last decimal place.
3. For the open-ended baseline, the sums of later blocks come from a small
   per-(meter, block) table.
4. Thresholds are decided on whole numbers (see ``functions.numeric``), so
   values that sit exactly on 2 or 3 sigmas are classified as exact
   decimal arithmetic would.

Where the instants to score differ from the readings that count, as for feed
batches, ``baseline_moments`` windows sums per (meter, microsecond) instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.numeric import (
    METRICS,
    WIDE,
    mean_at,
    mean_double,
    may_exceed,
    positive_spread,
    sample_sd,
    sample_sd_at,
    severity,
    unscaled,
    wide,
)
from gridlens.functions.time import MICROS_PER_HOUR, interval_micros, micros

TRAILING = "trailing"
VISIBLE = "visible"

METRIC_NAMES = tuple(m for m, _ in METRICS)
MOMENT_COLS = ("n",) + tuple(f"{p}_{m}" for m in METRIC_NAMES for p in ("n", "s", "q"))


def block_of(us: Column, width: int) -> Column:
    """Index of the ``width``-wide block holding epoch microseconds ``us`` (exact floor)."""
    w = F.lit(width).cast("long")
    return ((us - F.pmod(us, w)) / w).cast("long")


def _zero(col: str) -> Column:
    return F.lit(0).cast("long") if not col.startswith("q_") else F.lit(0).cast(WIDE)


def summed_moments(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact moments per key.

    Columns: keys, n (rows), and per metric n_m (non-null values),
    s_m (sum of unscaled values), q_m (sum of their squares, 38 digits).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for m, scale in METRICS:
        x = unscaled(m, scale)
        xx = x.cast("decimal(18,0)") * x.cast("decimal(18,0)")
        aggs += [
            F.count(F.col(m)).alias(f"n_{m}"),
            F.sum(x).alias(f"s_{m}"),
            F.sum(xx).cast(WIDE).alias(f"q_{m}"),
        ]
    return readings.groupBy(*keys).agg(*aggs)


def reading_moments(readings: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Exact moments (see ``summed_moments``) per key and timestamp (``us``, epoch microseconds)."""
    return summed_moments(readings.select(*keys, micros("time").alias("us"), *METRIC_NAMES), [*keys, "us"])


def baseline_moments(
    moments: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    lookback: str | int = "1 hour",
    baseline: str = TRAILING,
    points: DataFrame | None = None,
) -> DataFrame:
    """Moments of each point's baseline window.

    ``moments`` are the readings the baselines draw from (see
    ``reading_moments``).  ``points`` are (keys, us) instants to evaluate;
    by default the instants of ``moments`` themselves.  For a trailing
    baseline the window is ``(t - lookback, t]``; for a visible one it is
    ``(t - lookback, +inf)``.  Output: keys, us and the summed moment columns.
    """
    width = interval_micros(lookback)
    keys = list(keys)
    block = block_of(F.col("us"), width)
    hist = moments.select(*keys, "us", *MOMENT_COLS)
    if points is not None:
        # Keep only moments some point can see: after the key's first point
        # minus the look-back (and, trailing, not after its last point).
        # Dropped rows would cancel out of both running sums anyway.
        reach = points.groupBy(*keys).agg(F.min("us").alias("_lo"), F.max("us").alias("_hi"))
        seen = F.col("us") > F.col("_lo") - F.lit(width)
        if baseline == TRAILING:
            seen = seen & (F.col("us") <= F.col("_hi"))
        hist = hist.join(reach, keys).where(seen).drop("_lo", "_hi")
    hist = hist.withColumn("blk", block)
    # One pass over the moments emits each row twice: in its own block and,
    # as context (role 2), in the next one.
    shift = F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")
    doubled = hist.select("*", shift).select(
        *keys, "us", *MOMENT_COLS,
        (F.col("blk") + F.col("_shift")).alias("blk"),
        F.when(F.col("_shift") == 1, F.lit(2))
        .otherwise(F.lit(0 if points is None else 1)).alias("role"),
    )
    if points is None:
        rows = doubled
    else:
        pts = points.select(*keys, "us").distinct()
        rows = doubled.unionByName(
            pts.select(*keys, "us", *(_zero(c).alias(c) for c in MOMENT_COLS))
            .withColumn("blk", block)
            .withColumn("role", F.lit(0))
        )

    ordered = Window.partitionBy(*keys, "blk").orderBy("us")
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rangeBetween(Window.unboundedPreceding, -width)
    whole = ordered.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    out = []
    for c in MOMENT_COLS:
        old = F.coalesce(F.sum(c).over(before), _zero(c))
        if baseline == TRAILING:
            val = F.sum(c).over(upto) - old
        elif baseline == VISIBLE:
            val = F.sum(c).over(whole) - old
        else:
            raise ValueError(f"baseline must be {TRAILING!r} or {VISIBLE!r}")
        out.append(val.alias(c))
    windowed = rows.select(*keys, "us", "blk", "role", *out).where(F.col("role") == 0)

    if baseline == TRAILING:
        return windowed.drop("blk", "role")

    # Moments of blocks after the point's block; point blocks are added with
    # zero moments so that every point finds its block by an equi-join.
    blocks = hist.groupBy(*keys, "blk").agg(*(F.sum(c).alias(c) for c in MOMENT_COLS))
    if points is not None:
        blocks = blocks.unionByName(
            pts.select(*keys, block.alias("blk")).distinct()
            .select(*keys, "blk", *(_zero(c).alias(c) for c in MOMENT_COLS))
        )
    by_key = Window.partitionBy(*keys).orderBy("blk")
    cum = by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    allk = by_key.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = blocks.select(
        *keys, "blk",
        *((F.sum(c).over(allk) - F.sum(c).over(cum)).alias(f"after_{c}") for c in MOMENT_COLS),
    ).dropDuplicates([*keys, "blk"])
    joined = windowed.join(after, [*keys, "blk"], "left")
    return joined.select(
        *keys, "us",
        *((F.col(c) + F.coalesce(F.col(f"after_{c}"), _zero(c))).alias(c) for c in MOMENT_COLS),
    )


#: A block of readings is this many look-backs long.
BLOCK_LOOKBACKS = 8
#: Squares are summed in two parts, cut at this bit, so that the sums fit 64 bits.
LOW_BITS = 24


def _addends() -> list[Column]:
    """What a reading adds to the sums of its meter; all are 64-bit whole numbers and none is null."""
    cols = [F.lit(1).cast("long").alias("n")]
    for m, scale in METRICS:
        x = F.coalesce(unscaled(m, scale), F.lit(0).cast("long"))
        cols += [F.col(m).isNotNull().cast("long").alias(f"n_{m}"), x.alias(f"s_{m}"),
                 F.shiftright(x * x, LOW_BITS).alias(f"high_{m}"),
                 (x * x).bitwiseAND(F.lit((1 << LOW_BITS) - 1).cast("long")).alias(f"low_{m}")]
    return cols


ADDENDS = ("n",) + tuple(f"{p}_{m}" for m in METRIC_NAMES for p in ("n", "s", "high", "low"))


def _later_sums(readings: DataFrame) -> DataFrame:
    """Per meter and block (``blk``) the sums of the meter's later blocks."""
    blocks = readings.select("sensor_id", "blk", *_addends()).groupBy("sensor_id", "blk").agg(*(F.sum(c).alias(c) for c in ADDENDS))
    later = Window.partitionBy("sensor_id").orderBy(F.desc("blk")).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("sensor_id", "blk", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in ADDENDS))


def trailing_moments(readings: DataFrame, lookback: str = "1 hour",
                     baseline: str = TRAILING, beyond: int | None = None) -> DataFrame:
    """Each reading row with its baseline moments attached.

    With ``beyond``, rows whose values all lie surely within so many sigmas are left out.
    """
    if baseline not in (TRAILING, VISIBLE):
        raise ValueError(f"baseline must be {TRAILING!r} or {VISIBLE!r}")
    width = interval_micros(lookback)
    span = BLOCK_LOOKBACKS * width
    own = block_of(F.col("us"), span)
    rows = readings.where("sensor_id is not null and time is not null").withColumn("us", micros("time")).drop("time")
    reaches_on = F.pmod("us", F.lit(span).cast("long")) > span - width
    sent = rows.select("*", F.explode(F.when(reaches_on, F.array(own, own + 1)).otherwise(F.array(own))).alias("blk"))
    # The sums' columns are added after the rows have moved and are sorted.
    newest_first = baseline == VISIBLE
    order = F.desc("us") if newest_first else F.asc("us")
    placed = sent.repartition("sensor_id", "blk").sortWithinPartitions("sensor_id", "blk", order).select("*", *_addends())
    ordered = Window.partitionBy("sensor_id", "blk").orderBy(order)
    if newest_first:
        since = ordered.rangeBetween(Window.unboundedPreceding, width - 1)
        sums = {c: F.sum(c).over(since) for c in ADDENDS}
    else:
        upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        before = ordered.rangeBetween(Window.unboundedPreceding, -width)
        sums = {c: F.sum(c).over(upto) - F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ADDENDS}
    found = placed.select(*rows.columns, "blk", *(total.alias(c) for c, total in sums.items())).where(F.col("blk") == own)
    if newest_first:
        found = found.join(_later_sums(rows.withColumn("blk", own)), ["sensor_id", "blk"])
        found = found.withColumns({c: F.col(c) + F.col(f"later_{c}") for c in ADDENDS})
    if beyond is not None:
        # in doubles, so that exact squares are worked out for few rows only
        about = {m: F.col(f"high_{m}").cast("double") * F.lit(float(1 << LOW_BITS)) + F.col(f"low_{m}") for m in METRIC_NAMES}
        found = found.where(reduce(or_, (
            may_exceed(unscaled(m, scale), F.col(f"n_{m}"), F.col(f"s_{m}"), about[m], beyond) for m, scale in METRICS
        )))
    squares = (
        (F.col(f"high_{m}").cast("decimal(20,0)") * F.lit(1 << LOW_BITS) + F.col(f"low_{m}")).cast(WIDE).alias(f"q_{m}")
        for m in METRIC_NAMES
    )
    counts = (c for c in MOMENT_COLS if not c.startswith("q_"))
    return found.select(*rows.columns, F.timestamp_micros("us").alias("time"), *counts, *squares)


def baseline_stats(readings: DataFrame, baseline: str = TRAILING,
                   lookback: str = "1 hour") -> DataFrame:
    """Per reading row: window size, mean and sample deviation of each metric (doubles).

    ``sd_*`` is null when the window holds one value.
    """
    scored = trailing_moments(readings, lookback, baseline)
    cols = [F.col("reading_id"), F.col("time"), F.col("sensor_id"), F.col("n")]
    for m, scale in METRICS:
        n, s, q = F.col(f"n_{m}"), F.col(f"s_{m}"), F.col(f"q_{m}")
        cols += [mean_double(s, n, scale).alias(f"mean_{m}"),
                 sample_sd(n, s, q, scale).alias(f"sd_{m}")]
    return scored.select(*cols)


def trailing_stats(readings: DataFrame, lookback: str = "1 hour") -> DataFrame:
    """Trailing-hour count, means and sample deviations per reading row."""
    return baseline_stats(readings, TRAILING, lookback)


def visible_stats(readings: DataFrame, lookback: str = "1 hour") -> DataFrame:
    """Open-ended one-hour statistics per reading row, as a bulk insert sees them."""
    return baseline_stats(readings, VISIBLE, lookback)


def classify(scored: DataFrame, id_cols: Sequence[str], gate: str | None = "voltage",
             warn: int = 2, critical: int = 3) -> DataFrame:
    """Alerts of scored rows: one row per row and flagged metric.

    ``scored`` holds the metric values and their baseline moments (n_m, s_m,
    q_m).  With ``gate='voltage'`` a row whose voltage deviation is null or 0
    yields nothing.  Output: id_cols, metric, value, mean_1h, stddev_1h,
    severity; means and deviations rounded to 3 places.
    """
    flagged = scored
    if gate is not None:
        flagged = flagged.where(
            positive_spread(F.col(f"n_{gate}"), F.col(f"s_{gate}"), F.col(f"q_{gate}"))
        )
    # One row per metric first, so that the rule below is worked out by one small piece of code.
    parts = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(m).cast("decimal(10,3)").alias("value"),
            unscaled(m, scale).alias("x"),
            F.col(f"n_{m}").alias("bn"), F.col(f"s_{m}").alias("bs"), F.col(f"q_{m}").alias("bq"),
            F.lit(10 ** (3 - scale)).cast("long").alias("lift"),
        )
        for m, scale in METRICS
    ]
    base = (F.col("x"), F.col("bn"), F.col("bs"), F.col("bq"))
    alerts = (
        flagged.select(*id_cols, F.inline(F.array(*parts)))
        .where(may_exceed(*base, min(warn, critical)))
        .withColumn("severity", severity(*base, warn, critical))
        .where(F.col("severity").isNotNull())
    )
    lift = F.col("lift")
    total, squares = F.col("bs") * lift, wide(F.col("bq") * wide(lift * lift))
    return alerts.select(
        *id_cols, "metric", "value",
        mean_at(total, F.col("bn"), 3).alias("mean_1h"),
        sample_sd_at(F.col("bn"), total, squares, 3).alias("stddev_1h"),
        "severity",
    )


ALERT_ID_COLS = ("reading_id", "time", "sensor_id")


def detect_anomalies(readings: DataFrame, baseline: str = TRAILING,
                     gate: str | None = "voltage", lookback: str = "1 hour") -> DataFrame:
    """Flag readings deviating more than 2 / 3 sample deviations from their baseline.

    Every row counts in the baselines, repeated rows and timestamp peers
    included, and each row is scored; identical rows give identical alerts.
    Outliers stay in later baselines.  Columns: reading_id, time,
    sensor_id, metric, value, mean_1h, stddev_1h, severity.
    """
    scored = trailing_moments(readings, lookback, baseline, beyond=2)
    return classify(scored, ALERT_ID_COLS, gate=gate, warn=2)


# Reference SQL (DuckDB, tables as views under their names).  They state the
# results with plain RANGE windows and exact HUGEINT moments, independently
# of the block plan above; tests compare the two.
_SQL_METRICS = (("voltage", "v", 1000, 1), ("current", "c", 1000, 1), ("temperature", "t", 100, 10))
SQL_UNSCALED = ", ".join(f"CAST({m} * {k} AS BIGINT) AS x{a}" for m, a, k, _ in _SQL_METRICS)


def classified_sql(ctes: str, ids: str, gated: bool = True) -> str:
    """Alerts from a CTE ``w`` holding ids, metric values, unscaled x*, and moments n*, s*, q*."""
    gate = "AND gate_n >= 2 AND gate_d > 0" if gated else ""
    arms = " UNION ALL ".join(
        f"SELECT {ids}, '{m}' AS metric, CAST({m} AS DECIMAL(10,3)) AS value, "
        f"x{a} AS x, n{a} AS n, CAST(s{a} AS HUGEINT) AS s, CAST(q{a} AS HUGEINT) AS q, "
        f"{lift} AS lift, CAST(nv AS HUGEINT) * qv - CAST(sv AS HUGEINT) * sv AS gate_d, "
        f"nv AS gate_n FROM w"
        for m, a, _, lift in _SQL_METRICS
    )
    return f"""
WITH {ctes}, scored_metrics AS ({arms}
), spreads AS (
  SELECT *, CAST(n AS HUGEINT) * q - s * s AS d, CAST(n AS HUGEINT) * x - s AS dev
  FROM scored_metrics WHERE x IS NOT NULL {gate}
), judged AS (
  SELECT *, CASE
     WHEN n >= 2 AND d > 0 AND dev * dev * (n - 1) > 9 * n * d THEN 'critical'
     WHEN n >= 2 AND d > 0 AND dev * dev * (n - 1) > 4 * n * d THEN 'warning' END AS severity
  FROM spreads
)
SELECT {ids}, metric, value,
  CAST(CAST(sign(s) * ((2 * abs(s) * lift + n) // (2 * n)) AS DECIMAL(18,0))
       * CAST('0.001' AS DECIMAL(18,3)) AS DECIMAL(10,3)) AS mean_1h,
  CAST(round(sqrt(CAST(d AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1))) / (1000 / lift), 3)
       AS DECIMAL(10,3)) AS stddev_1h,
  severity
FROM judged WHERE severity IS NOT NULL
"""


def _alerts_sql(frame: str, gated: bool) -> str:
    wins = ", ".join(
        f"count(x{a}) OVER w AS n{a}, sum(x{a}) OVER w AS s{a}, "
        f"sum(CAST(x{a} AS HUGEINT) * x{a}) OVER w AS q{a}" for _, a, _, _ in _SQL_METRICS
    )
    ctes = f"""r AS (
  SELECT reading_id, time, sensor_id, voltage, current, temperature, epoch_us(time) AS us,
         {SQL_UNSCALED}
  FROM sensor_readings
), w AS (
  SELECT r.*, {wins}
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY us RANGE BETWEEN {frame})
)"""
    return classified_sql(ctes, "reading_id, time, sensor_id", gated)


def _stats_sql(frame: str) -> str:
    cols = ", ".join(
        f"CAST(avg({m}) OVER w AS DOUBLE) AS mean_{m}, "
        f"CAST(stddev_samp(CAST({m} AS DOUBLE)) OVER w AS DOUBLE) AS sd_{m}"
        for m in METRIC_NAMES
    )
    return f"""
SELECT reading_id, time, sensor_id, count(*) OVER w AS n, {cols}
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_us(time) RANGE BETWEEN {frame})
"""


_TRAILING_FRAME = "3599999999 PRECEDING AND CURRENT ROW"
_VISIBLE_FRAME = "3599999999 PRECEDING AND UNBOUNDED FOLLOWING"

TRAILING_HOUR_ALERTS_SQL = _alerts_sql(_TRAILING_FRAME, gated=True)
BULK_LOAD_ALERTS_SQL = _alerts_sql(_VISIBLE_FRAME, gated=True)
UNGATED_ALERTS_SQL = _alerts_sql(_TRAILING_FRAME, gated=False)
TRAILING_STATS_SQL = _stats_sql(_TRAILING_FRAME)
VISIBLE_STATS_SQL = _stats_sql(_VISIBLE_FRAME)
