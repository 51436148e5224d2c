"""Live ingest of the reading feed: readings, alerts and the hourly rollup kept right as files arrive.

A batch can be spread over files in any order, delivered twice, or spoiled by a
record that comes later.  What is stored is therefore a function of what has
arrived, kept by hour of arrival:

* every file adds its rows to the arrivals, and one line per batch to a ledger that
  says when the batch first arrived and whether any of its records is bad;
* the earliest arrival hour of the batches in the file is the first one whose result
  can change.  From there on, batches are judged again and readings and alerts of
  those arrival hours are replaced; what a spoiled batch had stored disappears;
* readings are scored against everything that arrived before.  History comes from
  stored sums over a tree of hours (``operators.time_sums``), so the cost follows
  the new deliveries and not the length of the history.

A feed in order of arrival thus works on its newest hour only.  Any split of the
feed, any stop and any repeated run end with the same stores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numeric import METRICS
from gridlens.functions.time import MICROS_PER_HOUR, hour_start, instant_micros, interval_micros, micros, ts_lit
from gridlens.operators.anomaly import MOMENT_COLS, classify
from gridlens.operators.numbering import numbered
from gridlens.operators.rollups import sensor_hourly_summary
from gridlens.operators.time_sums import block_sums, edges, moments_in_order, moments_since
from gridlens.operators.validation import feed_reasons
from gridlens.plans.maintenance import replace_buckets
from gridlens.sources import schemas as S
from gridlens.sources.store import PartitionedStore, stage_rows, with_chunk

#: Load of rows that were there before the feed; sorts before all arrival hours.
STORED = "0-stored"
#: Alerts of an arrival hour are numbered within a range of this size that belongs to that hour.
IDS_PER_HOUR = 1 << 32
BEFORE_ALL = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
ORDER = ("arrived", "batch_id", "copy")


def arrival_load(arrived: Column) -> Column:
    """Name of the load that holds what arrived in an hour."""
    return F.concat(F.lit("feed-"), F.date_format(hour_start(arrived), "yyyyMMddHH"))


class LiveFeed:
    """The feed's state beside its checkpoint, and the stores it keeps up to date.

    ``readings`` and ``alerts`` are stores partitioned by hour and load.  ``history``
    are readings known before the feed that aren't in the store.  With
    ``whole_batches`` all rows of a batch_id are one delivery at its first arrival;
    otherwise each received_at and each repetition is a delivery of its own.
    """

    def __init__(self, readings: PartitionedStore, sensors: DataFrame, path: str, alerts: PartitionedStore | None = None,
                 rollup: PartitionedStore | None = None, history: DataFrame | None = None, whole_batches: bool = False,
                 lookback: str = "1 hour"):
        self.readings, self.alerts, self.rollup = readings, alerts, rollup
        self.sensors, self.history, self.whole_batches = sensors, history, whole_batches
        self.lookback = interval_micros(lookback)
        spark, chunk = readings.spark, T.StructField("chunk", T.TimestampType())
        self.arrivals = PartitionedStore(spark, f"{path}-arrivals", T.StructType([*S.READING_FEED.fields, chunk]), "chunk",
                                         sub_partitions=("load",))
        batch = T.StructType([S.READING_FEED["batch_id"], T.StructField("first", T.TimestampType()),
                              T.StructField("bad", T.BooleanType()), chunk])
        self.batches = PartitionedStore(spark, f"{path}-batches", batch, "chunk", sub_partitions=("load",))
        if alerts is not None:
            known = readings.read() if history is None else history
            sums = block_sums(known).withColumn("chunk", ts_lit(instant_micros(BEFORE_ALL)))
            self.sums = PartitionedStore(spark, f"{path}-sums", sums.schema, "chunk")
            if BEFORE_ALL not in self.sums.partitions():
                self.sums.replace(sums)

    def absorb(self, batch: DataFrame, epoch: int) -> None:
        """Take in a micro-batch of feed rows; doing so again changes nothing."""
        load = f"{epoch:012d}"
        self.arrivals.replace(with_chunk(batch, "received_at").withColumn("load", F.lit(load)))
        new = feed_reasons(self.arrivals.read().where(F.col("load") == load).select(*S.READING_FEED.names), self.sensors)
        lines = new.groupBy("batch_id", hour_start("received_at").alias("chunk")).agg(
            F.min("received_at").alias("first"), F.max(F.size("reasons") > 0).alias("bad")
        )
        self.batches.replace(lines.withColumn("load", F.lit(load)))
        ledger = self.batches.read()
        touched = ledger.where(F.col("load") == load).select("batch_id").distinct()
        first = ledger.join(touched, "batch_id", "left_semi").agg(F.min("first")).first()[0]
        if first is not None:
            self.settle(instant_micros(first) // MICROS_PER_HOUR * MICROS_PER_HOUR)

    def accepted(self, since: int) -> DataFrame:
        """Typed rows of valid batches that arrived from the hour ``since`` on, with their place in the order of arrival."""
        rows = self.arrivals.read().where(F.col("chunk") >= ts_lit(since)).select(*S.READING_FEED.names)
        verdicts = (
            self.batches.read().join(rows.select("batch_id").distinct(), "batch_id", "left_semi")
            .groupBy("batch_id").agg(F.min("first").alias("first"), F.max("bad").alias("bad"))
        )
        valid = feed_reasons(rows, self.sensors).drop("reasons").join(verdicts.where(~F.col("bad")).drop("bad"), "batch_id")
        if self.whole_batches:
            placed = valid.withColumns({"arrived": F.col("first"), "copy": F.lit(1)})
        else:
            again = Window.partitionBy("batch_id", "record_seq", "received_at").orderBy("time", "sensor_id", *(m for m, _ in METRICS))
            placed = valid.withColumns({"arrived": F.col("received_at"), "copy": F.row_number().over(again)})
        placed = placed.where(F.col("arrived") >= ts_lit(since))
        return placed.drop("first", "received_at").withColumn("load", arrival_load(F.col("arrived")))

    def settle(self, since: int) -> None:
        """Replace what follows from the deliveries of the arrival hour ``since`` and later."""
        label = f"feed-{_dt.datetime.fromtimestamp(since / 1e6, _dt.timezone.utc):%Y%m%d%H}"
        replaced = lambda load: load >= label
        rows = stage_rows(self.accepted(since))
        before = {spec[0] for spec in self.readings.partition_specs() if replaced(spec[1])}
        if self.alerts is not None:
            self.alerts.replace_loads(self.found_alerts(rows, since, label), replaced)
            sums = block_sums(rows.withColumn("chunk", hour_start("arrived")), ("chunk",))
            replace_buckets(self.sums, sums, lambda hour: instant_micros(hour) >= since)
        self.readings.replace_loads(with_chunk(rows), replaced)
        if self.rollup is not None:
            after = {spec[0] for spec in self.readings.partition_specs() if replaced(spec[1])}
            self.refresh_hours(sorted(before | after))

    def found_alerts(self, rows: DataFrame, since: int, label: str) -> DataFrame:
        """Alerts of the deliveries in ``rows``, each scored as the next insert after all earlier ones, as rows of the alert log."""
        points = edges(rows.select("sensor_id", micros("time").alias("us")), self.lookback)
        hours = [ts_lit(us) for (us,) in points.select(F.col("edge") - F.pmod("edge", F.lit(MICROS_PER_HOUR))).distinct().collect()]
        values = ("sensor_id", "time", *(m for m, _ in METRICS))
        known = self.readings.read().where(F.col("load") < label).where(F.col("chunk").isin(hours) if hours else F.lit(False)).select(*values)
        if self.history is not None:
            known = known.unionByName(self.history.where(hour_start("time").isin(hours) if hours else F.lit(False)).select(*values))
        before = moments_since(points, self.sums.read().where(F.col("chunk") < ts_lit(since)), known)
        own = moments_in_order(rows, ORDER, self.lookback)
        total = own.join(before.select("sensor_id", "us", *(F.col(c).alias(f"h_{c}") for c in MOMENT_COLS)), ["sensor_id", "us"])
        total = total.select("sensor_id", *ORDER, "us", *((F.col(c) + F.col(f"h_{c}")).alias(c) for c in MOMENT_COLS))
        scored = rows.withColumn("us", micros("time")).join(total, ["sensor_id", *ORDER, "us"])
        alerts = stage_rows(classify(scored, (*ORDER, "record_seq", "sensor_id", "time", "load")))
        alerts = numbered(alerts, ["arrived", "batch_id", "record_seq", "copy", "metric"], by=("load",))
        hour = F.floor(micros("arrived") / MICROS_PER_HOUR).cast("long")
        logged = alerts.withColumns({
            "alert_id": hour * F.lit(IDS_PER_HOUR) + F.col("number") + 1, "detected_at": F.col("arrived"), "resolved": F.lit(False),
        })
        return with_chunk(logged, "detected_at").select(*self.alerts.schema.names)

    def refresh_hours(self, hours: list[_dt.datetime]) -> None:
        """Bring the rollup of some hours up to date for the meters that the feed has readings of; other rows stay.

        Live rows lie beside the stored ones (see ``current_rollup``), so a row
        whose readings are withdrawn gives way to the stored one again.
        """
        if not hours:
            return
        readings = self.readings.read().where(F.col("chunk").isin([ts_lit(instant_micros(hour)) for hour in hours]))
        fed = readings.where(F.col("load") > STORED).select(F.col("chunk").alias("bucket"), "sensor_id").distinct()
        # summed before the join, so that tasks send sums of hours and not readings
        fresh = sensor_hourly_summary(readings).join(fed, ["bucket", "sensor_id"], "left_semi")
        fresh = stage_rows(fresh.withColumn("load", F.lit("live")))
        self.rollup.replace(fresh)
        written = {us for (us,) in fresh.select(F.unix_micros("bucket")).distinct().collect()}
        chosen = {(hour, "live") for hour in hours if instant_micros(hour) not in written}
        self.rollup.empty([spec for spec in self.rollup.partition_specs() if spec in chosen])


def current_rollup(rollup: PartitionedStore) -> DataFrame:
    """The hourly rollup: live rows, and stored rows where there is no live one."""
    rows = rollup.read()
    live = rows.where("load = 'live'").drop("load")
    stored = rows.where(F.col("load") != "live").drop("load")
    return live.unionByName(stored.join(live.select("bucket", "sensor_id"), ["bucket", "sensor_id"], "left_anti"))
