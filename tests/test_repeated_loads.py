"""Loads, feeds and rollups that meet a store which already holds rows."""

import pytest
from pyspark.sql import functions as F

from gridlens.operators.rollups import sensor_hourly_summary
from gridlens.plans import ingest, maintenance
from gridlens.session import work_dir
from gridlens.sources import schemas as S
from gridlens.sources.store import PartitionedStore
from gridlens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small):
    return Tables(spark, small)


def test_second_bulk_load_is_added_and_a_repeated_one_is_not(spark, tables):
    base = work_dir(spark, "loads")
    store = ingest.open_reading_store(spark, f"{base}/readings")
    alerts = ingest.open_alert_store(spark, f"{base}/alerts")
    even = tables.sensor_readings.where("reading_id % 2 = 0")
    odd = tables.sensor_readings.where("reading_id % 2 = 1")
    for part in (even, odd, even):
        ingest.bulk_load_readings(part, tables.sensors, store, alerts, "2031-05-10T00:00:00Z")
    assert store.read().count() == tables.sensor_readings.count()
    assert alerts.read().groupBy("alert_id").count().where("count > 1").count() == 0
    assert alerts.read().select("load").distinct().count() == 2


def test_bulk_load_with_an_unknown_meter_writes_nothing(spark, tables):
    base = work_dir(spark, "loads")
    store = ingest.open_reading_store(spark, f"{base}/readings")
    alerts = ingest.open_alert_store(spark, f"{base}/alerts")
    unknown = tables.sensor_readings.limit(5).withColumn("sensor_id", F.lit("NOT-REGISTERED"))
    with pytest.raises(ingest.LoadRejected):
        ingest.bulk_load_readings(unknown, tables.sensors, store, alerts, "2031-05-10T00:00:00Z")
    assert store.read().count() == 0 and alerts.read().count() == 0


def test_growing_feed_folder_is_stored_once(spark, tables):
    base = work_dir(spark, "feed")
    store = ingest.open_feed_store(spark, f"{base}/readings")
    feed = tables.reading_feed
    counts = []
    for half in (0, 1, None):
        if half is not None:
            feed.where(F.col("batch_id") % 2 == half).coalesce(1).write.mode("append").parquet(f"{base}/inbox")
        arrived = spark.read.schema(feed.schema).parquet(f"{base}/inbox")
        result = ingest.ingest_feed_batches(arrived, tables.sensors, store)
        counts.append(store.read().count())
        assert result.submitted.agg(F.sum("rows_submitted")).first()[0] == counts[-1]
    from gridlens.operators.validation import accepted_batches

    assert counts[0] < counts[1] == counts[2] == accepted_batches(feed, tables.sensors).count()


def test_rebuild_that_fails_midway_leaves_history_and_can_be_repeated(spark, tables, monkeypatch):
    store = PartitionedStore(spark, work_dir(spark, "rollup"), S.SENSOR_HOURLY_SUMMARY, "bucket")
    store.replace(tables.sensor_hourly_summary)
    arguments = (store, tables.sensor_readings, sensor_hourly_summary, "2031-05-09T00:00:00Z", "24 hours")
    before = store.read().where("bucket < timestamp'2031-05-08 00:00:00+00:00'")
    history = sorted(map(str, before.collect()))
    with monkeypatch.context() as broken:
        broken.setattr(PartitionedStore, "clear", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintenance.rebuild_rollup(*arguments)
    assert sorted(map(str, before.collect())) == history
    maintenance.rebuild_rollup(*arguments)
    assert sorted(map(str, before.collect())) == history
    fresh = sensor_hourly_summary(tables.sensor_readings).where("bucket >= timestamp'2031-05-08 00:00:00+00:00'")
    rebuilt = store.read().where("bucket >= timestamp'2031-05-08 00:00:00+00:00'")
    assert rebuilt.count() == fresh.count()
