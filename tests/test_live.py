"""Live ingest: any split of the feed, spoiled batches, alert ids, and verdicts that are taken back."""

import contextlib
import io
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reference import compare, rows_of

from gridlens import jobs as batch_jobs
from gridlens.functions.time import micros
from gridlens.operators import anomaly, lookups, time_sums
from gridlens.operators.numbering import numbered
from gridlens.plans import ingest
from gridlens.sources.tables import scan_table
from gridlens.streaming import jobs, live, queries

HOUR = 3_600_000_000


def folder_with_split_feed(small: str, parts: int) -> str:
    """The tables, with neighbouring feed rows in different files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(small):
        if name != "reading_feed.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    inbox = os.path.join(folder, "reading_feed.parquet")
    os.mkdir(inbox)
    feed = pq.read_table(f"{small}/reading_feed.parquet")
    for part in range(parts):
        pq.write_table(feed.take(list(range(part, feed.num_rows, parts))), f"{inbox}/{part}.parquet")
    return folder


@pytest.mark.parametrize("job, sql", [("live_rollup_upkeep", "LIVE_ROLLUP_SQL"), ("live_ingest_kpis", "LIVE_KPIS_SQL")])
def test_live_tables_are_the_same_for_any_split(spark, small, job, sql):
    found = getattr(jobs, job)(spark, folder_with_split_feed(small, 3), files_per_trigger=2)
    _, expected, missing, extra = compare(found, getattr(queries, sql), small)
    assert expected and not missing and not extra, (missing[:3], extra[:3])


def test_spoiled_batch_loses_readings_and_alerts(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{base}/inbox"
    os.mkdir(inbox)
    sensors = scan_table(spark, small, "sensors")
    feed = pq.read_table(f"{small}/reading_feed.parquet")
    pq.write_table(feed, f"{inbox}/0.parquet")
    readings, alerts = jobs.ingest_feed(spark, inbox, sensors, base)
    before = readings.groupBy("batch_id").count().collect()
    logged = alerts.select("alert_id", "batch_id", "record_seq", "metric").collect()
    ids = [row.alert_id for row in logged]
    assert logged and len(set(ids)) == len(ids)
    assert lookups.active_alerts(alerts, 5).count() == min(5, len(ids))

    spoiled = logged[0].batch_id
    row = next(r for r in feed.to_pylist() if r["batch_id"] == spoiled)
    # made up for the test: a record without a time, which comes later than its batch
    late = {**row, "record_seq": 999, "time": None}
    pq.write_table(pa.Table.from_pylist([late], feed.schema), f"{inbox}/1.parquet")
    for _ in range(2):  # the second run finds nothing new
        readings, alerts = jobs.ingest_feed(spark, inbox, sensors, base)
        after = {r.batch_id: r["count"] for r in readings.groupBy("batch_id").count().collect()}
        assert after == {r.batch_id: r["count"] for r in before if r.batch_id != spoiled}
        ids = [r.alert_id for r in alerts.where(F.col("batch_id") == spoiled).collect()]
        assert not ids


def test_verdicts_follow_late_readings(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{base}/inbox"
    os.mkdir(inbox)
    readings = pq.read_table(f"{small}/sensor_readings.parquet")
    for part in range(2):  # each file has every other reading, so the second is late everywhere
        pq.write_table(readings.take(list(range(part, readings.num_rows, 2))), f"{inbox}/{part}.parquet")
        found = jobs.revise_anomalies(spark, inbox, base)
    _, expected, missing, extra = compare(found, anomaly.TRAILING_HOUR_ALERTS_SQL, small)
    assert expected and not missing and not extra, (missing[:3], extra[:3])


def test_alert_ids_are_unique_over_loads_and_stable(spark, small):
    readings = scan_table(spark, small, "sensor_readings")
    known = scan_table(spark, small, "alert_log")
    store = ingest.open_alert_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    loads = [readings, readings.where("reading_id % 3 > 0")]
    first = [rows_of(map(tuple, ingest.log_alerts(load, known, store, batch_jobs.SPAN_END).collect())) for load in loads]
    again = rows_of(map(tuple, ingest.log_alerts(loads[0], known, store, batch_jobs.SPAN_END).collect()))
    assert again == first[0]
    ids = [row.alert_id for row in store.read().select("alert_id").unionByName(known.select("alert_id")).collect()]
    assert len(ids) == len(set(ids)) and len(ids) > known.count()


def test_grown_feed_folder_withdraws_a_spoiled_batch(spark, small):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sensors = scan_table(spark, small, "sensors")
    feed = pq.read_table(f"{small}/reading_feed.parquet")
    pq.write_table(feed, f"{inbox}/0.parquet")
    store = ingest.open_feed_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    read = lambda: spark.read.parquet(inbox)
    batches = {row.batch_id for row in ingest.ingest_feed_batches(read(), sensors, store).submitted.collect()}
    spoiled = min(batches)
    row = next(r for r in feed.to_pylist() if r["batch_id"] == spoiled)
    pq.write_table(pa.Table.from_pylist([{**row, "record_seq": 999, "voltage": None}], feed.schema), f"{inbox}/1.parquet")
    left = ingest.ingest_feed_batches(read(), sensors, store).submitted.collect()
    assert {row.batch_id for row in left} == batches - {spoiled}
    assert {row.batch_id for row in store.read().select("batch_id").distinct().collect()} == batches - {spoiled}


def test_sums_over_the_tree_equal_windows(spark, small):
    readings = scan_table(spark, small, "sensor_readings")
    old, new = readings.where("reading_id % 40 > 0"), readings.where("reading_id % 40 = 0")
    points = new.select("sensor_id", micros("time").alias("us"))
    columns = ["sensor_id", "us", *anomaly.MOMENT_COLS]
    expected = anomaly.baseline_moments(anomaly.reading_moments(old), baseline=anomaly.VISIBLE, points=points)
    found = time_sums.moments_since(time_sums.edges(points, HOUR), time_sums.block_sums(old), old)
    assert rows_of(map(tuple, found.select(*columns).collect())) == rows_of(map(tuple, expected.select(*columns).collect()))


def test_numbers_are_consecutive_within_groups(spark):
    rows = [(None if n % 7 == 0 else "hot" if n % 2 else f"g{n % 5}", n % 11, n) for n in range(300)]
    found = numbered(spark.createDataFrame(rows, "g string, a int, b int").repartition(5), ["a", "b"], by=("g",)).collect()
    for group in {row.g for row in found}:
        own = sorted((row for row in found if row.g == group), key=lambda row: row.number)
        assert [row.number for row in own] == list(range(len(own))) and {row.total for row in own} == {len(own)}
        assert [(row.a, row.b) for row in own] == sorted((row.a, row.b) for row in own)
    assert numbered(spark.createDataFrame([], "a int"), ["a"]).count() == 0


def test_touched_hours_are_summed_before_rows_move(spark, small, monkeypatch):
    plans, stage = [], live.stage_rows

    def watched(rows):
        if "avg_voltage" in rows.columns:
            text = io.StringIO()
            with contextlib.redirect_stdout(text):
                rows.explain("formatted")
            plans.append(text.getvalue())
        return stage(rows)

    monkeypatch.setattr(live, "stage_rows", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.live_rollup_upkeep(spark, small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and not any(re.search(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\bvoltage#", plan) for plan in plans)
