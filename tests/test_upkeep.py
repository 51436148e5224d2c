"""Upkeep of the stores: merged hours, figures of the newest hours only, resolved alerts."""

import tempfile
from urllib.parse import unquote

from pyspark.sql import functions as F
from reference import rows_of

from gridlens import jobs
from gridlens.plans import ingest
from gridlens.plans.maintenance import compact_closed_hours, resolve_alerts
from gridlens.sources import schemas as S
from gridlens.sources.store import PartitionedStore, layout_hourly, reading_store_schema
from gridlens.sources.tables import scan_table


def files_of(store: PartitionedStore) -> dict:
    found = spark_table(store).select("chunk", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {(row.chunk, row.file) for row in found}


def spark_table(store: PartitionedStore):
    return store.spark.table(store.table)


def test_closed_hours_become_one_sorted_file(spark, small):
    readings = scan_table(spark, small, "sensor_readings").where("time < timestamp'2031-05-07 12:00:00Z'")
    store = PartitionedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), reading_store_schema(S.SENSOR_READINGS), "chunk")
    for part in range(3):
        store.append(layout_hourly(readings.where(F.col("reading_id") % 3 == part)), rebalance=False)
    before, rows = files_of(store), rows_of(map(tuple, store.read().collect()))
    as_of = "2031-05-07 06:00:00+00:00"
    report = compact_closed_hours(store, as_of).collect()
    after = files_of(store)
    assert rows_of(map(tuple, store.read().collect())) == rows
    assert sum(row.row_count for row in report) == sum(rows.values())
    assert {row.closed for row in report} == {True, False} and any(row.files_before > 1 for row in report)
    assert all(row.files_after == (1 if row.closed else row.files_before) for row in report)
    still_open = {row.chunk for row in report if not row.closed}
    assert {f for f in before if f[0] in still_open} == {f for f in after if f[0] in still_open}
    for row in report:
        if row.closed:
            path = next(file for chunk, file in after if chunk == row.chunk)
            held = [(r.sensor_id, -r.time.timestamp()) for r in spark.read.parquet(unquote(path)).collect()]
            assert held == sorted(held)
    compact_closed_hours(store, as_of)
    assert files_of(store) == after


def test_resolved_alerts_stay_resolved(spark, small):
    log = ingest.open_alert_store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ingest.append_alerts(log, scan_table(spark, small, "alert_log"), "stored")
    readings = scan_table(spark, small, "sensor_readings")
    first = resolve_alerts(log, readings, jobs.SPAN_END)
    closed = first.where("just_resolved").count()
    assert closed and log.read().count() == first.count()
    again = resolve_alerts(log, readings, jobs.SPAN_END)
    assert again.where("just_resolved").count() == 0
    assert again.where("resolved").count() == first.where("resolved").count()


def test_chunk_stats_read_the_newest_hours_only(spark, small):
    plan = jobs.chunk_stats(spark, small, limit=3)
    assert plan.count() == 3 and len(plan.inputFiles()) <= 12
