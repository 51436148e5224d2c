"""Streaming jobs: against reference queries, against the batch jobs, and across restarts."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from reference import compare, rows_of

from gridlens import jobs
from gridlens.operators.anomaly import SQL_UNSCALED, classified_sql
from gridlens.operators.rollups import SENSOR_HOURLY_SUMMARY_SQL, ZONE_DAILY_SUMMARY_SQL
from gridlens.plans.ingest import open_reading_store
from gridlens.sources.store import PartitionedStore
from gridlens.streaming import jobs as streams
from gridlens.streaming import queries as Q

FOLDERS = ["sf0.001", "odd"]


def _folder(small, name):
    return os.path.join(os.path.dirname(small), name)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stream_ingest_matches_reference(spark, small, folder_name):
    folder = _folder(small, folder_name)
    _, sql_rows, only_sql, only_spark = compare(
        streams.stream_ingest_detect(spark, folder), Q.STREAM_INGEST_DETECT_SQL, folder)
    assert not only_sql and not only_spark, (only_sql[:3], only_spark[:3])
    assert sum(sql_rows.values()) > 0 or folder_name == "odd"


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stream_timeline_matches_reference(spark, small, folder_name):
    folder = _folder(small, folder_name)
    _, _, only_sql, only_spark = compare(
        streams.stream_anomaly_timeline(spark, folder), Q.STREAM_ANOMALY_TIMELINE_SQL, folder)
    assert not only_sql and not only_spark, (only_sql[:3], only_spark[:3])


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("stream_job,batch_job", [
    ("stream_hourly_summary", "sensor_hourly_summary"),
    ("stream_zone_summary", "zone_daily_summary"),
])
def test_stream_rollup_equals_batch_rollup(spark, small, folder_name, stream_job, batch_job):
    # One file is one micro-batch, so the watermark drops nothing and the
    # live rollup must equal the batch rollup row for row.
    folder = _folder(small, folder_name)
    batch = getattr(jobs, batch_job)(spark, folder)
    live = getattr(streams, stream_job)(spark, folder).select(*batch.columns)
    assert rows_of(tuple(r) for r in live.collect()) == rows_of(tuple(r) for r in batch.collect())


def test_stream_anomalies_single_batch_equals_batch_detection(spark, small):
    # With every reading in one micro-batch, the trailing hour of each row
    # is exactly the batch detector's.
    live = streams.stream_anomalies(spark, small)
    batch = jobs.detect_anomalies(spark, small).select(*live.columns)
    assert rows_of(tuple(r) for r in live.collect()) == rows_of(tuple(r) for r in batch.collect())


def _split_by_arrival(source: str, target: str, parts: int) -> list[str]:
    """Write the readings file as ``parts`` files in file (arrival) order, oldest first."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i * 100, 1_000_000 + i * 100))
        paths.append(path)
    return paths


def _arrival_alerts_sql(files: list[str]) -> str:
    """Alerts when each file's rows see the rows of earlier files and their own (brute force)."""
    listed = ", ".join(f"'{p}'" for p in files)
    sums = ", ".join(
        f"count(h.x{a}) AS n{a}, sum(h.x{a}) AS s{a}, sum(CAST(h.x{a} AS HUGEINT) * h.x{a}) AS q{a}"
        for a in "vct"
    )
    ctes = f"""raw AS (
  SELECT *, CAST(regexp_extract(filename, 'part-([0-9]+)', 1) AS INTEGER) AS part
  FROM read_parquet([{listed}], filename = true)
), r AS (
  SELECT reading_id, time, sensor_id, voltage, current, temperature, part,
         epoch_us(time) AS us, {SQL_UNSCALED}
  FROM raw
), k AS (
  SELECT DISTINCT sensor_id, us, part FROM r
), b AS (
  SELECT k.sensor_id, k.us, k.part, {sums}
  FROM k JOIN r AS h ON h.sensor_id = k.sensor_id AND h.part <= k.part
   AND h.us > k.us - 3600000000 AND h.us <= k.us
  GROUP BY 1, 2, 3
), w AS (
  SELECT r.*, b.nv, b.sv, b.qv, b.nc, b.sc, b.qc, b.nt, b.st, b.qt
  FROM r JOIN b USING (sensor_id, us, part)
)"""
    return classified_sql(ctes, "reading_id, time, sensor_id")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stream_anomalies_across_stop_and_restart(spark, small, folder_name):
    source = os.path.join(_folder(small, folder_name), "sensor_readings.parquet")
    inbox = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    files = _split_by_arrival(source, staged, 3)
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    store = open_reading_store(spark, f"{work}/readings")
    alerts = PartitionedStore(spark, f"{work}/alerts", Q.READING_ALERTS, "chunk",
                              sub_partitions=("load",))

    def run():
        stream = Q.read_stream(spark, inbox, "sensor_readings", max_files=1)
        Q.stream_anomalies(stream, store, alerts, f"{work}/checkpoint")

    for path in files[:2]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    run()
    os.link(files[2], os.path.join(inbox, os.path.basename(files[2])))
    run()

    got = rows_of(tuple(r) for r in alerts.read().select(*Q.ALERT_OUT).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = rows_of(con.sql(_arrival_alerts_sql(files)).fetchall())
    assert got == want
    assert sum(want.values()) > 0 or folder_name == "odd"


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("job,sql,unit,allowance", [
    ("stream_hourly_summary", SENSOR_HOURLY_SUMMARY_SQL, "hour", "3 HOUR"),
    ("stream_zone_summary", ZONE_DAILY_SUMMARY_SQL, "day", "3 DAY"),
])
def test_stream_rollup_across_batches(spark, small, folder_name, job, sql, unit, allowance):
    # Three arrival files, one per micro-batch.  Batch k drops a row when
    # its window ends at or before the watermark of batch k - 1: the latest
    # time of the batches before k - 1, minus the lateness allowance.  That
    # watermark also evicted the window's state, so every other row is
    # absorbed into a whole window and the upserted rollup stays exact.
    folder = _folder(small, folder_name)
    root = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    inbox = os.path.join(root, "sensor_readings.parquet")
    os.mkdir(inbox)
    files = _split_by_arrival(os.path.join(folder, "sensor_readings.parquet"), inbox, 3)
    os.symlink(os.path.join(folder, "sensors.parquet"), os.path.join(root, "sensors.parquet"))
    got = getattr(streams, job)(spark, root, files_per_trigger=1)

    listed = ", ".join(f"'{p}'" for p in files)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sensors AS SELECT * FROM read_parquet('{folder}/sensors.parquet')")
    con.execute(f"""
CREATE VIEW parts AS
SELECT *, CAST(regexp_extract(filename, 'part-([0-9]+)', 1) AS INTEGER) AS part
FROM read_parquet([{listed}], filename = true)""")
    con.execute(f"""
CREATE VIEW sensor_readings AS
WITH marks AS (
  SELECT p.part,
         (SELECT max(q.time) FROM parts q WHERE q.part < p.part - 1) - INTERVAL {allowance} AS wm
  FROM (SELECT DISTINCT part FROM parts) p
)
SELECT r.* EXCLUDE (filename, part)
FROM parts r JOIN marks m USING (part)
WHERE m.wm IS NULL OR date_trunc('{unit}', r.time) + INTERVAL 1 {unit.upper()} > m.wm""")
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    want = rows_of(rel.fetchall())
    have = rows_of(tuple(r) for r in got.select(*names).collect())
    assert have == want


def _split_feed_by_delivery(source: str, target: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order, cutting only between deliveries."""
    table = pq.read_table(source).sort_by(
        [("received_at", "ascending"), ("batch_id", "ascending"), ("record_seq", "ascending")])
    keys = list(zip(table.column("received_at").to_pylist(), table.column("batch_id").to_pylist()))
    cuts = [0]
    for i in range(1, parts):
        k = max(i * len(keys) // parts, cuts[-1] + 1)
        while 0 < k < len(keys) and keys[k] == keys[k - 1]:
            k += 1
        cuts.append(min(k, len(keys)))
    cuts.append(len(keys))
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_000_000 + i * 100, 1_000_000 + i * 100))
        paths.append(path)
    return paths


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stream_ingest_across_batches_and_restart(spark, small, folder_name):
    # Deliveries arrive in three files, one micro-batch each, with a stop
    # after the second.  Earlier micro-batches hold exactly the earlier
    # deliveries, so the alerts must equal those of one in-order pass.
    from gridlens.plans.ingest import open_feed_store
    from gridlens.sources.tables import scan_table

    folder = _folder(small, folder_name)
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    files = _split_feed_by_delivery(os.path.join(folder, "reading_feed.parquet"), staged, 3)
    inbox = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    store = open_feed_store(spark, f"{work}/readings")
    alerts = PartitionedStore(spark, f"{work}/alerts", Q.FEED_ALERTS, "chunk",
                              sub_partitions=("load",))

    def run():
        Q.stream_ingest_detect(Q.read_stream(spark, inbox, "reading_feed", max_files=1),
                               scan_table(spark, folder, "sensors"),
                               scan_table(spark, folder, "sensor_readings"),
                               store, alerts, f"{work}/checkpoint")

    for path in files[:2]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    run()
    os.link(files[2], os.path.join(inbox, os.path.basename(files[2])))
    run()

    _, sql_rows, only_sql, only_spark = compare(
        alerts.read().select(*Q.FEED_ALERT_COLS), Q.STREAM_INGEST_DETECT_SQL, folder)
    assert not only_sql and not only_spark, (only_sql[:3], only_spark[:3])
    assert sum(sql_rows.values()) > 0 or folder_name == "odd"


def test_stream_ingest_is_the_same_for_any_split_of_the_feed(spark, small):
    from gridlens.plans.ingest import open_feed_store
    from gridlens.sources.tables import scan_table

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    os.mkdir(inbox)
    feed = pq.read_table(f"{small}/reading_feed.parquet")
    for part in range(5):  # neighbouring rows go to different files
        pq.write_table(feed.take(list(range(part, feed.num_rows, 5))), f"{inbox}/{part}.parquet")
    store = open_feed_store(spark, f"{work}/readings")
    alerts = PartitionedStore(spark, f"{work}/alerts", Q.FEED_ALERTS, "chunk", sub_partitions=("load",))
    Q.stream_ingest_detect(Q.read_stream(spark, inbox, "reading_feed", max_files=2), scan_table(spark, small, "sensors"),
                           scan_table(spark, small, "sensor_readings"), store, alerts, f"{work}/checkpoint")
    _, sql_rows, only_sql, only_spark = compare(alerts.read().select(*Q.FEED_ALERT_COLS), Q.STREAM_INGEST_DETECT_SQL, small)
    assert sql_rows and not only_sql and not only_spark, (only_sql[:3], only_spark[:3])


def test_hourly_summary_of_many_files_keeps_late_readings(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/sensor_readings.parquet")
    readings = pq.read_table(f"{small}/sensor_readings.parquet")
    for part in range(70):
        pq.write_table(readings.take(list(range(part, readings.num_rows, 70))), f"{folder}/sensor_readings.parquet/{part}.parquet")
    batch = jobs.sensor_hourly_summary(spark, small)
    live = streams.stream_hourly_summary(spark, folder).select(*batch.columns)
    assert rows_of(tuple(r) for r in live.collect()) == rows_of(tuple(r) for r in batch.collect())
