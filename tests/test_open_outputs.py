"""Jobs whose output is not fixed row for row: checked against exact figures and stated bounds."""

import math
import os
from collections import defaultdict

import pytest
from reference import duck

from gridlens import jobs
from gridlens.operators import lookups

FOLDERS = ["sf0.001", "odd"]


def _folder(small, name):
    return os.path.join(os.path.dirname(small), name)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_active_sensors_within_bounds(spark, small, folder_name):
    folder = _folder(small, folder_name)
    got = {(r.bucket, r.grid_zone): (r.approx_sensors, r.reading_count)
           for r in jobs.approx_active_sensors_daily(spark, folder).collect()}
    exact = duck(folder).sql("""
        SELECT CAST(time_bucket(INTERVAL 1 DAY, r.time) AS TIMESTAMP) AS bucket, s.grid_zone,
               count(DISTINCT r.sensor_id) AS sensors, count(*) AS readings
        FROM sensor_readings r JOIN sensors s ON s.sensor_id = r.sensor_id
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact) > 0
    for bucket, zone, sensors, readings in exact:
        approx, count = got[(bucket, zone)]
        assert count == readings
        if sensors < 10:
            assert approx == sensors
        else:
            assert abs(approx - sensors) <= 0.05 * sensors


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_voltage_quantiles_within_rank_bounds(spark, small, folder_name):
    folder = _folder(small, folder_name)
    groups = defaultdict(list)
    for bucket, sensor, voltage in duck(folder).sql("""
            SELECT CAST(time_bucket(INTERVAL 1 HOUR, time) AS TIMESTAMP), sensor_id, voltage
            FROM sensor_readings""").fetchall():
        groups[(bucket, sensor)].append(voltage)
    rows = jobs.approx_voltage_quantiles_hourly(spark, folder).collect()
    assert len(rows) == len(groups) > 0
    for r in rows:
        values = sorted(groups[(r.bucket, r.sensor_id)])
        n = len(values)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= slack, (r, q)


def test_log_alerts_appends_detected_rows_with_fresh_stable_ids(spark, small, odd):
    for folder in (small, odd):
        first = jobs.log_alerts(spark, folder)
        second = jobs.log_alerts(spark, folder)
        detected = jobs.detect_anomalies(spark, folder)
        cols = ["sensor_id", "metric", "value", "mean_1h", "stddev_1h", "severity"]
        assert sorted(map(tuple, first.select(*cols).collect())) == sorted(
            map(tuple, detected.select(*cols).collect()))
        rows = first.collect()
        ids = [r.alert_id for r in rows]
        assert len(ids) == len(set(ids))
        existing = {r[0] for r in duck(folder).sql("SELECT alert_id FROM alert_log").fetchall()}
        assert not existing & set(ids)
        assert all(r.resolved is False for r in rows)
        assert {str(r.detected_at) for r in rows} <= {"2031-05-10 00:00:00"}
        again = {(r.alert_id, r.sensor_id, r.metric, r.value) for r in second.collect()}
        assert again == {(r.alert_id, r.sensor_id, r.metric, r.value) for r in rows}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_chunk_stats_counts_the_newest_chunks(spark, small, folder_name):
    folder = _folder(small, folder_name)
    got = [tuple(r) for r in jobs.chunk_stats(spark, folder).collect()]
    want = duck(folder).sql("""
        SELECT CAST(time_bucket(INTERVAL 1 HOUR, time) AS TIMESTAMP) AS chunk, count(*),
               CAST(min(time) AS TIMESTAMP), CAST(max(time) AS TIMESTAMP)
        FROM sensor_readings GROUP BY 1 ORDER BY 1 DESC LIMIT 10""").fetchall()
    assert [g[:4] for g in got] == [tuple(w) for w in want]
    assert all(g[4] > 0 for g in got)


def test_health_function_equals_health_query(spark, small):
    via_sql = [tuple(r) for r in jobs.sensor_health_sql(spark, small).collect()]
    direct = [tuple(r) for r in jobs.sensor_health(spark, small).collect()]
    assert via_sql == direct and len(direct) == 1


def test_health_function_look_back_defaults_to_60_minutes(spark, small):
    jobs.sensor_health_sql(spark, small)
    name = lookups.register_health_function(spark)
    rows = spark.sql(
        f"SELECT * FROM {name}(p_sensor_id => '{jobs.HOT_METER}', "
        f"p_as_of => TIMESTAMP'2031-05-09 12:00:00+00:00')"
    ).collect()
    direct = jobs.sensor_health(spark, small, minutes=60).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in direct] and len(direct) == 1
