"""How baselines are worked out: what moves between tasks grows with the readings, not with their sums."""

import contextlib
import glob
import io
import re

import pytest
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.functions.time import MICROS_PER_HOUR, micros
from gridlens.operators import anomaly, time_sums
from gridlens.plans import ingest
from gridlens.sources.tables import scan_table
from gridlens.streaming import jobs as streams
from gridlens.streaming import live, queries


def moves_of_instants(rows) -> int:
    """Shuffles in the plan of ``rows`` that carry single instants (``us``) and so grow with the readings."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        rows.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\bus#", text.getvalue()))


@pytest.mark.parametrize("job", ["detect_anomalies_ungated", "detect_anomalies_bulk_load", "trailing_stats", "visible_stats", "detect_anomalies"])
def test_each_reading_moves_once(spark, small, job):
    assert moves_of_instants(getattr(jobs, job)(spark, small)) == 1


@pytest.mark.parametrize("job", ["log_alerts", "bulk_load_readings", "history_backfill_by_day"])
def test_a_load_moves_each_reading_once_to_score_it(spark, small, job, monkeypatch):
    moves, number = [], ingest.with_alert_ids
    monkeypatch.setattr(ingest, "with_alert_ids", lambda alerts, *rest: moves.append(moves_of_instants(alerts)) or number(alerts, *rest))
    getattr(jobs, job)(spark, small)
    assert set(moves) == {1}


def test_a_stream_moves_each_reading_once_to_score_it(spark, small, monkeypatch):
    moves, classify = [], queries.classify
    monkeypatch.setattr(queries, "classify", lambda scored, *rest: moves.append(moves_of_instants(scored)) or classify(scored, *rest))
    streams.stream_anomalies(spark, small)
    assert set(moves) == {1}


def test_verdicts_taken_back_move_each_reading_once_to_score_it(spark, small, tmp_path, monkeypatch):
    moves, detect = [], queries.detect_anomalies

    def watched(*args, **kwargs):
        found = detect(*args, **kwargs)
        moves.append(moves_of_instants(found))
        return found

    monkeypatch.setattr(queries, "detect_anomalies", watched)
    streams.revise_anomalies(spark, f"{small}/sensor_readings.parquet", str(tmp_path))
    assert set(moves) == {1}


def test_baselines_reach_over_the_edges_of_blocks(spark):
    rows = spark.sql("""
        SELECT id AS reading_id, 'A' AS sensor_id, timestamp_micros(1800000000L * id - 3) AS time,
               CAST(id AS DECIMAL(8,3)) AS voltage, CAST(1 AS DECIMAL(8,3)) AS current, CAST(2 AS DECIMAL(6,2)) AS temperature
        FROM range(-40, 41)""")
    trailing = {row.reading_id: row.n for row in anomaly.trailing_stats(rows).collect()}
    assert trailing == {number: min(number + 41, 2) for number in range(-40, 41)}
    visible = {row.reading_id: row.n for row in anomaly.visible_stats(rows).collect()}
    assert visible == {number: min(42 - number, 81) for number in range(-40, 41)} | {-40: 81}


def plan_of(rows) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        rows.explain("formatted")
    return text.getvalue()


def test_stored_batches_are_read_back_without_a_shuffle(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in plan_of(jobs.ingest_feed_batches(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sums_of_the_history_move_as_hours(spark, small):
    assert moves_of_instants(time_sums.block_sums(scan_table(spark, small, "sensor_readings"))) == 0


def test_only_readings_near_an_edge_are_summed_by_instant(spark, small):
    readings = scan_table(spark, small, "sensor_readings")
    points = time_sums.edges(readings.limit(5).select("sensor_id", micros("time").alias("us")), MICROS_PER_HOUR)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(time_sums.moments_since(points, time_sums.block_sums(readings), readings))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\bus#[^\n]*\bcount#", plan)


def shuffle_files(spark) -> set[str]:
    dirs = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for top in dirs for path in glob.glob(f"{top}/*/shuffle_*.data")}


def test_verdicts_taken_back_leave_no_shuffle_files(spark, small, tmp_path):
    before = shuffle_files(spark)
    found = streams.revise_anomalies(spark, f"{small}/sensor_readings.parquet", str(tmp_path))
    assert shuffle_files(spark) <= before
    assert found.count() == jobs.detect_anomalies(spark, small).count()


def test_verdicts_are_the_same_when_very_many_hours_are_touched(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "FEW_METER_HOURS", 0)
    readings = scan_table(spark, small, "sensor_readings")
    for part in (1, 0):
        readings.where(F.col("reading_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        found = streams.revise_anomalies(spark, f"{tmp_path}/inbox", str(tmp_path))
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.detect_anomalies(spark, small).collect()))


def parts_dealt_to(plan: str) -> set[int]:
    """Numbers of parts that a plan's shuffles deal rows to by key or range."""
    return {int(n) for n in re.findall(r"(?:hash|range)partitioning\([^\n]*, (\d+)\)", plan)}


@pytest.mark.parametrize("job", ["detect_anomalies_ungated", "visible_stats", "trailing_stats", "detect_anomalies_bulk_load"])
def test_readings_are_dealt_to_many_parts_whatever_the_cluster_defaults_to(spark, small, job):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert parts_dealt_to(plan_of(getattr(jobs, job)(spark, small))) == {200}


@pytest.mark.parametrize("baseline", [anomaly.TRAILING, anomaly.VISIBLE])
def test_exact_squares_are_worked_out_for_few_readings_only(spark, small, baseline):
    readings = scan_table(spark, small, "sensor_readings")
    kept = anomaly.trailing_moments(readings, baseline=baseline, beyond=2)
    assert 0 < kept.count() < readings.count() / 2
    every = anomaly.classify(anomaly.trailing_moments(readings, baseline=baseline), anomaly.ALERT_ID_COLS)
    assert sorted(map(str, anomaly.detect_anomalies(readings, baseline).collect())) == sorted(map(str, every.collect()))


@pytest.mark.parametrize("job", ["bulk_load_readings", "log_alerts"])
def test_a_load_is_scored_in_many_parts(spark, small, job, monkeypatch):
    parts, number = [], ingest.with_alert_ids
    monkeypatch.setattr(ingest, "with_alert_ids", lambda alerts, *rest: parts.append(parts_dealt_to(plan_of(alerts))) or number(alerts, *rest))
    getattr(jobs, job)(spark, small)
    assert parts == [{200}]


def test_live_ingest_scores_in_many_parts(spark, small, monkeypatch):
    parts, classify = [], live.classify
    monkeypatch.setattr(live, "classify", lambda scored, *rest: parts.append(parts_dealt_to(plan_of(scored))) or classify(scored, *rest))
    streams.live_ingest_kpis(spark, small)
    assert parts == [{200}]
