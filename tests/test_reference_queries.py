"""Every job against its DuckDB reference query, on the small and the odd tables."""

import os

import pytest
from reference import compare

from gridlens import jobs
from gridlens.operators import anomaly, lookups, reports, resolution, rollups, supply, validation
from gridlens.plans import ingest

PAIRS = {
    "detect_anomalies": anomaly.TRAILING_HOUR_ALERTS_SQL,
    "detect_anomalies_bulk_load": anomaly.BULK_LOAD_ALERTS_SQL,
    "detect_anomalies_ungated": anomaly.UNGATED_ALERTS_SQL,
    "trailing_stats": anomaly.TRAILING_STATS_SQL,
    "visible_stats": anomaly.VISIBLE_STATS_SQL,
    "score_feed_batches": ingest.SCORE_FEED_BATCHES_SQL,
    "sensor_hourly_summary": rollups.SENSOR_HOURLY_SUMMARY_SQL,
    "zone_daily_summary": rollups.ZONE_DAILY_SUMMARY_SQL,
    "hourly_alert_counts": rollups.HOURLY_ALERT_COUNTS_SQL,
    "anomaly_timeline": rollups.ANOMALY_TIMELINE_SQL,
    "zone_hourly_alert_rate": rollups.ZONE_HOURLY_ALERT_RATE_SQL,
    "load_audit": rollups.LOAD_AUDIT_SQL,
    "kpi_last_hour": rollups.KPI_LAST_HOUR_SQL,
    "hourly_kpi_refresh": rollups.HOURLY_KPI_REFRESH_SQL,
    "kpi_refresh_idempotent": rollups.HOURLY_KPI_REFRESH_SQL,
    "kpi_backfill": rollups.KPI_BACKFILL_SQL,
    "sensor_daily_coverage": rollups.SENSOR_DAILY_COVERAGE_SQL,
    "flat_voltage_hours": rollups.FLAT_VOLTAGE_HOURS_SQL,
    "expected_reading_slots": rollups.EXPECTED_READING_SLOTS_SQL,
    "refresh_hourly_rollup": rollups.REFRESH_HOURLY_ROLLUP_SQL,
    "refresh_zone_rollup": rollups.REFRESH_ZONE_ROLLUP_SQL,
    "rebuild_hourly_rollup": rollups.REBUILD_HOURLY_ROLLUP_SQL,
    "rebuild_zone_rollup": rollups.REBUILD_ZONE_ROLLUP_SQL,
    "write_hourly_chunks": rollups.WRITE_HOURLY_CHUNKS_SQL,
    "reconcile_hourly_rollup": reports.RECONCILE_HOURLY_ROLLUP_SQL,
    "sensor_alert_summary": reports.SENSOR_ALERT_SUMMARY_SQL,
    "top_alerting_sensors_daily": reports.TOP_ALERTING_SENSORS_DAILY_SQL,
    "alert_backlog_by_zone": reports.ALERT_BACKLOG_BY_ZONE_SQL,
    "inactive_sensor_readings": reports.INACTIVE_SENSOR_READINGS_SQL,
    "reading_gaps": reports.READING_GAPS_SQL,
    "duplicate_readings": reports.DUPLICATE_READINGS_SQL,
    "alert_incidents": reports.ALERT_INCIDENTS_SQL,
    "zone_load_profile": reports.ZONE_LOAD_PROFILE_SQL,
    "meter_energy_daily": supply.METER_ENERGY_DAILY_SQL,
    "zone_supply_quality": supply.ZONE_SUPPLY_QUALITY_SQL,
    "zone_rollup_from_hourly": rollups.ZONE_ROLLUP_FROM_HOURLY_SQL,
    "recent_readings": lookups.RECENT_READINGS_SQL,
    "sensor_timeline": lookups.SENSOR_TIMELINE_SQL,
    "active_alerts": lookups.ACTIVE_ALERTS_SQL,
    "history_backfill_by_day": ingest.BACKFILL_BY_DAY_SQL,
    "resolve_alerts": resolution.RESOLVED_ALERTS_SQL,
    "recent_anomalies": lookups.RECENT_ANOMALIES_SQL,
    "recent_hourly_voltage": lookups.RECENT_HOURLY_VOLTAGE_SQL,
    "kpi_trends": lookups.KPI_TRENDS_SQL,
    "sensor_health": lookups.SENSOR_HEALTH_SQL,
    "sensor_status": lookups.SENSOR_STATUS_SQL,
    "recent_alert_counts": lookups.RECENT_ALERT_COUNTS_SQL,
    "silent_sensors": lookups.SILENT_SENSORS_SQL,
    "conform_readings": validation.CONFORM_READINGS_SQL,
    "check_reading_constraints": validation.CHECK_READING_CONSTRAINTS_SQL,
    "feed_batch_audit": validation.FEED_BATCH_AUDIT_SQL,
    "late_feed_buckets": validation.LATE_FEED_BUCKETS_SQL,
    "ingest_feed_batches": validation.INGEST_FEED_BATCHES_SQL,
    "ingest_feed_quarantine": validation.INGEST_FEED_QUARANTINE_SQL,
    "bulk_load_readings": validation.BULK_LOAD_READINGS_SQL,
    "check_sensor_registrations": validation.CHECK_SENSOR_REGISTRATIONS_SQL,
    "new_sensor_keys": validation.NEW_SENSOR_KEYS_SQL,
    "register_sensors": validation.REGISTER_SENSORS_SQL,
    "registry_conflicts": validation.REGISTRY_CONFLICTS_SQL,
    "check_alert_constraints": validation.CHECK_ALERT_CONSTRAINTS_SQL,
    "check_kpi_constraints": validation.CHECK_KPI_CONSTRAINTS_SQL,
    "orphan_rows": validation.ORPHAN_ROWS_SQL,
    "apply_retention": validation.APPLY_RETENTION_SQL,
}


#: Arguments for which a reference query is written, where they aren't the defaults.
ARGUMENTS = {
    "apply_retention": {"keep": "36 hours"},
    "zone_load_profile": {"start": "2031-05-07 00:00:00+00:00", "end": "2031-05-10 00:00:00+00:00"},
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference(spark, small, name, folder_name):
    folder = os.path.join(os.path.dirname(small), folder_name)
    spark_rows, sql_rows, only_sql, only_spark = compare(
        getattr(jobs, name)(spark, folder, **ARGUMENTS.get(name, {})), PAIRS[name], folder
    )
    assert not only_sql and not only_spark, (only_sql[:3], only_spark[:3])
    assert sum(spark_rows.values()) == sum(sql_rows.values())


@pytest.mark.parametrize("name", ["detect_anomalies", "sensor_hourly_summary", "score_feed_batches",
                                  "zone_daily_summary", "reading_gaps"])
def test_busy_queries_return_rows(spark, small, name):
    assert getattr(jobs, name)(spark, small).count() > 0
