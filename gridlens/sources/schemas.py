"""Declared schemas of every relation.  Readers always pass these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DBL = T.DoubleType()

VOLTAGE_T = T.DecimalType(8, 3)
CURRENT_T = T.DecimalType(8, 3)
TEMPERATURE_T = T.DecimalType(6, 2)
POWER_FACTOR_T = T.DecimalType(4, 3)
FREQUENCY_T = T.DecimalType(5, 2)
ALERT_VALUE_T = T.DecimalType(10, 3)

# Maximum text lengths declared by the registry, readings and alert log.
SENSOR_ID_MAX = 20
LOCATION_MAX = 100
GRID_ZONE_MAX = 10
SENSOR_TYPE_MAX = 50
METRIC_MAX = 20
SEVERITY_MAX = 10
SEVERITIES = ("warning", "critical")

SENSORS = T.StructType([
    _f("sensor_id", STR), _f("location", STR), _f("grid_zone", STR),
    _f("sensor_type", STR), _f("installed_at", TS), _f("is_active", BOOL),
])

SENSOR_REGISTRATIONS = T.StructType([
    _f("request_seq", LONG), _f("submitted_at", TS), _f("sensor_id", STR),
    _f("location", STR), _f("grid_zone", STR), _f("sensor_type", STR),
    _f("installed_at", TS), _f("is_active", BOOL),
])

SENSOR_READINGS = T.StructType([
    _f("reading_id", LONG), _f("time", TS), _f("sensor_id", STR),
    _f("voltage", VOLTAGE_T), _f("current", CURRENT_T), _f("temperature", TEMPERATURE_T),
    _f("power_factor", POWER_FACTOR_T), _f("frequency", FREQUENCY_T),
])

READING_FEED = T.StructType([
    _f("batch_id", LONG), _f("received_at", TS), _f("record_seq", INT),
    _f("time", STR), _f("sensor_id", STR), _f("voltage", DBL), _f("current", DBL),
    _f("temperature", DBL), _f("power_factor", DBL), _f("frequency", DBL),
])

ALERT_LOG = T.StructType([
    _f("alert_id", LONG), _f("detected_at", TS), _f("sensor_id", STR), _f("metric", STR),
    _f("value", ALERT_VALUE_T), _f("mean_1h", ALERT_VALUE_T), _f("stddev_1h", ALERT_VALUE_T),
    _f("severity", STR), _f("resolved", BOOL),
])

KPI_SUMMARY = T.StructType([
    _f("bucket", TS), _f("sensor_id", STR), _f("avg_voltage", VOLTAGE_T),
    _f("avg_current", CURRENT_T), _f("avg_temperature", TEMPERATURE_T),
    _f("avg_power_factor", POWER_FACTOR_T), _f("reading_count", INT), _f("alert_count", INT),
])

SENSOR_HOURLY_SUMMARY = T.StructType([
    _f("bucket", TS), _f("sensor_id", STR), _f("avg_voltage", VOLTAGE_T),
    _f("min_voltage", VOLTAGE_T), _f("max_voltage", VOLTAGE_T), _f("avg_current", CURRENT_T),
    _f("avg_temperature", TEMPERATURE_T), _f("max_temperature", TEMPERATURE_T),
    _f("avg_power_factor", POWER_FACTOR_T), _f("reading_count", LONG),
])

ZONE_DAILY_SUMMARY = T.StructType([
    _f("bucket", TS), _f("grid_zone", STR), _f("avg_voltage", VOLTAGE_T),
    _f("avg_current", CURRENT_T), _f("avg_temperature", TEMPERATURE_T),
    _f("reading_count", LONG), _f("active_sensors", LONG),
])

SENSOR_HOURLY_PARTIALS = T.StructType([
    _f("partial_id", LONG), _f("bucket", TS), _f("sensor_id", STR), _f("reading_count", LONG),
    _f("sum_voltage", T.DecimalType(18, 3)), _f("sum_current", T.DecimalType(18, 3)),
    _f("sum_temperature", T.DecimalType(18, 2)),
])

SCHEMAS: dict[str, T.StructType] = {
    "sensors": SENSORS,
    "sensor_registrations": SENSOR_REGISTRATIONS,
    "sensor_readings": SENSOR_READINGS,
    "reading_feed": READING_FEED,
    "alert_log": ALERT_LOG,
    "kpi_summary": KPI_SUMMARY,
    "sensor_hourly_summary": SENSOR_HOURLY_SUMMARY,
    "zone_daily_summary": ZONE_DAILY_SUMMARY,
    "sensor_hourly_partials": SENSOR_HOURLY_PARTIALS,
}
