"""Energy, supply events and load forecasts on readings made up for the test, and the forecast's error on the tables."""

import datetime as dt
from decimal import Decimal

import pytest

from gridlens import jobs
from gridlens.operators import supply
from gridlens.operators.reports import zone_load_profile
from gridlens.sources.tables import Tables

DAY = dt.datetime(2031, 5, 8)


def readings(spark, rows):
    """Readings (minutes after midnight, volts, amperes, power factor) of one meter."""
    made = [("M", DAY + dt.timedelta(minutes=at), Decimal(volts), Decimal(amperes), None if pf is None else Decimal(pf))
            for at, volts, amperes, pf in rows]
    return spark.createDataFrame(
        made, "sensor_id string, time timestamp, voltage decimal(8,3), current decimal(8,3), power_factor decimal(4,3)")


def test_energy_is_split_at_midnight_and_held_for_a_quarter_of_an_hour(spark):
    rows = [(0, 1000, 1, 1), (5, 1000, 2, None), (1435, 1000, 3, 1), (1435, 1000, 3, 1), (1445, 1000, 6, None)]
    got = {r.day: (r.energy_kwh, r.covered_hours) for r in supply.meter_energy_daily(readings(spark, rows)).collect()}
    assert got == {
        DAY: pytest.approx(((1 * 5 + 2 * 15 + 3 * 5) / 60, 25 / 60)),
        DAY + dt.timedelta(days=1): pytest.approx(((3 * 5 + 6 * 15) / 60, 20 / 60)),
    }


def test_event_over_midnight_is_one_event(spark):
    normal = [(at, 230, 1, 1) for at in range(0, 1400, 100)]
    out = [(at, 0, 1, 1) for at in (1430, 1439, 1441, 1450)]
    rows = normal + out + [(1500, 300, 1, 1), (1510, 230, 1, 1), (1520, 200, 1, 1), (4000, 200, 1, 1)]
    got = [(r.kind, r.started_at, r.ended_at, r.day) for r in supply.supply_events(readings(spark, rows)).orderBy("started_at").collect()]
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    assert got == [
        ("interruption", at(1430), at(1500), DAY),
        ("swell", at(1500), at(1510), at(1440)),
        ("dip", at(1520), at(4000), at(1440)),
    ]


def test_forecast_is_near_what_came_and_knows_nothing_of_it(spark, small):
    rows = jobs.zone_load_forecast(spark, small).collect()
    assert len(rows) == 96 * len({r.grid_zone for r in rows}) > 0
    error = sum(abs(r.forecast_kva - r.actual_kva) for r in rows)
    assert error <= 1.1 * sum(abs(r.previous_kva - r.actual_kva) for r in rows)

    day = "2031-05-09 00:00:00+00:00"
    tables = Tables(spark, small)
    earlier = tables.sensor_readings.where("time < timestamp'2031-05-09 00:00:00+00:00'")
    load = zone_load_profile(earlier, tables.sensors, "2031-05-07 00:00:00+00:00", "2031-05-10 00:00:00+00:00")
    blind = {(r.slot, r.grid_zone): r.forecast_kva for r in supply.zone_load_forecast(load, day).collect()}
    assert blind == {(r.slot, r.grid_zone): pytest.approx(r.forecast_kva) for r in rows}
