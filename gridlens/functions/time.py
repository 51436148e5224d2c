"""Time helpers built from JVM-side expressions.

Buckets are computed on epoch microseconds, so they are UTC whatever the
session zone is, and a reading exactly on a boundary falls in the later
bucket (buckets are half-open).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
}


def interval_micros(spec: str | int | _dt.timedelta) -> int:
    """Length of an interval such as '1 hour', '90 days' or '15 minutes' in microseconds."""
    if isinstance(spec, int):
        return spec
    if isinstance(spec, _dt.timedelta):
        return (spec.days * 86_400 + spec.seconds) * MICROS_PER_SECOND + spec.microseconds
    parts = spec.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"interval must look like '3 hours', got {spec!r}")
    amount, unit = parts
    unit = unit.rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unknown interval unit in {spec!r}")
    return int(float(amount) * _UNITS[unit])


def as_instant(value: str | _dt.datetime) -> _dt.datetime:
    """A timezone-aware UTC datetime from an ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def instant_micros(value: str | _dt.datetime) -> int:
    """Epoch microseconds of an instant."""
    delta = as_instant(value) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(micros: int) -> Column:
    """A timestamp literal given epoch microseconds."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def micros(col: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_micros(us: Column, width: int) -> Column:
    """Epoch microseconds rounded down to a multiple of ``width`` (negative-safe)."""
    return us - F.pmod(us, F.lit(width).cast("long"))


def bucket_start(col: Column | str, width: str | int = "1 hour") -> Column:
    """Start of the UTC bucket of ``width`` that holds the timestamp (time_bucket)."""
    return F.timestamp_micros(floor_micros(micros(col), interval_micros(width)))


def hour_start(col: Column | str) -> Column:
    return bucket_start(col, MICROS_PER_HOUR)


def day_start(col: Column | str) -> Column:
    return bucket_start(col, MICROS_PER_DAY)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((micros(end) - micros(start)) / F.lit(MICROS_PER_SECOND)).cast("long")


# ISO-8601 date-time: date, 'T' or one space, time, optional fraction, optional
# 'Z' or +hh:mm / -hh:mm offset.  No offset means UTC.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
)


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else gives null.

    Fractions finer than a microsecond are truncated.  Calendar-invalid
    dates and out-of-range fields give null rather than an error.
    """
    t = F.col(text) if isinstance(text, str) else text

    # Once the pattern matches, date and time sit at fixed positions
    # (yyyy-mm-ddThh:mm:ss is 19 characters); only the tail after them,
    # an optional fraction then an optional zone, needs a second, short match.
    def field(pos: int, size: int) -> Column:
        return F.substring(t, pos, size)

    matched = t.rlike(ISO_PATTERN)
    tail = t.substr(F.lit(20), F.length(t))
    digits = F.regexp_extract(tail, r"^(\.\d+)?", 1)
    zone = tail.substr(F.length(digits) + 1, F.length(tail))
    frac = F.rpad(F.when(digits == "", F.lit(".")).otherwise(digits), 7, "0")
    seconds = F.concat(field(18, 2), frac).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(
        field(1, 4).try_cast("int"),
        field(6, 2).try_cast("int"),
        field(9, 2).try_cast("int"),
        field(12, 2).try_cast("int"),
        field(15, 2).try_cast("int"),
        seconds,
        F.lit("UTC"),
    )
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (off_h * 60 + off_m)
    )
    valid = (
        matched
        & (field(18, 2).try_cast("int") < 60)
        & ((zone == "") | (zone == "Z") | ((off_h <= 23) & (off_m <= 59)))
    )
    instant = F.timestamp_micros(
        micros(local) - offset_min.cast("long") * F.lit(MICROS_PER_MINUTE)
    )
    return F.when(valid & local.isNotNull(), instant)
