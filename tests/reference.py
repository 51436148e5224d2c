"""Compare a Spark job's result with a reference query run in DuckDB.

Both sides are reduced to multisets of normalized rows: timestamps as naive
UTC datetimes, decimals by value, floats to 9 significant digits, arrays as
tuples.  Column names must match, in order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("sensors", "sensor_registrations", "sensor_readings", "reading_feed", "alert_log",
          "kpi_summary", "sensor_hourly_summary", "zone_daily_summary", "sensor_hourly_partials")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return _Approx(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


class _Approx(float):
    """A float that equals any float within a relative 1e-9 (hash ignores it)."""

    def __eq__(self, other):
        if other is None:
            return False
        return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def _key(row):
    return tuple(0.0 if isinstance(v, float) else v for v in row)


def _matched(a: list, b: list):
    """Multiset difference a - b, matching rows that agree up to float tolerance."""
    pool: dict = {}
    for r in b:
        pool.setdefault(_key(r), []).append(r)
    left = []
    for r in a:
        cands = pool.get(_key(r), [])
        for i, c in enumerate(cands):
            if all(x == y for x, y in zip(r, c)):
                cands.pop(i)
                break
        else:
            left.append(r)
    return left


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def compare(df, sql: str, folder: str, columns: list[str] | None = None):
    """Returns (spark_rows, sql_rows, missing, extra) for a Spark DataFrame and a DuckDB query."""
    cols = columns or df.columns
    spark_rows = rows_of(tuple(r) for r in df.select(*cols).collect())
    rel = duck(folder).sql(sql)
    names = [d[0] for d in rel.description]
    assert names == list(cols), f"columns differ: {names} != {cols}"
    sql_rows = rows_of(rel.fetchall())
    a, b = list(sql_rows.elements()), list(spark_rows.elements())
    return spark_rows, sql_rows, _matched(a, b), _matched(b, a)
