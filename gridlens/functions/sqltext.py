"""Fragments of DuckDB SQL used by the reference queries that check the Spark jobs.

The reference queries state each result independently of the Spark plans,
in a second engine, so tests can compare the two.  These helpers write the
recurring pieces: UTC buckets from epoch microseconds and exact rounded
means from integer sums.
"""

from __future__ import annotations


def duck_bucket(col: str, width_us: int) -> str:
    """UTC bucket start of a timestamp column as TIMESTAMPTZ."""
    return f"to_timestamp(CAST((epoch_us({col}) // {width_us}) * {width_us // 1_000_000} AS DOUBLE))"


def duck_hour(col: str) -> str:
    return duck_bucket(col, 3_600_000_000)


def duck_day(col: str) -> str:
    return duck_bucket(col, 86_400_000_000)


def duck_mean_of(s: str, n: str, scale: int, out_scale: int, out_type: str) -> str:
    """Exact ``s / n`` (s a sum of values at ``scale`` places) rounded half away from zero."""
    up = 10 ** max(0, out_scale - scale)
    down = 10 ** max(0, scale - out_scale)
    q = f"((2 * abs({s}) * {up} + {n} * {down}) // (2 * {n} * {down}))"
    signed = f"(CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * {q}"
    step = f"CAST('{10 ** -out_scale:.{out_scale}f}' AS DECIMAL(18,{out_scale}))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST({signed} AS DECIMAL(18,0)) * {step} "
            f"AS {out_type}) END")


def duck_mean(col: str, scale: int, out_scale: int, out_type: str) -> str:
    """Exact mean of a decimal column rounded half away from zero (nulls skipped)."""
    s = f"sum(CAST({col} * {10 ** scale} AS BIGINT))"
    return duck_mean_of(s, f"count({col})", scale, out_scale, out_type)
