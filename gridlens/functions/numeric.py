"""Exact decimal arithmetic for means, deviations and sigma thresholds.

Stored measures are fixed-point decimals.  They are turned into whole
numbers of their last decimal place ("unscaled" values), summed exactly, and
only the reported figures are rounded, half away from zero, once.  Averages
of averages are never used.  Sigma thresholds are decided exactly; a
double-precision estimate only settles values that lie far from every
threshold, with a margin many orders above its rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scored measures and their stored decimal places.
METRICS: tuple[tuple[str, int], ...] = (("voltage", 3), ("current", 3), ("temperature", 2))

WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unscaled(col: Column | str, scale: int) -> Column:
    """A decimal column with ``scale`` places as a whole number of its last place."""
    return (_c(col) * F.lit(10**scale)).cast("long")


def wide(col: Column) -> Column:
    """Cast to a 38-digit whole decimal, the type used for exact moments."""
    return col.cast(WIDE)


def idiv(a: Column, b: Column) -> Column:
    """Exact integral division of non-negative whole decimals.

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient is an exact
    whole number and no rounding of the division can creep in.
    """
    return ((a - a % b) / b).cast(WIDE)


def rounded_ratio(total: Column, count: Column, in_scale: int, out_scale: int,
                  out_type: str) -> Column:
    """``total / count`` rounded half away from zero to ``out_scale`` places.

    ``total`` is a sum of unscaled values at ``in_scale`` places.  Null when
    ``count`` is 0 or null.
    """
    up = max(0, out_scale - in_scale)
    down = max(0, in_scale - out_scale)
    num = F.abs(wide(total)) * F.lit(10**up).cast(WIDE)
    den = wide(count) * F.lit(10**down).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    quotient = idiv(wide(two * num + den), wide(two * den))
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    scaled = signed.cast(WIDE) / F.lit(10**out_scale).cast(WIDE)
    return F.when(count > 0, scaled.cast(out_type))


def rounded_mean(col: Column | str, scale: int, out_scale: int, out_type: str) -> Column:
    """Aggregate: exact mean of a decimal column, rounded once to ``out_scale``.

    Nulls are skipped; a group with no values gives null.
    """
    c = _c(col)
    return rounded_ratio(F.sum(unscaled(c, scale)), F.count(c), scale, out_scale, out_type)


def spread(n: Column, s: Column, q: Column) -> Column:
    """``n*Q - S^2``: n squared times the population variance, exactly.

    It is positive exactly when the sample deviation is above zero, and it
    is zero for a single value.
    """
    return wide(wide(n) * wide(q) - wide(s) * wide(s))


def exceeds_sigmas(x: Column, n: Column, s: Column, d: Column, k: int) -> Column:
    """True when ``|x - S/n| > k`` sample deviations, decided exactly.

    With ``D = n*Q - S^2`` the test is ``(n*x - S)^2 * (n - 1) > k^2 * n * D``,
    both sides whole numbers, so no rounding can flip a value that sits on
    the threshold.
    """
    dev = wide(wide(n) * wide(x) - wide(s))
    left = wide(wide(dev * dev) * wide(n - 1))
    right = wide(F.lit(k * k).cast(WIDE) * wide(wide(n) * d))
    return left > right


# Relative margins of the double-precision fast path.  Doubles carry about
# 1e-16 relative error; when the spread is at least SPREAD_FLOOR of n*Q the
# estimated z^2 is off by far less than BAND, so only values within BAND of a
# threshold (or with a near-zero spread) need the exact decimal test.
SPREAD_FLOOR = 1e-9
BAND = 1e-4


def _approx(n: Column, s: Column, q: Column):
    nd, sd, qd = n.cast("double"), s.cast("double"), q.cast("double")
    nq = nd * qd
    d = nq - sd * sd
    safe = (n >= 2) & (d > F.lit(SPREAD_FLOOR) * nq)
    return nd, sd, d, safe


def positive_spread(n: Column, s: Column, q: Column) -> Column:
    """True when the sample deviation is above zero, decided exactly."""
    _, _, _, safe = _approx(n, s, q)
    return F.when(safe, F.lit(True)).otherwise((n >= 2) & (spread(n, s, q) > 0))


def severity(x: Column, n: Column, s: Column, q: Column,
             warn: int = 2, critical: int = 3) -> Column:
    """'critical' above ``critical`` sigmas, else 'warning' above ``warn``; null otherwise.

    Needs a deviation above zero; a value with none gets null.  Most values
    are decided from a double-precision estimate of z^2; values near a
    threshold, and baselines with a near-zero spread, use the exact test.
    """
    nd, sd, d_apx, safe = _approx(n, s, q)
    dev = nd * x.cast("double") - sd
    z2 = dev * dev * (nd - 1) / (nd * d_apx)
    near = F.lit(False)
    for k in (warn, critical):
        near = near | (F.abs(z2 - F.lit(float(k * k))) <= F.lit(BAND * k * k))
    fast = (F.when(z2 > F.lit(float(critical ** 2)), F.lit("critical"))
            .when(z2 > F.lit(float(warn ** 2)), F.lit("warning")))
    d = spread(n, s, q)
    ok = (n >= 2) & (d > 0)
    exact = (
        F.when(ok & exceeds_sigmas(x, n, s, d, critical), F.lit("critical"))
        .when(ok & exceeds_sigmas(x, n, s, d, warn), F.lit("warning"))
    )
    return F.when(x.isNull() | (n < 2), F.lit(None).cast("string")).when(
        safe & ~near, fast
    ).otherwise(exact)


def may_exceed(x: Column, n: Column, s: Column, q: Column, k: int) -> Column:
    """False only for values that are surely within ``k`` sigmas; much cheaper than ``severity``."""
    nd, sd, d, safe = _approx(n, s, q)
    dev = nd * x.cast("double") - sd
    within = safe & (dev * dev * (nd - 1) < F.lit(k * k * (1 - 2 * BAND)) * nd * d)
    return x.isNotNull() & (n >= 2) & ~within


def mean_at(s: Column, n: Column, scale: int, out_scale: int = 3,
            out_type: str = "decimal(10,3)") -> Column:
    """Mean of a baseline from its moments, as a rounded decimal."""
    return rounded_ratio(s, n, scale, out_scale, out_type)


def sample_sd(n: Column, s: Column, q: Column, scale: int) -> Column:
    """Sample standard deviation from moments, as a double in the measure's units."""
    d = spread(n, s, q)
    var = d.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))) / F.lit(float(10**scale)))


def sample_sd_at(n: Column, s: Column, q: Column, scale: int,
                 out_type: str = "decimal(10,3)") -> Column:
    """Sample standard deviation rounded to three places."""
    return F.round(sample_sd(n, s, q, scale), 3).cast(out_type)


def mean_double(s: Column, n: Column, scale: int) -> Column:
    """Mean from moments as a double in the measure's units."""
    return F.when(n > 0, s.cast("double") / n.cast("double") / F.lit(float(10**scale)))
