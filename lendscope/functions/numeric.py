"""Exact percentages, means and rates.

Every published figure is rounded half away from zero to a fixed number of
places from its exact value. Spark's decimal division rounds its quotient to
the result type's scale first (six places or more), which can move a value that
lies just below a rounding boundary onto it. These helpers avoid the double
rounding with integer arithmetic on decimals: for n / d rounded to s places,

    q = floor((2 * |n| * 10^s + |d|) / (2 * |d|)),

taken exactly as (u - u % v) / v, then signed and scaled back. Everything stays
a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working type for exact ratios: inputs are money (two places), counts or
# already rounded percentages, so six places hold them without loss.
EXACT = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_round_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as a double.

    NULL when either side is NULL or the denominator is 0; never raises.
    """
    n = _col(num).cast(EXACT)
    d = _col(den).cast(EXACT)
    factor = F.lit(10**scale).cast("decimal(20,0)")
    u = F.abs(n) * factor * F.lit(2) + F.abs(d)
    v = F.abs(d) * F.lit(2)
    q = (u - u % v) / v
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / factor).cast("double")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, exact, rounded to two places; NULL when whole is 0 or NULL."""
    return exact_round_ratio(_col(part).cast(EXACT) * F.lit(100), whole, 2)


def mean2(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, exact, rounded to two places (NULL if none).

    Double inputs must carry at most six decimal places (they are rounded
    percentages), so the cast to the exact type is lossless.
    """
    x = _col(c).cast(EXACT)
    return exact_round_ratio(F.sum(x), F.count(x), 2)


def count_true(flag: Column | str) -> Column:
    """Aggregate: number of rows whose flag is true (NULL counts as not true)."""
    return F.sum(F.when(_col(flag), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def rate2(flag: Column | str) -> Column:
    """Aggregate: 100 * rows with the flag true / all rows, rounded to two places."""
    return exact_round_ratio(count_true(flag) * F.lit(100), F.count(F.lit(1)), 2)


def share2(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole for counts, rounded to two places; NULL when whole is 0."""
    return exact_round_ratio(_col(part).cast(EXACT) * F.lit(100), whole, 2)
