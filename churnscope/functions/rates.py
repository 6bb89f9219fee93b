"""Exact percentages and means.

Rates are published as decimals rounded half away from zero. Binary floats get
ties wrong (23 of 160 is 14.375 exactly, which must print 14.38), and Spark's
decimal division keeps only six fractional digits on wide operands, so rounding
is done here with exact integral division (SQL ``div``) on DECIMAL(38,0) operands.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def wide(c: Column | int) -> Column:
    """Integer value as DECIMAL(38,0), wide enough for products of counts."""
    if not isinstance(c, Column):
        c = F.lit(c)
    return c.cast(WIDE)


def integral_div(a: Column, b: Column) -> Column:
    """Exact integer quotient ``a div b`` (truncating) as BIGINT."""
    return F.call_function("div", a, b)


def round_ratio(num: Column | int, den: Column | int, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are integer-valued; ``den`` must be non-negative. Returns
    ``DECIMAL(precision, scale)``, or BIGINT when ``scale`` is 0; NULL when ``den``
    is NULL or 0.
    """
    n = wide(num)
    d = wide(den)
    twice = F.abs(n) * wide(2 * 10**scale) + d
    q = integral_div(twice, d * wide(2))
    signed = F.when(n < 0, -q).otherwise(q)
    if scale == 0:
        value = signed.cast("bigint")
    else:
        value = (wide(signed) * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def percent(num: Column | int, den: Column | int, scale: int = 2) -> Column:
    """``num * 100 / den`` rounded half away from zero; NULL on a zero denominator."""
    return round_ratio(wide(num) * wide(100), den, scale)


def to_units(value: Column, scale: int) -> Column:
    """A decimal with at most ``scale`` places as an exact integer count of ``10**-scale``."""
    return (value * F.lit(10**scale)).cast(WIDE)


def mean_of_rounded(total_units: Column, count: Column, scale: int = 2) -> Column:
    """Mean of ``count`` values whose exact sum is ``total_units * 10**-scale``, rounded to ``scale`` places."""
    return round_ratio(total_units, wide(count) * wide(10**scale), scale)


def mean_of_ratios(terms: list[tuple[Column, Column]], scale: int = 2) -> Column:
    """Exact mean of ``n_i * 100 / d_i`` over the terms whose ``d_i`` is neither NULL nor 0.

    Terms are put over a common denominator in DECIMAL(38,0), so the result is
    the exact rational mean rounded half away from zero. NULL when no term counts.
    """
    present = [F.coalesce(d, F.lit(0)) != 0 for _, d in terms]
    dens = [F.when(p, wide(d)).otherwise(wide(1)) for p, (_, d) in zip(present, terms)]
    nums = [F.when(p, wide(n)).otherwise(wide(0)) for p, (n, _) in zip(present, terms)]
    common = dens[0]
    for d in dens[1:]:
        common = common * d
    numerator = wide(0)
    for i, n in enumerate(nums):
        term = n
        for j, d in enumerate(dens):
            if j != i:
                term = term * d
        numerator = numerator + term
    k = sum((p.cast("int") for p in present[1:]), present[0].cast("int"))
    return F.when(k > 0, round_ratio(numerator * wide(100), common * wide(k), scale))
