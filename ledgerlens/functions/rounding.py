"""Exact rounding of ratios, half away from zero.

Spark's decimal division rounds its quotient to a working scale first; rounding
that again to 2 or 3 places can differ from rounding the exact ratio once.
These helpers round the exact ratio of two integer-valued amounts with
integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)`` half away from zero, as ``decimal(38, scale)``.

    ``num`` and ``den`` must hold whole numbers. Null when either is null or
    ``den`` is 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(10**scale).cast("decimal(38,0)")
    a = (scaled * 2 + F.abs(d)).cast("decimal(38,0)")
    b = (F.abs(d) * 2).cast("decimal(38,0)")
    # Exact floor division: a - a % b is a multiple of b.
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    value = (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def round_mean(total: Column, count: Column, value_scale: int = 2, scale: int = 2) -> Column:
    """Mean of values with ``value_scale`` decimals, from their exact sum and count."""
    unit = 10**value_scale
    return round_ratio((total * F.lit(unit)).cast("decimal(38,0)"), count * F.lit(unit), scale)


def round_money(total: Column, scale: int = 2) -> Column:
    """A sum of money, already exact, as ``decimal(38, scale)``."""
    return F.round(total, scale).cast(f"decimal(38,{scale})")


def percent(part: Column, whole: Column, scale: int) -> Column:
    """``100 * part / whole`` rounded half away from zero (whole numbers in)."""
    return round_ratio(part * F.lit(100), whole, scale)
