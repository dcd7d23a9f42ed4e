"""Exact decimal arithmetic for report measures.

Money stays decimal end to end. A rounded ratio is reduced to one fraction
``num / den`` and rounded half away from zero with integer division, so the
result never depends on how an engine rounds an intermediate quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide working type: money has 2 places, discounts 2, products of the two 4.
WORK = DecimalType(38, 6)


def money_type(scale: int = 2) -> DecimalType:
    return DecimalType(38, scale)


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncated toward zero (SQL ``div``); exact on decimals."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when ``den`` is 0 or NULL, or ``num`` is NULL. The magnitude is
    ``(2·10^s·|n| + |d|) div (2·|d|)``, exact for decimal or integral inputs;
    the sign is applied afterwards.
    """
    n = num.cast(WORK)
    d = den.cast(WORK)
    twice_d = (F.abs(d) * F.lit(2)).cast(WORK)
    mag = int_div((F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)).cast(WORK), F.when(d != 0, twice_d))
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    unit = F.lit(Decimal(1).scaleb(-scale))
    value = (signed.cast(DecimalType(38, 0)) * unit).cast(money_type(scale))
    return F.when((d != 0) & n.isNotNull(), value)


def pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 · part / whole`` rounded half away from zero; NULL for a 0 or NULL whole."""
    return round_ratio(part.cast(WORK) * F.lit(100), whole, scale)


def growth_pct(current: Column, previous: Column, scale: int = 2) -> Column:
    """Percentage change against a positive previous value, else NULL."""
    return F.when(previous > 0, pct(current.cast(WORK) - previous.cast(WORK), previous, scale))


def money(total: Column, scale: int = 2) -> Column:
    """A decimal sum rounded half away from zero and widened to ``decimal(38, scale)``."""
    return F.round(total.cast(WORK), scale).cast(money_type(scale))


def mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded to ``scale`` places; NULL for no values."""
    return round_ratio(total, count, scale)


def truncated_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """Mean truncated toward zero to a whole number, shown with ``scale`` places."""
    q = int_div(total.cast(WORK), F.when(count != 0, count).cast(WORK))
    return q.cast(DecimalType(38, 0)).cast(money_type(scale))


def truncated_growth_pct(current: Column, previous: Column) -> Column:
    """``((current - previous) div previous) · 100`` with integer truncation, when previous > 0."""
    q = int_div((current - previous).cast("long"), F.when(previous > 0, previous).cast("long"))
    return (q * F.lit(100)).cast(money_type(2))
