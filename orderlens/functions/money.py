"""Exact money arithmetic.

Sums stay in decimal so that they do not depend on addition order (which also keeps
equal totals equal for ranking), and only the final projection casts to double.
Ratios are rounded half away from zero from the exact quotient with integral
division, instead of rounding an already-rounded decimal quotient a second time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# discount_percent is a percentage: 20 means 20 %. A decimal(2,2) literal keeps the
# derived discount at decimal(21,6) for decimal(12,2) prices and decimal(5,2) rates.
PERCENT = Decimal("0.01")


def as_double(col: Column) -> Column:
    """Cast an exact amount to double for the published result."""
    return col.cast("double")


def round_ratio(numerator: Column, denominator: Column, places: int, times: int = 1) -> Column:
    """``numerator * times / denominator`` rounded half away from zero to ``places``.

    Null when either side is null or the denominator is zero. With ``k = times * 10^places``
    the rounded integer is ``sign(n) * sign(d) * ((2|n|k + |d|) div 2|d|)``, computed on
    exact decimals or longs; it becomes a double only when divided by ``10^places``.
    """
    k = times * (10**places)
    n_abs = F.abs(numerator)
    d_abs = F.abs(denominator)
    valid = numerator.isNotNull() & denominator.isNotNull() & (denominator != 0)
    # Guard the division itself so that ANSI mode never sees a zero divisor.
    safe_d = F.when(valid, d_abs)
    q = F.call_function("div", n_abs * F.lit(2 * k) + safe_d, safe_d * F.lit(2))
    sign = F.signum(numerator) * F.signum(denominator)
    return F.when(valid, (q.cast("double") * sign) / F.lit(float(10**places)))


def percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero; null on a zero base."""
    return round_ratio(numerator, denominator, places, times=100)


def round_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return round_ratio(total, count, places)


def round_amount(amount: Column, places: int = 2) -> Column:
    """An exact amount rounded half away from zero, as a double."""
    return F.round(amount, places).cast("double")
