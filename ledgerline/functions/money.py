"""Money arithmetic.

Amounts are stored as doubles, but sums, means and rounding are done on decimals
so that results are exact and a half cent always rounds away from zero.
An amount too large for the type fails the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,10)"


def as_money(col: Column | str) -> Column:
    """The exact decimal value of an amount column."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def times(price: Column, units: Column) -> Column:
    """``price`` for so many units, with all decimals: wider types would make Spark cut some of them."""
    return price.cast("decimal(20,10)") * units.cast("decimal(17,0)")


def round_money(col: Column) -> Column:
    """Round a decimal to cents, halves away from zero, and return a double."""
    return F.round(col, 2).cast("double")


def money_sum(col: Column | str, zero_if_empty: bool = False) -> Column:
    """Exact decimal sum of an amount, rounded to cents."""
    total = round_money(F.sum(as_money(col)))
    return F.coalesce(total, F.lit(0.0)) if zero_if_empty else total


def mean_in_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded once, to cents, halves away from zero; NULL for a count of 0.

    Whole cents come from an integer division, so no digit of the quotient is cut before it is rounded.
    """
    n = F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    half_cents, cents = n * F.lit(Decimal("0.005")), n * F.lit(Decimal("0.01"))
    size = F.call_function("div", F.abs(total).cast("decimal(34,10)") + half_cents, cents)
    return F.when(total < 0, -size).otherwise(size) / F.lit(100.0)


def money_avg(col: Column | str) -> Column:
    """Exact mean of an amount, rounded to cents; NULL for no values."""
    return mean_in_cents(F.sum(as_money(col)), F.count(col))
