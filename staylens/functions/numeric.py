"""Exact means and rounding that match decimal arithmetic.

Reports round half away from zero.  Money is decimal, so its means are taken
as exact decimal quotients and rounded in decimal.  Means of doubles are
brought to ten decimal places before rounding, which removes binary noise
such as 7.004999999999999 for 7.005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec_mean(total: Column, count: Column) -> Column:
    """Exact quotient of a decimal sum (of at most 22 integer digits) by a count; null for no values.

    The sum is narrowed to decimal(24,2) so that Spark keeps 16 decimal places
    in the quotient instead of the 6 that ``avg`` keeps.
    """
    return F.try_divide(total.cast("decimal(24,2)"), count)


def dec_avg(c: Column | str) -> Column:
    """Exact mean of a money column (decimal with two places), skipping nulls."""
    c = _col(c)
    return dec_mean(F.sum(c), F.count(c))


def round_dec(c: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(c, places).cast("double")


def round_dbl(c: Column, places: int = 2) -> Column:
    """Round a double half away from zero (after ten-place normalisation); NaN and infinities give null."""
    return F.round(c.try_cast("decimal(38,10)"), places).cast("double")


def pct(part: Column, whole: Column, places: int | None = 2) -> Column:
    """100 * part / whole, exact in decimal, rounded half away from zero; null when whole is 0 or null."""
    value = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return round_dec(value, places) if places is not None else value.cast("double")


def exact_div(num: Column, den: Column, scale: int = 0) -> Column:
    """Quotient of an exact sum (``scale`` decimals, at most 22 integer digits) by a count, kept as a decimal."""
    return F.try_divide(num.cast(f"decimal({22 + scale},{scale})"), den)


def int_avg(c: Column | str) -> Column:
    """Exact mean of an integer column as a decimal, skipping nulls."""
    c = _col(c)
    return exact_div(F.sum(c), F.count(c), 0)


def dbl_avg(c: Column | str) -> Column:
    c = _col(c)
    return F.avg(c.cast("double"))
