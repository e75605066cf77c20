"""Exact ratios and the two rounding rules the reports use.

Daily shares and rates are exact decimals rounded half away from zero.  The
period totals of the reports are doubles rounded half to even.  Counts are
cast to small decimals before dividing so that Spark keeps enough fractional
digits (about 19) for the final rounding to be exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_zero(c) -> Column:
    """Null in place of 0, so that a zero denominator yields null."""
    c = _col(c)
    return F.when(c != 0, c)


def decimal_ratio(numerator, denominator, scale: int, places: int = 2, result: str = "decimal(18,2)") -> Column:
    """``round(numerator * scale / denominator, places)``, half away from zero.

    Multiplies before dividing, on decimals, as exact SQL arithmetic would.
    A null or zero denominator gives null instead of an error.  Integer
    inputs are cast to ``decimal(12,0)`` / ``decimal(19,0)`` so the quotient
    keeps 19 fractional digits.
    """
    digits = len(str(scale))
    num = _col(numerator).cast("decimal(12,0)") * F.lit(scale).cast(f"decimal({digits},0)")
    den = null_if_zero(_col(denominator)).cast("decimal(19,0)")
    return F.round(num / den, places).cast(result)


def decimal_change(current, previous, places: int = 2) -> Column:
    """Percent change ``(current - previous) * 100 / previous`` on 2-place decimals.

    Null when either side is null or the previous value is 0.
    """
    cur = _col(current).cast("decimal(18,2)")
    prev = null_if_zero(_col(previous)).cast("decimal(18,2)")
    return F.round((cur - prev) * F.lit(100).cast("decimal(3,0)") / prev, places).cast("decimal(18,2)")


def round_half_even(c, places: int = 2) -> Column:
    """Round a double to ``places`` with ties to even, as array libraries do.

    Scales by a power of ten, rounds to the nearest integer (``rint``) and
    scales back.  ``bround`` differs on values such as 1.015 whose binary form
    lies just below the tie.
    """
    factor = 10.0**places
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def double_rate(numerator, denominator, scale: float = 100000.0, places: int = 2) -> Column:
    """``numerator / denominator * scale`` in double, rounded half to even.

    Divides before scaling.  Null when the denominator is null or 0.
    """
    ratio = _col(numerator).cast("double") / null_if_zero(_col(denominator)).cast("double") * F.lit(scale)
    return round_half_even(ratio, places)
