"""Arithmetic with the rounding and null rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 3) -> Column:
    """Round to `digits` decimals, sending exact ties to the even digit.

    1/64 * 100 = 1.5625 becomes 1.562.  Spark's ``round`` would give 1.563.
    """
    scale = float(10**digits)
    return F.rint(c * scale) / scale


def rate_per_100(numerator: Column, denominator: Column, digits: int = 3) -> Column:
    """numerator / denominator * 100 in double precision, rounded half-even.

    The division comes first, as in the reports, because the order of the
    operations changes the last bit of the result.  Null when the numerator is
    null; a zero denominator gives null rather than an error.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100.0
    return round_half_even(ratio, digits)


def percent(part: Column, whole: Column) -> Column:
    """Unrounded percentage part / whole * 100."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100.0
