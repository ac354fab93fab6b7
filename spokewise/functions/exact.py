"""Exact decimal rounding of ratios.

Spark rounds a decimal quotient to a fixed scale before any later round(),
which can turn x.xx4999… into x.xx5 and then round the wrong way. These
helpers divide whole numbers with an integral division instead, so
round(n / d, s) is computed exactly, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _whole(c: Column, places: int) -> Column:
    """c × 10^places as an exact decimal(38,0); c must carry at most ``places`` decimals."""
    scaled = c.cast("decimal(38,10)") * F.lit(10 ** places).cast("decimal(38,0)")
    return scaled.cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, scale: int = 2, places: int = 0,
                out: str | None = None) -> Column:
    """round(num / den, scale), exact and half away from zero.

    ``places`` is the number of decimals the inputs carry (at most 10).
    NULL when den is 0 or either side is NULL.
    """
    n = _whole(num, places)
    d = _whole(den, places)
    two_d = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    # round(|n| × 10^s / |d|) = floor((2 × |n| × 10^s + |d|) / (2 × |d|))
    top = F.abs(n) * F.lit(2 * 10 ** scale).cast("decimal(38,0)") + F.abs(d)
    q = F.call_function("div", top, two_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed / F.lit(10 ** scale).cast("decimal(38,0)")
    out = out or f"decimal(10,{scale})"
    return F.when(d != 0, value.try_cast(out))


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """round(100 × part / whole, scale) of two counts; NULL when whole is 0."""
    return round_ratio(part * 100, whole, scale)
