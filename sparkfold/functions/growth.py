"""Scalar column functions for view growth and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symmetric_growth(a: Column, b: Column) -> Column:
    """(larger - smaller) / smaller; NULL when the smaller value is 0.

    A fall scores like a rise, and swapping the arguments changes nothing.
    """
    low = F.least(a, b)
    high = F.greatest(a, b)
    return F.when(low != 0, (high - low) / low)


def signed_growth_pct(first: Column, second: Column) -> Column:
    """Percentage change from ``first`` to ``second``; NULL when ``first`` is 0."""
    return F.when(first != 0, (second - first) / first * F.lit(100.0))


def round_half_up_1(x: Column) -> Column:
    """floor(x * 10 + 0.5) / 10, the one-decimal rounding used in reports."""
    return F.floor(x * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)


def one_decimal(x: Column) -> Column:
    """Text of ``x`` rounded half-up to one decimal, without digit grouping."""
    return F.format_string("%.1f", round_half_up_1(x))
