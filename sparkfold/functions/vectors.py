"""Column functions over numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences of two equal-length numeric arrays."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def euclidean_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length numeric arrays, evaluated in the JVM."""
    return F.sqrt(squared_distance(a, b))
