"""Embedding vectors as whole numbers, in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest size of a scaled component. Squared distances of vectors with up to 1,024
# such components fit in 64 bits.
MOST_SCALED = 2 ** 25


def usable(vector: Column) -> Column:
    """Whether ``vector`` is present and holds neither nulls nor non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Each component as floor(``factor`` * component), an int.

    A component beyond ``MOST_SCALED`` after scaling raises an error, since distances
    would no longer fit in 64 bits.
    """
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * F.lit(float(factor)))
        too_large = F.raise_error(F.lit(f"a vector component times {factor} exceeds {MOST_SCALED}"))
        return F.when(F.abs(value) <= MOST_SCALED, value.cast("int")).otherwise(too_large.cast("int"))

    return F.transform(vector, whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` numbers, as an int64 matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def with_totals(rows: DataFrame, totals: DataFrame, key: str, most_broadcast: int) -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row for each value of ``key``.

    Nulls match nulls. ``totals`` must be stored; it is broadcast if it has at most
    ``most_broadcast`` rows, and otherwise joined by a shuffle that adaptive execution
    splits where one key is frequent.
    """
    small = totals.count() <= most_broadcast
    other = totals.withColumnRenamed(key, "total_key")
    return (rows.join(F.broadcast(other) if small else other,
                      F.col(key).eqNullSafe(F.col("total_key")), "left").drop("total_key"))
