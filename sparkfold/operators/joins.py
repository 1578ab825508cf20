"""Joins with lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup table that every executor can hold.
MOST_BROADCAST_ROWS = 500_000


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str],
                how: str = "inner", most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row for each value of ``keys``.

    A lookup of up to ``most`` rows is broadcast, so a frequent key never
    gathers in one task. A larger one is joined by a shuffle, in which adaptive execution
    splits frequent keys. ``lookup`` is counted here, so it should be stored.
    """
    small = lookup.limit(most + 1).count() <= most
    return rows.join(F.broadcast(lookup) if small else lookup, keys, how)
