"""Runs of consecutive dates, and pairs of date intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_runs(dates: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """The longest series of consecutive dates in each group: (*keys, start, end).

    Repeated dates count once, so a group is never larger than the calendar.
    """
    days = dates.select(*keys, date).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(date))
    # The date and its place in the group grow alike exactly within a run.
    return (days.withColumn("_run", F.date_sub(date, place))
            .groupBy(*keys, "_run").agg(F.min(date).alias("start"), F.max(date).alias("end"))
            .drop("_run"))


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], condition: Column,
                      bucket_days: int = 64) -> DataFrame:
    """Pairs of rows of ``intervals`` that are equal in ``keys`` and share at least one date.

    ``intervals`` has inclusive dates ``start`` and ``end``. ``condition`` chooses pairs by the
    columns of both rows, named ``a`` and ``b``. Each interval is copied to the spans of
    ``bucket_days`` that it touches, so rows meet only where they are near in time and a key
    with a long history is spread over tasks. A pair counts in the span in which its common
    dates begin, and so once.
    """
    def bucket(date: Column) -> Column:
        return F.floor(F.unix_date(date) / F.lit(bucket_days))

    row = F.struct(*intervals.columns)
    placed = intervals.select(*keys, row.alias("a"), F.explode(
        F.sequence(bucket(F.col("start")), bucket(F.col("end")))).alias("bucket"))
    first_common = F.greatest("a.start", "b.start")
    return (placed.join(placed.withColumnRenamed("a", "b"), [*keys, "bucket"])
            .where(condition & (first_common <= F.least("a.end", "b.end"))
                   & (bucket(first_common) == F.col("bucket")))
            .select("a", "b"))
