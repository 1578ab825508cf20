"""Window operators that stay balanced when one group holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.operators.joins import join_lookup
from sparkfold.session import cut_lineage


def _sliced(df: DataFrame, columns: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` range partitioned on ``columns``, each row with the number of its partition as ``_slice``.

    Stored, so that every reader sees the same partition assignment.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cut_lineage(df.repartitionByRange(n, *[F.col(c) for c in columns])
                       .withColumn("_slice", F.spark_partition_id()))


def lag_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      values: Sequence[str], prefix: str = "prev_",
                      partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><value>`` columns holding the previous row's values in each group.

    Equivalent to ``lag(value) over (partition by keys order by order)`` with a
    total ``order``, but a large group is not held by one task: rows are range
    partitioned on ``keys + order``, so a hot group spans several partitions;
    the lag is taken inside each partition's slice of a group, and each
    slice's first row takes the values of the previous slice's last row, found
    in a table of at most one row per group and partition.
    """
    tagged = _sliced(df, [*keys, *order], partitions)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    within = tagged.select(
        "*", F.row_number().over(in_slice).alias("_pos"),
        *[F.lag(v).over(in_slice).alias(f"{prefix}{v}") for v in values])
    last = (tagged.groupBy(*keys, "_slice")
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last")))
    slices = Window.partitionBy(*keys).orderBy("_slice")
    carry = last.select(*keys, "_slice", F.lag("_last").over(slices).alias("_carry"))
    joined = within.join(carry, [*keys, "_slice"], "left")

    def prev(v: str) -> Column:
        return F.when(F.col("_pos") == 1, F.col("_carry")[v]).otherwise(F.col(f"{prefix}{v}"))

    return joined.select(*df.columns, *[prev(v).alias(f"{prefix}{v}") for v in values])


def totals_of_earlier(df: DataFrame, keys: Sequence[str], order: str, value: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``n_earlier`` and ``sum_earlier``: how many rows of the same group have a strictly
    smaller ``order``, and the sum of their ``value`` (0 without any).

    ``order`` is a whole number and ``keys`` are not null. Rows that are equal in both do not
    count for each other. Like :func:`lag_within_groups`, a large group is cut into slices: totals run inside each
    slice and start from the totals of the slices before it.
    """
    # Rows with equal keys and order always share a slice.
    tagged = _sliced(df, [*keys, order], partitions)
    earlier = (Window.partitionBy(*keys, "_slice").orderBy(order)
               .rangeBetween(Window.unboundedPreceding, -1))
    within = tagged.select("*", F.count(F.lit(1)).over(earlier).alias("_n"),
                           F.coalesce(F.sum(value).over(earlier), F.lit(0.0)).alias("_sum"))
    slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each group and slice.
    before = (tagged.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"))
              .select(*keys, "_slice", F.sum("n").over(slices).alias("_n_before"),
                      F.sum("s").over(slices).alias("_sum_before"))
              .where(F.col("_n_before").isNotNull()))
    joined = join_lookup(within, cut_lineage(before), [*keys, "_slice"], "left")
    return joined.select(*df.columns, (F.col("_n") + F.coalesce("_n_before", F.lit(0))).alias("n_earlier"),
                         (F.col("_sum") + F.coalesce("_sum_before", F.lit(0.0))).alias("sum_earlier"))


def lower_medians(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Per group, its number of rows ``n`` and their lower median: the ``value`` at position
    ceil(n / 2) in ascending order.

    A large group is cut into slices of sorted rows. Their sizes tell which slice holds the
    median and where, so no task sorts or holds a whole group.
    """
    tagged = _sliced(df.select(*keys, value), [*keys, value], partitions)
    group = Window.partitionBy(*keys)
    sizes = (tagged.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_upto", F.sum("_size").over(group.orderBy("_slice")))
             .withColumn("n", F.sum("_size").over(group))
             .withColumn("_place", F.ceil(F.col("n") / 2) - (F.col("_upto") - F.col("_size"))))
    # One slice for each group.
    holding = cut_lineage(sizes.where("_place between 1 and _size").select(*keys, "_slice", "n", "_place"))
    place = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(value))
    return (join_lookup(tagged, holding, [*keys, "_slice"]).withColumn("_at", place)
            .where("_at = _place").select(*keys, "n", value))
