"""Ranking operators: report-wide positions and per-group top-k.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single
task.  :func:`global_position` instead numbers rows after a distributed range
sort: each sorted partition is counted, the (tiny) table of partition counts is
turned into offsets, and every row's position is its partition's offset plus
its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row index within the partition in the lower 33 bits.
_ROW_BITS = 33


def global_position(df: DataFrame, order_by: Sequence[Column | str],
                    name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order_by`` order.

    ``order_by`` must define a total order (end it with a unique key) for the
    numbering to be deterministic.  The sorted, tagged rows are checkpointed so
    the partition counts and the numbering read the same materialised data.
    The result keeps the sort order.
    """
    tagged = cut_lineage(
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()))
    # One row per non-empty partition: bounded by the partition count, so it
    # is safe to number with a single-partition window and to broadcast.
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset",
                           F.coalesce(F.sum("_n").over(
                               Window.orderBy("_pid")
                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", "_offset"))
    in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + in_partition + F.lit(1))
            .drop("_pid", "_mid", "_offset"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order.

    ``row_number() <= k`` lets the planner insert a group limit before the
    shuffle as well as after it, so at most ``k`` rows per group and map task
    cross the network — a hot group never lands whole on one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k)
            .withColumn(rank_name, F.col(rank_name).cast("int")))
