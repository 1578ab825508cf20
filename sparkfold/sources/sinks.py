"""Writers for reports and tables, and atomic publication of finished folders."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage


def write_ordered_lines(df: DataFrame, line: Column | str, order_by: list, path: str) -> None:
    """Write one text file of ``line`` values in ``order_by`` order.

    The rows are sorted and numbered by all tasks and stored. The task that writes the
    file puts them in the order of their numbers, whichever order it reads them in; that
    sort spills to disk and finds long runs in order already.
    """
    value = F.col(line) if isinstance(line, str) else line
    numbered = cut_lineage(df.orderBy(*order_by).select(
        value.alias("value"), F.monotonically_increasing_id().alias("place")))
    (numbered.coalesce(1).sortWithinPartitions("place").select("value")
     .write.mode("overwrite").text(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a parquet table, replacing an earlier version at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a completely written folder into place with one file-system rename.

    An existing folder at ``final`` is moved aside (kept, not deleted) first,
    so readers see either the old or the new folder, never a partial one.
    """
    fs, src = _fs_path(spark, staged)
    _, dst = _fs_path(spark, final)
    if fs.exists(dst):
        aside = f"{final.rstrip('/')}.replaced-{uuid.uuid4().hex}"
        if not fs.rename(dst, _fs_path(spark, aside)[1]):
            raise OSError(f"could not move {final} aside")
    if not fs.mkdirs(dst.getParent()) or not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {final}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging space), recursively."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
