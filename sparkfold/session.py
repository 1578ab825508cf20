"""Session set-up and shared storage helpers.

Jobs never pick storage locations of their own: durable intermediate data
(lineage cuts, streaming checkpoints, keyed tables) lives under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for the
# TIMESTAMP_NTZ-like inputs and adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sparkfold",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs' semantics depend on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Without that setting, the folder given to ``setCheckpointDir`` is used. Raises
    when a cluster has neither: jobs must not fall back to a machine-local folder,
    which executors on other hosts cannot see. In local mode the only executor is
    this machine, so a private folder is shared by construction; it is chosen once
    for each application.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="sparkfold-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages restart from it, not from the scan.

    Uses a reliable checkpoint in the shared folder, so a lost executor does not
    force recomputation of everything upstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later stages start from the written files, so neither a lost executor nor a
    second use of the result repeats the work above it. The files are compressed by
    column, and take far less room than a checkpoint, but do not keep the rows' order.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, buckets: int, purpose: str) -> Iterator[DataFrame]:
    """``df`` stored in ``buckets`` by ``key``, for work that joins or groups by ``key`` many times.

    Such steps need no shuffle, which reading plain files would. The table has a name only while
    the block runs, so results must be stored before it ends.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).sortWithinPartitions(key)
     .write.bucketBy(buckets, key).sortBy(key).option("path", fresh_dir(spark, purpose)).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        # The files are not the table's own and stay in the shared folder.
        spark.sql(f"DROP TABLE {name}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in every Python worker of the session.

    Equivalent to ``spark-submit --py-files``: the package is zipped once per
    application and added with ``addPyFile``, so callbacks that run in worker
    processes (``foreachBatch``, grouped-state functions) can import it
    wherever the driver was started.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sparkfold-pkg-"), "sparkfold.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields fewer splits.

    CPU-heavy stages (regex parsing, distance kernels) otherwise run in as
    many tasks as the input has splits; a large input already has more
    splits than cores and is returned unchanged.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
