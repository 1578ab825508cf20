"""Shared plumbing for the streaming jobs.

Every streaming job writes each micro-batch into its own ``batch_id=<n>``
partition of an output folder, replacing that partition on replay, so a
restart from the checkpoint can neither lose nor duplicate a batch.  The
current table is then the newest row per key across batches (for update-mode
outputs) or simply every row (for append-mode outputs).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.session import ship_package


#: Files that a batch takes unless told otherwise.
FILES_PER_BATCH = 1000
#: For tables whose files are in no order, so that all of them make up one batch.
ALL_FILES = 2 ** 31 - 1


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A parquet file stream over ``folder`` with an explicit schema, oldest files first.

    A batch takes at most ``files_per_batch`` files, so a backlog is worked off
    in steps of bounded size.
    """
    # Stateful Python functions capture the worker import path when the plan
    # is built, so the package is shipped before any of them is created.
    ship_package(spark)
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH).parquet(folder))


def table_source(data_dir: str, name: str) -> str:
    """Where to stream the table ``name`` of ``data_dir`` from, be it one file or a folder of files.

    Spark lists a pattern's matches, whichever they are, but takes a plain path for a
    folder; the brackets make a pattern that only the table's own path fits.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each batch to ``out_dir/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))

    return write


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
COUNT_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another provider.

    De-duplication state grows with the number of distinct records; the
    default provider holds all of it in executor memory.  The choice is
    recorded in each query's checkpoint at its first start.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        # Commit only each batch's changes instead of a full state snapshot.
        if spark.conf.get(CHANGELOG_KEY, "false") == "false":
            spark.conf.set(CHANGELOG_KEY, "true")
        # Counting the rows of the state would look up each key before it is written.
        if spark.conf.get(COUNT_ROWS_KEY, None) is None:
            spark.conf.set(COUNT_ROWS_KEY, "false")


def run_until_drained(stream: DataFrame, out_dir: str, checkpoint: str,
                      output_mode: str = "append",
                      transform: Callable[[DataFrame], DataFrame] | None = None,
                      available_now: bool = True) -> None:
    """Process everything currently available, then stop."""
    use_disk_backed_state(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out_dir, transform)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_all_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every row written by any batch (empty when nothing was written yet)."""
    from sparkfold.sources.sinks import path_exists

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out_dir)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the newest batch that updated it.

    A partial ``max_by`` aggregate, so a key updated in every batch collapses
    map-side instead of gathering all its versions in one task.
    """
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
            .select(*[c for c in rows.columns if c != "batch_id"]))
