"""Streaming classification of digit images with a stored random forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.plans import digits as batch
from sparkfold.session import fresh_dir
from sparkfold.sources import digits as src
from sparkfold.streaming.common import (
    read_all_batches, read_stream, run_until_drained, table_source)

IMAGE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])
SCORED_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("predicted_label", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType(IMAGE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def run_digit_scoring(spark: SparkSession, source: str, model: PipelineModel, out_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Score all images available now, labelled or not, and quarantine those with unusable pixels."""
    images = (read_stream(spark, source, IMAGE_SCHEMA, files_per_batch)
              .withColumn("reason", src.digit_reason(F.lit(0), F.col("pixels"))))
    run_until_drained(images.where("reason IS NULL").drop("reason"), f"{out_dir}/scored",
                      f"{out_dir}/_ckpt_scored",
                      transform=lambda rows: batch.forest_labels(rows, model)
                      .select("image_id", "predicted_label"))
    run_until_drained(images.where("reason IS NOT NULL"), f"{out_dir}/quarantine",
                      f"{out_dir}/_ckpt_quarantine")


def scored_images(spark: SparkSession, out_dir: str) -> DataFrame:
    """One prediction per image, however many batches brought a copy of it."""
    return (read_all_batches(spark, f"{out_dir}/scored", SCORED_SCHEMA)
            .groupBy("image_id").agg(F.min("predicted_label").alias("predicted_label")))


def quarantined_images(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_digit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test images as a stream with the stored forest; return every prediction."""
    model = batch.forest_model(batch.split_of(batch.valid_images(spark, data_dir), "train"))
    out = fresh_dir(spark, "digit_scoring")
    run_digit_scoring(spark, table_source(data_dir, "digit_test"), model, out)
    return scored_images(spark, out)
