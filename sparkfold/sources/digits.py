"""Labelled 28x28 digit images: validation, de-duplication and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_PIXELS = 784
MAX_LEVEL = 255
N_CLASSES = 10


def digit_reason(label: Column, pixels: Column) -> Column:
    """NULL for a valid image, else the first failing check: label, length or range."""
    bad_pixel = F.exists(pixels, lambda p: p.isNull() | (p < 0) | (p > MAX_LEVEL))
    return (F.when(label.isNull() | (label < 0) | (label > N_CLASSES - 1), F.lit("label"))
            .when(pixels.isNull() | (F.size(pixels) != N_PIXELS), F.lit("length"))
            .when(bad_pixel, F.lit("range")))


def _tagged(train: DataFrame, test: DataFrame) -> DataFrame:
    cols = ["image_id", "label", "pixels"]
    return (train.select(F.lit("train").alias("split"), *cols)
            .unionByName(test.select(F.lit("test").alias("split"), *cols))
            .withColumn("reason", digit_reason(F.col("label"), F.col("pixels"))))


def validate_digits(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per distinct valid image of either split: split, image_id, label, pixels."""
    # Copies meet before they are compared, so that tasks sort shares of a bounded size and
    # not all images of a file.
    return (_tagged(train, test).where(F.col("reason").isNull())
            .repartition("split", "image_id")
            .dropDuplicates(["split", "image_id"])
            .select("split", "image_id", "label", "pixels"))


def digit_quarantine(train: DataFrame, test: DataFrame) -> DataFrame:
    """Invalid image rows with their reason."""
    return (_tagged(train, test).where(F.col("reason").isNotNull())
            .select("split", "image_id", "label", "reason", "pixels"))


def validation_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Rows read, kept (distinct valid) and dropped per split."""
    tagged = _tagged(train, test)
    kept = (tagged.where(F.col("reason").isNull()).select("split", "image_id").distinct()
            .groupBy("split").agg(F.count(F.lit(1)).alias("n_kept")))
    read = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n_read"))
    return (read.join(kept, "split", "left")
            .select("split", "n_read", F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
                    (F.col("n_read") - F.coalesce("n_kept", F.lit(0))).alias("n_dropped")))


def as_double_vector(pixels: Column) -> Column:
    """Pixel list as a dense ML vector of doubles."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.transform(pixels, lambda p: p.cast("double")))


def read_digits_csv(spark, path: str, id_offset: int = 0, infer_schema: bool = False) -> DataFrame:
    """Headerless ``label,p0,...,p783`` CSV rows as (image_id, label, pixels).

    The schema is explicit unless ``infer_schema`` asks for a pass over the data that
    finds the columns' types.  ``image_id``
    is ``id_offset`` plus a unique, monotonically increasing id, so train and
    test files read with different offsets never share ids.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(f"_c{i}", T.IntegerType()) for i in range(N_PIXELS + 1)])
    reader = spark.read.option("inferSchema", True) if infer_schema else spark.read.schema(schema)
    wide = reader.csv(path)
    return wide.select(
        (F.monotonically_increasing_id() + F.lit(id_offset)).alias("image_id"),
        F.col("_c0").alias("label"),
        F.array(*[F.col(f"_c{i}") for i in range(1, N_PIXELS + 1)]).alias("pixels"))


def read_digit_lines(spark, path: str) -> DataFrame:
    """Lines of headerless ``label,p0,...,p783`` files as (line, label, pixels).

    ``label`` and ``pixels`` are NULL unless the line has exactly these fields,
    all of them whole numbers in range, so nothing is padded or cut to fit.
    """
    numbers = F.transform(F.split("value", ",", -1), lambda v: v.try_cast("int"))
    whole = ((F.translate("value", "0123456789,", "") == "") & (F.size("n") == N_PIXELS + 1)
             & F.coalesce(F.get("n", F.lit(0)) < N_CLASSES, F.lit(False))
             & F.forall("n", lambda v: F.coalesce(v <= MAX_LEVEL, F.lit(False))))
    return (spark.read.text(path).withColumn("n", numbers)
            .select(F.col("value").alias("line"), F.when(whole, F.get("n", F.lit(0))).alias("label"),
                    F.when(whole, F.slice("n", 2, N_PIXELS)).alias("pixels")))


def import_digit_files(spark, path: str, table_path: str, quarantine_path: str) -> None:
    """Write the images of raw files as a table with unique ids, and the invalid lines unchanged."""
    lines = read_digit_lines(spark, path)
    (lines.where(F.col("pixels").isNotNull())
     .select(F.monotonically_increasing_id().alias("image_id"), "label", "pixels").write.parquet(table_path))
    lines.where(F.col("pixels").isNull()).select("line").write.text(quarantine_path)
