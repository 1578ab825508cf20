"""Digit classification jobs: PCA, exact kNN, random forest and perceptron.

All jobs read ``digit_train`` and ``digit_test``, keep the distinct valid
images, and never score on training images.  Images stay distributed
throughout: the PCA covariance is aggregated on the executors and only the
784 x 784 matrix reaches the driver for its eigen-decomposition, neighbours come from
the blocked exact search in :mod:`sparkfold.operators.knn`, and the
classifiers are Spark ML estimators.
"""

from __future__ import annotations

import math
import time
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.vectors import euclidean_distance
from sparkfold.operators import metrics
from sparkfold.operators.knn import exact_knn, majority_vote
from sparkfold.operators.linalg import matrix_slices, principal_components
from sparkfold.operators.model_store import fitted_once
from sparkfold.operators.ranking import top_k_per_group
from sparkfold.sources import digits as src
from sparkfold.session import cut_lineage, fresh_dir, ship_package, stored
from sparkfold.sources.tables import read_table, table_path

PCA_DIMS = 50
KNN_K = 10
MAX_CATEGORIES = 10
FOREST_SEED = 5349
FOREST_PARAMS = {"num_trees": 50, "max_depth": 5}
MLP_PARAMS = {"hidden": 100, "max_iter": 100}
MLP_BLOCK_SIZE = 30
MLP_SEED = 1234
# Grey levels that a task of the search over pixels holds for each side, in a byte each.
PIXELS_PER_TASK = 32_000_000
# Training images that one task holds while a classifier is fitted (6 KB each), unless that
# takes too many tasks: in every round of a fit each task sends sums as large as the model.
IMAGES_PER_TASK = 1000
MOST_FITTING_TASKS = 96
# Approximate search: independent hash tables, and training images that share a bucket.
HASH_TABLES = 4
BUCKET_IMAGES = 32


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid images of both splits."""
    return src.validate_digits(read_table(spark, data_dir, "digit_train"),
                               read_table(spark, data_dir, "digit_test"))


def split_of(images: DataFrame, split: str) -> DataFrame:
    return images.where(F.col("split") == split).drop("split")


def digits_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct valid image of either split."""
    return valid_images(spark, data_dir)


def write_validated_digits(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write valid images by split and the quarantine; return per-split kept/dropped counts."""
    train = read_table(spark, data_dir, "digit_train")
    test = read_table(spark, data_dir, "digit_test")
    (src.validate_digits(train, test).write.mode("overwrite").partitionBy("split")
     .parquet(f"{out_dir}/valid"))
    src.digit_quarantine(train, test).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return src.validation_counts(train, test)


def imported_images(spark: SparkSession, files: dict[str, str], out_dir: str) -> DataFrame:
    """Import the raw files of each split as the tables ``digit_<split>`` of ``out_dir``.

    Returns the distinct images with the number of lines that hold each.
    """
    tables = []
    for split, path in files.items():
        src.import_digit_files(spark, path, table_path(out_dir, f"digit_{split}"),
                               f"{out_dir}/quarantine/{split}")
        tables.append(read_table(spark, out_dir, f"digit_{split}").withColumn("split", F.lit(split)))
    return (reduce(DataFrame.unionByName, tables).groupBy("split", "label", "pixels")
            .agg(F.count(F.lit(1)).alias("n_lines")))


# ---------------------------------------------------------------- encodings


def digit_label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels indexed by frequency, most frequent first (ties by label text)."""
    train = split_of(valid_images(spark, data_dir), "train")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_images"))
    # One row per class: the ordering window covers at most ten rows.
    order = Window.orderBy(F.col("n_images").desc(), F.col("label").cast("string"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def pixel_categorical_map(spark: SparkSession, data_dir: str,
                          max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Category numbering of pixel positions with few distinct training values."""
    train = split_of(valid_images(spark, data_dir), "train")
    values = (train.select(F.posexplode("pixels").alias("position", "value"))
              .distinct())
    per_position = Window.partitionBy("position")
    numbered = (values
                .withColumn("_n", F.count(F.lit(1)).over(per_position))
                .where(F.col("_n") <= max_categories)
                .withColumn("category_index",
                            (F.row_number().over(per_position.orderBy(
                                (F.col("value") != 0), F.col("value"))) - 1).cast("int")))
    return numbered.select(F.col("position").cast("int"), "value", "category_index")


# ---------------------------------------------------------------- PCA


def fit_components(train: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-``d`` principal directions (d x 784) and variance ratios of training images.

    Sign convention: each component's largest-magnitude element is positive
    (lowest index on ties).
    """
    return principal_components(train, "pixels", src.N_PIXELS, d)


def dot_products(images: DataFrame, column: str, directions: np.ndarray, name: str) -> DataFrame:
    """Append ``name``: dot products of the ``column`` arrays with each row of ``directions``."""
    ship_package(images.sparkSession)
    # Its size is fixed by the vectors' width and the number of directions, not the data.
    basis = images.sparkSession.sparkContext.broadcast(directions.T.astype(np.float64))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def dot(vectors: pa.Array) -> pa.Array:
        width, n = basis.value.shape
        out = np.empty((len(vectors), n))
        for at, rows in matrix_slices(vectors, width):
            out[at:at + len(rows)] = rows @ basis.value
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * n, out.ravel())

    return images.withColumn(name, dot(F.col(column)))


def project(images: DataFrame, components: np.ndarray) -> DataFrame:
    """Append ``features``: dot products of raw pixels with each component."""
    return dot_products(images, "pixels", components, "features")


def pca_components(spark: SparkSession, data_dir: str, d: int = PCA_DIMS) -> DataFrame:
    """Top principal components of training images with their share of variance."""
    train = split_of(valid_images(spark, data_dir), "train")
    pcs, ratio = fit_components(train, d)
    rows = [(j + 1, float(ratio[j]), [float(v) for v in pcs[j]]) for j in range(len(pcs))]
    return spark.createDataFrame(
        rows, "component int, variance_ratio double, loadings array<double>")


def projected(spark: SparkSession, data_dir: str, d: int) -> DataFrame:
    """Valid images with their ``features`` projection, stored for the passes that follow.

    The validated images are stored too: the covariance pass and the
    projection both read them.
    """
    images = stored(valid_images(spark, data_dir), "valid-images")
    pcs, _ = fit_components(split_of(images, "train"), d)
    return stored(project(images, pcs), "projected-images")


def pca_project(spark: SparkSession, data_dir: str, d: int = PCA_DIMS) -> DataFrame:
    """Every valid image projected onto the training principal components."""
    return projected(spark, data_dir, d).select("split", "image_id", "label", "features")


# ---------------------------------------------------------------- kNN


def neighbors_of(images: DataFrame, k: int, vector: str, dims: int, **limits: int) -> DataFrame:
    train = split_of(images, "train")
    test = split_of(images, "test")
    return exact_knn(test, train, k, vector=vector, dims=dims, **limits)


def knn_neighbors_pixels(spark: SparkSession, data_dir: str, k: int = KNN_K) -> DataFrame:
    """Exact k nearest training images of every test image over raw pixels."""
    # Moved by half their range, grey levels fit a signed byte; distances stay the same.
    levels = F.transform("pixels", lambda p: (p - (src.MAX_LEVEL + 1) // 2).cast("tinyint"))
    images = stored(valid_images(spark, data_dir).withColumn("levels", levels).drop("pixels"), "grey-levels")
    return neighbors_of(images, k, "levels", src.N_PIXELS, cell_budget=PIXELS_PER_TASK)


def knn_neighbors_pca(spark: SparkSession, data_dir: str, k: int = KNN_K,
                      d: int = PCA_DIMS) -> DataFrame:
    """Exact k nearest training images of every test image in principal-component space."""
    return neighbors_of(projected(spark, data_dir, d), k, "features", d)


def classify(images: DataFrame, neighbors: DataFrame, k: int | None = None) -> DataFrame:
    test = split_of(images, "test").select("image_id", "label")
    return test.join(majority_vote(neighbors, k=k), "image_id") \
        .select("image_id", "label", F.col("prediction").cast("int"))


def knn_classify(spark: SparkSession, data_dir: str, k: int = KNN_K,
                 d: int = PCA_DIMS) -> DataFrame:
    """Predicted label of every valid test image by k-nearest-neighbour vote after PCA."""
    images = projected(spark, data_dir, d)
    return classify(images, neighbors_of(images, k, "features", d))


def knn_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall, F1-score and accuracy of the kNN predictions."""
    return metrics.label_metrics(knn_classify(spark, data_dir))


def knn_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label table under the original false-negative / true-negative counting."""
    return metrics.label_metrics(knn_classify(spark, data_dir), as_coded=True)


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of test images per (true label, predicted label)."""
    return metrics.confusion(knn_classify(spark, data_dir))


def knn_grid(spark: SparkSession, data_dir: str, ds=(50, 100), ks=(5, 10)) -> DataFrame:
    """kNN accuracy for every (d, k) setting.

    Components are fitted once at the largest d; smaller settings use the
    leading columns.  One stored neighbour search at the largest k per d serves
    every k, since a smaller k's neighbours are the leading ranks.
    """
    full = projected(spark, data_dir, max(ds))
    results = []
    for d in ds:
        at_d = full.withColumn("features", F.slice("features", 1, d))
        neighbors = cut_lineage(neighbors_of(at_d, max(ks), "features", d))
        for k in ks:
            results.append(classify(full, neighbors, k).agg(
                F.count(F.lit(1)).alias("n_test"),
                F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
                .select(F.lit(d).alias("d"), F.lit(k).alias("k"), "n_test", "accuracy"))
    return reduce(DataFrame.unionByName, results)


def knn_label_centroid_distance(spark: SparkSession, data_dir: str, d: int = PCA_DIMS) -> DataFrame:
    """Distance of every test image to each digit's mean training image in principal-component space.

    The digit at rank 1 is what a nearest-centroid classifier predicts.
    """
    images = projected(spark, data_dir, d)
    centroids = (split_of(images, "train").groupBy(F.col("label").alias("centroid_label"))
                 .agg(vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("centroid")))
    digit = F.explode(F.sequence(F.lit(0), F.lit(src.N_CLASSES - 1)))
    distances = (split_of(images, "test").withColumn("centroid_label", digit)
                 .join(centroids, "centroid_label")
                 .select("image_id", "label", "centroid_label",
                         euclidean_distance(F.col("features"), F.col("centroid")).alias("distance")))
    nearest = Window.partitionBy("image_id").orderBy("distance", "centroid_label")
    return distances.withColumn("rank", F.row_number().over(nearest))


def knn_misclassified(spark: SparkSession, data_dir: str, k: int = KNN_K,
                      d: int = PCA_DIMS) -> DataFrame:
    """Test images the kNN vote gets wrong, with the nearest training image of the true
    label and of the predicted label (in principal-component space).

    Each misclassified image is searched twice, once within the training
    images of each of the two labels: the exact blocked search grouped by
    label does both at once, without comparing against any other label.
    """
    images = projected(spark, data_dir, d)
    predictions = stored(classify(images, neighbors_of(images, k, "features", d)), "predicted-digits")
    wrong = (predictions.where(F.col("prediction") != F.col("label"))
             .join(split_of(images, "test").select("image_id", "features"), "image_id"))
    queries = wrong.select(
        "image_id", "features",
        F.explode(F.array(F.col("label"), F.col("prediction"))).alias("target_label"))
    reference = split_of(images, "train").withColumn("target_label", F.col("label"))
    nearest = exact_knn(queries, reference, 1, vector="features", dims=d,
                        group_cols=["target_label"])
    true_side = nearest.select("image_id", F.col("target_label").alias("label"),
                               F.col("neighbor_id").alias("true_neighbor_id"),
                               F.col("distance").alias("true_distance"))
    pred_side = nearest.select("image_id", F.col("target_label").alias("prediction"),
                               F.col("neighbor_id").alias("predicted_neighbor_id"),
                               F.col("distance").alias("predicted_distance"))
    return (predictions.where(F.col("prediction") != F.col("label"))
            .join(true_side, ["image_id", "label"], "left")
            .join(pred_side, ["image_id", "prediction"], "left")
            .select("image_id", "label", "prediction", "true_neighbor_id", "true_distance",
                    "predicted_neighbor_id", "predicted_distance"))


def audit_labels(images: DataFrame, k: int = KNN_K, d: int = PCA_DIMS) -> DataFrame:
    """Training images whose label loses the vote of the ``k`` other images most like them.

    ``images`` are projected images. Equal pixels under another id count as another
    image. Returns image_id, label, suggested_label (the winner) and how many of the
    neighbours hold either label.
    """
    train = split_of(images, "train")
    # One neighbour more than needed, since an image may find itself.
    found = exact_knn(train, train, k + 1, vector="features", dims=d)
    neighbors = cut_lineage(top_k_per_group(found.where("neighbor_id != image_id"), ["image_id"],
                                            [F.col("rank")], k))
    return (neighbors.join(train.select("image_id", "label"), "image_id")
            .join(majority_vote(neighbors).withColumnRenamed("prediction", "suggested_label"), "image_id")
            .where("suggested_label != label")
            .groupBy("image_id", "label", "suggested_label")
            .agg(F.count_if(F.col("neighbor_label") == F.col("suggested_label")).alias("n_suggested"),
                 F.count_if(F.col("neighbor_label") == F.col("label")).alias("n_own")))


def digit_label_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      k: int = KNN_K, d: int = PCA_DIMS) -> DataFrame:
    """Training images that are probably mislabelled, set aside for review.

    The other valid training images are written as the table ``digit_train`` of
    ``out_dir``, from which every digit job can be trained anew. It defaults to a new
    folder in the shared one.
    """
    images = projected(spark, data_dir, d)
    doubtful = cut_lineage(audit_labels(images, k, d))
    (split_of(images, "train").join(doubtful, "image_id", "left_anti").select("image_id", "label", "pixels")
     .write.parquet(table_path(out_dir or fresh_dir(spark, "audited-digits"), "digit_train")))
    return doubtful


def hash_buckets(images: DataFrame, d: int, tables: int = HASH_TABLES,
                 bucket_images: int = BUCKET_IMAGES, seed: int = 7) -> DataFrame:
    """Projected ``images`` once per hash table, with the ``bucket`` they fall into.

    A bucket is named by the sides of several random planes that an image lies on.
    Each plane halves the training images, and there are as many planes as it takes
    for about ``bucket_images`` training images a bucket, so buckets keep their size
    when the table grows.
    """
    train = split_of(images, "train")
    planes = max(1, math.ceil(math.log2(max(2, train.count()) / bucket_images)))
    directions = np.random.default_rng(seed).normal(size=(tables * planes, d))
    sides = dot_products(images, "features", directions, "along")
    middles = {r.plane: r.middle for r in
               split_of(sides, "train").select(F.posexplode("along").alias("plane", "at"))
               .groupBy("plane").agg(F.percentile_approx("at", 0.5).alias("middle")).collect()}
    buckets = [reduce(Column.__add__, [
        F.when(F.col("along")[t * planes + i] > middles.get(t * planes + i, 0.0), 1 << i).otherwise(0)
        for i in range(planes)]).cast("bigint") for t in range(tables)]
    return sides.select("split", "image_id", "label", "features",
                        F.posexplode(F.array(*buckets)).alias("hash_table", "bucket"))


def approx_knn_lsh(spark: SparkSession, data_dir: str, k: int = KNN_K,
                   d: int = PCA_DIMS) -> DataFrame:
    """Approximate kNN classification: neighbours are searched only among training
    images that share a hash bucket with the test image.

    The exact blocked search runs inside every (table, bucket) group, so a crowded
    bucket is still split into bounded tasks, and the best candidates of all tables
    vote.  A test image that shares buckets with fewer than ``k`` training images is
    compared with all of them, so every image gets a full vote.
    """
    images = projected(spark, data_dir, d)
    hashed = cut_lineage(hash_buckets(images, d))
    local = exact_knn(split_of(hashed, "test"), split_of(hashed, "train"), k,
                      vector="features", dims=d, group_cols=["hash_table", "bucket"])
    merged = (local.groupBy("image_id", "neighbor_id")
              .agg(F.min("distance").alias("distance"),
                   F.first("neighbor_label").alias("neighbor_label")))
    best = cut_lineage(top_k_per_group(merged, ["image_id"],
                                       [F.col("distance"), F.col("neighbor_id")], k))
    full = best.where(F.col("rank") == k).select("image_id")
    rest = exact_knn(split_of(images, "test").join(full, "image_id", "left_anti"),
                     split_of(images, "train"), k, vector="features", dims=d)
    return classify(images, best.join(full, "image_id", "left_semi").unionByName(
        rest.select(*best.columns)))


# ---------------------------------------------------------------- forest


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", src.as_double_vector(F.col("pixels")))


def forest_pipeline(num_trees: int = 50, max_depth: int = 5, seed: int = FOREST_SEED) -> Pipeline:
    """Label indexing, categorical pixel indexing, random forest, label decoding."""
    labels = StringIndexer(inputCol="label", outputCol="indexedLabel",
                           stringOrderType="frequencyDesc")
    pixels = VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                           maxCategories=MAX_CATEGORIES, handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="indexedLabel", featuresCol="indexedFeatures",
                                    numTrees=num_trees, maxDepth=max_depth, maxBins=32,
                                    impurity="gini", seed=seed)
    decode = IndexToString(inputCol="prediction", outputCol="predictedLabel")
    return Pipeline(stages=[labels, pixels, forest, decode])


def training_rows(train: DataFrame, n_rows: int) -> DataFrame:
    """Training rows with features, in a fixed partitioning and order, stored.

    Estimators pass over their input many times; storing keeps them from
    re-reading and re-validating the images on every pass.  Ranges of image ids
    that depend on the number of images only keep seeded fits the same on clusters of any size.
    """
    tasks = min(MOST_FITTING_TASKS, math.ceil(max(1, n_rows) / IMAGES_PER_TASK))
    # Grey levels are stored in two bytes each; the vectors of doubles take four times as much.
    small = train.select("image_id", "label", F.col("pixels").cast("array<smallint>").alias("pixels"))
    return _features(cut_lineage(small.repartitionByRange(tasks, "image_id").sortWithinPartitions("image_id"))) \
        .select("image_id", "label", F.col("label").cast("double").alias("target"), "features")


def fit_forest(rows: DataFrame, num_trees: int = 50, max_depth: int = 5) -> PipelineModel:
    """The forest of ``training_rows``, with its predictions decoded to the labels' text."""
    model = forest_pipeline(num_trees, max_depth).fit(rows)
    model.stages[-1].setLabels(model.stages[0].labels)
    return model


def forest_model(train: DataFrame) -> PipelineModel:
    """The forest that every forest job shares, fitted once for given training images."""
    trees, depth = FOREST_PARAMS["num_trees"], FOREST_PARAMS["max_depth"]
    return fitted_once(train, f"forest-{trees}-{depth}",
                       lambda rows, n: fit_forest(training_rows(rows, n), trees, depth),
                       PipelineModel.load)


def forest_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel, DataFrame]:
    """Scored test images, the model and the training images."""
    images = valid_images(spark, data_dir)
    train = split_of(images, "train")
    model = forest_model(train)
    return forest_labels(split_of(images, "test"), model), model, train


def forest_labels(images: DataFrame, model: PipelineModel) -> DataFrame:
    """``images`` with the digit that ``model`` predicts from their pixels."""
    return model.transform(_features(images)).select(
        "image_id", "label", F.col("predictedLabel").cast("int").alias("predicted_label"), "pixels")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random forest's predicted digit for every valid test image."""
    scored, _, _ = forest_scored(spark, data_dir)
    return scored.select("image_id", "label", "predicted_label")


def forest_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and test error of the random forest."""
    scored, _, train = forest_scored(spark, data_dir)
    return metrics.evaluate(train, scored, "predicted_label")


def forest_preview(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Four sample predictions (smallest test image ids) with labels and pixels."""
    scored, _, _ = forest_scored(spark, data_dir)
    return (scored.orderBy("image_id").limit(n)
            .select("image_id", "predicted_label", "label", "pixels"))


def forest_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees, classes, features and depth limit of the fitted forest."""
    forest = forest_model(split_of(valid_images(spark, data_dir), "train")).stages[2]
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.numClasses, forest.numFeatures,
          forest.getOrDefault("maxDepth"))],
        "num_trees int, num_classes int, num_features int, max_depth int")


# ---------------------------------------------------------------- perceptron


def fit_mlp(rows: DataFrame, hidden: int = 100,
            max_iter: int = 100) -> MultilayerPerceptronClassificationModel:
    """The perceptron of ``training_rows``."""
    return MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="target", layers=[src.N_PIXELS, hidden, src.N_CLASSES],
        maxIter=max_iter, blockSize=MLP_BLOCK_SIZE, seed=MLP_SEED).fit(rows)


def mlp_model(train: DataFrame) -> MultilayerPerceptronClassificationModel:
    """The perceptron that every perceptron job shares, fitted once for given training images."""
    hidden, iterations = MLP_PARAMS["hidden"], MLP_PARAMS["max_iter"]
    return fitted_once(train, f"perceptron-{hidden}-{iterations}",
                       lambda rows, n: fit_mlp(training_rows(rows, n), hidden, iterations),
                       MultilayerPerceptronClassificationModel.load)


def mlp_scored(spark: SparkSession, data_dir: str):
    """Scored test images, the model and the training images."""
    images = valid_images(spark, data_dir)
    train = split_of(images, "train")
    model = mlp_model(train)
    scored = model.transform(_features(split_of(images, "test"))).select(
        "image_id", "label", F.col("prediction").cast("int").alias("prediction"))
    return scored, model, train


def mlp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perceptron's predicted digit for every valid test image."""
    scored, _, _ = mlp_scored(spark, data_dir)
    return scored


def mlp_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and test error of the perceptron."""
    scored, _, train = mlp_scored(spark, data_dir)
    return metrics.evaluate(train, scored, "prediction")


def mlp_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer sizes and number of weights of the fitted perceptron."""
    model = mlp_model(split_of(valid_images(spark, data_dir), "train"))
    return spark.createDataFrame([(list(model.getLayers()), int(model.weights.size))],
                                 "layers array<int>, n_weights bigint")


def compare_classifiers(spark: SparkSession, data_dir: str, forests=((20, 5), (20, 10), (50, 5), (50, 10)),
                        perceptrons=((50, 50), (50, 100), (100, 50), (100, 100))) -> DataFrame:
    """Held-out accuracy and training time of the forest and perceptron per setting.

    ``forests`` lists (trees, depth), ``perceptrons`` (hidden nodes, iterations).
    Every setting is fitted anew, since its training time is part of the result.
    """
    images = cut_lineage(valid_images(spark, data_dir))
    train = split_of(images, "train")
    rows = training_rows(train, train.count())
    test = cut_lineage(_features(split_of(images, "test")))
    settings = [("forest", f"max_depth={depth},num_trees={trees}", "predictedLabel",
                 partial(fit_forest, rows, trees, depth)) for trees, depth in forests]
    settings += [("perceptron", f"hidden={hidden},max_iter={iterations}", "prediction",
                  partial(fit_mlp, rows, hidden, iterations)) for hidden, iterations in perceptrons]
    results = []
    for model_name, setting, prediction, fit in settings:
        started = time.perf_counter()
        model = fit()
        seconds = time.perf_counter() - started
        results.append((model_name, setting,
                        metrics.accuracy_value(model.transform(test), prediction), seconds))
    return spark.createDataFrame(
        results, "model string, setting string, accuracy double, train_seconds double")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw tables, used by the tests as independent
# statements of what the jobs above return.

_VALID_IMAGES_SQL = """
WITH tagged AS (
    SELECT 'train' AS split, image_id, label, pixels FROM digit_train
    UNION ALL
    SELECT 'test' AS split, image_id, label, pixels FROM digit_test
), valid AS (
    SELECT DISTINCT split, image_id, label, pixels FROM tagged
    WHERE label BETWEEN 0 AND 9 AND len(pixels) = 784
      AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0
)"""

DIGIT_LABEL_FREQUENCY_SQL = _VALID_IMAGES_SQL + """
SELECT label, count(*) AS n_images,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER)
           AS label_index
FROM valid WHERE split = 'train' GROUP BY label"""

KNN_NEIGHBORS_PIXELS_SQL = _VALID_IMAGES_SQL + """
, pairs AS (
    SELECT q.image_id, r.image_id AS neighbor_id, r.label AS neighbor_label,
           sqrt(list_sum(list_transform(list_zip(q.pixels, r.pixels),
                                        lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
    FROM valid q JOIN valid r ON q.split = 'test' AND r.split = 'train'
)
SELECT image_id, rank, neighbor_id, neighbor_label, distance FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbor_id)
                   AS INTEGER) AS rank
    FROM pairs) WHERE rank <= 10"""

DIGITS_VALIDATE_SQL = _VALID_IMAGES_SQL + """
SELECT split, image_id, label, pixels FROM valid"""

PIXEL_CATEGORICAL_MAP_SQL = _VALID_IMAGES_SQL + """
, values AS (
    SELECT DISTINCT CAST(pos - 1 AS INTEGER) AS position, value FROM (
        SELECT unnest(pixels) AS value, generate_subscripts(pixels, 1) AS pos
        FROM valid WHERE split = 'train')
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY position) AS n FROM values
)
SELECT position, value,
       CAST(row_number() OVER (PARTITION BY position ORDER BY value <> 0, value) - 1 AS INTEGER)
           AS category_index
FROM counted WHERE n <= 10"""
