"""How likely a video that starts to trend is to go viral, learned from earlier videos."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.growth import VIDEO_KEY, first_two_appearances, with_growth
from sparkfold.plans.trending import lines_of
from sparkfold.session import cut_lineage
from sparkfold.sources.trending import distinct_records, trending_records

FROM_RECORD = ("trending_date", "publish_time", "likes", "comment_count", "n_tags", "title_length")
SIGNS = ("log_views", "log_likes", "log_comments", "likes_per_view", "log_age_days", "n_tags",
         "title_length", "weekday", "category", "country_sign")


def first_records(lines: DataFrame) -> DataFrame:
    """Each valid video's growth with the details of its first two records."""
    records = trending_records(lines, include=("publish_time", "likes", "comment_count", "tags", "fields"))
    narrow = records.select(
        "line_id", *VIDEO_KEY, "trending_date", "views", "category_id", "ingested_at", "fields",
        "publish_time", "likes", "comment_count", F.size("tags").alias("n_tags"),
        F.length("title").alias("title_length"))
    return with_growth(first_two_appearances(distinct_records(narrow), FROM_RECORD))


def with_signs(videos: DataFrame) -> DataFrame:
    """What is known of a video when it first trends; unknown numbers count as 0."""
    def known(number):
        return F.coalesce(number.cast("double"), F.lit(0.0))

    def log(number):
        return F.log1p(F.greatest(known(number), F.lit(0.0)))

    age = F.datediff("first_trending_date", F.to_date("first_publish_time"))
    return videos.select(
        "*", log(F.col("first_views")).alias("log_views"), log(F.col("first_likes")).alias("log_likes"),
        log(F.col("first_comment_count")).alias("log_comments"),
        known(F.when(F.col("first_views") > 0, F.col("first_likes") / F.col("first_views"))).alias("likes_per_view"),
        log(age).alias("log_age_days"), known(F.col("first_n_tags")).alias("n_tags"),
        known(F.col("first_title_length")).alias("title_length"),
        F.dayofweek("first_trending_date").cast("string").alias("weekday"),
        F.coalesce(F.col("category_id").cast("string"), F.lit("none")).alias("category"),
        F.col("country").alias("country_sign"))


def forecast(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with ``probability``, from a classifier that learned ``viral`` from ``train``.

    Both have the columns of :data:`SIGNS`. If ``train`` knows only one outcome or none, every
    video gets the share of viral ones in it, smoothed by one video of each outcome.
    """
    counts = {r.viral: r["count"] for r in train.groupBy("viral").count().collect()}
    if len(counts) < 2:
        share = (counts.get(True, 0) + 1) / (sum(counts.values()) + 2)
        return test.withColumn("probability", F.lit(share))
    steps = [FeatureHasher(inputCols=list(SIGNS), outputCol="signs", numFeatures=4096),
             LogisticRegression(featuresCol="signs", labelCol="label", regParam=0.01, maxIter=50,
                                probabilityCol="chances")]
    model = Pipeline(stages=steps).fit(train.withColumn("label", F.col("viral").cast("double")))
    return model.transform(test).withColumn("probability", vector_to_array("chances")[1])


def viral_forecast(spark: SparkSession, data_dir: str, cutoff: datetime.date = datetime.date(2018, 5, 1),
                   min_pct: float = 1000.0) -> DataFrame:
    """For each video that starts to trend from ``cutoff`` on, the chance that its views rise by
    at least ``min_pct`` percent by its second appearance, and whether they did.

    The classifier learns from videos whose second appearance was before ``cutoff``, and knows
    of a later video only its first record.
    """
    videos = (first_records(lines_of(spark, data_dir))
              .where("first_trending_date is not null and second_trending_date is not null")
              .withColumn("viral", F.coalesce(F.col("pct") >= min_pct, F.lit(False))))
    known = cut_lineage(with_signs(videos))
    scored = forecast(known.where(F.col("second_trending_date") < F.lit(cutoff)),
                      known.where(F.col("first_trending_date") >= F.lit(cutoff)))
    return scored.select("country", "video_id", F.col("first_trending_date").alias("first_date"),
                         "viral", "probability")
