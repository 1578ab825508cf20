"""Jobs that set ratings and trending days against what came before or happened meanwhile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import epoch_seconds, ntz_from_instant
from sparkfold.operators.intervals import date_runs, overlapping_pairs
from sparkfold.operators.windows import lower_medians, totals_of_earlier
from sparkfold.plans.ratings import _VALID_SQL, valid_of
from sparkfold.plans.trending import _RECORDS_SQL, lines_of
from sparkfold.session import cut_lineage
from sparkfold.sources.trending import trending_records

# The longest pause within a sitting: just under 30 minutes, as a session window joins events
# that lie exactly its gap apart.
LONGEST_PAUSE = "29 minutes 59 seconds 999999 microseconds"
# Size of the sketches of distinct videos: 2^14 registers, for a standard error below 1 percent.
SKETCH_SIZE = 14


def rating_vs_earlier_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with the number and mean of its movie's ratings from before that second."""
    events = valid_of(spark, data_dir).withColumn("at", epoch_seconds(F.col("rated_at")))
    return totals_of_earlier(events, ["movie_id"], "at", "rating").select(
        "user_id", "movie_id", "rated_at", "rating", "n_earlier",
        F.when(F.col("n_earlier") > 0, F.col("sum_earlier") / F.col("n_earlier")).alias("mean_earlier"))


def sessions_of(events: DataFrame) -> DataFrame:
    """Sittings of each user, ended by a pause of 30 minutes or more.

    ``events`` (user_id, movie_id, rating, rated_at as an instant) may be a stream with a
    watermark. Equal events count once. One row holds a session's events while it is open.
    """
    event = F.struct("movie_id", "rated_at", "rating")
    total = F.aggregate("events", F.lit(0.0), lambda total, e: total + e["rating"])
    return (events.groupBy("user_id", F.session_window("rated_at", LONGEST_PAUSE).alias("session"))
            .agg(F.collect_set(event).alias("events"))
            .select("user_id", ntz_from_instant(F.array_min("events.rated_at")).alias("session_start"),
                    ntz_from_instant(F.array_max("events.rated_at")).alias("session_end"),
                    F.size("events").cast("long").alias("n_ratings"),
                    F.size(F.array_distinct("events.movie_id")).cast("long").alias("n_movies"),
                    (total / F.size("events")).alias("mean_rating")))


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sittings, with the number of ratings and movies and the mean rating."""
    instant = F.timestamp_seconds(epoch_seconds(F.col("rated_at")))
    # Brought together first, ratings move as plain rows, not each as a session of its own.
    return sessions_of(valid_of(spark, data_dir).withColumn("rated_at", instant).repartition("user_id"))


def dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_records(lines_of(spark, data_dir)).where(F.col("trending_date").isNotNull())


def trending_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of countries in which a video trended at the same time: the run of consecutive
    days in each and the number of days in both."""
    runs = cut_lineage(date_runs(dated_records(spark, data_dir), ["video_id", "country"], "trending_date"))
    pairs = overlapping_pairs(runs, ["video_id"], F.col("a.country") < F.col("b.country"))

    def side(name: str) -> list[Column]:
        return [F.col(f"{name}.{column}").alias(f"{column}_{name}") for column in ("country", "start", "end")]

    days = F.datediff(F.least("a.end", "b.end"), F.greatest("a.start", "b.start")) + 1
    return pairs.select("a.video_id", *side("a"), *side("b"), days.cast("int").alias("overlap_days"))


def distinct_videos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trending videos by country, category and week (Monday start), with
    every subtotal and the grand total; a column is NULL where the row sums over it.

    One sketch of the videos is built for each country, category and week. All coarser levels
    merge those sketches, so the records are read and shuffled once.
    """
    levels = ["country", "category_id", "week"]
    records = (dated_records(spark, data_dir).where(F.col("category_id").isNotNull())
               .withColumn("week", F.date_trunc("week", "trending_date").cast("date")))
    finest = records.groupBy(*levels).agg(F.hll_sketch_agg("video_id", SKETCH_SIZE).alias("videos"))
    return (finest.cube(*levels).agg(F.hll_union_agg("videos").alias("videos"))
            .select(*levels, F.hll_sketch_estimate("videos").alias("approx_videos")))


def trending_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day after a video first trended there: how many videos trend, and the
    median of their views relative to the first day."""
    daily = (dated_records(spark, data_dir).where(F.col("views").isNotNull())
             .groupBy("country", "video_id", "trending_date").agg(F.max("views").alias("views")))
    # A video's history in a country has at most one row for each day.
    history = Window.partitionBy("country", "video_id").orderBy("trending_date")
    first_views = F.first("views").over(history)
    folds = (daily.select("country", F.datediff("trending_date", F.first("trending_date").over(history)).alias("day"),
                          "views", first_views.alias("first_views"))
             .where("first_views > 0")
             .select("country", "day", (F.col("views") / F.col("first_views")).alias("median_fold")))
    return lower_medians(folds, ["country", "day"], "median_fold").withColumnRenamed("n", "n_videos")


# ---------------------------------------------------------------- reference SQL

RATING_VS_EARLIER_MEAN_SQL = _VALID_SQL + """
SELECT user_id, movie_id, rated_at, rating, count(*) OVER earlier AS n_earlier,
       avg(rating) OVER earlier AS mean_earlier
FROM valid
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""

RATING_SESSIONS_SQL = _VALID_SQL + """
, starts AS (
    SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                       >= INTERVAL 30 MINUTE, true) AS starts
    FROM valid
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM starts
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session"""

TRENDING_RUN_OVERLAP_SQL = _RECORDS_SQL + """
, days AS (
    SELECT DISTINCT video_id, country, trending_date AS d FROM records WHERE trending_date IS NOT NULL
), placed AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY video_id, country ORDER BY d) AS INTEGER) AS run FROM days
), runs AS (
    SELECT video_id, country, min(d) AS s, max(d) AS e FROM placed GROUP BY video_id, country, run
)
SELECT a.video_id, a.country AS country_a, a.s AS start_a, a.e AS end_a, b.country AS country_b,
       b.s AS start_b, b.e AS end_b,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) + 1 AS INTEGER) AS overlap_days
FROM runs a JOIN runs b ON a.video_id = b.video_id AND a.country < b.country AND a.s <= b.e AND b.s <= a.e"""

# Exact counts, which the estimates approach.
DISTINCT_VIDEOS_ROLLUP_SQL = _RECORDS_SQL + """
SELECT country, category_id, CAST(date_trunc('week', trending_date) AS DATE) AS week,
       count(DISTINCT video_id) AS approx_videos
FROM records WHERE trending_date IS NOT NULL AND category_id IS NOT NULL
GROUP BY CUBE (country, category_id, week) HAVING count(*) > 0"""

TRENDING_GROWTH_CURVE_SQL = _RECORDS_SQL + """
, daily AS (
    SELECT country, video_id, trending_date AS d, max(views) AS views FROM records
    WHERE trending_date IS NOT NULL AND views IS NOT NULL GROUP BY ALL
), firsts AS (
    SELECT country, video_id, min(d) AS first_d, arg_min(views, d) AS first_views FROM daily GROUP BY ALL
), folds AS (
    SELECT country, CAST(d - first_d AS INTEGER) AS day, views / first_views AS fold
    FROM daily JOIN firsts USING (country, video_id) WHERE first_views > 0
)
SELECT country, day, count(*) AS n_videos, list_sort(list(fold))[(count(*) + 1) // 2] AS median_fold
FROM folds GROUP BY country, day"""
