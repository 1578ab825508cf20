"""Streaming jobs over rating events.

All jobs keep exact semantics across micro-batches with JVM-side state in the
state store. Sessions are emitted once, when over, the others in update mode: current ratings keep per-pair event
sets, and genre averages de-duplicate events on (user, movie, time) before a
running per-genre aggregate, so a repeat arriving in a later batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.time import ntz_from_epoch_seconds
from sparkfold.plans import ratings as _batch
from sparkfold.plans.timelines import RATING_SESSIONS_SQL, sessions_of
from sparkfold.session import fresh_dir
from sparkfold.sources import movies as src
from sparkfold.sources.tables import read_table
from sparkfold.streaming.common import (
    ALL_FILES, latest_per_key, read_all_batches, read_stream, run_until_drained, table_source)

LATEST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("n_versions", T.LongType()),
])
GENRE_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("n_movies", T.LongType()),
    T.StructField("mean_rating", T.DoubleType()),
])
# Epoch seconds of the last day of the year 9999.
END_OF_TIME = 253402214400


def distinct_valid_events(ratings: DataFrame) -> DataFrame:
    """Valid events, each distinct (user, movie, time) once across all batches."""
    return (ratings.where(src.rating_reason(F.col("rating")).isNull())
            .dropDuplicates(["user_id", "movie_id", "rated_at"]))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Running current rating per (user, movie); an older event never wins.

    One streaming aggregate holds, per pair, the newest event and the set of
    distinct event times, so a repeat arriving in any later batch is counted
    once; the aggregate is partial, so copies collapse before the shuffle.
    """
    valid = ratings.where(src.rating_reason(F.col("rating")).isNull())
    return (valid.groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "rated_at").alias("rating"),
                 F.max("rated_at").alias("rated_at"),
                 F.size(F.collect_set("rated_at")).cast("bigint").alias("n_versions"))
            .withColumn("rated_at", ntz_from_epoch_seconds(F.col("rated_at"))))


def run_ratings_latest(spark: SparkSession, source: str, out_dir: str,
                       files_per_batch: int | None = None) -> None:
    """Upsert the current ratings for every event file available now in ``source``."""
    ratings = read_stream(spark, source, src.RATINGS_SCHEMA, files_per_batch)
    run_until_drained(latest_ratings(ratings), f"{out_dir}/latest", f"{out_dir}/_ckpt",
                      output_mode="update")


def latest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_all_batches(spark, f"{out_dir}/latest", LATEST_SCHEMA)
    return latest_per_key(rows, ["user_id", "movie_id"])


def stream_ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current-rating stream over the rating events; return the keyed table."""
    out = fresh_dir(spark, "ratings_latest")
    run_ratings_latest(spark, table_source(data_dir, "ratings"), out)
    return latest_table(spark, out)


def running_genre_averages(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Running per-genre rating count and mean over distinct valid events.

    ``genres`` is the static (movie_id, genre) table; the stream-static join
    needs no state of its own.
    """
    return (distinct_valid_events(ratings).join(genres, "movie_id")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_s"))
            .select("genre", "n_ratings", (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


def run_genre_average(spark: SparkSession, source: str, genres: DataFrame, out_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Update the per-genre averages for every event file available now in ``source``."""
    ratings = read_stream(spark, source, src.RATINGS_SCHEMA, files_per_batch)
    run_until_drained(running_genre_averages(ratings, genres), f"{out_dir}/genres",
                      f"{out_dir}/_ckpt", output_mode="update")


def genre_average_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_all_batches(spark, f"{out_dir}/genres", GENRE_SCHEMA)
    return latest_per_key(rows, ["genre"])


def stream_genre_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-genre average stream over the rating events; return the final table."""
    out = fresh_dir(spark, "genre_average")
    genres = src.movie_genres(read_table(spark, data_dir, "movies"))
    run_genre_average(spark, table_source(data_dir, "ratings"), genres, out)
    return genre_average_table(spark, out)


# ---------------------------------------------------------------- sessions


def rating_sessions(ratings: DataFrame) -> DataFrame:
    """Stream of the users' sessions, each once it is over.

    ``ratings`` arrive in order of time; those of one second may be spread over batches, so the
    watermark stays one second behind. A session leaves the state when it is reported.
    """
    valid = ratings.where(src.rating_reason(F.col("rating")).isNull())
    return sessions_of(valid.withColumn("rated_at", F.timestamp_seconds("rated_at"))
                       .withWatermark("rated_at", "1 second"))


def run_rating_sessions(spark: SparkSession, source: str, out_dir: str,
                        files_per_batch: int | None = None, last: bool = False) -> None:
    """Report the sessions that are over after every event file available now in ``source``.

    With ``last``, no ratings will follow, and the open sessions are reported too: a rating at
    the end of time arrives beside the others, which nobody's session can outlast.
    """
    marks = f"{out_dir}/_end"
    if last and files_per_batch != ALL_FILES:
        # All other ratings go first, in as many batches as they take. A single batch can hold the
        # end as well, which saves loading the state once more.
        run_rating_sessions(spark, source, out_dir, files_per_batch)
    (spark.createDataFrame([(-1, -1, src.MAX_STARS, END_OF_TIME)] if last else [], src.RATINGS_SCHEMA)
     .write.mode("append").parquet(marks))
    ratings = read_stream(spark, source, src.RATINGS_SCHEMA, files_per_batch)
    run_until_drained(rating_sessions(ratings.unionByName(read_stream(spark, marks, src.RATINGS_SCHEMA))),
                      f"{out_dir}/sessions", f"{out_dir}/_ckpt")


def reported_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all_batches(spark, f"{out_dir}/sessions", SESSION_SCHEMA).drop("batch_id")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session stream over the rating events; return every session."""
    out = fresh_dir(spark, "rating_sessions")
    # The table is not stored in order of time, so it arrives as one batch.
    run_rating_sessions(spark, table_source(data_dir, "ratings"), out, files_per_batch=ALL_FILES, last=True)
    return reported_sessions(spark, out)


# The final tables of the streams equal their batch counterparts.
STREAM_RATINGS_LATEST_SQL = _batch.RATINGS_LATEST_SQL
STREAM_GENRE_AVERAGE_SQL = _batch.GENRE_AVERAGE_RATING_SQL
STREAM_RATING_SESSIONS_SQL = RATING_SESSIONS_SQL
