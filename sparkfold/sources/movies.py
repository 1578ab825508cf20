"""Movie catalogue and rating events: typed reads, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.time import ntz_from_epoch_seconds

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("genres", T.StringType(), True),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.LongType(), False),
])

# Valid ratings are 0.5 to 5.0 stars in half-star steps.
MIN_STARS, MAX_STARS = 0.5, 5.0


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a movie catalogue stored as parquet, with the explicit schema."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(path)


def read_movies_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read ``movieId,title,genres`` CSV; quoted titles keep their commas."""
    return (spark.read.schema(MOVIES_SCHEMA)
            .option("header", header).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").csv(path))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)


def read_ratings_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read ``userId,movieId,rating,timestamp`` CSV."""
    return spark.read.schema(RATINGS_SCHEMA).option("header", header).csv(path)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def genre_list(genres: Column) -> Column:
    """Pipe-separated genres to a list: trimmed, empties and later repeats dropped."""
    tokens = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|"), _strip)
    return F.array_distinct(F.filter(tokens, lambda t: t != ""))


def release_year(title: Column) -> Column:
    """The four digits of a final ``(YYYY)`` of the title, else NULL."""
    year = F.regexp_extract(_strip(title), r"\((\d{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def parse_movies(movies: DataFrame) -> DataFrame:
    """One row per movie: title, release year, genre list and its length."""
    return (movies.groupBy("movie_id").agg(F.min(F.struct("title", "genres")).alias("m"))
            .select("movie_id", F.col("m.title").alias("title"),
                    release_year(F.col("m.title")).alias("year"),
                    genre_list(F.col("m.genres")).alias("genres"))
            .withColumn("n_genres", F.size("genres").cast("int")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) pairs of the parsed catalogue; movies without genres drop out."""
    return parse_movies(movies).select("movie_id", F.explode("genres").alias("genre"))


def rating_reason(rating: Column) -> Column:
    """NULL for a valid rating, else ``null_rating`` or ``out_of_range``."""
    on_grid = (rating >= MIN_STARS) & (rating <= MAX_STARS) & (rating * 2 == F.floor(rating * 2))
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when(~on_grid, F.lit("out_of_range")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct valid rating events with ``rated_at`` as a UTC timestamp."""
    return (ratings.where(rating_reason(F.col("rating")).isNull())
            .select("user_id", "movie_id", "rating", "rated_at").distinct()
            .withColumn("rated_at", ntz_from_epoch_seconds(F.col("rated_at"))))


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Invalid rating rows with their reason."""
    return (ratings.withColumn("reason", rating_reason(F.col("rating")))
            .where(F.col("reason").isNotNull()))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct valid events flagged with whether the movie is in the catalogue."""
    known = movies.select("movie_id").distinct().withColumn("known_movie", F.lit(True))
    return (valid_ratings(ratings).join(known, "movie_id", "left")
            .select("user_id", "movie_id", "rating", "rated_at",
                    F.coalesce("known_movie", F.lit(False)).alias("known_movie")))
