"""Batch jobs over the movie catalogue and the rating history.

Rating events are far more numerous than movies, and a single movie may draw a
large share of them.  Genre-level jobs therefore aggregate ratings per movie
first — a partial (map-side) aggregate, so the hot movie collapses to one row
per task before any shuffle — and only then join the small per-movie result
with the movie's genres.  Jobs that need per-user detail pre-aggregate per
(user, movie) pair for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import ntz_from_epoch_seconds
from sparkfold.operators.joins import join_lookup
from sparkfold.operators.ranking import top_k_per_group
from sparkfold.session import fresh_dir, stored
from sparkfold.sources import movies as src
from sparkfold.sources.tables import table_path

EVENT_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
EVENTS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, batch string"


def movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_movies(spark, table_path(data_dir, "movies"))


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_ratings(spark, table_path(data_dir, "ratings"))


def valid_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.valid_ratings(ratings_table(spark, data_dir))


def genres_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.movie_genres(movies_table(spark, data_dir))


# ---------------------------------------------------------------- catalogue


def movies_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per movie with release year and genre list."""
    return src.parse_movies(movies_table(spark, data_dir))


def ratings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid rating events with a proper timestamp and a known-movie flag."""
    return src.validate_ratings(ratings_table(spark, data_dir), movies_table(spark, data_dir))


def latest_ratings_of(valid: DataFrame) -> DataFrame:
    """Each user's current rating of each movie and how many versions it had."""
    return (valid.groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "rated_at").alias("rating"),
                 F.max("rated_at").alias("rated_at"),
                 F.count(F.lit(1)).alias("n_versions")))


def merge_ratings(valid: DataFrame, table_dir: str, batch: str) -> DataFrame:
    """Merge valid rating events into the table keyed by user and movie at ``table_dir``.

    The events of each ``batch`` are kept as a partition of their own, and the keyed
    table is derived from the distinct events of all batches: merging events again,
    under the same name or another, changes nothing, nor does the order of batches.
    Returns the keyed table.
    """
    spark = valid.sparkSession
    events, current = f"{table_dir}/events", f"{table_dir}/current"
    (valid.select(*EVENT_COLUMNS).withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(events))
    merged = latest_ratings_of(spark.read.schema(EVENTS_SCHEMA).parquet(events)
                               .select(*EVENT_COLUMNS).distinct())
    merged.write.mode("overwrite").parquet(current)
    return spark.read.schema(merged.schema).parquet(current)


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per user and movie, merged from all rating events into a fresh keyed table."""
    return merge_ratings(valid_of(spark, data_dir), fresh_dir(spark, "ratings_merge"), "all")


def write_validated_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write valid events partitioned by the year they were rated, and the quarantine."""
    valid = ratings_validate(spark, data_dir).withColumn("year", F.year("rated_at"))
    valid.write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/valid")
    (src.rating_quarantine(ratings_table(spark, data_dir))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))


# ---------------------------------------------------------------- genre averages


def per_movie_totals(valid: DataFrame, *extra_keys) -> DataFrame:
    """Rating count and sum per movie (and ``extra_keys``)."""
    return (valid.groupBy("movie_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))


def genre_average_of(valid: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: ratings counted once per genre of their movie, and their mean."""
    return (per_movie_totals(valid).join(genres, "movie_id")
            .groupBy("genre")
            .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("_s"))
            .select("genre", "n_ratings", (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


def genre_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating per genre over individual ratings."""
    return genre_average_of(valid_of(spark, data_dir), genres_of(spark, data_dir))


def write_genre_averages(averages: DataFrame, out_dir: str) -> str:
    """Write ``(<genre>,<avg_rating>)`` lines to ``latest.rating.avg.per.genre``."""
    path = f"{out_dir}/latest.rating.avg.per.genre"
    line = F.concat(F.lit("("), F.col("genre"), F.lit(","),
                    F.col("avg_rating").cast("string"), F.lit(")"))
    averages.select(line.alias("line")).write.mode("overwrite").text(path)
    return path


def genre_average_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating per genre counting only each user's current rating of each movie."""
    latest = latest_ratings_of(valid_of(spark, data_dir))
    return genre_average_of(latest, genres_of(spark, data_dir))


def genre_average_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating and count per genre and calendar year the ratings were given."""
    valid = valid_of(spark, data_dir).withColumn("year", F.year("rated_at").cast("int"))
    return (per_movie_totals(valid, "year").join(genres_of(spark, data_dir), "movie_id")
            .groupBy("genre", "year")
            .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("_s"))
            .select("genre", "year", "n_ratings",
                    (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


def genre_average_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating per genre and release decade of the movie."""
    parsed = (src.parse_movies(movies_table(spark, data_dir)).where(F.col("year").isNotNull())
              .select("movie_id", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
                      F.explode("genres").alias("genre")))
    return (per_movie_totals(valid_of(spark, data_dir)).join(parsed, "movie_id")
            .groupBy("genre", "decade")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"),
                 F.sum("s").alias("_s"))
            .select("genre", "decade", "n_movies", "n_ratings",
                    (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ratings of each star value each genre received."""
    per_movie = per_movie_totals(valid_of(spark, data_dir), "rating")
    return (per_movie.join(genres_of(spark, data_dir), "movie_id")
            .groupBy("genre", "rating").agg(F.sum("n").alias("n_ratings")))


def approx_genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of ratings per genre.

    Ratings take at most ten values, so the per-genre histogram is tiny and the
    quantiles are read from its cumulative counts exactly — no sampling, and
    no rating-level join with genres.
    """
    hist = genre_rating_histogram(spark, data_dir)
    w = Window.partitionBy("genre")
    cum = (hist.withColumn("_cum", F.sum("n_ratings").over(w.orderBy("rating")))
           .withColumn("_n", F.sum("n_ratings").over(w)))

    def at(q: float):
        target = F.ceil(F.lit(q) * F.col("_n"))
        return F.min(F.when(F.col("_cum") >= target, F.col("rating")))

    return cum.groupBy("genre").agg(
        F.first("_n").alias("n_ratings"), at(0.5).alias("median"), at(0.9).alias("p90"))


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per genre, by merging per-movie HLL sketches.

    One sketch per movie is built map-side; genres then union the sketches of
    their movies, so no rating-level row is ever joined with genres.
    """
    sketches = (valid_of(spark, data_dir).groupBy("movie_id")
                .agg(F.hll_sketch_agg("user_id", 16).alias("sk")))
    return (sketches.join(genres_of(spark, data_dir), "movie_id")
            .groupBy("genre").agg(F.hll_union_agg("sk").alias("sk"))
            .select("genre", F.hll_sketch_estimate("sk").alias("approx_users")))


# ---------------------------------------------------------------- movies


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: rating and rater counts, mean, lowest and highest rating, title."""
    valid = valid_of(spark, data_dir)
    pairs = (valid.groupBy("movie_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                  F.min("rating").alias("lo"), F.max("rating").alias("hi")))
    per_movie = pairs.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        F.sum("s").alias("_s"), F.min("lo").alias("min_rating"), F.max("hi").alias("max_rating"))
    titles = src.parse_movies(movies_table(spark, data_dir)).select("movie_id", "title")
    return (per_movie.join(titles, "movie_id", "left")
            .select("movie_id", "title", "n_ratings", "n_users",
                    (F.col("_s") / F.col("n_ratings")).alias("avg_rating"),
                    "min_rating", "max_rating"))


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10,
                         min_ratings: int = 50) -> DataFrame:
    """Per genre, the k best-rated movies among those with enough ratings."""
    per_movie = (per_movie_totals(valid_of(spark, data_dir))
                 .where(F.col("n") >= min_ratings)
                 .select("movie_id", F.col("n").alias("n_ratings"),
                         (F.col("s") / F.col("n")).alias("avg_rating")))
    parsed = src.parse_movies(movies_table(spark, data_dir))
    candidates = per_movie.join(
        parsed.select("movie_id", "title", F.explode("genres").alias("genre")), "movie_id")
    return top_k_per_group(candidates, ["genre"],
                           [F.col("avg_rating").desc(), F.col("n_ratings").desc(),
                            F.col("movie_id")], k) \
        .select("genre", "rank", "movie_id", "title", "avg_rating", "n_ratings")


def orphan_ratings_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalogue, with their rating rows and users."""
    ratings = ratings_table(spark, data_dir)
    known = movies_table(spark, data_dir).select("movie_id").distinct()
    orphans = ratings.join(known, "movie_id", "left_anti")
    pairs = (orphans.groupBy("movie_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.min("rated_at").alias("lo"),
                  F.max("rated_at").alias("hi")))
    return pairs.groupBy("movie_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
        ntz_from_epoch_seconds(F.min("lo")).alias("first_rated_at"),
        ntz_from_epoch_seconds(F.max("hi")).alias("last_rated_at"))


def heavy_hitter_movies(spark: SparkSession, data_dir: str,
                        min_share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``min_share`` of all valid ratings, with their counts.

    Counts are exact: a partial aggregate per movie needs one pass and sends
    one row per movie and task over the network.
    """
    counts = (valid_of(spark, data_dir).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(min_share) * total)


def movie_rating_by_year(spark: SparkSession, data_dir: str,
                         min_ratings: int = 50) -> DataFrame:
    """Per movie with at least ``min_ratings`` valid ratings, its rating count and mean
    in each calendar year the ratings were given, to find films whose reception changed.
    """
    valid = valid_of(spark, data_dir).withColumn("year", F.year("rated_at").cast("int"))
    per_year = per_movie_totals(valid, "year")
    totals = (per_year.groupBy("movie_id").agg(F.sum("n").alias("_total"))
              .where(F.col("_total") >= min_ratings))
    titles = src.parse_movies(movies_table(spark, data_dir)).select("movie_id", "title")
    return (per_year.join(totals, "movie_id").join(titles, "movie_id", "left")
            .select("movie_id", "title", "year", F.col("n").alias("n_ratings"),
                    (F.col("s") / F.col("n")).alias("avg_rating")))


# ---------------------------------------------------------------- users


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, movies, re-rated movies, mean rating, first and last activity."""
    pairs = (valid_of(spark, data_dir).groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                  F.min("rated_at").alias("lo"), F.max("rated_at").alias("hi")))
    return pairs.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
        F.count_if(F.col("n") >= 2).alias("n_rerated"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.min("lo").alias("first_rated_at"), F.max("hi").alias("last_rated_at"))


def user_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most-rated genre and their mean rating in it."""
    # A user's ratings meet first, so no task collects the users of a whole file, and all
    # counting happens where they are.
    by_user = src.valid_ratings(ratings_table(spark, data_dir).repartition("user_id"))
    pairs = (by_user.groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    genres = stored(src.parse_movies(movies_table(spark, data_dir)).select("movie_id", "genres"), "movie-genres")
    per_genre = (join_lookup(pairs, genres, "movie_id")
                 .select("user_id", F.explode("genres").alias("genre"), "n", "s")
                 .groupBy("user_id", "genre")
                 .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("_s")))
    return (top_k_per_group(per_genre, ["user_id"],
                            [F.col("n_ratings").desc(), F.col("genre")], 1)
            .select("user_id", "genre", "n_ratings",
                    (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies carry each unordered pair of distinct genres."""
    parsed = src.parse_movies(movies_table(spark, data_dir))
    # Genres per movie come from a short fixed list, so the pairs per movie
    # are bounded by that list, not by the data.
    sorted_genres = F.array_sort("genres")
    pairs = F.flatten(F.transform(
        sorted_genres,
        lambda g, i: F.transform(F.slice(sorted_genres, i + 2, F.size(sorted_genres)),
                                 lambda h: F.struct(g.alias("genre_a"), h.alias("genre_b")))))
    return (parsed.where(F.col("n_genres") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("n_movies")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw tables, used by the tests as independent
# statements of what the jobs above return.

_VALID_SQL = r"""
WITH valid AS (
    SELECT DISTINCT user_id, movie_id, rating,
           make_timestamp(rated_at * 1000000) AS rated_at
    FROM ratings
    WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
), movie_rows AS (
    SELECT DISTINCT movie_id, title, genres FROM movies
), genres AS (
    SELECT DISTINCT movie_id, genre FROM (
        SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS raw FROM movie_rows)
    , LATERAL (SELECT regexp_replace(raw, '^\s+|\s+$', '', 'g') AS genre)
    WHERE genre <> ''
)"""

MOVIES_PARSE_SQL = r"""
WITH movie_rows AS (SELECT DISTINCT movie_id, title, genres FROM movies),
tokens AS (
    SELECT movie_id, regexp_replace(tok, '^\s+|\s+$', '', 'g') AS genre, pos
    FROM (SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS tok,
                 generate_subscripts(string_split(coalesce(genres, ''), '|'), 1) AS pos
          FROM movie_rows)
), firsts AS (
    SELECT movie_id, genre, min(pos) AS pos FROM tokens WHERE genre <> ''
    GROUP BY movie_id, genre
), lists AS (
    SELECT movie_id, list(genre ORDER BY pos) AS genres FROM firsts GROUP BY movie_id
)
SELECT m.movie_id, m.title,
       CAST(nullif(regexp_extract(regexp_replace(m.title, '\s+$', ''), '\((\d{4})\)$', 1), '')
            AS INTEGER) AS year,
       coalesce(l.genres, []::VARCHAR[]) AS genres,
       CAST(len(coalesce(l.genres, []::VARCHAR[])) AS INTEGER) AS n_genres
FROM movie_rows m LEFT JOIN lists l USING (movie_id)"""

RATINGS_VALIDATE_SQL = _VALID_SQL + """
SELECT v.user_id, v.movie_id, v.rating, v.rated_at,
       v.movie_id IN (SELECT movie_id FROM movies) AS known_movie
FROM valid v"""

RATINGS_LATEST_SQL = _VALID_SQL + """
SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_versions
FROM valid GROUP BY user_id, movie_id"""

GENRE_AVERAGE_RATING_SQL = _VALID_SQL + """
SELECT g.genre, count(*) AS n_ratings, sum(v.rating) / count(*) AS avg_rating
FROM valid v JOIN genres g USING (movie_id) GROUP BY g.genre"""

GENRE_AVERAGE_LATEST_SQL = _VALID_SQL + """
, latest AS (
    SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating
    FROM valid GROUP BY user_id, movie_id
)
SELECT g.genre, count(*) AS n_ratings, sum(l.rating) / count(*) AS avg_rating
FROM latest l JOIN genres g USING (movie_id) GROUP BY g.genre"""

GENRE_RATING_HISTOGRAM_SQL = _VALID_SQL + """
SELECT g.genre, v.rating, count(*) AS n_ratings
FROM valid v JOIN genres g USING (movie_id) GROUP BY g.genre, v.rating"""

MOVIE_RATING_SUMMARY_SQL = _VALID_SQL + """
SELECT v.movie_id, any_value(m.title) AS title, count(*) AS n_ratings,
       count(DISTINCT v.user_id) AS n_users, avg(v.rating) AS avg_rating,
       min(v.rating) AS min_rating, max(v.rating) AS max_rating
FROM valid v LEFT JOIN movie_rows m USING (movie_id) GROUP BY v.movie_id"""

USER_RATING_ACTIVITY_SQL = _VALID_SQL + """
, pairs AS (SELECT user_id, movie_id, count(*) AS n FROM valid GROUP BY user_id, movie_id)
SELECT v.user_id, count(*) AS n_ratings, count(DISTINCT v.movie_id) AS n_movies,
       (SELECT count(*) FROM pairs p WHERE p.user_id = v.user_id AND p.n >= 2) AS n_rerated,
       avg(v.rating) AS mean_rating, min(v.rated_at) AS first_rated_at,
       max(v.rated_at) AS last_rated_at
FROM valid v GROUP BY v.user_id"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       make_timestamp(min(rated_at) * 1000000) AS first_rated_at,
       make_timestamp(max(rated_at) * 1000000) AS last_rated_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id"""

TOP_MOVIES_PER_GENRE_SQL = _VALID_SQL + """
, per_movie AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
    FROM valid GROUP BY movie_id HAVING count(*) >= 50
), ranked AS (
    SELECT g.genre, p.movie_id, m.title, p.avg_rating, p.n_ratings,
           CAST(row_number() OVER (PARTITION BY g.genre
                ORDER BY p.avg_rating DESC, p.n_ratings DESC, p.movie_id) AS INTEGER) AS rank
    FROM per_movie p JOIN genres g USING (movie_id) JOIN movie_rows m USING (movie_id)
)
SELECT genre, rank, movie_id, title, avg_rating, n_ratings FROM ranked WHERE rank <= 10"""

USER_TOP_GENRE_SQL = _VALID_SQL + """
, per_genre AS (
    SELECT v.user_id, g.genre, count(*) AS n_ratings, sum(v.rating) / count(*) AS avg_rating
    FROM valid v JOIN genres g USING (movie_id) GROUP BY v.user_id, g.genre
)
SELECT user_id, genre, n_ratings, avg_rating FROM per_genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, genre) = 1"""

GENRE_AVERAGE_BY_YEAR_SQL = _VALID_SQL + """
SELECT g.genre, CAST(year(v.rated_at) AS INTEGER) AS year, count(*) AS n_ratings,
       sum(v.rating) / count(*) AS avg_rating
FROM valid v JOIN genres g USING (movie_id) GROUP BY ALL"""

GENRE_AVERAGE_BY_RELEASE_DECADE_SQL = _VALID_SQL + r"""
, years AS (
    SELECT movie_id, CAST(nullif(regexp_extract(regexp_replace(title, '\s+$', ''),
                                                '\((\d{4})\)$', 1), '') AS INTEGER) AS year
    FROM movie_rows
)
SELECT g.genre, CAST(floor(y.year / 10) * 10 AS INTEGER) AS decade,
       count(DISTINCT v.movie_id) AS n_movies, count(*) AS n_ratings,
       sum(v.rating) / count(*) AS avg_rating
FROM valid v JOIN genres g USING (movie_id) JOIN years y USING (movie_id)
WHERE y.year IS NOT NULL GROUP BY ALL"""

GENRE_COOCCURRENCE_SQL = _VALID_SQL + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM genres a JOIN genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY ALL"""

HEAVY_HITTER_MOVIES_SQL = _VALID_SQL + """
SELECT movie_id, count(*) AS est_count FROM valid GROUP BY movie_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid)"""

MOVIE_RATING_BY_YEAR_SQL = _VALID_SQL + """
, per_year AS (
    SELECT movie_id, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n_ratings,
           sum(rating) / count(*) AS avg_rating
    FROM valid GROUP BY ALL
), kept AS (
    SELECT movie_id FROM valid GROUP BY movie_id HAVING count(*) >= 50
)
SELECT p.movie_id, m.title, p.year, p.n_ratings, p.avg_rating
FROM per_year p JOIN kept USING (movie_id) LEFT JOIN movie_rows m USING (movie_id)"""

APPROX_GENRE_RATING_QUANTILES_SQL = _VALID_SQL + """
, hist AS (
    SELECT g.genre, v.rating, count(*) AS n FROM valid v JOIN genres g USING (movie_id)
    GROUP BY ALL
), cum AS (
    SELECT genre, rating, sum(n) OVER (PARTITION BY genre ORDER BY rating) AS c,
           sum(n) OVER (PARTITION BY genre) AS total
    FROM hist
)
SELECT genre, any_value(total) AS n_ratings,
       min(rating) FILTER (WHERE c >= ceil(0.5 * total)) AS median,
       min(rating) FILTER (WHERE c >= ceil(0.9 * total)) AS p90
FROM cum GROUP BY genre"""
