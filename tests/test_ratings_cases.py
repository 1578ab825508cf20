"""Genre averages and rating validation on small hand-built tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from builders import new_folder
from sparkfold.plans import ratings
from sparkfold.session import fresh_dir


def write_movies_and_ratings(folder, movies, events):
    # Titles and ratings are made up for the test.
    pq.write_table(pa.table({
        "movie_id": pa.array([m[0] for m in movies], pa.int64()),
        "title": [m[1] for m in movies], "genres": [m[2] for m in movies]}),
        os.path.join(folder, "movies.parquet"))
    pq.write_table(pa.table({
        "user_id": pa.array([e[0] for e in events], pa.int64()),
        "movie_id": pa.array([e[1] for e in events], pa.int64()),
        "rating": pa.array([e[2] for e in events], pa.float64()),
        "rated_at": pa.array([e[3] for e in events], pa.int64())}),
        os.path.join(folder, "ratings.parquet"))
    return folder


def small_tables():
    movies = [(1, "Heat, The (1995)", "Action|Comedy"), (2, '"Quoted, title" (2001)', "Comedy"),
              (3, "Drama Only (1987) ", " Drama ||Drama|"), (4, "No Genres", None),
              (2, '"Quoted, title" (2001)', "Comedy")]
    events = [(10, 1, 3.0, 100), (11, 1, 5.0, 100), (12, 2, 1.0, 100), (12, 2, 1.0, 100),
              (13, 4, 2.0, 100), (14, 9, 4.5, 100), (15, 3, None, 100), (16, 3, 5.5, 100),
              (17, 3, 0.25, 100),
              # a re-rating at a later time replaces the earlier value
              (10, 1, 4.0, 200)]
    return write_movies_and_ratings(new_folder(), movies, events)


def test_genre_average_counts_each_rating_per_genre(spark):
    folder = small_tables()
    got = {r.genre: (r.n_ratings, r.avg_rating)
           for r in ratings.genre_average_rating(spark, folder).collect()}
    assert got == {"Action": (3, 4.0), "Comedy": (4, (3.0 + 5.0 + 4.0 + 1.0) / 4)}


def test_latest_average_uses_current_ratings(spark):
    folder = small_tables()
    got = {r.genre: (r.n_ratings, r.avg_rating)
           for r in ratings.genre_average_latest(spark, folder).collect()}
    assert got == {"Action": (2, 4.5), "Comedy": (3, (4.0 + 5.0 + 1.0) / 3)}
    latest = {(r.user_id, r.movie_id): (r.rating, r.n_versions)
              for r in ratings.ratings_latest_upsert(spark, folder).collect()}
    assert latest[(10, 1)] == (4.0, 2) and latest[(12, 2)] == (1.0, 1)


def test_movies_parse(spark):
    folder = small_tables()
    got = {r.movie_id: (r.title, r.year, r.genres, r.n_genres)
           for r in ratings.movies_parse(spark, folder).collect()}
    assert got[2] == ('"Quoted, title" (2001)', 2001, ["Comedy"], 1)
    assert got[3] == ("Drama Only (1987) ", 1987, ["Drama"], 1)
    assert got[4] == ("No Genres", None, [], 0)


def test_quarantine_reasons_and_orphans(spark):
    from sparkfold.sources import movies as src

    folder = small_tables()
    raw = spark.read.parquet(f"{folder}/ratings.parquet")
    reasons = sorted(r.reason for r in src.rating_quarantine(raw).collect())
    assert reasons == ["null_rating", "out_of_range", "out_of_range"]
    orphans = ratings.orphan_ratings_by_movie(spark, folder).collect()
    assert [(r.movie_id, r.n_rows, r.n_users) for r in orphans] == [(9, 1, 1)]


def test_histogram_adds_up_to_genre_counts(spark, sf_dir):
    hist = ratings.genre_rating_histogram(spark, sf_dir).groupBy("genre").sum("n_ratings")
    totals = {r[0]: r[1] for r in hist.collect()}
    avg = {r.genre: r.n_ratings for r in ratings.genre_average_rating(spark, sf_dir).collect()}
    assert totals == avg


def test_quantiles_hit_their_target_ranks(spark, sf_dir):
    hist = {}
    for r in ratings.genre_rating_histogram(spark, sf_dir).collect():
        hist.setdefault(r.genre, []).append((r.rating, r.n_ratings))
    for r in ratings.approx_genre_rating_quantiles(spark, sf_dir).collect():
        values = sorted(hist[r.genre])
        n = sum(c for _, c in values)
        assert r.n_ratings == n
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            target = -(-int(q * n * 1000) // 1000)
            lo = sum(c for v, c in values if v < got) + 1
            hi = sum(c for v, c in values if v <= got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_raters_estimate_within_bounds(spark, sf_dir):
    from pyspark.sql import functions as F

    exact = {r[0]: r[1] for r in ratings.valid_of(spark, sf_dir)
             .join(ratings.genres_of(spark, sf_dir), "movie_id")
             .groupBy("genre").agg(F.count_distinct("user_id")).collect()}
    for r in ratings.approx_distinct_raters_per_genre(spark, sf_dir).collect():
        assert abs(r.approx_users - exact[r.genre]) <= 0.05 * exact[r.genre]


def test_heavy_hitters_are_exactly_the_frequent_movies(spark, sf_dir):
    from pyspark.sql import functions as F

    valid = ratings.valid_of(spark, sf_dir)
    n = valid.count()
    counts = {r[0]: r[1] for r in valid.groupBy("movie_id").count().collect()}
    got = {r.movie_id: r.est_count for r in ratings.heavy_hitter_movies(spark, sf_dir).collect()}
    assert got == {m: c for m, c in counts.items() if c >= 0.01 * n}


def test_merged_ratings_depend_on_neither_order_nor_repeats(spark):
    folder = small_tables()
    valid = ratings.valid_of(spark, folder)
    early, late = valid.where("user_id <= 11"), valid.where("user_id >= 11")
    expected = {tuple(r) for r in ratings.latest_ratings_of(valid).collect()}
    for batches in ((early, late), (late, early, late)):
        table = fresh_dir(spark, "test_ratings")
        for i, batch in enumerate(batches):
            merged = ratings.merge_ratings(batch, table, f"batch-{i}")
        assert {tuple(r) for r in merged.collect()} == expected
        assert {tuple(r) for r in ratings.merge_ratings(early, table, "batch-0").collect()} == expected
