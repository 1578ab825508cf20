"""File readers and writers: round trips against the parquet tables."""

import json
import os

import pyarrow.parquet as pq

from builders import new_folder
from compare import rows_of
from sparkfold.sources import digits, movies, sinks
from sparkfold.sources import trending as src


def test_trending_text_files_parse_like_the_table(spark, sf_dir):
    table = pq.read_table(f"{sf_dir}/trending_lines.parquet").to_pandas()
    folder = new_folder()
    for name, group in table.sort_values("line_id").groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(group["line"]) + "\n")
    lines = src.read_trending_files(spark, folder)
    assert lines.count() == len(table)
    cols = ["country", "video_id", "trending_date", "views_text", "views", "category_id",
            "channel_title", "title"]
    from_files = src.trending_records(lines).select(*cols)
    from_table = src.trending_records(spark.read.parquet(f"{sf_dir}/trending_lines.parquet"))
    assert rows_of([r.asDict() for r in from_files.collect()], cols) == \
        rows_of([r.asDict() for r in from_table.select(*cols).collect()], cols)
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert names == set(table["file_name"])


def test_digits_csv_round_trip(spark, sf_dir):
    folder = new_folder()
    rows = (spark.read.parquet(f"{sf_dir}/digit_test.parquet")
            .where("size(pixels) = 784 AND label IS NOT NULL").orderBy("image_id").collect())
    with open(os.path.join(folder, "test.csv"), "w") as fh:
        for r in rows:
            fh.write(",".join(str(v) for v in [r.label, *r.pixels]) + "\n")
    back = digits.read_digits_csv(spark, folder).orderBy("image_id").collect()
    assert [(r.label, list(r.pixels)) for r in back] == [(r.label, list(r.pixels)) for r in rows]


def test_movies_csv_keeps_quoted_commas(spark):
    folder = new_folder()
    # Made-up catalogue rows for the test.
    with open(os.path.join(folder, "movies.csv"), "w") as fh:
        fh.write('movieId,title,genres\n1,"Heat, The (1995)",Action|Crime\n2,Plain (2000),Drama\n')
    parsed = movies.parse_movies(movies.read_movies_csv(spark, folder)).orderBy("movie_id")
    assert [(r.title, r.year, r.genres) for r in parsed.collect()] == [
        ("Heat, The (1995)", 1995, ["Action", "Crime"]), ("Plain (2000)", 2000, ["Drama"])]


def test_single_ordered_text_file(spark):
    folder = new_folder()
    df = spark.range(1000).selectExpr("id", "CAST(999 - id AS STRING) AS line").repartition(7)
    from pyspark.sql import functions as F

    sinks.write_ordered_lines(df, "line", [F.col("id").desc()], f"{folder}/out")
    parts = [p for p in os.listdir(f"{folder}/out") if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{folder}/out/{parts[0]}") as fh:
        assert [int(x) for x in fh.read().split()] == list(range(1000))


def test_validation_outputs(spark, sf_dir):
    from sparkfold.plans import digits as digit_jobs
    from sparkfold.plans import ratings as rating_jobs

    out = new_folder()
    rating_jobs.write_validated_ratings(spark, sf_dir, f"{out}/ratings")
    valid = spark.read.parquet(f"{out}/ratings/valid")
    assert valid.count() == rating_jobs.ratings_validate(spark, sf_dir).count()
    assert "year" in valid.columns
    raw = spark.read.parquet(f"{sf_dir}/ratings.parquet").count()
    quarantined = spark.read.parquet(f"{out}/ratings/quarantine").count()
    assert quarantined > 0 and valid.count() + quarantined <= raw

    path = rating_jobs.write_genre_averages(rating_jobs.genre_average_rating(spark, sf_dir), out)
    lines = {r.value for r in spark.read.text(path).collect()}
    expected = {f"({r.genre},{r.avg_rating!r})" for r in
                rating_jobs.genre_average_rating(spark, sf_dir).collect()}
    assert lines == expected

    counts = {r.split: r for r in
              digit_jobs.write_validated_digits(spark, sf_dir, f"{out}/digits").collect()}
    kept = spark.read.parquet(f"{out}/digits/valid").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in kept} == {s: c.n_kept for s, c in counts.items()}
