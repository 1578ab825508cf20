"""Streaming jobs give the batch answer whatever the batch sizes and restarts."""

import os
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from sparkfold.plans import digits as batch_digits
from sparkfold.plans import ratings as batch_ratings
from sparkfold.plans import timelines
from sparkfold.plans import trending as batch_trending
from sparkfold.session import fresh_dir
from sparkfold.streaming import common
from sparkfold.streaming import digits as sd
from sparkfold.streaming import ratings as sr
from sparkfold.streaming import trending as st


def split_into_files(table_path: str, folder: str, n_files: int, sort_by: list[str]) -> list:
    """Write a table as ``n_files`` consecutive parquet files, in stream order."""
    table = pq.read_table(table_path).sort_by([(c, "ascending") for c in sort_by])
    step = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_source(tmp_path, table_path, sort_by, n_files=6):
    """Files for the stream, written first to a side folder and moved in by phase."""
    side = tmp_path / "side"
    side.mkdir()
    files = split_into_files(table_path, str(side), n_files, sort_by)
    source = tmp_path / "source"
    source.mkdir()
    return files, str(source)


def feed(files, source, upto):
    for path in files[:upto]:
        target = os.path.join(source, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def same(a, b):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


@pytest.fixture
def trending_files(tmp_path, sf_dir):
    return staged_source(tmp_path, f"{sf_dir}/trending_lines.parquet", ["line_id"])


@pytest.fixture
def arrival_files(tmp_path, sf_dir):
    return staged_source(tmp_path, f"{sf_dir}/trending_lines.parquet", ["ingested_at", "line_id"])


@pytest.fixture
def rating_files(tmp_path, sf_dir):
    return staged_source(tmp_path, f"{sf_dir}/ratings.parquet",
                         ["user_id", "movie_id", "rated_at"])


def test_ingest_survives_restart_and_batches(spark, sf_dir, trending_files):
    files, source = trending_files
    out = fresh_dir(spark, "test_ingest")
    feed(files, source, 2)
    st.run_trending_ingest(spark, source, out, files_per_batch=1)
    feed(files, source, len(files))
    st.run_trending_ingest(spark, source, out, files_per_batch=2)
    records = (batch_trending.lines_of(spark, sf_dir))
    from sparkfold.sources import trending as src

    expected = (src.distinct_records(src.trending_records(records, include=("fields",)))
                .select(*[f.name for f in st.INGEST_SCHEMA.fields]))
    same(st.ingested_records(spark, out), expected)
    quarantined = st.quarantined_lines(spark, out)
    same(quarantined, batch_trending.trending_quarantine(spark, sf_dir))


def test_viral_alerts_match_first_two_arrivals(spark, sf_dir, arrival_files):
    files, source = arrival_files
    out = fresh_dir(spark, "test_alerts")
    feed(files, source, 3)
    st.run_viral_alerts(spark, source, out, files_per_batch=1)
    feed(files, source, len(files))
    st.run_viral_alerts(spark, source, out, files_per_batch=1)
    got = st.raised_alerts(spark, out)
    # Batch statement: per video, the first two distinct records by arrival.
    from pyspark.sql import Window

    recs = st.keyed_records(batch_trending.lines_of(spark, sf_dir))
    first_of_kind = recs.withColumn("_k", F.row_number().over(
        Window.partitionBy("record_key").orderBy("ingested_at", "line_id"))).where("_k = 1")
    ordered = first_of_kind.withColumn("_n", F.row_number().over(
        Window.partitionBy("country", "video_id").orderBy("ingested_at", "line_id")))
    a = ordered.where("_n = 1").select("country", "video_id", F.col("line_id").alias("first_line_id"),
                                       F.col("views").alias("v1"))
    b = ordered.where("_n = 2").select("country", "video_id", F.col("line_id").alias("second_line_id"),
                                       F.col("views").alias("v2"), F.col("ingested_at").alias("alert_at"))
    expected = (a.join(b, ["country", "video_id"])
                .where((F.col("v1") > 0) & F.col("v2").isNotNull())
                .withColumn("pct", (F.col("v2") - F.col("v1")) / F.col("v1") * 100)
                .where(F.col("pct") >= 1000))
    same(got, expected)


def test_one_call_raises_the_alerts_of_many_videos():
    """Made-up records in two batches, out of order and with repeats, missing and zero views."""
    class Videos(dict):
        exists, getValue, updateValue = dict.__len__, dict.get, dict.__setitem__

    def alerts(*frames):
        tables = [pd.DataFrame([(country, video, key, line, views, pd.Timestamp(2018, 1, 1, hour))
                                for country, video, key, line, views, hour in frame],
                               columns=["country", "video_id", "record_key", "line_id", "views", "ingested_at"])
                  for frame in frames]
        return [row[:5] for out in processor.handleInputRows((0,), iter(tables), None)
                for row in out.itertuples(index=False, name=None)]

    processor = st.ViralAlerts()
    processor.init(SimpleNamespace(getMapState=lambda *args: Videos()))
    nothing = float("nan")
    assert alerts(
        [("GB", "a", "a3", 3, 900.0, 3), ("GB", "a", "a2", 2, 110.0, 2), ("GB", "b", "b1", 4, 10.0, 1),
         ("GB", "zero", "z1", 5, 0.0, 1), ("GB", "zero", "z2", 6, 50.0, 2), ("GB", "c", "c1", 7, nothing, 1)],
        [("GB", "a", "a1", 1, 10.0, 1), ("GB", "b", "b1", 8, 10.0, 2), ("US", "b", "b2", 9, 999.0, 2),
         ("GB", "d", "d1", 10, 10.0, 1), ("GB", "d", "d2", 11, nothing, 2)],
    ) == [("GB", "a", 1, 2, 1000.0)]
    assert alerts([("GB", name, f"{name}{i}", 20 + i, 10.0 ** i, 4 + i) for name in "abcd" for i in (1, 4, 5)],
                  ) == [("GB", "b", 4, 24, 99900.0)]
    assert alerts([("GB", "b", "b9", 30, 1e9, 20)]) == []


def test_daily_counts_match_batch_definition(spark, sf_dir, arrival_files):
    files, source = arrival_files
    out = fresh_dir(spark, "test_counts")
    feed(files, source, 3)
    st.run_daily_country_counts(spark, source, out, files_per_batch=1)
    feed(files, source, len(files))
    st.run_daily_country_counts(spark, source, out, files_per_batch=1)
    recs = st.keyed_records(batch_trending.lines_of(spark, sf_dir))
    counted = recs.where(F.col("trending_date").isNotNull() & (
        F.col("ingested_at") < F.date_add("trending_date", 3).cast("timestamp_ntz")))
    expected = counted.groupBy("country", "trending_date").agg(
        F.count_distinct("video_id").alias("n_videos"),
        F.count_distinct("record_key").alias("n_records"))
    same(st.day_counts_table(spark, out), expected)
    # days past the lateness limit leave the state
    held = spark.read.format("statestore").load(f"{out}/_ckpt").count()
    assert 0 < held < expected.agg(F.sum("n_videos")).first()[0] / 4


def test_latest_ratings_and_genre_averages_stream(spark, sf_dir, rating_files):
    files, source = rating_files
    out_latest = fresh_dir(spark, "test_latest")
    out_genres = fresh_dir(spark, "test_genres")
    genres = batch_ratings.genres_of(spark, sf_dir)
    feed(files, source, 3)
    sr.run_ratings_latest(spark, source, out_latest, files_per_batch=1)
    sr.run_genre_average(spark, source, genres, out_genres, files_per_batch=1)
    feed(files, source, len(files))
    sr.run_ratings_latest(spark, source, out_latest, files_per_batch=2)
    sr.run_genre_average(spark, source, genres, out_genres, files_per_batch=2)
    same(sr.latest_table(spark, out_latest), batch_ratings.ratings_latest_upsert(spark, sf_dir))
    same(sr.genre_average_table(spark, out_genres),
         batch_ratings.genre_average_rating(spark, sf_dir))


def test_streams_read_tables_stored_as_folders(spark, sf_dir, tmp_path):
    """A table may be one file or a folder of files; a stream takes either."""
    for name in ("ratings", "trending_lines"):
        table = pq.read_table(f"{sf_dir}/{name}.parquet")
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), folder / "part-0.parquet")
        pq.write_table(table.slice(half), folder / "part-1.parquet")
    same(sr.stream_ratings_latest(spark, str(tmp_path)), sr.stream_ratings_latest(spark, sf_dir))
    same(st.stream_daily_country_counts(spark, str(tmp_path)),
         st.stream_daily_country_counts(spark, sf_dir))


def test_daily_counts_keep_records_that_arrive_together(spark, tmp_path):
    """Three made-up videos with one arrival time, each in a batch of its own."""
    import datetime

    from builders import trending_line, write_lines

    source = tmp_path / "source"
    source.mkdir()
    out = fresh_dir(spark, "test_ties")
    for i in range(3):
        side = tmp_path / str(i)
        side.mkdir()
        write_lines(str(side), [trending_line(f"video{i}", "18.01.01", "5", "GB")],
                    start=datetime.datetime(2018, 1, 2))
        os.link(side / "trending_lines.parquet", source / f"{i}.parquet")
        if i:  # the second run starts again from the checkpoint
            st.run_daily_country_counts(spark, str(source), out, files_per_batch=1)
    assert [tuple(r)[2:] for r in st.day_counts_table(spark, out).collect()] == [(3, 3)]


def test_state_of_daily_counts_follows_days_and_not_videos(spark, tmp_path):
    """A made-up day with two records of each of 200 videos, and one exact repeat."""
    import datetime

    from builders import trending_line, write_lines

    lines = [trending_line(f"video{i}", "18.01.01", views, "GB") for i in range(200) for views in ("5", "6")]
    # One line lands each hour, the last one before the day's limit.
    write_lines(str(tmp_path), [*lines, lines[0]], start=datetime.datetime(2017, 12, 15))
    out = fresh_dir(spark, "test_day_groups")
    st.run_daily_country_counts(spark, f"{tmp_path}/trending_lines.parque[t]", out)
    assert [tuple(r)[2:] for r in st.day_counts_table(spark, out).collect()] == [(200, 400)]
    assert spark.read.format("statestore").load(f"{out}/_ckpt").count() <= st.GROUPS_PER_DAY


def test_digit_scoring_over_batches_and_a_restart(spark, sf_dir, tmp_path):
    """Some images are repeated, unlabelled or damaged on purpose."""
    images = spark.read.parquet(f"{sf_dir}/digit_test.parquet").orderBy("image_id").limit(40).collect()
    rows = [(r.image_id, None if i % 3 else r.label, r.pixels) for i, r in enumerate(images)]
    damaged = [(-1, 3, None), (-2, 3, [0] * 783), (-3, 3, [256] * 784), (-4, 3, [None] * 784)]
    model = batch_digits.forest_model(batch_digits.split_of(batch_digits.valid_images(spark, sf_dir), "train"))
    source, out = str(tmp_path / "images"), fresh_dir(spark, "test_scoring")
    for part in (rows[:25] + damaged, rows[20:]):
        spark.createDataFrame(part, sd.IMAGE_SCHEMA).repartition(3).write.mode("append").parquet(source)
        sd.run_digit_scoring(spark, source, model, out, files_per_batch=2)
    expected = batch_digits.forest_labels(spark.createDataFrame(rows, sd.IMAGE_SCHEMA), model)
    same(sd.scored_images(spark, out), expected)
    assert {(r.image_id, r.reason) for r in sd.quarantined_images(spark, out).collect()} == {
        (-1, "length"), (-2, "length"), (-3, "range"), (-4, "range")}


def test_sessions_do_not_depend_on_batches_or_restarts(spark, sf_dir, tmp_path):
    files, source = staged_source(tmp_path, f"{sf_dir}/ratings.parquet", ["rated_at"], n_files=5)
    out = fresh_dir(spark, "test_sessions")
    feed(files, source, 3)
    sr.run_rating_sessions(spark, source, out, files_per_batch=1)
    reported = sr.reported_sessions(spark, out)
    early = {tuple(r) for r in reported.collect()}
    feed(files, source, len(files))
    sr.run_rating_sessions(spark, source, out, files_per_batch=2, last=True)
    final = [tuple(r) for r in sr.reported_sessions(spark, out).collect()]
    assert early and early <= set(final) and len(final) == len(set(final))
    same(sr.reported_sessions(spark, out), timelines.rating_sessions(spark, sf_dir))


def test_sessions_of_a_single_batch_enter_the_state_once(spark, sf_dir):
    out = fresh_dir(spark, "test_sessions")
    sr.run_rating_sessions(spark, common.table_source(sf_dir, "ratings"), out, files_per_batch=common.ALL_FILES,
                           last=True)
    # One batch of all ratings, and one that reports the sessions.
    assert len([name for name in os.listdir(f"{out}/_ckpt/commits") if name.isdigit()]) == 2
    same(sr.reported_sessions(spark, out), timelines.rating_sessions(spark, sf_dir))


def test_country_spread_takes_back_entries_and_drops_old_state(spark, sf_dir, tmp_path):
    files, source = staged_source(tmp_path, f"{sf_dir}/trending_lines.parquet", ["ingested_at", "line_id"])
    out = fresh_dir(spark, "test_spread")
    feed(files, source, 3)
    st.run_country_spread(spark, source, out, files_per_batch=1)
    feed(files, source, len(files))
    st.run_country_spread(spark, source, out, files_per_batch=1)
    same(st.entries_table(spark, out), st.stream_country_spread(spark, sf_dir))
    held = spark.read.format("statestore").load(f"{out}/_ckpt").count()
    videos = batch_trending.trending_parse(spark, sf_dir).select("video_id").distinct().count()
    assert held < videos / 2


def test_country_spread_needs_no_python_and_corrects_earlier_batches(spark, tmp_path):
    """Made-up records of one video; the second batch brings a late one, the first one from the future."""
    import datetime

    from builders import trending_line, write_lines

    batches = [[("US", "18.03.01"), ("GB", "18.05.01"), ("CA", "19.05.01"), ("DE", "18.03.01")],
               [("GB", "18.04.01"), ("FR", "18.06.01"), ("FR", "18.06.01")],
               [("CA", "18.07.01"), ("FR", "18.07.01")]]
    source, out = tmp_path / "source", fresh_dir(spark, "test_spread")
    source.mkdir()
    seen = []
    for i, records in enumerate(batches):
        side = tmp_path / str(i)
        side.mkdir()
        write_lines(str(side), [trending_line("video", date, "5", country) for country, date in records],
                    start=datetime.datetime(2018, 1, 5 + i))
        os.link(side / "trending_lines.parquet", source / f"{i}.parquet")
        st.run_country_spread(spark, str(source), out)
        seen.append({(r.country, r.trending_date.day, *r.from_countries)
                     for r in st.entries_table(spark, out).collect()})
    assert seen[0] == {("GB", 5, "DE", "US")}
    assert seen[1] == {("GB", 4, "DE", "US"), ("FR", 6, "DE", "GB", "US")}
    assert seen[2] == seen[1] | {("CA", 7, "FR", "GB")}
    plan = st.country_entries(spark.read.parquet(str(source)))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan
