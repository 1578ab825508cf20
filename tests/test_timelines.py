"""Earlier means, sittings, overlapping runs and distinct counts on small and odd inputs."""

import datetime
import itertools

import pandas as pd
from pyspark.sql import functions as F

from builders import new_folder
from compare import duck
from sparkfold.operators.intervals import date_runs, overlapping_pairs
from sparkfold.operators.windows import lower_medians, totals_of_earlier
from sparkfold.plans import timelines
from test_ratings_cases import write_movies_and_ratings


def test_totals_of_earlier_rows_with_ties_and_one_large_group(spark):
    rows = [(1 if i % 4 else i, i * 7919 % 97, float(i % 10)) for i in range(1000)]
    table = spark.createDataFrame(rows, "k long, t long, v double").repartition(5)
    got = sorted((r.k, r.t, r.v, r.n_earlier, r.sum_earlier)
                 for r in totals_of_earlier(table, ["k"], "t", "v", partitions=16).collect())
    earlier = {(k, t): [v for k2, t2, v in rows if k2 == k and t2 < t] for k, t, _ in rows}
    assert got == sorted((k, t, v, len(earlier[k, t]), sum(earlier[k, t])) for k, t, v in rows)


def test_lower_medians_with_ties_and_one_large_group(spark):
    rows = [(1 if i % 4 else i, float(i * 7919 % 97)) for i in range(1001)]
    table = spark.createDataFrame(rows, "k long, v double").repartition(5)
    groups = {k: sorted(v for k2, v in rows if k2 == k) for k, _ in rows}
    got = {r.k: (r.n, r.v) for r in lower_medians(table, ["k"], "v", partitions=16).collect()}
    assert got == {k: (len(v), v[(len(v) + 1) // 2 - 1]) for k, v in groups.items()}


def test_sittings_end_after_a_pause_of_thirty_minutes(spark):
    # One sitting crosses midnight; two ratings are exactly 30 minutes apart, two are a second less.
    day = 86400
    events = [(1, 1, 3.0, day - 60), (1, 2, 4.0, day + 60), (1, 1, 5.0, day + 120), (1, 1, 5.0, day + 120),
              (1, 3, 1.0, day + 120 + 1800), (1, 4, 2.0, day + 120 + 3599), (2, 1, 0.5, 5), (2, 1, None, 6)]
    folder = write_movies_and_ratings(new_folder(), [(1, "Movie (2000)", "Drama")], events)
    start = datetime.datetime(1970, 1, 1)
    got = {(r.user_id, (r.session_start - start).total_seconds(), (r.session_end - start).total_seconds(),
            r.n_ratings, r.n_movies, r.mean_rating) for r in timelines.rating_sessions(spark, folder).collect()}
    assert got == {(1, day - 60, day + 120, 3, 2, 4.0), (1, day + 1920, day + 3719, 2, 2, 1.5), (2, 5, 5, 1, 1, 0.5)}


def test_ratings_are_gathered_by_user_before_they_form_sittings(spark):
    # Repeated rows count once; rows without a user or movie are kept.
    events = [(None, 1, 3.0, 5), (None, 1, 3.0, 5), (None, 2, 4.0, 9), (1, None, 2.0, 7), (1, None, 2.0, 7)]
    folder = write_movies_and_ratings(new_folder(), [(1, "Movie (2000)", "Drama")], events)
    sittings = timelines.rating_sessions(spark, folder)
    plan = sittings._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rfind("collect_set") < plan.find("Exchange")
    assert {(r.user_id, r.n_ratings, r.n_movies, r.mean_rating) for r in sittings.collect()} == {
        (None, 2, 2, 3.5), (1, 1, 1, 2.0)}


def test_overlaps_at_bucket_edges_count_once(spark):
    epoch = datetime.date(1970, 1, 1)
    spans = [("v", c, s, s + n) for c, s, n in
             [("A", 0, 3), ("A", 5, 20), ("B", 3, 1), ("B", 7, 0), ("B", 8, 16), ("C", 4, 0), ("C", 25, 9)]]
    days = [(v, c, epoch + datetime.timedelta(d)) for v, c, s, e in spans for d in range(s, e + 1)]
    runs = date_runs(spark.createDataFrame(days + days[:5], "v string, c string, d date"), ["v", "c"], "d")
    # The runs of B from 7 and from 8 are one run without a gap.
    merged = [s for s in spans if s[1:] not in (("B", 7, 7), ("B", 8, 24))] + [("v", "B", 7, 24)]
    number = {epoch + datetime.timedelta(d): d for d in range(60)}
    assert sorted((r.v, r.c, number[r.start], number[r.end]) for r in runs.collect()) == sorted(merged)
    pairs = overlapping_pairs(runs, ["v"], F.col("a.c") < F.col("b.c"), bucket_days=4).collect()
    assert sorted((r.a.c, number[r.a.start], r.b.c, number[r.b.start]) for r in pairs) == sorted(
        (a[1], a[2], b[1], b[2]) for a, b in itertools.product(merged, merged)
        if a[1] < b[1] and max(a[2], b[2]) <= min(a[3], b[3]))


def test_every_subtotal_is_near_the_exact_count(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        got = timelines.distinct_videos_rollup(spark, folder).toPandas()
        exact = duck(folder, timelines.DISTINCT_VIDEOS_ROLLUP_SQL)
        levels = ["country", "category_id", "week"]

        def counts(table):
            return {tuple(None if pd.isna(v) else str(v)[:10].removesuffix(".0") for v in row[:3]): row[3]
                    for row in table[levels + ["approx_videos"]].itertuples(index=False)}

        got, exact = counts(got), counts(exact)
        assert got.keys() == exact.keys() and len(got) > 100
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
