"""Ranking, distance and publication helpers."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import new_folder
from sparkfold.functions.vectors import euclidean_distance
from sparkfold.operators.ranking import global_position, top_k_per_group
from sparkfold.plans import reports, trending


def test_global_position_numbers_rows_like_a_single_window(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 50, 5000).tolist()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long") \
        .repartition(13)
    got = global_position(df, [F.col("v").desc(), F.col("id")]).collect()
    expected = sorted(range(5000), key=lambda i: (-values[i], i))
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, 5001))


def test_top_k_per_group_matches_row_number(spark):
    df = spark.range(2000).select((F.col("id") % 7).alias("g"), (F.col("id") * 37 % 101).alias("v"),
                                  "id")
    got = {(r.g, r.rank): r.id for r in
           top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "id")
    exp = {(r.g, r.rn): r.id for r in df.withColumn("rn", F.row_number().over(w))
           .where("rn <= 3").collect()}
    assert got == exp


def test_euclidean_distance(spark):
    df = spark.createDataFrame([([0.0, 3.0], [4.0, 0.0]), ([1.0, 1.0], [1.0, 1.0])],
                               "a array<double>, b array<double>")
    assert [r.d for r in df.select(euclidean_distance("a", "b").alias("d")).collect()] == [5.0, 0.0]


def test_failed_report_run_publishes_nothing(spark, sf_dir, monkeypatch):
    out = new_folder()
    calls = []
    original = reports.sinks.write_ordered_lines

    def failing(df, line, order, path):
        calls.append(path)
        if len(calls) == 3:
            raise RuntimeError("simulated failure while writing")
        original(df, line, order, path)

    monkeypatch.setattr(reports.sinks, "write_ordered_lines", failing)
    with pytest.raises(RuntimeError):
        reports.run_trending_reports(trending.lines_of(spark, sf_dir),
                                     trending.dictionary_of(spark, sf_dir), out)
    assert os.listdir(out) == []


def test_lag_within_groups_matches_window_lag_for_a_hot_group(spark):
    from sparkfold.operators.windows import lag_within_groups

    rng = np.random.default_rng(7)
    # One group holds most rows; a few small groups around it.
    keys = ["hot"] * 3000 + [f"k{i % 40}" for i in range(600)]
    rows = [(k, int(rng.integers(0, 400)), i, float(rng.integers(0, 1000)))
            for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "g string, d long, id long, v double")
    got = lag_within_groups(df, ["g"], ["d", "id"], ["d", "v"], partitions=9)
    w = Window.partitionBy("g").orderBy("d", "id")
    exp = df.select("*", F.lag("d").over(w).alias("prev_d"), F.lag("v").over(w).alias("prev_v"))
    as_set = lambda frame: {tuple(r) for r in frame.select("g", "d", "id", "v", "prev_d", "prev_v")
                            .collect()}
    assert as_set(got) == as_set(exp)
    slices = (df.repartitionByRange(9, "g", "d", "id").where("g = 'hot'")
              .select(F.spark_partition_id()).distinct().count())
    assert slices > 1
