"""Command-line jobs over small raw files; all file contents are made up for the tests."""

import numpy as np
import pytest

from builders import trending_line
from sparkfold import jobs
from sparkfold.plans import digits, ratings, trending
from sparkfold.sources.digits import read_digits_csv


@pytest.fixture(scope="module")
def digit_tables(spark, tmp_path_factory):
    """Tables imported from CSV, where each label brightens its own stripe of the image."""
    raw, data = tmp_path_factory.mktemp("raw"), str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(3)
    for name, n in (("digit_train", 120), ("digit_test", 30)):
        pixels = rng.integers(0, 40, (n, 784))
        for i in range(n):
            pixels[i, i % 10 * 78:i % 10 * 78 + 78] += 200
        rows = np.column_stack((np.arange(n) % 10, pixels))
        np.savetxt(raw / f"{name}.csv", rows, fmt="%d", delimiter=",")
        jobs.run_import(spark, name, str(raw / f"{name}.csv"), data)
    return raw, data


def test_knn_job_writes_predictions_of_imported_images(spark, digit_tables, tmp_path, capsys):
    _, data = digit_tables
    assert jobs.run_knn(spark, data, str(tmp_path), k=3, d=12) > 0
    rows = spark.read.parquet(f"{tmp_path}/predictions").collect()
    assert len(rows) == 30 and all(r.label == r.prediction for r in rows)
    assert "4: precision: 100.00%" in capsys.readouterr().out


def test_grid_and_classifier_jobs_report_their_accuracy(spark, digit_tables, tmp_path, capsys):
    _, data = digit_tables
    assert [(d, k, acc) for d, k, acc, _ in jobs.run_knn_grid(spark, data, ds=(12,), ks=(1, 3))] == [
        (12, 1, 1.0), (12, 3, 1.0)]
    jobs.run_forest(spark, data, str(tmp_path / "forest"))
    jobs.run_mlp(spark, data, str(tmp_path / "perceptron"))
    out = capsys.readouterr().out
    assert "Trees = 50, classes = 10" in out and "Layers = [784, 100, 10]" in out
    assert out.count("Accuracy = ") == out.count("Test Error = ") == 2
    assert (tmp_path / "forest" / "stages").is_dir() and (tmp_path / "perceptron" / "data").is_dir()


def test_types_of_image_files_can_be_inferred(spark, digit_tables):
    raw, data = digit_tables
    inferred = read_digits_csv(spark, str(raw / "digit_test.csv"), infer_schema=True)
    stored = spark.read.parquet(f"{data}/digit_test.parquet")
    assert inferred.dtypes == stored.dtypes and inferred.exceptAll(stored).isEmpty()


def test_an_import_never_replaces_a_table(spark, digit_tables):
    raw, data = digit_tables
    with pytest.raises(Exception, match="(?i)already exists"):
        jobs.run_import(spark, "digit_test", str(raw / "digit_test.csv"), data)
    assert digits.valid_images(spark, data).count() == 150


def test_reports_and_validation_start_from_raw_files(spark, tmp_path, capsys):
    raw, data, out = tmp_path / "raw", str(tmp_path / "tables"), str(tmp_path / "out")
    raw.mkdir()
    lines = [trending_line("a", "18.01.01", "10", "GB"), trending_line("a", "18.02.01", "500", "GB"),
             trending_line("a", "18.01.01", "10", "US"), "not a record"]
    (raw / "GBvideos.csv").write_text("\n".join(lines) + "\n")
    (raw / "GB_category_id.json").write_text(
        '{"items": [{"id": "10", "snippet": {"title": "Music", "assignable": true}}]}')
    (raw / "movies.csv").write_text('movieId,title,genres\n1,"One, Two (1999)",Drama|Comedy\n')
    (raw / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,1,4.5,1000\n1,1,9,1001\n")
    for table, files in (("trending_lines", "GBvideos.csv"), ("category_docs", "GB_category_id.json"),
                         ("movies", "movies.csv"), ("ratings", "ratings.csv")):
        jobs.run_import(spark, table, str(raw / files), data)
    jobs.run_reports(spark, data, out)
    assert "growth_ranking: 1 rows, written=True" in capsys.readouterr().out
    assert [r.value for r in spark.read.text(f"{out}/category.overlap").collect()] == [
        "Music; total 1; 100.0% in US"]
    assert [r.line for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["not a record"]
    assert trending.trending_parse(spark, data).count() == 3
    assert {tuple(r) for r in ratings.genre_average_rating(spark, data).collect()} == {
        ("Drama", 1, 4.5), ("Comedy", 1, 4.5)}


def test_damaged_image_lines_are_set_aside(spark, tmp_path):
    """The lines are damaged on purpose, but for two equal ones and one more."""
    good, other = "7" + ",255" * 784, "0" + ",1" * 784
    bad = ["", "7", good + ",0", good[:-4], "10" + ",1" * 784, "7,256" + ",1" * 783, "7,-1" + ",1" * 783,
           "7," + ",1" * 783, "7,1.0" + ",1" * 783, "7, 1" + ",1" * 783, "," + good]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text("\n".join([good, *bad]) + "\n")
    (tmp_path / "raw" / "b.csv").write_text(f"{good}\n{other}\n")
    out = str(tmp_path / "out")
    found = digits.imported_images(spark, {"train": str(tmp_path / "raw")}, out).collect()
    assert {(r.split, r.label, r.pixels[0], r.n_lines) for r in found} == {("train", 7, 255, 2), ("train", 0, 1, 1)}
    assert sorted(r.value for r in spark.read.text(f"{out}/quarantine/train").collect()) == sorted(bad)
    ids = [r.image_id for r in spark.read.parquet(f"{out}/digit_train.parquet").collect()]
    assert len(set(ids)) == 3
