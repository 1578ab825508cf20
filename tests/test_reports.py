"""Clean table, daily merge and report run: written outputs and their laws."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from test_streaming import same
from sparkfold.plans import reports, trending
from sparkfold.session import fresh_dir
from sparkfold.sources import trending as src


def test_table_build_is_repeatable(spark, sf_dir):
    lines = trending.lines_of(spark, sf_dir)
    out = fresh_dir(spark, "test_table")
    path, quarantine = reports.build_trending_table(lines, out)
    first = reports.read_trending_table(spark, path)
    cols = first.columns
    before = rows_of([r.asDict() for r in first.collect()], cols)
    n_quarantined = spark.read.parquet(quarantine).count()
    reports.build_trending_table(lines, out)
    after = reports.read_trending_table(spark, path)
    assert rows_of([r.asDict() for r in after.collect()], cols) == before
    assert len(before) + n_quarantined <= lines.count()


def test_merge_is_idempotent_and_independent_of_batches(spark, sf_dir):
    records = src.trending_records(trending.lines_of(spark, sf_dir))
    whole = fresh_dir(spark, "test_merge_whole")
    reports.merge_trending_days(records, whole)
    expected = reports.merged_table(spark, whole)

    days = sorted(r[0] for r in records.select(F.to_date("ingested_at")).distinct().collect())
    stepwise = fresh_dir(spark, "test_merge_steps")
    half = len(days) // 2
    reports.merge_trending_days(records, stepwise, days[:half])
    reports.merge_trending_days(records, stepwise, days[half - 3:half])   # re-merge
    reports.merge_trending_days(records, stepwise)                          # resume
    same(reports.merged_table(spark, stepwise), expected)
    assert reports.merge_trending_days(records, stepwise) == []
    assert reports.merged_days(spark, stepwise) and set(reports.merged_days(spark, stepwise)) == set(days)
    stored = spark.read.parquet(f"{stepwise}/current")
    assert stored.count() == stored.select(*reports.MERGE_KEY).distinct().count() == expected.count()
    n_versions = expected.agg(F.sum("n_versions")).first()[0]
    assert n_versions == records.where(F.col("trending_date").isNotNull()).count()


def test_a_stopped_merge_is_taken_up_again(spark, sf_dir, monkeypatch):
    records = src.trending_records(trending.lines_of(spark, sf_dir))
    table = fresh_dir(spark, "test_merge_stopped")
    replace = reports._replace_partitions

    def stops(rows, column, path):
        if column == "trending_date":
            raise RuntimeError("simulated stop before the keyed table is written")
        replace(rows, column, path)

    monkeypatch.setattr(reports, "_replace_partitions", stops)
    with pytest.raises(RuntimeError):
        reports.merge_trending_days(records, table)
    assert reports.merged_days(spark, table) == [] and reports.merged_table(spark, table).isEmpty()
    monkeypatch.undo()
    reports.merge_trending_days(records, table)
    same(reports.merged_table(spark, table), reports.trending_daily_merge(spark, sf_dir))


def test_report_run_writes_every_report(spark, sf_dir):
    out = fresh_dir(spark, "test_reports")
    run = {r.report: r for r in reports.run_trending_reports(
        trending.lines_of(spark, sf_dir), trending.dictionary_of(spark, sf_dir), out).collect()}
    assert set(run) == set(reports.REPORT_FOLDERS)
    assert all(r.written for r in run.values())
    assert run["growth_ranking"].n_rows == trending.growth_ranking(spark, sf_dir).count()
    again = {r.report: r for r in reports.run_trending_reports(
        trending.lines_of(spark, sf_dir), trending.dictionary_of(spark, sf_dir), out).collect()}
    assert again == run
    quarantine = spark.read.parquet(f"{out}/quarantine")
    same(quarantine, trending.trending_quarantine(spark, sf_dir))
    same(spark.read.parquet(f"{out}/dropped_lines"), src.dropped_lines_per_file(quarantine))
    lines = [r.value for r in spark.read.text(
        f"{out}/{reports.REPORT_FOLDERS['viral_by_country']}").collect()]
    ordered = [r.line for r in trending.viral_by_country(spark, sf_dir).orderBy("position")
               .collect()]
    assert lines == ordered


def test_a_corrected_day_loses_its_former_records(spark, sf_dir):
    records = src.trending_records(trending.lines_of(spark, sf_dir))
    day = records.select(F.to_date("ingested_at")).where("trending_date IS NOT NULL").first()[0]
    right = records.where((F.to_date("ingested_at") != day) | (F.col("country") == "GB"))
    expected, table = fresh_dir(spark, "test_merge_right"), fresh_dir(spark, "test_merge_corrected")
    reports.merge_trending_days(right, expected)
    reports.merge_trending_days(records, table)
    for corrected in (right.limit(0), right):
        reports.merge_trending_days(corrected, table, [day])
    same(reports.merged_table(spark, table), reports.merged_table(spark, expected))
