"""A query sees the input as it is, also when it changed since the last call."""

from builders import new_folder, trending_line, write_category_docs, write_lines
from sparkfold.plans import reports, trending
from sparkfold.sources import trending as src


def growth_of(spark, folder):
    return [r["second_views"] for r in trending.growth_ranking(spark, folder).collect()]


def test_growth_follows_replaced_input(spark):
    folder = new_folder()
    write_category_docs(folder, {"GB_category_id.json": '{"items": []}'})
    for views in ("20", "30"):
        write_lines(folder, [trending_line("a", "18.01.01", "10", "GB"),
                             trending_line("a", "18.02.01", views, "GB")])
        assert growth_of(spark, folder) == [float(views)]


def test_line_ends_are_not_part_of_values(spark):
    """Values that end in a line break are made up to look like numbers and closed quotes."""
    rows = spark.createDataFrame([("5\n",), ("5",)], "text string")
    assert [r[0] for r in rows.select(src.parse_views(rows["text"])).collect()] == [None, 5.0]
    folder = write_lines(new_folder(), [trending_line("a", "18.01.01", "10", "GB")[:-2] + '"GB"\r'])
    assert trending.trending_parse(spark, folder).count() == 0


def test_publish_times_with_any_fraction(spark):
    line = trending_line("a", "18.01.01", "10", "GB")
    lines = [line.replace("00:00:00.000Z", f"00:00:0{i}{f}Z") for i, f in enumerate(("", ".5", ".123456"))]
    records = trending.clean_table_of(trending.lines_of(spark, write_lines(new_folder(), lines)))
    assert records.where("publish_time is null").count() == 0


def test_tables_without_valid_records_are_empty(spark):
    folder = write_lines(new_folder(), ["no,record"])
    assert reports.trending_table_build(spark, folder).count() == 0
    assert reports.trending_daily_merge(spark, folder).count() == 0
