"""Growth, CSV and overlap semantics on small hand-built trending lines."""

import json

from builders import new_folder, trending_line, write_category_docs, write_lines
from sparkfold.plans import trending

HEADER = ("video_id,trending_date,title,channel_title,category_id,publish_time,tags,duration,"
          "views,likes,dislikes,comment_count,thumbnail_link,comments_disabled,"
          "ratings_disabled,video_error_or_removed,description,country")


def growth_lines():
    L = trending_line
    return [
        HEADER,
        L("a", "18.01.01", "100", "DE"), L("a", "18.02.01", "2100", "DE"),
        L("a", "18.03.01", "999999", "DE"),
        L("b", "18.01.01", "100", "DE"), L("b", "18.02.01", "1100", "DE"),
        L("a", "18.01.01", "5000", "CA"), L("a", "18.02.01", "100", "CA"),
        L("c", "18.02.02", "900", "CA"), L("c", "18.01.02", "600", "CA"),
        L("c", "18.31.01", "40", "CA"),
        L("d", "18.01.01", "7", "US"),
        L("e", "18.01.01", "10", "US"), L("e", "18.02.01", "500", "US"),
        L("e", "18.03.01", "n/a", "US"),
        L("f", "18.01.01", "0", "US"), L("f", "18.02.01", "50", "US"),
        L("g", "18.01.01", "0", "US"), L("g", "18.02.01", "0", "US"),
        # An exact repeat of an earlier line counts once.
        L("a", "18.02.01", "2100", "DE"),
    ]


def test_growth_ranking_order_and_values(spark):
    folder = write_lines(new_folder(), growth_lines())
    rows = trending.growth_ranking(spark, folder).orderBy("position").collect()
    assert [(r.country, r.video_id) for r in rows] == [
        ("CA", "a"), ("DE", "a"), ("CA", "c"), ("DE", "b"), ("US", "f"), ("US", "g")]
    growth = {(r.country, r.video_id): r.growth for r in rows}
    assert growth[("CA", "a")] == 49.0 and growth[("DE", "a")] == 20.0
    assert growth[("CA", "c")] == 14.0 and growth[("DE", "b")] == 10.0
    assert growth[("US", "f")] is None and growth[("US", "g")] is None


def test_threshold_is_strict_and_viral_is_inclusive(spark):
    folder = write_lines(new_folder(), growth_lines())
    over = {(r.country, r.video_id) for r in trending.growth_over_threshold(spark, folder).collect()}
    assert over == {("CA", "a"), ("DE", "a"), ("CA", "c")}
    viral = trending.viral_by_country(spark, folder).orderBy("position").collect()
    assert [r.line for r in viral] == ["CA; c, 1400.0%", "DE; a, 2000.0%", "DE; b, 1000.0%"]


def test_csv_rules(spark):
    L = trending_line
    lines = [
        L("q", "18.01.01", "1", "GB", title='x, "y", z'),          # kept
        ",".join(["f"] * 17),                                        # 17 fields
        ",".join(["f"] * 19),                                        # 19 fields
        L("r", "18.01.01", "1", ""),                                 # empty country
        L("s", "18.01.01", "1", "GB", description="dd").replace(",dd,", ',half "open,'),
        'z,"never closed',                                           # open quote
        HEADER,
    ]
    folder = write_lines(new_folder(), lines)
    parsed = trending.trending_parse(spark, folder).collect()
    assert [(r.video_id, r.title) for r in parsed] == [("q", 'x, "y", z')]
    reasons = {r.line_id: r.reason for r in trending.trending_quarantine(spark, folder).collect()}
    assert reasons == {1: "field_count", 2: "field_count", 3: "empty_country", 4: "quoting",
                       5: "quoting", 6: "header"}


def test_views_and_dates(spark):
    L = trending_line
    texts = ["", "1e3", "+5", "NaN", "-5", "12.5", " 12", "1,234"]
    lines = [L(f"v{i}", "18.24.01", t, "GB") for i, t in enumerate(texts)]
    lines.append(L("iso", "2018-01-14", "3", "GB"))
    folder = write_lines(new_folder(), lines)
    rows = {r.video_id: r for r in trending.trending_parse(spark, folder).collect()}
    assert [rows[f"v{i}"].views for i in range(len(texts))] == [
        None, None, None, None, -5.0, 12.5, None, None]
    assert str(rows["v0"].trending_date) == "2018-01-24"
    assert rows["iso"].trending_date is None


def test_category_overlap(spark):
    L = trending_line
    rows = [("GB", "1", "10"), ("GB", "1", "10"), ("GB", "2", "10"), ("GB", "3", "10"),
            ("GB", "4", "17"), ("GB", "5", "17"), ("GB", "6", "99"),
            ("US", "1", "10"), ("US", "1", "10"), ("US", "4", "24"), ("US", "7", "10"),
            ("DE", "2", "10")]
    folder = write_lines(new_folder(), [L(v, "18.01.01", "1", c, category=cat)
                                        for c, v, cat in rows])
    doc = {"kind": "k", "items": [
        {"id": "10", "snippet": {"title": "Music", "assignable": True}},
        {"id": "17", "snippet": {"title": "Sport", "assignable": True}},
        {"id": "17", "snippet": {"title": "Later duplicate", "assignable": False}}]}
    write_category_docs(folder, {"GB_category_id.json": json.dumps(doc),
                                 "US_category_id.json": "{not json"})
    got = {r.category_id: (r.name, r.total, r.shared, r.line)
           for r in trending.category_overlap(spark, folder).collect()}
    assert got == {10: ("Music", 3, 1, "Music; total 3; 33.3% in US"),
                   17: ("Sport", 2, 1, "Sport; total 2; 50.0% in US"),
                   99: (None, 1, 0, "99; total 1; 0.0% in US")}


def test_overlap_of_a_country_with_itself_is_total(spark, sf_dir):
    rows = trending.category_overlap(spark, sf_dir, "GB", "GB").collect()
    assert rows and all(r.shared == r.total and r.pct == 100.0 for r in rows)


def test_all_pairs_agree_with_single_pair(spark, sf_dir):
    pairs = {(r.category_id, r.total, r.shared) for r in
             trending.category_overlap_all_pairs(spark, sf_dir)
             .where("country_a = 'GB' AND country_b = 'US'").collect()}
    single = {(r.category_id, r.total, r.shared) for r in
              trending.category_overlap(spark, sf_dir).collect()}
    assert pairs == single


def test_approx_distinct_videos_within_bounds(spark, sf_dir):
    from pyspark.sql import functions as F

    exact = {(r.country, r.category_id): r.n for r in trending.trending_parse(spark, sf_dir)
             .where("category_id IS NOT NULL").groupBy("country", "category_id")
             .agg(F.count_distinct("video_id").alias("n")).collect()}
    got = {(r.country, r.category_id): r.approx_videos
           for r in trending.approx_distinct_videos_by_category(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[k] - exact[k]) / exact[k] for k in exact)
    assert errors[-1] <= 0.10 and errors[int(0.95 * (len(errors) - 1))] <= 0.05
    assert min(got.values()) >= 1


def test_approx_views_quantiles_hit_target_ranks(spark, sf_dir):
    import math

    table = trending.clean_table_of(trending.lines_of(spark, sf_dir)).where("views IS NOT NULL")
    views = {}
    for r in table.select("country", "views").collect():
        views.setdefault(r.country, []).append(r.views)
    for r in trending.approx_views_quantiles(spark, sf_dir).collect():
        vals = sorted(views[r.country])
        n = len(vals)
        assert r.n_rows == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            lo = sum(v < got for v in vals) + 1
            hi = sum(v <= got for v in vals)
            assert hi >= lo and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_record_struct_names_the_fields(spark):
    from sparkfold.sources import trending as src

    folder = write_lines(new_folder(), [trending_line("v1", "18.02.01", "42", "GB", title="T")])
    rec = (src.classify_lines(spark.read.parquet(f"{folder}/trending_lines.parquet"))
           .select(src.record_struct().alias("r")).select("r.*"))
    assert rec.columns == src.TRENDING_FIELDS
    row = rec.first()
    assert (row.video_id, row.trending_date, row.views, row.country, row.title) == (
        "v1", "18.02.01", "42", "GB", "T")


def test_dropped_line_counts_agree_with_quality_report(spark, sf_dir):
    from sparkfold.sources import trending as src

    lines = trending.lines_of(spark, sf_dir)
    dropped = {}
    for r in src.dropped_lines_per_file(src.trending_quarantine(lines)).collect():
        dropped[r.file_name] = dropped.get(r.file_name, 0) + r.n_lines
    report = {r.file_name: r for r in trending.trending_quality_report(spark, sf_dir).collect()}
    assert {f: r.n_quarantined for f, r in report.items() if r.n_quarantined} == dropped
    assert all(r.n_lines == r.n_records + r.n_quarantined for r in report.values())
    assert sum(r.n_records for r in report.values()) == trending.trending_parse(spark, sf_dir).count()
