"""Batch jobs over the daily trending-video lists.

Every job takes ``(spark, data_dir)``, reads the raw ``trending_lines`` (and,
where names are needed, ``category_docs``) from ``data_dir`` and returns a
DataFrame.  The DataFrame-to-DataFrame cores are exposed too, so a pipeline
that has already validated its lines can reuse them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.growth import one_decimal
from sparkfold.operators.growth import (
    VIDEO_KEY, clustered_records, first_two_appearances, with_growth)
from sparkfold.operators.ranking import global_position, top_k_per_group
from sparkfold.operators.windows import lag_within_groups
from sparkfold.session import cut_lineage, spread
from sparkfold.sources import trending as src
from sparkfold.sources.categories import category_dictionary as parse_dictionary
from sparkfold.sources.categories import rejected_documents
from sparkfold.sources.tables import read_table

log = logging.getLogger(__name__)

# Rejected documents that a log line names.
NAMED_DOCUMENTS = 20


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines, spread over the cores when the files give too few splits."""
    return spread(read_table(spark, data_dir, "trending_lines"))


def dictionary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dictionary(read_table(spark, data_dir, "category_docs"))


# ---------------------------------------------------------------- parsing


def trending_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per well-formed record line; repeated lines stay."""
    return src.trending_records(lines_of(spark, data_dir))


def trending_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is not a usable record, with the first failing reason."""
    return src.trending_quarantine(lines_of(spark, data_dir))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, category id, name and assignable flag from the JSON documents.

    Documents that are not valid JSON contribute no rows; the log states how many
    there are and names the first of them.
    """
    docs = read_table(spark, data_dir, "category_docs")
    rejected = rejected_documents(docs)
    first = [r.file_name for r in rejected.orderBy("file_name").limit(NAMED_DOCUMENTS).collect()]
    if first:
        log.warning("%d category documents do not parse, first: %s", rejected.count(), ", ".join(first))
    return parse_dictionary(docs)


# ---------------------------------------------------------------- growth


def growth_table(lines: DataFrame) -> DataFrame:
    """First/second views, symmetric growth and signed pct per valid video."""
    return growth_of_records(clustered_records(lines))


def growth_of_records(records: DataFrame) -> DataFrame:
    """Growth per valid video from distinct records clustered by country and video."""
    return with_growth(first_two_appearances(records))


def rank_growth(growth: DataFrame) -> DataFrame:
    """Growth rows numbered by growth (descending, NULL last), country, video."""
    ranked = growth.select(*VIDEO_KEY, "first_views", "second_views", "growth")
    return global_position(
        ranked, [F.col("growth").desc_nulls_last(), F.col("country"), F.col("video_id")])


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid video ranked by symmetric growth between its first two appearances."""
    return rank_growth(growth_table(lines_of(spark, data_dir)))


def growth_above(growth: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Growth rows strictly above ``threshold``, numbered like the full ranking."""
    kept = growth.where(F.col("growth") > F.lit(threshold)).select(*VIDEO_KEY, "growth")
    return global_position(kept, [F.col("growth").desc(), F.col("country"), F.col("video_id")])


def growth_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symmetric growth ranking restricted to growth strictly above ten-fold."""
    return growth_above(growth_table(lines_of(spark, data_dir)))


def viral_videos(growth: DataFrame, min_pct: float = 1000.0) -> DataFrame:
    """Rows whose signed increase is at least ``min_pct`` percent, by country then size."""
    viral = (growth.where(F.col("pct") >= F.lit(min_pct))
             .select(*VIDEO_KEY, "first_views", "second_views", "pct"))
    ranked = global_position(
        viral, [F.col("country"), F.col("pct").desc(), F.col("video_id")])
    return ranked.withColumn(
        "line", F.format_string("%s; %s, %s%%", "country", "video_id", one_decimal(F.col("pct"))))


def viral_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, videos whose views rose at least 1000% between first two appearances."""
    return viral_videos(growth_table(lines_of(spark, data_dir)))


def viral_share_by_category_of(lines: DataFrame, dictionary: DataFrame,
                               min_pct: float = 1000.0) -> DataFrame:
    groups = growth_table(lines).where(F.col("category_id").isNotNull())
    counts = (groups.groupBy("country", "category_id")
              .agg(F.count(F.lit(1)).alias("n_videos"),
                   F.count_if(F.col("pct") >= F.lit(min_pct)).alias("n_viral")))
    names = dictionary.select("country", "category_id", "name")
    return (counts.join(names, ["country", "category_id"], "left")
            .select("country", "category_id", "name", "n_videos", "n_viral",
                    (F.lit(100.0) * F.col("n_viral") / F.col("n_videos")).alias("viral_pct")))


def viral_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and category, how many videos went viral and what share that is."""
    return viral_share_by_category_of(lines_of(spark, data_dir), dictionary_of(spark, data_dir))


# ---------------------------------------------------------------- histories


def video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's ordered trending history within a country."""
    records = clustered_records(lines_of(spark, data_dir))
    # The sort key leads with a NULL-date flag so NULL dates go last.
    entry = F.struct(F.col("trending_date").isNull().alias("k0"),
                     F.col("trending_date").alias("trending_date"),
                     F.col("line_id").alias("line_id"),
                     F.col("views").alias("views"))
    grouped = records.groupBy(*VIDEO_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("_h"),
        F.count(F.lit(1)).alias("n_appearances"),
        F.count_if(F.col("views").isNull()).alias("n_bad_views"))
    appearances = F.transform("_h", lambda e: F.struct(
        e["trending_date"].alias("trending_date"), e["views"].alias("views"),
        e["line_id"].alias("line_id")))
    return grouped.select(*VIDEO_KEY, appearances.alias("appearances"),
                          "n_appearances", "n_bad_views")


def trending_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and video: first and last date, distinct days, records and peak views."""
    records = clustered_records(lines_of(spark, data_dir))
    return records.groupBy(*VIDEO_KEY).agg(
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
        F.count_distinct("trending_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_records"),
        F.max("views").alias("peak_views"))


def consecutive_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in views and days since the previous appearance, for every later appearance."""
    records = (clustered_records(lines_of(spark, data_dir))
               .where(F.col("trending_date").isNotNull() & F.col("views").isNotNull())
               .select("line_id", *VIDEO_KEY, "trending_date", "views"))
    with_prev = lag_within_groups(records, list(VIDEO_KEY), ["trending_date", "line_id"],
                                  ["trending_date", "views"])
    return (with_prev.where(F.col("prev_trending_date").isNotNull())
            .select("line_id", *VIDEO_KEY, "trending_date", "views",
                    F.col("prev_trending_date").alias("prev_date"), "prev_views",
                    (F.col("views") - F.col("prev_views")).alias("gain"),
                    F.datediff("trending_date", "prev_trending_date").cast("int")
                    .alias("days_between")))


# ---------------------------------------------------------------- top lists


def daily_top_views(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country and trending day, the k videos with the most views."""
    records = (src.trending_records(lines_of(spark, data_dir))
               .where(F.col("trending_date").isNotNull() & F.col("views").isNotNull()))
    per_video = (records.groupBy("country", "trending_date", "video_id")
                 .agg(F.max("views").alias("views")))
    return top_k_per_group(per_video, ["country", "trending_date"],
                           [F.col("views").desc(), F.col("video_id")], k) \
        .select("country", "trending_date", "rank", "video_id", "views")


def channel_top_trending(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country, the k channels with the most distinct trending videos."""
    records = src.trending_records(lines_of(spark, data_dir))
    channels = (records.groupBy("country", "channel_title")
                .agg(F.count_distinct("video_id").alias("n_videos"),
                     F.count_distinct("trending_date").alias("n_days")))
    return top_k_per_group(channels, ["country"],
                           [F.col("n_videos").desc(), F.col("channel_title")], k) \
        .select("country", "rank", "channel_title", "n_videos", "n_days")


def cross_country_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos trending in two or more countries, with where and when they trended first."""
    records = src.trending_records(lines_of(spark, data_dir))
    per_country = (records.groupBy("video_id", "country")
                   .agg(F.min("trending_date").alias("d")))
    # Bounded per video by the number of countries.
    earliest = F.min(F.struct(F.col("d").isNull().alias("k0"), F.col("d").alias("d"),
                              F.col("country").alias("c")))
    return (per_country.groupBy("video_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_countries"),
                 F.sort_array(F.collect_list("country")).alias("countries"),
                 F.min("d").alias("first_date"),
                 earliest.alias("_e"))
            .where(F.col("n_countries") >= 2)
            .select("video_id", "n_countries", "countries", "first_date",
                    F.when(F.col("first_date").isNotNull(), F.col("_e.c")).alias("first_country")))


def country_trend_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered pair of countries, how often and by how many days shared videos trend first in one."""
    starts = (src.trending_records(lines_of(spark, data_dir))
              .where(F.col("trending_date").isNotNull())
              .groupBy("video_id", "country").agg(F.min("trending_date").alias("start")))
    # Both lists are bounded per video by the number of countries.
    pairs = (starts.groupBy("video_id").agg(F.collect_list(F.struct("country", "start")).alias("s"))
             .where(F.size("s") > 1)
             .select("s", F.explode("s").alias("a")).select("a", F.explode("s").alias("b"))
             .where(F.col("a.country") != F.col("b.country")))
    lead = F.datediff("b.start", "a.start")
    return (pairs.groupBy(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"))
            .agg(F.count(F.lit(1)).alias("n_shared"), F.count_if(lead > 0).alias("n_a_first"),
                 F.count_if(lead == 0).alias("n_same_day"), F.avg(lead).alias("mean_lead_days")))


# ---------------------------------------------------------------- quality


def trending_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines, records, quarantined lines, repeats, bad values, late arrivals."""
    lines = lines_of(spark, data_dir)
    classified = src.classify_lines(lines)
    is_record = F.col("reason").isNull()
    typed = classified.select(
        "file_name", "line_id", "ingested_at", "reason",
        F.when(is_record, src.record_digest()).alias("record_digest"),
        F.when(is_record, src.parse_views(F.get("fields", 8))).alias("views"),
        F.when(is_record, src.parse_trending_date(F.get("fields", 1))).alias("trending_date"))
    late = (F.col("trending_date").isNotNull()
            & (F.col("ingested_at") >= F.date_add("trending_date", 1).cast("timestamp_ntz")))
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_record).alias("n_records"),
        F.count_if(~is_record).alias("n_quarantined"),
        F.count_if(is_record & F.col("views").isNull()).alias("n_bad_views"),
        F.count_if(is_record & F.col("trending_date").isNull()).alias("n_bad_dates"),
        F.count_if(is_record & late).alias("n_late"))
    # A record repeats when an equal record has a lower line_id anywhere.
    # Equal records are first collapsed per file (map-side), so even a record
    # repeated a huge number of times is a handful of rows per window group;
    # each kind's globally first record is the one repeat not counted.
    kinds = (typed.where(is_record).groupBy("record_digest", "file_name")
             .agg(F.count(F.lit(1)).alias("c"), F.min("line_id").alias("m")))
    first_of_kind = F.min("m").over(Window.partitionBy("record_digest"))
    repeats = (kinds.withColumn("_r", F.col("c") - (F.col("m") == first_of_kind).cast("bigint"))
               .groupBy("file_name").agg(F.sum("_r").alias("n_repeated")))
    return (per_file.join(repeats, "file_name", "left")
            .select("file_name", "n_lines", "n_records", "n_quarantined",
                    F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
                    "n_bad_views", "n_bad_dates", "n_late"))


# ---------------------------------------------------------------- clean table


def clean_table_of(lines: DataFrame) -> DataFrame:
    """Distinct typed records with publish time, counts and tags."""
    records = src.trending_records(
        lines, include=("publish_time", "likes", "comment_count", "tags", "fields"))
    return (src.distinct_records(records.drop("title", "views_text"))
            .select("line_id", "country", "video_id", "trending_date", "views", "category_id",
                    "channel_title", "ingested_at", "publish_time", "likes", "comment_count",
                    "tags"))


def publish_to_trend_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, days from publication to first trending day: count, mean, lower median, max."""
    rows = (clean_table_of(lines_of(spark, data_dir))
            .where(F.col("trending_date").isNotNull() & F.col("publish_time").isNotNull()))
    lags = (rows.groupBy(*VIDEO_KEY)
            .agg(F.datediff(F.min("trending_date"), F.to_date(F.min("publish_time")))
                 .alias("lag")))
    return lags.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.avg("lag").alias("mean_lag_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int")
        .alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and category: videos, total views, like and comment rates from latest records."""
    rows = (clean_table_of(lines_of(spark, data_dir))
            .where(F.col("views").isNotNull() & F.col("category_id").isNotNull()
                   & F.col("trending_date").isNotNull()))
    latest = (rows.groupBy("country", "video_id", "category_id")
              .agg(F.max_by(F.struct("views", "likes", "comment_count"),
                            F.struct("trending_date", "line_id")).alias("r"))
              .select("country", "category_id", "r.*"))

    def rate(count_col: str):
        views = F.sum(F.when(F.col(count_col).isNotNull(), F.col("views")))
        return F.when(views != 0, F.sum(count_col) / views)

    per_category = latest.groupBy("country", "category_id").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").alias("total_views"),
        rate("likes").alias("like_rate"),
        rate("comment_count").alias("comment_rate"))
    names = dictionary_of(spark, data_dir).select("country", "category_id", "name")
    return (per_category.join(names, ["country", "category_id"], "left")
            .select("country", "category_id", "name", "n_videos", "total_views",
                    "like_rate", "comment_rate"))


def tag_frequency(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per country, the k tags carried by the most distinct videos."""
    records = src.trending_records(lines_of(spark, data_dir), include=("tags",))
    tags = (records.select("country", "video_id", F.explode("tags").alias("tag"))
            .select("country", "video_id",
                    F.lower(F.regexp_replace("tag", r"^\s+|\s+$", "")).alias("tag"))
            .where(F.col("tag") != ""))
    counts = tags.groupBy("country", "tag").agg(F.count_distinct("video_id").alias("n_videos"))
    return top_k_per_group(counts, ["country"], [F.col("n_videos").desc(), F.col("tag")], k) \
        .select("country", "rank", "tag", "n_videos")


# ---------------------------------------------------------------- overlap


def category_overlap_of(records: DataFrame, dictionary: DataFrame,
                        a: str = "GB", b: str = "US") -> DataFrame:
    """Per category of country ``a``: videos, how many also trend in ``b``, and the share."""
    a_videos = (records.where((F.col("country") == a) & F.col("category_id").isNotNull())
                .select("category_id", "video_id").distinct())
    b_videos = (records.where(F.col("country") == b).select("video_id").distinct()
                .withColumn("_in_b", F.lit(True)))
    counts = (a_videos.join(b_videos, "video_id", "left")
              .groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("_in_b").isNotNull()).alias("shared")))
    names = dictionary.where(F.col("country") == a).select("category_id", "name")
    pct = F.lit(100.0) * F.col("shared") / F.col("total")
    label = F.coalesce(F.col("name"), F.col("category_id").cast("string"))
    return (counts.join(names, "category_id", "left")
            .select("category_id", "name", "total", "shared", pct.alias("pct"))
            .withColumn("line", F.format_string("%s; total %d; %s%% in %s", label,
                                                F.col("total"), one_decimal(F.col("pct")),
                                                F.lit(b))))


def category_overlap(spark: SparkSession, data_dir: str, a: str = "GB",
                     b: str = "US") -> DataFrame:
    """For each category of country A, its video count and the share also trending in B."""
    records = src.trending_records(lines_of(spark, data_dir))
    return category_overlap_of(records, dictionary_of(spark, data_dir), a, b)


def category_overlap_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category overlap for every ordered pair of distinct countries."""
    # Stored, since the sides of the join and the list of countries all read it.
    records = cut_lineage(src.trending_records(lines_of(spark, data_dir))
                          .select("country", "category_id", "video_id").distinct())
    a_videos = (records.where(F.col("category_id").isNotNull())
                .select(F.col("country").alias("country_a"), "category_id", "video_id")
                .distinct())
    presence = (records.select("video_id", F.col("country").alias("country_b")).distinct())
    # A video trends in a bounded number of countries, so the join fans out
    # at most that many rows per (country, category, video).
    shared = (a_videos.join(presence, "video_id")
              .where(F.col("country_a") != F.col("country_b"))
              .groupBy("country_a", "country_b", "category_id")
              .agg(F.count(F.lit(1)).alias("shared")))
    totals = a_videos.groupBy("country_a", "category_id").agg(F.count(F.lit(1)).alias("total"))
    countries = records.select(F.sort_array(F.collect_set("country"))).scalar()
    grid = totals.select("country_a", "category_id", "total",
                         F.explode(F.array_remove(countries, F.col("country_a")))
                         .alias("country_b"))
    names = dictionary_of(spark, data_dir).select(F.col("country").alias("country_a"), "category_id", "name")
    return (grid.join(shared, ["country_a", "country_b", "category_id"], "left")
            .join(names, ["country_a", "category_id"], "left")
            .select("country_a", "country_b", "category_id", "name", "total",
                    F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
                    (F.lit(100.0) * F.coalesce("shared", F.lit(0)) / F.col("total"))
                    .alias("pct")))


def category_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, category and trending week (Monday start): distinct videos, and the
    sum over those videos of each one's highest view count that week.

    Shows how categories rise and fall through the months.  Reads distinct
    records with a trending date and category; NULL views are ignored in the
    sum, which is NULL when no video of the week has a view count.
    """
    # Repeated records change no peak, so they need no removal.
    records = (src.trending_records(lines_of(spark, data_dir))
               .where(F.col("trending_date").isNotNull() & F.col("category_id").isNotNull())
               .withColumn("week_start", F.date_trunc("week", "trending_date").cast("date")))
    per_video = (records.groupBy("country", "category_id", "week_start", "video_id")
                 .agg(F.max("views").alias("peak")))
    weekly = per_video.groupBy("country", "category_id", "week_start").agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum("peak").alias("total_peak_views"))
    names = dictionary_of(spark, data_dir).select("country", "category_id", "name")
    return (weekly.join(names, ["country", "category_id"], "left")
            .select("country", "category_id", "name", "week_start", "n_videos",
                    "total_peak_views"))


# ---------------------------------------------------------------- sketches


def approx_distinct_videos_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per country and category (1% target error)."""
    records = src.trending_records(lines_of(spark, data_dir)) \
        .where(F.col("category_id").isNotNull())
    return records.groupBy("country", "category_id").agg(
        F.approx_count_distinct("video_id", rsd=0.01).alias("approx_videos"))


def approx_views_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of view counts per country."""
    rows = clean_table_of(lines_of(spark, data_dir)).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], 10_000)
    return (rows.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("country", "n_rows", F.col("q")[0].alias("q50"),
                    F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw tables, used by the tests as independent
# statements of what the jobs above return.  They share one parsing prefix.

_RECORDS_SQL = r"""
WITH checked AS (
    SELECT *, regexp_full_match(line,
        '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted
    FROM trending_lines
), split AS (
    SELECT *, CASE WHEN well_quoted THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
        END AS f
    FROM checked
), classified AS (
    SELECT *, CASE WHEN NOT well_quoted THEN 'quoting'
                   WHEN len(f) <> 18 THEN 'field_count'
                   WHEN f[18] = '' THEN 'empty_country'
                   WHEN f[1] = 'video_id' THEN 'header' END AS reason
    FROM split
), records AS (
    SELECT line_id, file_name, f, f[18] AS country, f[1] AS video_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                THEN try_strptime(f[2], '%y.%d.%m')::DATE END AS trending_date,
           f[9] AS views_text,
           CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(f[9] AS DOUBLE) END AS views,
           TRY_CAST(f[5] AS INTEGER) AS category_id, f[4] AS channel_title,
           f[3] AS title, ingested_at
    FROM classified WHERE reason IS NULL
), distinct_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY f ORDER BY line_id) = 1
)"""

TRENDING_PARSE_SQL = _RECORDS_SQL + """
SELECT line_id, country, video_id, trending_date, views_text, views, category_id,
       channel_title, title, ingested_at
FROM records"""

TRENDING_QUARANTINE_SQL = _RECORDS_SQL + """
SELECT line_id, file_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""

_GROWTH_SQL = _RECORDS_SQL + """
, ordered AS (
    SELECT country, video_id, views, category_id,
           row_number() OVER (PARTITION BY country, video_id
                              ORDER BY trending_date ASC NULLS LAST, line_id) AS rn,
           bool_or(views IS NULL) OVER (PARTITION BY country, video_id) AS bad
    FROM distinct_records
), pairs AS (
    SELECT country, video_id,
           max(views) FILTER (WHERE rn = 1) AS first_views,
           max(views) FILTER (WHERE rn = 2) AS second_views
    FROM ordered WHERE NOT bad AND rn <= 2
    GROUP BY country, video_id HAVING count(*) = 2
), growth AS (
    SELECT *,
        (greatest(first_views, second_views) - least(first_views, second_views))
            / nullif(least(first_views, second_views), 0) AS growth,
        (second_views - first_views) / nullif(first_views, 0) * 100.0 AS pct
    FROM pairs
)"""

GROWTH_RANKING_SQL = _GROWTH_SQL + """
SELECT country, video_id, first_views, second_views, growth,
       row_number() OVER (ORDER BY growth DESC NULLS LAST, country, video_id) AS position
FROM growth"""

GROWTH_OVER_THRESHOLD_SQL = _GROWTH_SQL + """
SELECT country, video_id, growth,
       row_number() OVER (ORDER BY growth DESC, country, video_id) AS position
FROM growth WHERE growth > 10.0"""

VIRAL_BY_COUNTRY_SQL = _GROWTH_SQL + """
SELECT country, video_id, first_views, second_views, pct,
       row_number() OVER (ORDER BY country, pct DESC, video_id) AS position,
       country || '; ' || video_id || ', ' || printf('%.1f', floor(pct * 10 + 0.5) / 10) || '%'
           AS line
FROM growth WHERE pct >= 1000"""

CATEGORY_OVERLAP_SQL = _RECORDS_SQL + r"""
, dictionary AS (
    SELECT substr(file_name, 1, 2) AS country,
           TRY_CAST(json_extract_string(item, '$.id') AS INTEGER) AS category_id,
           json_extract_string(item, '$.snippet.title') AS name,
           row_number() OVER (PARTITION BY substr(file_name, 1, 2),
                                           TRY_CAST(json_extract_string(item, '$.id') AS INTEGER)
                              ORDER BY pos) AS k
    FROM (SELECT file_name, unnest(json_extract(body, '$.items[*]')) AS item,
                 generate_subscripts(json_extract(body, '$.items[*]'), 1) AS pos
          FROM category_docs WHERE json_valid(body))
), a AS (
    SELECT DISTINCT category_id, video_id FROM records
    WHERE country = 'GB' AND category_id IS NOT NULL
), b AS (SELECT DISTINCT video_id FROM records WHERE country = 'US'),
counts AS (
    SELECT category_id, count(*) AS total, count(b.video_id) AS shared
    FROM a LEFT JOIN b USING (video_id) GROUP BY category_id
)
SELECT c.category_id, d.name, c.total, c.shared, 100.0 * c.shared / c.total AS pct,
       coalesce(d.name, CAST(c.category_id AS VARCHAR)) || '; total ' || c.total || '; '
           || printf('%.1f', floor(100.0 * c.shared / c.total * 10 + 0.5) / 10) || '% in US'
           AS line
FROM counts c LEFT JOIN dictionary d
  ON d.country = 'GB' AND d.category_id = c.category_id AND d.k = 1"""

TRENDING_SPAN_SQL = _RECORDS_SQL + """
SELECT country, video_id, min(trending_date) AS first_date, max(trending_date) AS last_date,
       count(DISTINCT trending_date) AS n_days, count(*) AS n_records,
       max(views) AS peak_views
FROM distinct_records GROUP BY country, video_id"""

DAILY_TOP_VIEWS_SQL = _RECORDS_SQL + """
, per_video AS (
    SELECT country, trending_date, video_id, max(views) AS views FROM records
    WHERE trending_date IS NOT NULL AND views IS NOT NULL
    GROUP BY country, trending_date, video_id
)
SELECT country, trending_date, rank, video_id, views FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country, trending_date
                                      ORDER BY views DESC, video_id) AS INTEGER) AS rank
    FROM per_video) WHERE rank <= 10"""

CHANNEL_TOP_TRENDING_SQL = _RECORDS_SQL + """
, channels AS (
    SELECT country, channel_title, count(DISTINCT video_id) AS n_videos,
           count(DISTINCT trending_date) AS n_days
    FROM records GROUP BY country, channel_title
)
SELECT country, rank, channel_title, n_videos, n_days FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country
                                      ORDER BY n_videos DESC, channel_title) AS INTEGER) AS rank
    FROM channels) WHERE rank <= 10"""

TRENDING_QUALITY_REPORT_SQL = _RECORDS_SQL + """
, flagged AS (
    SELECT file_name, reason, line_id, ingested_at,
           CASE WHEN reason IS NULL THEN f END AS rf,
           CASE WHEN reason IS NULL AND regexp_full_match(f[9], '-?[0-9]+(\\.[0-9]+)?')
                THEN 1 END AS good_views,
           CASE WHEN reason IS NULL AND regexp_full_match(f[2], '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}')
                THEN try_strptime(f[2], '%y.%d.%m')::DATE END AS d
    FROM classified
), marked AS (
    SELECT *, rf IS NOT NULL AND line_id <> min(line_id) OVER (PARTITION BY rf) AS repeated
    FROM flagged
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined,
       count(*) FILTER (WHERE repeated) AS n_repeated,
       count(*) FILTER (WHERE reason IS NULL AND good_views IS NULL) AS n_bad_views,
       count(*) FILTER (WHERE reason IS NULL AND d IS NULL) AS n_bad_dates,
       count(*) FILTER (WHERE reason IS NULL AND d IS NOT NULL
                        AND ingested_at >= CAST(d + 1 AS TIMESTAMP)) AS n_late
FROM marked GROUP BY file_name"""

_DICTIONARY_SQL = """
, dictionary AS (
    SELECT country, category_id, name, assignable FROM (
        SELECT substr(file_name, 1, 2) AS country,
               TRY_CAST(json_extract_string(item, '$.id') AS INTEGER) AS category_id,
               json_extract_string(item, '$.snippet.title') AS name,
               CAST(json_extract(item, '$.snippet.assignable') AS BOOLEAN) AS assignable,
               row_number() OVER (PARTITION BY substr(file_name, 1, 2),
                                  TRY_CAST(json_extract_string(item, '$.id') AS INTEGER)
                                  ORDER BY pos) AS k
        FROM (SELECT file_name, unnest(json_extract(body, '$.items[*]')) AS item,
                     generate_subscripts(json_extract(body, '$.items[*]'), 1) AS pos
              FROM category_docs WHERE json_valid(body)))
    WHERE k = 1 AND category_id IS NOT NULL
)"""

_CLEAN_SQL = r"""
, clean AS (
    SELECT line_id, country, video_id, trending_date, views, category_id, channel_title,
           ingested_at,
           try_strptime(f[6], '%Y-%m-%dT%H:%M:%S.%gZ') AS publish_time,
           CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END
               AS likes,
           CASE WHEN regexp_full_match(f[12], '[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END
               AS comment_count,
           CASE WHEN f[7] = '[none]' THEN []::VARCHAR[] ELSE
               list_filter(list_transform(string_split(f[7], '|'),
                   lambda p: CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                                  THEN p[2:-2] ELSE p END),
                   lambda p: p <> '') END AS tags
    FROM distinct_records
)"""

CATEGORY_DICTIONARY_SQL = _RECORDS_SQL + _DICTIONARY_SQL + """
SELECT country, category_id, name, assignable FROM dictionary"""

VIRAL_SHARE_BY_CATEGORY_SQL = _GROWTH_SQL + _DICTIONARY_SQL + """
, firsts AS (
    SELECT country, video_id, category_id FROM ordered WHERE rn = 1
), groups AS (
    SELECT g.country, g.video_id, f.category_id, g.pct FROM growth g
    JOIN firsts f USING (country, video_id)
)
SELECT g.country, g.category_id, d.name, count(*) AS n_videos,
       count(*) FILTER (WHERE g.pct >= 1000) AS n_viral,
       100.0 * count(*) FILTER (WHERE g.pct >= 1000) / count(*) AS viral_pct
FROM groups g LEFT JOIN dictionary d USING (country, category_id)
WHERE g.category_id IS NOT NULL
GROUP BY g.country, g.category_id, d.name"""

CONSECUTIVE_VIEW_GAINS_SQL = _RECORDS_SQL + """
, kept AS (
    SELECT line_id, country, video_id, trending_date, views,
           lag(trending_date) OVER w AS prev_date, lag(views) OVER w AS prev_views
    FROM distinct_records
    WHERE trending_date IS NOT NULL AND views IS NOT NULL
    WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_date, line_id)
)
SELECT line_id, country, video_id, trending_date, views, prev_date, prev_views,
       views - prev_views AS gain, CAST(trending_date - prev_date AS INTEGER) AS days_between
FROM kept WHERE prev_date IS NOT NULL"""

VIDEO_HISTORY_SQL = _RECORDS_SQL + """
SELECT country, video_id,
       list({'trending_date': trending_date, 'views': views, 'line_id': line_id}
            ORDER BY trending_date ASC NULLS LAST, line_id) AS appearances,
       count(*) AS n_appearances, count(*) FILTER (WHERE views IS NULL) AS n_bad_views
FROM distinct_records GROUP BY country, video_id"""

CROSS_COUNTRY_VIDEOS_SQL = _RECORDS_SQL + """
, per_country AS (
    SELECT video_id, country, min(trending_date) AS d FROM records GROUP BY video_id, country
)
SELECT video_id, CAST(count(*) AS INTEGER) AS n_countries, list(country ORDER BY country)
           AS countries, min(d) AS first_date,
       CASE WHEN min(d) IS NOT NULL THEN arg_min(country, (d, country)) END AS first_country
FROM per_country GROUP BY video_id HAVING count(*) >= 2"""

COUNTRY_TREND_LEAD_SQL = _RECORDS_SQL + """
, starts AS (
    SELECT video_id, country, min(trending_date) AS start FROM records
    WHERE trending_date IS NOT NULL GROUP BY video_id, country
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_shared,
       count(*) FILTER (a.start < b.start) AS n_a_first,
       count(*) FILTER (a.start = b.start) AS n_same_day,
       avg(b.start - a.start) AS mean_lead_days
FROM starts a JOIN starts b ON a.video_id = b.video_id AND a.country <> b.country
GROUP BY a.country, b.country"""

TRENDING_TABLE_BUILD_SQL = _RECORDS_SQL + _CLEAN_SQL + """
SELECT * FROM clean"""

CATEGORY_ENGAGEMENT_SQL = _RECORDS_SQL + _CLEAN_SQL + _DICTIONARY_SQL + """
, latest AS (
    SELECT country, video_id, category_id,
           arg_max(views, (trending_date, line_id)) AS views,
           arg_max(likes, (trending_date, line_id)) AS likes,
           arg_max(comment_count, (trending_date, line_id)) AS comment_count,
           max((trending_date, line_id)) AS k
    FROM clean
    WHERE views IS NOT NULL AND category_id IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY country, video_id, category_id
)
SELECT l.country, l.category_id, d.name, count(*) AS n_videos, sum(l.views) AS total_views,
       sum(l.likes) / nullif(sum(l.views) FILTER (WHERE l.likes IS NOT NULL), 0) AS like_rate,
       sum(l.comment_count) / nullif(sum(l.views) FILTER (WHERE l.comment_count IS NOT NULL), 0)
           AS comment_rate
FROM latest l LEFT JOIN dictionary d USING (country, category_id)
GROUP BY l.country, l.category_id, d.name"""

TAG_FREQUENCY_SQL = _RECORDS_SQL + _CLEAN_SQL + r"""
, tags AS (
    SELECT country, video_id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
    FROM (SELECT country, video_id, unnest(tags) AS tag FROM clean)
), counts AS (
    SELECT country, tag, count(DISTINCT video_id) AS n_videos FROM tags WHERE tag <> ''
    GROUP BY country, tag
)
SELECT country, rank, tag, n_videos FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n_videos DESC, tag)
                   AS INTEGER) AS rank FROM counts) WHERE rank <= 20"""

PUBLISH_TO_TREND_LAG_SQL = _RECORDS_SQL + _CLEAN_SQL + """
, lags AS (
    SELECT country, video_id,
           CAST(min(trending_date) - CAST(min(publish_time) AS DATE) AS INTEGER) AS lag
    FROM clean WHERE trending_date IS NOT NULL AND publish_time IS NOT NULL
    GROUP BY country, video_id
)
SELECT country, count(*) AS n_videos, avg(lag) AS mean_lag_days,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY country"""

CATEGORY_OVERLAP_ALL_PAIRS_SQL = _RECORDS_SQL + _DICTIONARY_SQL + """
, a AS (SELECT DISTINCT country AS country_a, category_id, video_id FROM records
        WHERE category_id IS NOT NULL),
presence AS (SELECT DISTINCT video_id, country AS country_b FROM records),
countries AS (SELECT DISTINCT country AS country_b FROM records),
totals AS (SELECT country_a, category_id, count(*) AS total FROM a GROUP BY ALL),
shared AS (SELECT a.country_a, p.country_b, a.category_id, count(*) AS shared
           FROM a JOIN presence p USING (video_id) WHERE p.country_b <> a.country_a
           GROUP BY ALL)
SELECT t.country_a, c.country_b, t.category_id, d.name, t.total,
       coalesce(s.shared, 0) AS shared, 100.0 * coalesce(s.shared, 0) / t.total AS pct
FROM totals t JOIN countries c ON c.country_b <> t.country_a
LEFT JOIN shared s ON s.country_a = t.country_a AND s.country_b = c.country_b
                  AND s.category_id = t.category_id
LEFT JOIN dictionary d ON d.country = t.country_a AND d.category_id = t.category_id"""

CATEGORY_WEEKLY_TREND_SQL = _RECORDS_SQL + _DICTIONARY_SQL + """
, per_video AS (
    SELECT country, category_id, CAST(date_trunc('week', trending_date) AS DATE) AS week_start,
           video_id, max(views) AS peak
    FROM distinct_records WHERE trending_date IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT p.country, p.category_id, d.name, p.week_start, count(*) AS n_videos,
       sum(p.peak) AS total_peak_views
FROM per_video p LEFT JOIN dictionary d USING (country, category_id)
GROUP BY p.country, p.category_id, d.name, p.week_start"""
