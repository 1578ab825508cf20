"""Trending jobs that write durable outputs: the clean table, the day-by-day
merge and the end-to-end report run.

Outputs go under folders the caller names; the ``(spark, data_dir)`` entry
points write into a fresh folder below the shared ``spark.checkpoint.dir`` and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.growth import HISTORY_COLUMNS
from sparkfold.plans import trending
from sparkfold.session import cut_lineage, fresh_dir
from sparkfold.sources import sinks
from sparkfold.sources import trending as src

CLEAN_COLUMNS = ["line_id", "country", "video_id", "trending_date", "views", "category_id",
                 "channel_title", "ingested_at", "publish_time", "likes", "comment_count", "tags"]
# Written tables are read with their schema, so that they can be empty and a
# partition value such as a country code keeps its type.
CLEAN_SCHEMA = """line_id bigint, country string, video_id string, trending_date date, views double,
    category_id int, channel_title string, ingested_at timestamp_ntz, publish_time timestamp_ntz,
    likes bigint, comment_count bigint, tags array<string>"""
MERGED_SCHEMA = """ingest_day date, country string, video_id string, trending_date date,
    latest struct<views: double, views_text: string, line_id: bigint>,
    latest_at struct<ingested_at: timestamp_ntz, line_id: bigint>,
    first_seen timestamp_ntz, last_seen timestamp_ntz, n_versions bigint"""
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, reason string, line string"
KEYED_SCHEMA = """country string, video_id string, trending_date date, views double, views_text string,
    line_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, n_versions bigint"""


# ---------------------------------------------------------------- clean table


def build_trending_table(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write distinct typed records partitioned by country, the quarantine and its counts.

    Returns the (records, quarantine) folder paths; ``dropped_lines`` beside them counts
    quarantined lines per file and reason.  Rerunning replaces all with the same rows.
    """
    records_path, quarantine_path = f"{out_dir}/records", f"{out_dir}/quarantine"
    sinks.write_table(trending.clean_table_of(lines), records_path, ["country"])
    sinks.write_table(src.trending_quarantine(lines), quarantine_path)
    sinks.write_table(src.dropped_lines_per_file(
        lines.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)), f"{out_dir}/dropped_lines")
    return records_path, quarantine_path


def read_trending_table(spark: SparkSession, records_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(records_path).select(*CLEAN_COLUMNS)


def trending_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean trending table in a fresh folder and return its rows."""
    out = fresh_dir(spark, "trending_table")
    records_path, _ = build_trending_table(trending.lines_of(spark, data_dir), out)
    return read_trending_table(spark, records_path)


# ---------------------------------------------------------------- daily merge

MERGE_KEY = ["country", "video_id", "trending_date"]


def _day_batches(records: DataFrame) -> DataFrame:
    """Per ingestion day and key: the latest record, first/last seen and record count."""
    latest = F.max_by(F.struct("views", "views_text", "line_id"),
                      F.struct("ingested_at", "line_id"))
    return (records.where(F.col("trending_date").isNotNull())
            .withColumn("ingest_day", F.to_date("ingested_at"))
            .groupBy("ingest_day", *MERGE_KEY)
            .agg(latest.alias("latest"),
                 F.max(F.struct("ingested_at", "line_id")).alias("latest_at"),
                 F.min("ingested_at").alias("first_seen"),
                 F.max("ingested_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_versions")))


def merged_days(spark: SparkSession, table_dir: str) -> list:
    """Ingestion days already merged into the table."""
    path = f"{table_dir}/merged"
    if not sinks.path_exists(spark, path):
        return []
    return [r[0] for r in spark.read.schema("ingest_day date").parquet(path).distinct().collect()]


def _replace_partitions(rows: DataFrame, column: str, path: str) -> None:
    (rows.hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def merge_trending_days(records: DataFrame, table_dir: str, days: list | None = None) -> list:
    """Merge ingestion-day batches of records into the keyed table at ``table_dir``.

    Each day's contribution is stored as its own partition, and the keyed table is
    then rewritten for the trending dates that the days touch.  A day counts as merged
    only after that, so merging it again changes nothing and a stopped run resumes
    from the first day not yet merged.  With ``days`` None, every day not yet merged
    is merged in one job.  Returns the merged days.
    """
    spark = records.sparkSession
    done = set(merged_days(spark, table_dir))
    if days is None:
        present = records.select(F.to_date("ingested_at")).distinct().collect()
        days = sorted(r[0] for r in present if r[0] is not None and r[0] not in done)
    if not days:
        return []
    path = f"{table_dir}/days"
    batches = _day_batches(records.where(F.to_date("ingested_at").isin(days)))
    if sinks.path_exists(spark, path):
        # A row without a video marks each date that a day has lost, so that what the
        # keyed table holds for that date is rewritten too.
        held = (spark.read.schema(MERGED_SCHEMA).parquet(path).where(F.col("ingest_day").isin(days))
                .select("ingest_day", "trending_date").distinct().collect())
        lost = (spark.createDataFrame(held, "ingest_day date, trending_date date")
                .join(records.select(F.to_date("ingested_at").alias("ingest_day"), "trending_date").distinct(),
                      ["ingest_day", "trending_date"], "left_anti"))
        batches = batches.unionByName(lost, allowMissingColumns=True)
    _replace_partitions(batches, "ingest_day", path)
    stored = spark.read.schema(MERGED_SCHEMA).parquet(path)
    dates = [r[0] for r in stored.where(F.col("ingest_day").isin(days))
             .select("trending_date").distinct().collect()]
    current = (stored.where(F.col("trending_date").isin(dates)).groupBy(*MERGE_KEY)
               .agg(F.max_by("latest", "latest_at").alias("r"),
                    F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen"),
                    F.sum("n_versions").alias("n_versions"))
               .select(*MERGE_KEY, "r.views", "r.views_text", "r.line_id",
                       "first_seen", "last_seen", "n_versions"))
    _replace_partitions(current, "trending_date", f"{table_dir}/current")
    new = [(day,) for day in days if day not in done]
    if new:
        (spark.createDataFrame(new, "ingest_day date").coalesce(1)
         .write.mode("append").parquet(f"{table_dir}/merged"))
    return list(days)


def merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: one row per key, its newest record across every merged day."""
    path = f"{table_dir}/current"
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], KEYED_SCHEMA)
    return (spark.read.schema(KEYED_SCHEMA).parquet(path).where(F.col("video_id").isNotNull())
            .select(*MERGE_KEY, "views", "views_text", "line_id", "first_seen", "last_seen", "n_versions"))


def trending_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every ingestion day of the trending lines into a fresh keyed table."""
    table_dir = fresh_dir(spark, "trending_merge")
    merge_trending_days(src.trending_records(trending.lines_of(spark, data_dir)), table_dir)
    return merged_table(spark, table_dir)


# ---------------------------------------------------------------- report run

REPORT_FOLDERS = {
    "growth_ranking": "increasing.rate.by.descending.order",
    "growth_over_threshold": "videoRate",
    "viral_by_country": "viral.by.country",
    "category_overlap": "category.overlap",
}


def _report_lines(records: DataFrame, dictionary: DataFrame, a: str, b: str) -> dict:
    growth = trending.growth_of_records(records)
    text = F.coalesce(F.col("growth").cast("string"), F.lit("null"))
    ranked = trending.rank_growth(growth)
    above = trending.growth_above(growth)
    viral = trending.viral_videos(growth)
    overlap = trending.category_overlap_of(records, dictionary, a, b)
    return {
        "growth_ranking": (ranked.withColumn(
            "line", F.concat(F.lit("("), "country", "video_id", F.lit(","), text, F.lit(")"))),
            [F.col("position")]),
        "growth_over_threshold": (above.withColumn(
            "line", F.concat(F.lit("("), "country", F.lit("; "), "video_id", F.lit(","), text,
                             F.lit(")"))), [F.col("position")]),
        "viral_by_country": (viral, [F.col("position")]),
        "category_overlap": (overlap, [F.col("category_id")]),
    }


def run_trending_reports(lines: DataFrame, dictionary: DataFrame, out_dir: str,
                         a: str = "GB", b: str = "US") -> DataFrame:
    """Validate lines once, write each report to its own folder, and check them.

    ``quarantine`` and ``dropped_lines`` beside the reports hold the lines that are no
    records, and their counts per file and reason.  Everything is written into a
    staging folder of this run and published with a rename only after all is written,
    so a failed run leaves no partial folder.  Returns (report, n_rows, written).
    """
    spark = lines.sparkSession
    # One stored parse feeds the quarantine and, through the distinct records, every report.
    is_record = F.col("reason").isNull()
    checked = cut_lineage(src.classify_lines(lines).select(
        *src.record_columns(), src.record_digest().alias("record_digest"), "file_name", "line_no",
        "reason", F.when(~is_record, F.col("line")).alias("line")))
    quarantine = checked.where(~is_record).select("line_id", "file_name", "line_no", "reason", "line")
    records = cut_lineage(src.distinct_records(
        checked.where(is_record).select(*HISTORY_COLUMNS, "record_digest")))
    reports = _report_lines(records, dictionary, a, b)
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    try:
        for name, (df, order) in reports.items():
            sinks.write_ordered_lines(df, "line", order, f"{staging}/{REPORT_FOLDERS[name]}")
        sinks.write_table(quarantine, f"{staging}/quarantine")
        sinks.write_table(src.dropped_lines_per_file(quarantine), f"{staging}/dropped_lines")
        for folder in (*[REPORT_FOLDERS[name] for name in reports], "quarantine", "dropped_lines"):
            sinks.publish(spark, f"{staging}/{folder}", f"{out_dir}/{folder}")
    finally:
        sinks.remove_own_folder(spark, staging)
    rows = []
    for name, (df, _) in reports.items():
        expected = df.select("line")
        written = spark.read.text(f"{out_dir}/{REPORT_FOLDERS[name]}").select(
            F.col("value").alias("line"))
        n_rows = expected.count()
        same = (written.count() == n_rows and expected.exceptAll(written).isEmpty()
                and written.exceptAll(expected).isEmpty())
        rows.append((name, n_rows, same))
    return spark.createDataFrame(rows, "report string, n_rows bigint, written boolean")


def trending_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four trending reports end to end into a fresh folder."""
    return run_trending_reports(trending.lines_of(spark, data_dir),
                                trending.dictionary_of(spark, data_dir),
                                fresh_dir(spark, "trending_reports"))


# ---------------------------------------------------------------- reference SQL

TRENDING_DAILY_MERGE_SQL = trending._RECORDS_SQL + """
SELECT country, video_id, trending_date,
       arg_max(views, (ingested_at, line_id)) AS views,
       arg_max(views_text, (ingested_at, line_id)) AS views_text,
       arg_max(line_id, (ingested_at, line_id)) AS line_id,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS n_versions
FROM records WHERE trending_date IS NOT NULL
GROUP BY country, video_id, trending_date"""
