"""Streaming jobs over trending lines as they land.

Lines are read as a parquet file stream.  Cross-batch state lives in Spark's
state store, in entries that stay small: one for a record's content key for
de-duplication, for a (country, video) pair for alerts, for a part of a day's videos in
a country for daily counts.  Equal records are recognised by a SHA-256 digest of their 18
field values, so state holds a fixed-size key instead of the record text.
"""

from __future__ import annotations

import datetime
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkfold.plans import trending as _batch
from sparkfold.session import fresh_dir
from sparkfold.sources import trending as src
from sparkfold.streaming.common import (
    latest_per_key, read_all_batches, read_stream, run_until_drained, table_source)

INGEST_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("trending_date", T.DateType()),
    T.StructField("views", T.DoubleType()),
    T.StructField("views_text", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("first_line_id", T.LongType()),
    T.StructField("second_line_id", T.LongType()),
    T.StructField("pct", T.DoubleType()),
    T.StructField("alert_at", T.TimestampNTZType()),
])
DAY_COUNTS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("trending_date", T.DateType()),
    T.StructField("n_videos", T.LongType()),
    T.StructField("n_records", T.LongType()),
])
SPREAD_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("trending_date", T.DateType()),
    T.StructField("from_countries", T.ArrayType(T.StringType())),
])

VIRAL_PCT = 1000.0
LATENESS_DAYS = 3
# Days in which trending elsewhere counts as the origin of an entry.
SPREAD_DAYS = 3
DAY_MS = 86_400_000
# Groups that the videos of one day in one country are dealt to.
GROUPS_PER_DAY = 8
# Groups that all videos are dealt to for alerts: enough for a thousand tasks.
VIDEO_GROUPS = 4096


def keyed_records(lines: DataFrame) -> DataFrame:
    """Typed records with ``record_key``, the digest of their 18 field values."""
    return (src.trending_records(lines, include=("fields",))
            .withColumn("record_key", src.record_digest())
            .drop("fields"))



# ---------------------------------------------------------------- ingest


def ingest_records(lines: DataFrame) -> DataFrame:
    """Update stream of distinct records: per record digest, the lowest line_id's row.

    A JVM streaming aggregate keeps ``min(struct(line_id, ...))`` per digest in
    the state store, so the kept row is the lowest line_id whatever the batch
    boundaries or arrival order; a later repeat re-emits the same row.
    """
    cols = [f.name for f in INGEST_SCHEMA.fields]
    return (keyed_records(lines)
            .groupBy("record_key")
            .agg(F.min(F.struct(*cols)).alias("r"))
            .select("record_key", "r.*"))


def run_trending_ingest(spark: SparkSession, source: str, out_dir: str,
                        files_per_batch: int | None = None) -> None:
    """Append distinct records and quarantine bad lines for all lines available now.

    ``source`` is a folder of line files, consumed oldest first.
    """
    lines = read_stream(spark, source, src.LINE_SCHEMA, files_per_batch)
    run_until_drained(ingest_records(lines), f"{out_dir}/records", f"{out_dir}/_ckpt_records",
                      output_mode="update")
    run_until_drained(src.trending_quarantine(lines), f"{out_dir}/quarantine",
                      f"{out_dir}/_ckpt_quarantine")


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean-record table: one row per distinct record written by any batch."""
    keyed = T.StructType([T.StructField("record_key", T.StringType())] + INGEST_SCHEMA.fields)
    rows = read_all_batches(spark, f"{out_dir}/records", keyed)
    return latest_per_key(rows, ["record_key"]).drop("record_key")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_trending_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trending lines as a stream into a fresh folder; return the clean records."""
    out = fresh_dir(spark, "trending_ingest")
    run_trending_ingest(spark, table_source(data_dir, "trending_lines"), out)
    return ingested_records(spark, out)


# ---------------------------------------------------------------- viral alerts


def _arrival(record) -> tuple:
    return record.ingested_at, record.line_id


class ViralAlerts(StatefulProcessor):
    """Raises the alert of a video when its second distinct record arrives.

    It is called for a group of videos, since a call costs far more than a video. Each video has
    an entry of its own in the state, so a batch reads and writes only those of its own videos.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.videos = handle.getMapState(
            "videos", "country string, video_id string",
            "first_key binary, first_line long, first_views double, done boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Only the two earliest distinct records of a video can matter, so no more are held.
        earliest = defaultdict(dict)
        for frame in rows:
            for record in frame.itertuples(index=False):
                held = earliest[record.country, record.video_id]
                copy = held.get(record.record_key, record)
                held[record.record_key] = min(copy, record, key=_arrival)
                if len(held) > 2:
                    del held[max(held, key=lambda k: _arrival(held[k]))]
        alerts = []
        any_known = self.videos.exists()
        for video, held in earliest.items():
            known = self.videos.getValue(video) if any_known else None
            first_key, first_line, first_views, done = known or (None, None, None, False)
            if done:
                continue
            records = sorted(held.values(), key=_arrival)
            if first_key is None:
                first = records[0]
                first_key, first_line = first.record_key, first.line_id
                first_views = None if pd.isna(first.views) else first.views
            second = next((r for r in records if r.record_key != first_key), None)
            self.videos.updateValue(video, (first_key, first_line, first_views, second is not None))
            if second is not None and first_views is not None and first_views > 0:
                pct = (second.views - first_views) / first_views * 100.0
                # Missing views of the second record make this false too.
                if pct >= VIRAL_PCT:
                    alerts.append((*video, first_line, second.line_id, pct, second.ingested_at))
        if alerts:
            yield pd.DataFrame(alerts, columns=ALERT_SCHEMA.names)


def viral_alerts(lines: DataFrame) -> DataFrame:
    """Stream of alerts raised when a video's second record shows a viral rise."""
    # Spark also loads the processor beside the driver, where shipped packages are missing.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (keyed_records(lines)
            .select("country", "video_id", F.unhex("record_key").alias("record_key"), "line_id", "views", "ingested_at",
                    F.pmod(F.xxhash64("country", "video_id"), F.lit(VIDEO_GROUPS)).alias("part"))
            .groupBy("part")
            .transformWithStateInPandas(ViralAlerts(), ALERT_SCHEMA, "Append", "None"))


def run_viral_alerts(spark: SparkSession, source: str, out_dir: str,
                     files_per_batch: int | None = None) -> None:
    lines = read_stream(spark, source, src.LINE_SCHEMA, files_per_batch)
    run_until_drained(viral_alerts(lines), f"{out_dir}/alerts", f"{out_dir}/_ckpt")


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA).drop("batch_id")


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the viral-alert stream over the trending lines; return every alert raised."""
    out = fresh_dir(spark, "viral_alerts")
    run_viral_alerts(spark, table_source(data_dir, "trending_lines"), out)
    return raised_alerts(spark, out)


# ---------------------------------------------------------------- daily counts


def timely_records(lines: DataFrame) -> DataFrame:
    """Records that land before midnight starting the third day after their trending date.

    Records of one moment may be spread over batches, so the watermark stays a day behind
    the newest arrival: no record that is on time is dropped.
    """
    limit = F.date_add("trending_date", LATENESS_DAYS).cast("timestamp_ntz")
    return (keyed_records(lines)
            .where(F.col("trending_date").isNotNull() & (F.col("ingested_at") < limit))
            .select("country", "video_id", F.unix_date("trending_date").alias("day"), "record_key",
                    F.pmod(F.xxhash64("video_id"), F.lit(GROUPS_PER_DAY)).cast("int").alias("part"),
                    F.col("ingested_at").cast("timestamp").alias("ingested_at"))
            .withWatermark("ingested_at", "1 day"))


def _new_records(key, frames: Iterator[pd.DataFrame], state: GroupState):
    """What a batch adds to a day's counts by the records of one group of videos in one country.

    The state holds the videos and the digests of the records counted so far. It goes once the
    watermark has passed the last moment at which another record would be on time.
    """
    if state.hasTimedOut:
        state.remove()
        return
    videos, records = map(set, state.get if state.exists else ([], []))
    n_videos, n_records = len(videos), len(records)
    for frame in frames:
        videos.update(frame["video_id"])
        records.update(frame["record_key"])
    country, day = key[0], int(key[1])
    state.update((sorted(videos), sorted(records)))
    state.setTimeoutTimestamp((day + LATENESS_DAYS) * DAY_MS)
    if len(records) > n_records:
        date = datetime.date(1970, 1, 1) + datetime.timedelta(day)
        yield pd.DataFrame([(country, date, len(videos) - n_videos, len(records) - n_records)],
                           columns=DAY_COUNTS_SCHEMA.names)


def _by_day(added: DataFrame) -> DataFrame:
    return added.groupBy("country", "trending_date").agg(
        F.sum("n_videos").alias("n_videos"), F.sum("n_records").alias("n_records"))


def run_daily_country_counts(spark: SparkSession, source: str, out_dir: str,
                             files_per_batch: int | None = None) -> None:
    """Add each batch's new videos and records to the counts of their country and day.

    State is kept for groups of a day's videos: a busy day is spread over tasks, and the number
    of groups, each of which costs a call, follows the days and not the videos.
    """
    lines = read_stream(spark, source, src.LINE_SCHEMA, files_per_batch)
    added = (timely_records(lines).groupBy("country", "day", "part")
             .applyInPandasWithState(_new_records, DAY_COUNTS_SCHEMA,
                                     "video_ids array<string>, record_keys array<string>",
                                     "append", GroupStateTimeout.EventTimeTimeout))
    run_until_drained(added, f"{out_dir}/counts", f"{out_dir}/_ckpt", transform=_by_day)


def day_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct videos and records per country and trending day, over all batches so far.

    A batch has stored one row for each day that it added to.
    """
    return _by_day(read_all_batches(spark, f"{out_dir}/counts", DAY_COUNTS_SCHEMA))


def stream_daily_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-day count stream over the trending lines; return the final counts."""
    out = fresh_dir(spark, "daily_counts")
    # The table's files are not in order of arrival, so they are taken as one batch.
    run_daily_country_counts(spark, table_source(data_dir, "trending_lines"), out, files_per_batch=2 ** 31 - 1)
    return day_counts_table(spark, out)


# ---------------------------------------------------------------- spread over countries


def country_entries(lines: DataFrame) -> DataFrame:
    """Update stream of videos entering a country soon after trending in another.

    An entry is reported at once, and again when more records bear on it. If a late record shows
    it to be none, or to come from other countries, a new row replaces it; no entry is left where
    ``from_countries`` is NULL.

    A record bears on its own day and on the ``SPREAD_DAYS`` after it. The state holds, for each
    video and day, the countries where the video trends that day and those where it did before.
    """
    limit = F.date_add("trending_date", LATENESS_DAYS).cast("timestamp_ntz")
    # Records of the same moment may be spread over batches, so the watermark stays behind.
    timely = (src.trending_records(lines)
              .where(F.col("trending_date").isNotNull() & (F.col("ingested_at") < limit))
              .select("video_id", "country", "trending_date",
                      F.col("ingested_at").cast("timestamp").alias("ingested_at"))
              .withWatermark("ingested_at", "1 day"))
    # A day leaves the state when the watermark of the arrivals passes the limit for its records.
    until = F.date_add("trending_date", F.col("later") + LATENESS_DAYS).cast("timestamp")
    same_day, batch_time = F.col("later") == 0, F.current_timestamp()
    days = (timely.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(SPREAD_DAYS))))
            .select("video_id", until.alias("until", metadata=timely.schema["ingested_at"].metadata),
                    F.when(same_day, F.col("country")).alias("here"),
                    F.when(~same_day, F.col("country")).alias("before"),
                    F.when(same_day, batch_time).alias("batch_time"))
            .groupBy("video_id", "until")
            .agg(F.collect_set("here").alias("here"), F.collect_set("before").alias("before"),
                 F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch")))
    entered = (F.size("before") > 0) & ~F.array_contains("before", F.col("country"))
    # Only an earlier batch can have reported an entry that has to be taken back.
    maybe_reported = (F.col("first_batch") != batch_time) | (F.col("last_batch") != batch_time)
    return (days.withColumn("country", F.explode("here")).where(entered | maybe_reported)
            .select("video_id", "country",
                    F.date_sub(F.col("until").cast("date"), LATENESS_DAYS).alias("trending_date"),
                    F.when(entered, F.sort_array("before")).alias("from_countries")))


def run_country_spread(spark: SparkSession, source: str, out_dir: str,
                       files_per_batch: int | None = None) -> None:
    lines = read_stream(spark, source, src.LINE_SCHEMA, files_per_batch)
    run_until_drained(country_entries(lines), f"{out_dir}/entries", f"{out_dir}/_ckpt", output_mode="update")


def entries_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entries that stand after all batches so far."""
    rows = read_all_batches(spark, f"{out_dir}/entries", SPREAD_SCHEMA)
    newest = rows.groupBy("video_id", "country", "trending_date").agg(
        F.max_by(F.struct("from_countries"), "batch_id").alias("newest"))
    return (newest.select("video_id", "country", "trending_date", "newest.from_countries")
            .where(F.col("from_countries").isNotNull()))


def stream_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the spread stream over the trending lines; return every entry."""
    out = fresh_dir(spark, "country_spread")
    # The table's files are not in order of arrival, so they are taken as one batch.
    run_country_spread(spark, table_source(data_dir, "trending_lines"), out, files_per_batch=2 ** 31 - 1)
    return entries_table(spark, out)


# ---------------------------------------------------------------- reference SQL
#
# The final tables of the streams, stated over the whole input as DuckDB SQL.

STREAM_TRENDING_INGEST_SQL = _batch._RECORDS_SQL + """
SELECT line_id, country, video_id, trending_date, views, views_text, category_id, ingested_at
FROM distinct_records"""

STREAM_DAILY_COUNTS_SQL = _batch._RECORDS_SQL + """
SELECT country, trending_date, count(DISTINCT video_id) AS n_videos,
       count(DISTINCT f) AS n_records
FROM records
WHERE trending_date IS NOT NULL AND ingested_at < CAST(trending_date + 3 AS TIMESTAMP)
GROUP BY country, trending_date"""

STREAM_VIRAL_ALERTS_SQL = _batch._RECORDS_SQL + """
, arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY country, video_id
                                 ORDER BY ingested_at, line_id) AS n
    FROM (SELECT * FROM records
          QUALIFY row_number() OVER (PARTITION BY f ORDER BY ingested_at, line_id) = 1)
), pairs AS (
    SELECT a.country, a.video_id, a.line_id AS first_line_id, b.line_id AS second_line_id,
           (b.views - a.views) / a.views * 100.0 AS pct, b.ingested_at AS alert_at
    FROM arrivals a JOIN arrivals b USING (country, video_id)
    WHERE a.n = 1 AND b.n = 2 AND a.views > 0 AND b.views IS NOT NULL
)
SELECT * FROM pairs WHERE pct >= 1000"""

STREAM_COUNTRY_SPREAD_SQL = _batch._RECORDS_SQL + """
, days AS (
    SELECT DISTINCT video_id, country, trending_date AS d FROM records
    WHERE trending_date IS NOT NULL AND ingested_at < CAST(trending_date + 3 AS TIMESTAMP)
)
SELECT a.video_id, a.country, a.d AS trending_date,
       list_sort(list(DISTINCT b.country)) AS from_countries
FROM days a JOIN days b ON a.video_id = b.video_id AND b.country <> a.country AND b.d BETWEEN a.d - 3 AND a.d - 1
WHERE NOT EXISTS (SELECT 1 FROM days c WHERE c.video_id = a.video_id AND c.country = a.country
                  AND c.d BETWEEN a.d - 3 AND a.d - 1)
GROUP BY ALL"""
