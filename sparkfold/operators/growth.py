"""Per-video growth between the first two trending appearances.

Every step is safe when one group holds a large share of the rows: equal
records collapse in a partial (map-side) aggregate before any shuffle, the
first two appearances come from a ``row_number() <= 2`` filter that Spark
limits on both sides of the exchange, and the invalid-views flag is a partial
aggregate of its own, joined one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.growth import signed_growth_pct, symmetric_growth
from sparkfold.operators.ranking import top_k_per_group
from sparkfold.session import cut_lineage
from sparkfold.sources.trending import distinct_records, trending_records

VIDEO_KEY = ("country", "video_id")
HISTORY_COLUMNS = ("line_id", *VIDEO_KEY, "trending_date", "views", "category_id", "ingested_at")


def clustered_records(lines: DataFrame) -> DataFrame:
    """Distinct records (lowest line_id kept) with the columns that video histories need."""
    return distinct_records(trending_records(lines, include=("fields",))
                            .select(*HISTORY_COLUMNS, "fields"))


def appearance_order():
    """Record order inside a video's history: date ascending, NULL dates last, then line_id."""
    return [F.col("trending_date").asc_nulls_last(), F.col("line_id")]


def first_two_appearances(records: DataFrame, include: Sequence[str] = ()) -> DataFrame:
    """One row per valid video with at least two records.

    A group is rejected when any record has NULL views.  Columns: country,
    video_id, first_views, second_views, category_id (of the first record), and
    for each column named in ``include`` its values in both records, called
    ``first_<name>`` and ``second_<name>``.
    """
    # Both the top-2 selection and the validity flag read these narrow rows;
    # storing them keeps the lines from being parsed twice.
    narrow = cut_lineage(
        records.select(*VIDEO_KEY, "trending_date", "line_id", "views", "category_id",
                       *[c for c in include if c != "trending_date"]))
    top = top_k_per_group(narrow, list(VIDEO_KEY), appearance_order(), 2, "_rn")
    pairs = (top.groupBy(*VIDEO_KEY)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.min_by("views", "_rn").alias("first_views"),
                  F.max_by("views", "_rn").alias("second_views"),
                  F.min_by("category_id", "_rn").alias("category_id"),
                  *[pick(c, "_rn").alias(f"{place}_{c}") for c in include
                    for place, pick in (("first", F.min_by), ("second", F.max_by))])
             .where(F.col("_n") == 2)
             .drop("_n"))
    valid = (narrow.groupBy(*VIDEO_KEY)
             .agg(F.bool_or(F.col("views").isNull()).alias("_bad"))
             .where(~F.col("_bad")))
    return pairs.join(valid, list(VIDEO_KEY), "left_semi")


def with_growth(pairs: DataFrame) -> DataFrame:
    """Add symmetric ``growth`` and signed ``pct``."""
    return (pairs
            .withColumn("growth", symmetric_growth(F.col("first_views"), F.col("second_views")))
            .withColumn("pct", signed_growth_pct(F.col("first_views"), F.col("second_views"))))
