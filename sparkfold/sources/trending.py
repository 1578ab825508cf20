"""Trending-video CSV lines: split, validate, type and quarantine.

Input is one row per physical line (``line_id, file_name, line_no, line,
ingested_at``).  Splitting runs entirely inside the JVM with two regular
expressions, so it stays in whole-stage code generation and scales with the
number of lines:

* a line is well-quoted when it fully matches ``FIELD(,FIELD)*`` where a field
  is either a quoted run (doubled quotes inside) or a run without quotes and
  commas;
* the fields of a well-quoted line are the captures of ``(FIELD),`` over the
  line with one comma appended, so every match consumes its delimiter and no
  empty match can be produced between fields.

Possessive quantifiers keep the Java regex engine from recursing per
character, so descriptions of many kilobytes are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.time import ntz_from_instant

# The 18 positional fields of a trending record, in file order.
TRENDING_FIELDS = [
    "video_id", "trending_date", "title", "channel_title", "category_id",
    "publish_time", "tags", "duration", "views", "likes", "dislikes",
    "comment_count", "thumbnail_link", "comments_disabled", "ratings_disabled",
    "video_error_or_removed", "description", "country",
]
N_FIELDS = len(TRENDING_FIELDS)

# Explicit schema of a split record: every field is text until typed.
TRENDING_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRENDING_FIELDS])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("ingested_at", T.TimestampNTZType(), False),
])

_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
WELL_QUOTED = "^(?:" + _FIELD + ")(?:,(?:" + _FIELD + "))*+\\z"
FIELD_CAPTURE = "(" + _FIELD + "),"
# Views must be an optional minus, digits and an optional fraction: plain
# casts would also accept ``1e3``, ``+5`` or ``NaN``.
NUMERIC_VIEWS = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_ONLY = r"^[0-9]+\z"
TRENDING_DATE_FORMAT = "yy.dd.MM"
PUBLISH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

# Quarantine reasons, in the order they are tested.
REASONS = ("quoting", "field_count", "empty_country", "header")


def unquote(field: Column) -> Column:
    """Strip one pair of enclosing quotes and undouble inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))) \
        .otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of unquoted field values of a well-quoted CSV line."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_CAPTURE), 1)
    return F.transform(raw, unquote)


def parse_trending_date(text: Column) -> Column:
    """``yy.dd.MM`` text to a date; NULL for anything that is not a real date."""
    return F.try_to_date(text, TRENDING_DATE_FORMAT)


def parse_views(text: Column) -> Column:
    """Strictly numeric view text to a double, else NULL."""
    return F.when(text.rlike(NUMERIC_VIEWS), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Digits-only count text to a BIGINT, else NULL."""
    return F.when(text.rlike(DIGITS_ONLY), text.try_cast("bigint"))


def parse_line(line: Column) -> Column:
    """Struct of ``fields`` (NULL unless well-quoted) and ``reason`` (NULL for records).

    The split is bound once through a one-element ``transform``, so the
    reason checks read it instead of re-running the regular expressions.
    """
    split = F.when(line.rlike(WELL_QUOTED), split_fields(line))

    def reason(f: Column) -> Column:
        return (F.when(f.isNull(), F.lit("quoting"))
                .when(F.size(f) != N_FIELDS, F.lit("field_count"))
                .when(F.get(f, 17) == "", F.lit("empty_country"))
                .when(F.get(f, 0) == "video_id", F.lit("header")))

    return F.transform(F.array(split), lambda f: F.struct(
        f.alias("fields"), reason(f).alias("reason")))[0]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Attach ``fields`` (18 values or NULL) and ``reason`` (NULL for records).

    ``reason`` is the first failing check of :data:`REASONS`.
    """
    return (lines.withColumn("_parsed", parse_line(F.col("line")))
            .select(*lines.columns, "_parsed.fields", "_parsed.reason"))


def _lines_where(lines: DataFrame, keep) -> DataFrame:
    """Lines whose parse satisfies ``keep``, with ``fields`` and ``reason``.

    Filtering through a generator keeps the parse in one place: a plain
    filter would be pushed below any preceding repartition and re-evaluate
    the split for each check.
    """
    kept = F.filter(F.array(parse_line(F.col("line"))), keep)
    return lines.select(*lines.columns, F.inline(kept))


def field(name: str) -> Column:
    """One named field of the explicit 18-field record schema, as text (NULL if absent)."""
    return F.get(F.col("fields"), TRENDING_FIELDS.index(name))


def record_struct() -> Column:
    """The 18 field values as a struct typed by :data:`TRENDING_RECORD_SCHEMA`."""
    return F.struct(*[field(f.name).cast(f.dataType).alias(f.name)
                      for f in TRENDING_RECORD_SCHEMA.fields])


def record_columns(include: tuple[str, ...] = ()) -> list[Column]:
    """Typed record columns derived from ``fields``.

    ``include`` adds optional derived columns: ``publish_time``, ``likes``,
    ``comment_count``, ``tags``, ``fields`` (the 18 values as an array).
    """
    cols = [
        F.col("line_id"),
        field("country").alias("country"),
        field("video_id").alias("video_id"),
        parse_trending_date(field("trending_date")).alias("trending_date"),
        field("views").alias("views_text"),
        parse_views(field("views")).alias("views"),
        field("category_id").try_cast("int").alias("category_id"),
        field("channel_title").alias("channel_title"),
        field("title").alias("title"),
        F.col("ingested_at"),
    ]
    extra = {
        "publish_time": ntz_from_instant(
            F.try_to_timestamp(field("publish_time"), F.lit(PUBLISH_TIME_FORMAT)))
        .alias("publish_time"),
        "likes": parse_count(field("likes")).alias("likes"),
        "comment_count": parse_count(field("comment_count")).alias("comment_count"),
        "tags": parse_tags(field("tags")).alias("tags"),
        "fields": F.col("fields"),
    }
    return cols + [extra[name] for name in include]


def parse_tags(text: Column) -> Column:
    """Split ``"a"|"b"`` tag text; ``[none]`` gives an empty array."""
    pieces = F.split(text, r"\|")
    stripped = F.transform(
        pieces,
        lambda p: F.when(p.startswith('"') & p.endswith('"') & (F.length(p) >= 2),
                         F.substring(p, F.lit(2), F.length(p) - F.lit(2))).otherwise(p))
    return F.when(text == "[none]", F.array().cast("array<string>")) \
        .otherwise(F.filter(stripped, lambda p: p != ""))


def trending_records(lines: DataFrame, include: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per well-formed, non-header record line (repeats kept)."""
    return (_lines_where(lines, lambda p: p["reason"].isNull())
            .select(*record_columns(include)))


def trending_quarantine(lines: DataFrame) -> DataFrame:
    """Every line that is not a usable record, with the first failing reason."""
    return (_lines_where(lines, lambda p: p["reason"].isNotNull())
            .select("line_id", "file_name", "line_no", "reason", "line"))


def dropped_lines_per_file(quarantine: DataFrame) -> DataFrame:
    """Counts of quarantined lines per source file and reason."""
    return (quarantine.groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def record_digest() -> Column:
    """Digest of a record's 18 field values, equal for equal records."""
    return F.sha2(F.to_json("fields"), 256)


def distinct_records(records: DataFrame) -> DataFrame:
    """Collapse records whose 18 field values are equal, keeping the lowest line_id.

    ``records`` must carry ``line_id``, ``ingested_at`` and ``fields``, or the
    ``record_digest`` in their stead; the result has its other columns too.  Equal
    records share a digest and every column derived from their fields, so those are
    the grouping key, long texts such as descriptions stay out of the shuffle unless
    selected, and copies collapse before it however many there are.
    """
    if "fields" in records.columns:
        records = records.withColumn("record_digest", record_digest()).drop("fields")
    kept = [c for c in records.columns if c not in ("line_id", "ingested_at")]
    return (records.groupBy(*kept)
            .agg(F.min("line_id").alias("line_id"),
                 F.min_by("ingested_at", "line_id").alias("ingested_at"))
            .select(*[c for c in records.columns if c != "record_digest"]))


def read_trending_files(spark, path: str) -> DataFrame:
    """Raw trending CSV files (one per country) as a ``trending_lines`` table.

    One multi-file text scan stacks every country's file; ``file_name`` comes
    from the file metadata and ``ingested_at`` from the file's modification
    time.  ``line_id`` is unique and ascends in file order within each split;
    ``line_no`` is left NULL because a split does not know its line offset.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                    .alias("ingested_at")))
