"""Builders for small input tables written by the tests themselves."""

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


def csv_field(value: str) -> str:
    if any(c in value for c in ',"\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def trending_line(video_id, date, views, country, category="10", title="t", channel="c",
                  tags='"a"|"b"', description="d"):
    """One 18-field trending CSV line; every value here is made up for the test."""
    fields = [video_id, date, title, channel, category, "2018-01-01T00:00:00.000Z", tags,
              "PT1M", views, "1", "0", "2", "https://img.invalid/x.jpg", "False", "False",
              "False", description, country]
    return ",".join(csv_field(f) for f in fields)


def write_lines(folder: str, lines: list[str], file_name="XXvideos_000.csv",
                start=datetime.datetime(2018, 1, 1)) -> str:
    """Write a trending_lines table (one row per line, in order) into ``folder``."""
    n = len(lines)
    table = pa.table({
        "line_id": pa.array(range(n), pa.int64()),
        "file_name": pa.array([file_name] * n),
        "line_no": pa.array(range(1, n + 1), pa.int64()),
        "line": pa.array(lines),
        "ingested_at": pa.array([start + datetime.timedelta(hours=i) for i in range(n)],
                                pa.timestamp("us")),
    })
    pq.write_table(table, os.path.join(folder, "trending_lines.parquet"))
    return folder


def write_category_docs(folder: str, docs: dict[str, str]) -> None:
    table = pa.table({"file_name": list(docs), "body": list(docs.values())})
    pq.write_table(table, os.path.join(folder, "category_docs.parquet"))


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="sparkfold-case-")
