"""The CSV splitter recovers any field values written with standard quoting."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkfold.sources import trending as src

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"|xéé')), max_size=8)


def encode(fields):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=20), min_size=1, max_size=8))
def test_split_recovers_fields(spark, rows):
    lines = [encode(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id long, line string")
    got = {r.id: r.f for r in df.select("id", src.parse_line(F.col("line"))["fields"].alias("f"))
           .collect()}
    for i, fields in enumerate(rows):
        # csv writes a lone empty field as "" so it round-trips to [""]
        assert got[i] == fields, (lines[i], fields, got[i])
