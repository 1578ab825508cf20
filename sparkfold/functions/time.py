"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ for epoch seconds."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def ntz_from_instant(instant: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ for a TIMESTAMP instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def epoch_seconds(wall: Column) -> Column:
    """Whole epoch seconds of a UTC wall-clock TIMESTAMP_NTZ."""
    days = F.unix_date(F.to_date(wall)).cast("bigint")
    return days * 86400 + F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)
