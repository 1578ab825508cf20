"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkfold.session import fresh_dir, stored
from sparkfold.sources.sinks import remove_own_folder

__all__ = ["Successive", "stored"]


class Successive:
    """Tables of which only the newest is needed, such as the states of an iteration.

    Each call stores a table like :func:`stored` and then deletes the one that the
    call before it has written.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._newest = None

    def __call__(self, df: DataFrame) -> DataFrame:
        before, self._newest = self._newest, fresh_dir(df.sparkSession, self._purpose)
        df.write.parquet(self._newest)
        if before:
            remove_own_folder(df.sparkSession, before)
        return df.sparkSession.read.schema(df.schema).parquet(self._newest)
