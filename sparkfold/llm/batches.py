"""Columns computed from Arrow batches of whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sparkfold.session import ship_package


def extend(rows: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list],
           at_once: int | None = None) -> DataFrame:
    """``rows`` with the columns of the DDL schema ``added``, computed batch by batch.

    ``compute`` returns one list or array per added column. A column of ``rows``
    that has the name of an added one is replaced. ``at_once`` cuts Spark's batches into
    pieces of that many rows, for columns much larger than the rows.
    """
    fields = StructType.fromDDL(added)
    base = rows.drop(*fields.names)
    schema = StructType(base.schema.fields + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(field.dataType) for field in fields]
        for batch in batches if at_once is None else (
                whole.slice(at, at_once) for whole in batches for at in range(0, whole.num_rows, at_once)):
            new = [column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
                   for column, kind in zip(compute(batch), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new],
                                             names=[*batch.schema.names, *fields.names])

    ship_package(rows.sparkSession)
    return base.mapInArrow(run, schema)
