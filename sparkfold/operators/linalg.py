"""Distributed covariance and principal components of fixed-width numeric arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfold.session import ship_package


# Vectors that are widened to doubles at once.
ROWS_AT_ONCE = 1000


def matrix_slices(vectors: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of equally long ``vectors`` as matrices of doubles, with the place of their first row."""
    for at in range(0, len(vectors), ROWS_AT_ONCE):
        values = vectors.slice(at, ROWS_AT_ONCE).flatten().to_numpy(zero_copy_only=False)
        yield at, values.reshape(-1, width).astype(np.float64)


def _partial_gram(dims: int):
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = np.zeros((dims, dims))
        s = np.zeros(dims)
        n = 0
        for batch in batches:
            for _, x in matrix_slices(batch.column(0), dims):
                g += x.T @ x
                s += x.sum(axis=0)
                n += len(x)
        if n:
            rows = pa.ListArray.from_arrays(np.arange(dims + 1, dtype=np.int32) * dims, g.ravel())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(dims, dtype=np.int32)), pa.array(np.full(dims, n)), pa.array(s), rows],
                ["i", "n", "s", "g"])

    return gram


def _summed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, list] = {}
    for batch in batches:
        for i, n, s, g in zip(batch["i"], batch["n"], batch["s"], batch["g"], strict=True):
            if i in totals:
                total = totals[i]
                total[0] += n
                total[1] += s
                total[2] += g
            else:
                totals[i] = [n, s, np.array(g)]
    if totals:
        yield pd.DataFrame([(i, *total) for i, total in totals.items()],
                           columns=["i", "n", "s", "g"])


def covariance(df: DataFrame, column: str, dims: int) -> tuple[np.ndarray, int]:
    """Sample covariance (divided by n - 1) of the ``column`` arrays, and n.

    Every task folds its rows into a partial Gram matrix, sum vector and count
    (one output row per matrix row).  The partials are shuffled by matrix row
    and added up as they stream in, so a task holds only its own rows of the
    matrix, however many partials there are.  Only the final ``dims`` x
    ``dims`` matrix reaches the driver, whatever the number of rows.
    """
    ship_package(df.sparkSession)
    schema = "i int, n long, s double, g array<double>"
    partial = df.select(column).mapInArrow(_partial_gram(dims), schema)
    rows = partial.repartition("i").mapInPandas(_summed_rows, schema).collect()
    rows.sort(key=lambda r: r.i)
    n = int(rows[0].n)
    s = np.array([r.s for r in rows])
    g = np.array([r.g for r in rows])
    return (g - np.outer(s, s) / n) / (n - 1), n


def principal_components(df: DataFrame, column: str, dims: int,
                         k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-``k`` unit eigenvectors of the covariance (rows) and their variance ratios.

    Each component is signed so that its largest-magnitude element is
    positive, the lowest index winning ties.
    """
    cov, _ = covariance(df, column, dims)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = values.sum()
    pcs = vectors[:, :k].T.copy()
    for j in range(pcs.shape[0]):
        lead = int(np.argmax(np.abs(pcs[j])))
        if pcs[j, lead] < 0:
            pcs[j] = -pcs[j]
    return pcs, values[:k] / total
