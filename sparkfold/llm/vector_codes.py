"""Short codes for embedding vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are learned in rounds: every part takes its nearest entry, then every entry moves to
the mean of its parts. Most parts keep their entry, and a bound shows it without measuring all
entries. When a part was last measured against all entries, its distance to the second nearest
was noted together with that round. An entry can since have come nearer by no more than the
distance between where it was in that round and where it is now, which the history of codebooks
gives exactly. This net displacement is at most the sum of the steps between, so the bound
holds out longer than one that adds up steps. Only parts whose bound fails are measured again.

Distances are squared and whole, so results do not depend on how rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.storage import Successive, stored
from sparkfold.llm.vectors import matrix, scaled, usable, with_totals
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

# Labels whose summed errors are broadcast; more are joined by a shuffle.
MOST_BROADCAST_LABELS = 100_000


def displacements(history: np.ndarray) -> np.ndarray:
    """How far the entries other than each one have moved at most since each round.

    ``history`` holds the codebooks by round, part, entry and component; the result is by
    round, part and entry, and compares each round with the last.
    """
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=3).astype(float))
    entries = history.shape[2]
    if entries == 1:
        return np.zeros_like(moved)
    return np.stack([np.delete(moved, entry, axis=2).max(axis=2) for entry in range(entries)], axis=2)


def reassign(parts: np.ndarray, entry: np.ndarray, bound: np.ndarray, stamp: np.ndarray,
             codebook: np.ndarray, moved: np.ndarray, now: int) -> tuple[np.ndarray, int]:
    """Give each row of ``parts`` its nearest codebook entry, ties going to the lower number.

    ``entry``, ``bound`` and ``stamp`` are the state from earlier rounds and are changed in
    place. ``moved`` is the displacement by round and entry. Returns the squared distances
    and how many rows were measured against all entries.
    """
    error = ((parts - codebook[entry]) ** 2).sum(axis=1)
    # An equally near entry may have a lower number, so only a strictly larger bound will do.
    # The margin covers rounding of square roots.
    unsure = np.sqrt(error.astype(float)) * (1 + 1e-9) + 1e-6 >= bound - moved[stamp, entry]
    again = parts[unsure]
    distance = ((again[:, None, :] - codebook[None]) ** 2).sum(axis=2)
    entry[unsure] = distance.argmin(axis=1)
    error[unsure] = distance.min(axis=1)
    if len(codebook) > 1:
        second = np.sqrt(np.partition(distance, 1, axis=1)[:, 1].astype(float)).astype(np.float32)
        bound[unsure] = np.nextafter(second, np.float32(-np.inf))
    else:
        bound[unsure] = np.inf
    stamp[unsure] = now
    return error, len(again)


def with_entries(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """``vectors`` with the state of their parts brought up to the last codebooks of ``history``."""
    now, (_, parts, _, width) = len(history) - 1, history.shape
    shared = vectors.sparkSession.sparkContext.broadcast((history[-1], displacements(history)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, moved = shared.value
        for batch in batches:
            rows = matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            entry, stamp = matrix(batch["entry"], parts), matrix(batch["stamp"], parts)
            bound = batch["bound"].flatten().to_numpy().reshape(-1, parts).copy()
            error = np.zeros(len(rows), np.int64)
            for part in range(parts):
                error += reassign(rows[:, part], entry[:, part], bound[:, part], stamp[:, part],
                                  codebooks[part], moved[:, part], now)[0]
            new = {"entry": list(entry), "bound": list(bound), "stamp": list(stamp), "error": error}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[field.name], field.type) if field.name in new else batch[field.name]
                 for field in batch.schema], schema=batch.schema)

    return vectors.mapInArrow(assign, vectors.schema)


def moved_entries(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the floor of the mean of its parts; unused entries stay."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            place = (matrix(batch["entry"], parts) + np.arange(parts) * entries).ravel()
            np.add.at(total, place, matrix(batch["vector"], width))
            count += np.bincount(place, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"place": pa.array(used, pa.int32()), "n": count[used],
                                          "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    partial = vectors.select("vector", "entry").mapInArrow(sums, "place int, n long, total array<long>")
    moved = codebooks.reshape(-1, width).copy()
    # At most one row for each entry of each part.
    for row in partial.groupBy("place").agg(F.sum("n").alias("n"), *[
            F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(width)]).collect():
        moved[row.place] = [row[f"total_{i}"] // row.n for i in range(width)]
    return moved.reshape(codebooks.shape)


def encode_vectors(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Code the vectors of ``embeddings`` (vec_id, embedding, label) by learned codebooks.

    Returns the rows (vec_id, label, entry, error) and the codebooks, by part, entry and
    component. ``entry`` lists the chosen entry of each part, and ``error`` is the squared
    distance between the scaled vector and what its code stands for. Vectors that are null or
    hold nulls or non-finite numbers are left out, and so are those of another length than
    the vector with the smallest id. That length must be a multiple of ``parts``. Codebooks
    start from the vectors with the smallest ids; equal vectors get equal codes. Without usable
    vectors there are no rows and no codebooks. Other columns are ignored.
    """
    whole = embeddings.where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last()).select(F.size("embedding")).first()
    length = first[0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    ship_package(embeddings.sparkSession)
    keep = Successive("vector-codes")
    state = keep(whole.where(F.size("embedding") == length).select(
        "vec_id", "label", scaled(F.col("embedding"), scale).alias("vector"),
        F.array_repeat(F.lit(0), parts).alias("entry"),
        F.array_repeat(F.lit(0.0).cast("float"), parts).alias("bound"),
        F.array_repeat(F.lit(0), parts).alias("stamp"), F.lit(0).cast("long").alias("error")))
    start = state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([row.vector for row in start], np.int64).reshape(len(start), parts, length // parts)
    history = [codebooks.transpose(1, 0, 2)]
    if not start:
        return state.select("vec_id", "label", "entry", "error"), history[0]
    for _ in range(rounds):
        state = keep(with_entries(state, np.stack(history)))
        history.append(moved_entries(state, history[-1]))
    coded = with_entries(state, np.stack(history)).select("vec_id", "label", "entry", "error")
    return stored(coded, "vector-codes"), history[-1]


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable vector of ``embeddings`` with its code in hex digits, the error of the code,
    the summed error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(read_table(spark, data_dir, "embeddings"))
    errors = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("entry", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_totals(coded, errors, "label", MOST_BROADCAST_LABELS).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
