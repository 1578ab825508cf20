"""Passages that repeat across texts, found by hashes of their words.

Of the shorter runs of words inside a passage, the one with the smallest hash stands
for it, so equal passages share it wherever they lie in their lines. Few runs are
chosen that way. Only passages whose chosen run occurs again are then compared, each as
a whole, with all others of that run: one that occurred earlier in the corpus is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfold.llm.batches import extend
from sparkfold.llm.words import SPACES, placed_words, run_hashes, text_slices
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

#: Least words of a repeated passage.
LEAST_WORDS = 50
SPACED_WORD = re.compile(rb"\s*\S+")


def chosen_runs(words: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Where passages of ``least_words`` words start, where the run chosen for each does, and all runs' hashes."""
    if len(words) < least_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = (least_words + 1) // 2
    place = np.arange(len(words) - size + 1)
    runs = run_hashes(words, place, place + size)
    best, width = place, 1
    while width < least_words - size + 1:
        step = min(width, least_words - size + 1 - width)
        left, right = best[:-step], best[step:]
        best = np.where(runs[right] <= runs[left], right, left)
        width += step
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(place[:len(best)] + least_words <= text_end[:len(best)])
    return starts, best[starts], runs


def _placed_runs(rows: DataFrame, added: str, choose: Callable[..., tuple]) -> DataFrame:
    """(run, doc_id, row, at) and ``added``: what ``choose`` gives for slices of ``rows``.

    ``choose`` returns the runs' hashes, places among the slice's words, and added columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                part = batch.slice(start, len(texts))
                words, bounds, _, _ = placed_words(texts, SPACES)
                runs, at, *others = choose(part, words, bounds)
                owner = np.searchsorted(bounds, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), part.column("doc_id").take(pa.array(owner)),
                     part.column("row").take(pa.array(owner)),
                     pa.array((at - bounds[owner]).astype(np.int32)), *others], names=names)

    schema = f"run bigint, doc_id bigint, row bigint, at int{added}"
    names = StructType.fromDDL(schema).names
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def _row_key():
    """Names a row by its content, the same in every scan of the table."""
    return F.xxhash64("doc_id", "text")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row, starts): per text the words at which passages start that occurred earlier.

    Each is ``least_words`` words long; longer passages are several that overlap. Within
    one text, a passage repeats only one that ends before it.
    """
    def choose_runs(_, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, chosen, runs = chosen_runs(words, bounds, least_words)
        at = np.unique(chosen)
        return runs[at], at

    def choose_passages(part: pa.RecordBatch, words: np.ndarray, bounds: np.ndarray) -> tuple:
        starts, chosen, runs = chosen_runs(words, bounds, least_words)
        places = part.column("places")
        again = np.zeros(len(words), bool)
        again[np.asarray(places.flatten()) + np.repeat(bounds[:-1], np.asarray(places.value_lengths()))] = True
        at, chosen = starts[again[chosen]], chosen[again[chosen]]
        # neighbouring passages with one chosen run travel together
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        passages = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(at)).astype(np.int32)),
            pa.array(run_hashes(words, at, at + least_words).view(np.int64)))
        return runs[chosen[first]], at[first], passages

    rows = docs.withColumn("__row", _row_key())
    keyed = [F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("__row").alias("row")]
    places = (_placed_runs(rows.select(*keyed), "", choose_runs)
              .withColumn("many", F.count("*").over(Window.partitionBy("run"))).where("many > 1")
              .groupBy(F.col("row").alias("__row")).agg(F.collect_list("at").alias("places")))
    passages = (_placed_runs(rows.join(places, "__row").select(*keyed, "places"),
                             ", passages array<bigint>", choose_passages)
                .repartition("run")
                .select("run", "doc_id", "row", "at", F.posexplode("passages").alias("further", "passage"))
                .withColumn("at", F.col("at") + F.col("further")))
    # equal passages have equal chosen runs, so they already share a partition
    equal = Window.partitionBy("run", "passage").orderBy("doc_id", "row", "at")
    return (passages.withColumn("source", F.first(F.struct("row", "at")).over(equal))
            .where(f"row != source.row or at >= source.at + {int(least_words)}")
            .groupBy("row").agg(F.collect_list("at").alias("starts")))


def without_words(text: str, gone: np.ndarray) -> str:
    """``text`` without the words marked in ``gone``, and without lines that lose all of theirs."""
    kept, n = [], 0
    for line in text.encode().split(b"\n"):
        count = len(line.split())
        marks = gone[n:n + count]
        n += count
        if not marks.any():
            kept.append(line)
        elif len(marks) < count or not marks.all():
            marks = np.concatenate((marks, np.zeros(count - len(marks), bool)))
            rest = b"".join(word for word, mark in zip(SPACED_WORD.findall(line), marks, strict=True) if not mark)
            kept.append((rest.lstrip() if marks[0] else rest) + line[len(line.rstrip()):])
    return b"\n".join(kept).decode()


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with their repeated passages deleted from ``text``, and removed_words.

    A passage is a run of ``least_words`` words or more, equal up to the case of A-Z and
    the space between words; it may start and end inside a line. Where it occurs first, by
    doc_id (null before any) and position, it stays. Blank lines stay. Null texts stay
    null. Rows that repeat both doc_id and text are treated alike.
    """
    def clean(batch: pa.RecordBatch) -> list:
        texts, removed = [], []
        for text, starts in zip(batch.column("__text"), batch.column("__starts"), strict=True):
            if not starts.is_valid:
                texts.append(text.as_py())
                removed.append(0)
                continue
            at = np.unique(np.asarray(starts.values))
            edges = np.zeros(at[-1] + least_words + 1, np.int64)
            edges[at] += 1
            edges[at + least_words] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            texts.append(without_words(text.as_py(), gone))
            removed.append(int(gone.sum()))
        return [texts, removed]

    starts = repeated_passages(docs, least_words).select(
        F.col("row").alias("__row"), F.col("starts").alias("__starts"))
    joined = docs.withColumn("__row", _row_key()).join(starts, "__row", "left")
    return extend(joined.withColumnRenamed("text", "__text"), "text string, removed_words bigint",
                  clean).select(*[c for c in docs.columns if c != "removed_words"], "removed_words")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
