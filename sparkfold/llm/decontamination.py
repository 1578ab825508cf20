"""Benchmark passages inside documents, found by a prefix-filtered join of word windows.

A window is a run of consecutive words of a benchmark item. It can only occur
where its rarest word does, so that word alone is looked up in the documents;
its place in the window bounds where the window would start and end, and every
word in between is then compared.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.batches import extend
from sparkfold.llm.storage import stored
from sparkfold.llm.words import text_slices, word_hashes
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

WINDOW_WORDS = 13
#: Windows searched for in one pass over the documents; it bounds what is broadcast.
WINDOWS_PER_PASS = 500_000
#: All of ASCII but letters and digits.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words): each distinct window of each item, its words as packed 64-bit hashes.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    def cut(batches):
        for batch in batches:
            items, windows = [], []
            ids = batch.column("item_id").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                hashes, bounds = word_hashes(texts, SEPARATORS)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    found = {hashes[s:s + size].tobytes() if b - a >= size else hashes[a:b].tobytes()
                             for s in range(a, max(a + 1, b - size + 1))} if b > a else set()
                    items += [ids[first + i]] * len(found)
                    windows += found
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()),
                                              pa.array(windows, pa.binary())], ["item_id", "words"])

    ship_package(benchmark.sparkSession)
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return rows.mapInArrow(cut, "item_id string, words binary").distinct()


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        index, total = pd.Index(shared.value), np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                found = index.get_indexer(word_hashes(texts, SEPARATORS)[0])
                total += np.bincount(found + 1, minlength=len(total))
        word = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(word, pa.int64()), pa.array(total[1:][word])],
                                         ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for row in (docs.select("text").mapInArrow(count, "word bigint, n bigint")
                .groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["word"]] = row["n"]
    return counts


class WindowIndex:
    """Windows by their rarest word."""

    def __init__(self, items: list[str | None], words: list[bytes], vocabulary: np.ndarray,
                 counts: np.ndarray):
        width = max(map(len, words)) // 8
        table = np.frombuffer(b"".join(w.ljust(8 * width, b"\0") for w in words), np.uint64)
        table = table.reshape(len(words), width)
        lengths = np.array([len(w) // 8 for w in words])
        rarity = counts[np.minimum(np.searchsorted(vocabulary, table), len(vocabulary) - 1)]
        rarity[np.arange(width) >= lengths[:, None]] = np.iinfo(np.int64).max
        place = rarity.argmin(1)
        key = table[np.arange(len(table)), place]
        order = np.argsort(key, kind="stable")
        self.items = np.array(items, object)[order]
        self.table, self.lengths, self.place = table[order], lengths[order], place[order]
        self.keys, self.first, self.many = np.unique(key[order], return_index=True, return_counts=True)
        self.lookup = pd.Index(self.keys)

    def occurrences(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, window) of every whole occurrence of a window inside one text."""
        found = self.lookup.get_indexer(hashes)
        at = np.flatnonzero(found >= 0)
        many = self.many[found[at]]
        window = np.repeat(self.first[found[at]], many) + np.arange(many.sum()) - np.repeat(
            np.cumsum(many) - many, many)
        at = np.repeat(at, many)
        text = np.searchsorted(bounds, at, side="right") - 1
        start = at - self.place[window]
        fits = (start >= bounds[text]) & (start + self.lengths[window] <= bounds[text + 1])
        start, window = start[fits], window[fits]
        for i in range(self.table.shape[1]):
            word = hashes[np.minimum(start + i, len(hashes) - 1)]
            same = (i >= self.lengths[window]) | (word == self.table[window, i])
            start, window = start[same], window[same]
        return start, window


def mark_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``docs`` with n_words, hits and items.

    ``hits`` lists the word ranges covered by windows of ``benchmark`` as start, end,
    start, end and so on, disjoint and in order; ``items`` the sorted ids of the items
    they are from. Null texts have no words and no hits. A window of an item without
    an id counts as a hit but names no item. Each pass over the documents takes up to
    ``per_pass`` windows and stores its marks, so a larger benchmark takes more passes,
    not more memory.
    """
    sc = docs.sparkSession.sparkContext
    windows = stored(item_windows(benchmark, size), "benchmark-windows")
    passes = max(1, math.ceil(windows.count() / per_pass))
    part = F.pmod(F.xxhash64("item_id", "words"), F.lit(passes))
    marked = docs.withColumns({"n_words": F.lit(0).cast("bigint"),
                               "hits": F.array().cast("array<bigint>"),
                               "items": F.array().cast("array<string>")})
    for k in range(passes):
        if k:
            # passes in one stage would hold all their windows at once
            marked = stored(marked, "marked-documents")
        rows = windows.where(part == k).collect()
        index = None
        if rows:
            vocabulary = np.unique(np.frombuffer(b"".join(r["words"] for r in rows), np.uint64))
            index = WindowIndex([r["item_id"] for r in rows], [bytes(r["words"]) for r in rows],
                                vocabulary, word_counts(docs, vocabulary))
        marked = _search(marked, sc.broadcast(index))
    return marked


def _search(docs: DataFrame, shared) -> DataFrame:
    """One pass: add the occurrences of the broadcast windows to hits and items."""
    def search(batch: pa.RecordBatch) -> list:
        index = shared.value
        counts: list[np.ndarray] = []
        hits, items = batch.column("__hits").to_pylist(), batch.column("__items").to_pylist()
        for first, texts in text_slices(batch.column("text")):
            hashes, bounds = word_hashes(texts, SEPARATORS)
            counts.append(np.diff(bounds))
            if index is None or not len(hashes):
                continue
            start, window = index.occurrences(hashes, bounds)
            text = np.searchsorted(bounds, start, side="right") - 1
            for t in np.unique(text):
                own = text == t
                begin = start[own] - bounds[t]
                ranges = sorted([*zip(begin, begin + index.lengths[window[own]], strict=True),
                                 *zip(hits[first + t][::2], hits[first + t][1::2], strict=True)])
                hits[first + t] = reduce(_join_range, ranges, [])
                named = {i for i in index.items[window[own]] if i is not None}
                items[first + t] = sorted(named | set(items[first + t]))
        return [np.concatenate(counts).tolist() if counts else [], hits, items]

    carried = docs.withColumnsRenamed({"hits": "__hits", "items": "__items"})
    return extend(carried, "n_words bigint, hits array<bigint>, items array<string>",
                  search).drop("__hits", "__items")


def _join_range(merged: list[int], new: tuple[int, int]) -> list[int]:
    if merged and new[0] <= merged[-1]:
        merged[-1] = max(merged[-1], int(new[1]))
        return merged
    return [*merged, int(new[0]), int(new[1])]


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 and contaminated (5% of words hit)."""
    marked = mark_contamination(docs.select("doc_id", "text"), benchmark)
    signed = F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    n_hit = F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns."""
    named = {name: f"__{i}" for i, name in enumerate(docs.columns) if name != "text"}
    marked = mark_contamination(docs.withColumnsRenamed(named), benchmark)
    signed = F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    n_hit = F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)
    clean = marked.where((n_hit == 0) | (20 * n_hit < F.col("n_words")))
    return clean.withColumnsRenamed({new: old for old, new in named.items()}).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return contamination_report(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark"))
