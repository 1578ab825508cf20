"""Prediction by partial matching: a byte model of a corpus that scores whole texts.

The model counts which byte follows each context of up to five bytes. A byte that
a context has not seen is reached by an escape to the next shorter context, whose
other successors are then excluded, since the longer one would have coded them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.batches import extend
from sparkfold.llm.language_id import held_out
from sparkfold.llm.storage import stored
from sparkfold.llm.words import terminated, text_slices, word_hashes
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

#: Bytes of context.
ORDER = 5
#: What each byte that a context has seen gives up of its count for those it has not.
ESCAPED = 0.5
#: Context bytes of the sequences that every task knows: at most 2 ** 24 of them exist.
SHARED_ORDER = 2
#: Most byte sequences and most words that are broadcast. The rest are looked up by a join.
MOST_SEQUENCES, MOST_WORDS = 1_000_000, 1_000_000
#: Keys that a task holds before it hands on its counts.
HELD_KEYS = 2_000_000
#: Rows of a batch that a task hands on.
BATCH = 1 << 16
#: Sequences that a task models at a time.
MODELLED = 200_000
#: Texts whose scores and rare sequences a task hands on at once, and bytes of them that it looks up
#: at once. Each byte takes some 60 while it is looked up, and 8 from then on if it is rare.
SCORED_ROWS, SLICE = 500, 1 << 18
#: No text in UTF-8 holds this byte.
END = b"\xff"
LOG10 = np.log(10)


def byte_sequences(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, the byte lowest, and where each text starts.

    Texts are followed by an end byte; contexts before a text's start are zero.
    """
    data, starts = terminated(texts, END)
    codes = data.astype(np.int64)
    for back in range(1, order + 1):
        codes[back:] |= data[:-back].astype(np.int64) << (8 * back)
    for i in range(order):
        at = starts[:-1] + i
        at = at[at < starts[1:]]
        codes[at] &= (1 << (8 * (i + 1))) - 1
    return codes, starts


def _low_bytes(n: int) -> int:
    return (1 << (8 * n)) - 1


def _summed(keys: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): counts of byte sequences and of word hashes over all of ``texts``.

    The end of a text is counted as the word with key 0.
    """
    def count(batches):
        held = {"bytes": ([], []), "word": ([], [])}

        def handed_on():
            for kind, (keys, counts) in held.items():
                if keys:
                    key, n = _summed(keys, counts)
                    keys.clear()
                    counts.clear()
                    for i in range(0, len(key), BATCH):
                        part = pa.array(key[i:i + BATCH])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([kind] * len(part)), part, pa.array(n[i:i + BATCH])], ["kind", "key", "n"])

        for batch in batches:
            for _, part in text_slices(batch.column("text"), SLICE):
                words = word_hashes(part)[0].view(np.int64)
                for kind, found in (("bytes", byte_sequences(part)[0]),
                                    ("word", np.append(words, np.zeros(len(part), np.int64)))):
                    keys, counts = held[kind]
                    key, n = np.unique(found, return_counts=True)
                    keys.append(key)
                    counts.append(n)
                    if sum(map(len, keys[1:])) > HELD_KEYS // 2:
                        key, n = _summed(keys, counts)
                        keys[:], counts[:] = [key], [n]
                if any(keys and len(keys[0]) > HELD_KEYS for keys, _ in held.values()):
                    yield from handed_on()
        yield from handed_on()

    ship_package(texts.sparkSession)
    return (texts.select("text").mapInArrow(count, "kind string, key bigint, n bigint")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, most: int) -> int:
    """The least n for which at most ``most`` rows have n or more."""
    level = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).agg(
            F.count("*").alias("rows"), F.min("n").alias("n")).orderBy(F.desc("level")).collect():
        total += row["rows"]
        if total > most:
            return least if least is not None else row["n"] + 1
        least = row["n"]
    return 1


class PartialMatchModel:
    """Static code lengths from counts of byte sequences, one table per context length."""

    def __init__(self, sequences: dict[int, tuple[np.ndarray, np.ndarray]]):
        """``sequences``: for each context length from 0, sorted keys and their counts.

        The longer lengths may be limited to some contexts, if whole for those.
        """
        self.order = max(sequences)
        self.keys, self.log_n, self.contexts, self.costs = [], [], [], []
        below = None
        for length in range(self.order + 1):
            key, n = sequences[length]
            context, owner = np.unique(key >> 8, return_inverse=True)
            total, many = np.bincount(owner, n), np.bincount(owner)
            costs = {"all": np.log(total), "escape": np.log(ESCAPED * many) - np.log(total)}
            if below:
                # what is left for the shorter context once this one's successors are excluded
                low_key, low_n, low_context, low_total, low_many = below
                mask = _low_bytes(length)
                same = np.bincount(owner, low_n[np.searchsorted(low_key, key & mask)])
                shorter = np.searchsorted(low_context, context & (mask >> 8))
                left = (low_many[shorter] - many).astype(float)
                rest = low_total[shorter] - same
                costs["rest"] = np.log(np.maximum(rest, 1))
                costs["rest_escape"] = np.where(
                    left > 0, np.log(ESCAPED * np.maximum(left, 1)) - costs["rest"], 0)
            self.keys.append(pd.Index(key))
            self.log_n.append(np.log(n - ESCAPED))
            self.contexts.append(pd.Index(context))
            self.costs.append(costs)
            self.own = owner if length == self.order else None
            below = key, n, context, total, many
        self.direct = self.log_n[-1] - self.costs[-1]["all"][self.own]
        self.unseen = -np.log(max(1, 256 - len(sequences[0][0])))

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each byte's probability after its context."""
        found = self.keys[-1].get_indexer(codes & _low_bytes(self.order + 1))
        result = self.direct[found]
        left = np.flatnonzero(found < 0)
        escaped, before = np.zeros(len(left)), np.full(len(left), -1)
        for length in range(self.order, -1, -1):
            costs, code = self.costs[length], codes[left] & _low_bytes(length + 1)
            above = self.costs[length + 1] if length < self.order else None
            symbol = self.keys[length].get_indexer(code)
            context = self.contexts[length].get_indexer(code >> 8)
            total, escape = costs["all"][context], costs["escape"][context]
            if above:
                total = np.where(before >= 0, above["rest"][before], total)
                escape = np.where(before >= 0, above["rest_escape"][before], escape)
            hit = symbol >= 0
            result[left[hit]] = escaped[hit] + self.log_n[length][symbol[hit]] - total[hit]
            escaped = (escaped + np.where(context >= 0, escape, 0))[~hit]
            left, before = left[~hit], context[~hit]
        result[left] = escaped + self.unseen
        return result


def by_context_length(keys: np.ndarray, counts: np.ndarray, lengths: range) -> dict:
    """Counts of the sequences shortened to each of ``lengths`` bytes of context."""
    return {length: _summed([keys & _low_bytes(length + 1)], [counts]) for length in lengths}


def log_probabilities(sequences: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, cost): the natural logarithm of each ``wanted`` sequence's last byte's probability.

    ``sequences`` holds (key, n), ``wanted`` distinct keys. Whatever a sequence can fall back
    to ends in the same context bytes, so each task models the contexts with its endings,
    all of them, and only the shortest sequences are known to every task.
    """
    short = (sequences.groupBy(F.col("key").bitwiseAND(_low_bytes(SHARED_ORDER + 1)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    shared = sequences.sparkSession.sparkContext.broadcast(
        (short["key"].to_numpy(), short["n"].to_numpy()))

    def price(batches):
        parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if not parts:
            return
        key, n = (np.concatenate(column) for column in zip(*parts, strict=True))
        group = (key >> 8) & _low_bytes(SHARED_ORDER + 1)
        order = np.argsort(group)
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        _, first = np.unique(starts // max(MODELLED, len(shared.value[0])), return_index=True)
        for part in np.split(order, starts[first[1:]]):
            seen = part[n[part] > 0]
            asked = key[part[n[part] == 0]]
            cost = np.full(len(asked), -np.log(256))
            if len(asked) and len(shared.value[0]):
                tables = by_context_length(*shared.value, range(SHARED_ORDER + 1))
                if len(seen):
                    tables |= by_context_length(key[seen], n[seen], range(SHARED_ORDER + 1, ORDER + 1))
                cost = PartialMatchModel(tables).log_probability(asked)
            yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(cost)], ["key", "cost"])

    ship_package(sequences.sparkSession)
    ending = F.shiftright("key", 8).bitwiseAND(_low_bytes(SHARED_ORDER + 1))
    return (sequences.select("key", "n")
            .unionByName(wanted.select("key", F.lit(0).cast("bigint").alias("n")))
            .repartition(ending).mapInArrow(price, "key bigint, cost double"))


def _look_up(keys: np.ndarray, bounds: np.ndarray, index: pd.Index, values: np.ndarray) -> tuple:
    """Per text: the sum of its keys' values, how many were found, and the keys that were not.

    ``values`` ends with a zero, for the keys that are not in ``index``.
    """
    place = index.get_indexer(keys)
    sums = np.concatenate(([0.0], np.cumsum(values[place])))
    seen = np.concatenate(([0], np.cumsum(place >= 0)))
    missing = pa.ListArray.from_arrays(pa.array(bounds - seen[bounds], pa.int32()), pa.array(keys[place < 0]))
    return pa.array(np.diff(sums[bounds])), pa.array(np.diff(seen[bounds])), missing


def known_scores(texts: pa.Array, sequences: tuple, words: tuple) -> list[pa.Array]:
    """Sums over what ``sequences`` and ``words`` (an index and its values) know, and the keys of the rest.

    Per text: score, unpriced sequences, tokens, known words, sum of their logarithms and other words.
    """
    found = []
    for _, part in text_slices(texts, SLICE):
        total, _, unpriced = _look_up(*byte_sequences(part), *sequences)
        hashes, bounds = word_hashes(part)
        logs, known, rare = _look_up(hashes.view(np.int64), bounds, *words)
        found.append((total, unpriced, pa.array(np.diff(bounds) + 1), known, logs, rare))
    return [pa.concat_arrays(column) for column in zip(*found, strict=True)] or [[]] * 6


def score_texts(docs: DataFrame, training: DataFrame, most_sequences: int = MOST_SEQUENCES,
                most_words: int = MOST_WORDS) -> DataFrame:
    """``docs`` without its text, with n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text and its end under the model
    of ``training``; ``base_score`` that of its words under smoothed word counts.
    Null counts as an empty text, which still has its end. Without training rows
    every byte is equally likely. The two bounds say how much is broadcast; what
    exceeds them is joined, with the same result.
    """
    counts = stored(corpus_counts(training), "corpus-counts")
    words = counts.where("kind = 'word'").select("key", "n")
    sequences = counts.where("kind = 'bytes'").select("key", "n")
    all_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = most_frequent(words, most_words)
    frequent = words.where(F.col("n") >= least).toArrow()
    common = sequences.where(F.col("n") >= most_frequent(sequences, most_sequences))
    priced = log_probabilities(sequences, common).toArrow()
    # Values as they are added up, with the zero that _look_up needs.
    shared = docs.sparkSession.sparkContext.broadcast((
        (priced["key"].to_numpy(), np.append(priced["cost"].to_numpy() / LOG10, 0.0)),
        (frequent["key"].to_numpy(), np.append(np.log10(frequent["n"].to_numpy() + 0.5), 0.0))))
    ready: list = []

    def score(batch: pa.RecordBatch) -> list:
        if not ready:
            ready.extend((pd.Index(key), values) for key, values in shared.value)
        return known_scores(batch.column("text"), *ready)

    scored = stored(extend(docs.withColumn("__row", F.monotonically_increasing_id()),
                           "score double, __unpriced array<bigint>, n_tokens bigint, n_known bigint, "
                           "__log double, __rare array<bigint>", score, SCORED_ROWS).drop("text"), "text-scores")
    rare = (scored.select("__row", F.explode("__rare").alias("key"))
            .join(words.where(F.col("n") < least), "key", "left")
            .groupBy("__row").agg(F.count("n").alias("__more"),
                                  F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("__rest")))
    unpriced = scored.select("__row", F.explode("__unpriced").alias("key"))
    late = (unpriced.join(log_probabilities(sequences, unpriced.select("key").distinct()), "key")
            .groupBy("__row").agg((F.sum("cost") / float(LOG10)).alias("__late")))
    ends = words.where("key = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    size = all_tokens + 0.5 * (distinct + 1)
    zero = F.lit(0)
    return scored.join(rare, "__row", "left").join(late, "__row", "left").select(
        *[c for c in docs.columns if c in scored.columns and c not in ("score", "n_tokens", "n_known")],
        "n_tokens", (F.col("n_known") + F.coalesce("__more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(int(all_tokens)).cast("bigint").alias("train_tokens"),
        (F.col("__log") + F.coalesce("__rest", F.lit(0.0)) + float(np.log10(ends + 0.5))
         - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("score") + F.coalesce("__late", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", held_out(5, 1)), docs.where(~held_out(5, 1)))
