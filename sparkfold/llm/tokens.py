"""Byte-pair encoding of whole documents through a table of distinct words.

A corpus repeats its words, so each distinct word is encoded once. Documents are gathered into
chunks of bounded size. A chunk numbers its own words, and each document becomes the sequence of
those numbers. Words are dealt into buckets by their hash: a bucket takes from every chunk one
packed list of words, encodes equal ones once, and gives each chunk the ids of its list back, to
be put in the places that the sequences name. So a word crosses the network once for each chunk,
not once for each time that it occurs. The number of buckets grows with the corpus, so the
words of one take no more memory in a larger one.

Words are what stands between ASCII white space, cut again where a symbol follows a letter. The
tokenizer must give a text the tokens of its words one after the other, as those do that drop
white space and never join letters with symbols; :func:`checked_tokenizer` turns others away.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.batches import extend
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

# Bytes of text after which a chunk takes no further document.
CHUNK_BYTES = 8_000_000
# Bytes of text for each bucket of words.
BUCKET_BYTES = 32_000_000
# Words after which documents continue in a new row, to keep rows small.
WORDS_PER_ROW = 50_000
# Words that the tokenizer takes at once; its results are large objects.
WORDS_AT_ONCE = 10_000
# Documents decoded at once, since decoded texts are larger than their ids.
DOCUMENTS_AT_ONCE = 1000
# The symbols leave out those of contractions (') and of special tokens (< > | _).
LETTER_BEFORE_SYMBOL = re.compile(rb"(?<=[A-Za-z])(?=[!-&(-/:;=?@\[-^`{}~])")
SAMPLE = "it's  two\twords, 3 xé\n你好!"


@lru_cache(maxsize=1)
def checked_tokenizer(definition: str):
    """The tokenizer that the JSON text ``definition`` describes, without padding or truncation."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    whole, *words = _ids(tokenizer, [SAMPLE, *[word.decode() for word in split_words(SAMPLE.encode())]])
    if whole != [i for word in words for i in word] or tokenizer.decoder is not None:
        raise ValueError("this tokenizer does not encode and decode a text word by word")
    return tokenizer


def split_words(text: bytes) -> list[bytes]:
    return LETTER_BEFORE_SYMBOL.sub(b" ", text).split()


def _ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _id_type(tokenizer) -> type:
    """The smallest whole numbers that hold every id."""
    return np.uint16 if tokenizer.get_vocab_size(with_added_tokens=True) <= 2 ** 16 else np.uint32


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of equal weight side by side."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _unpacked(packed: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


class _Chunk:
    """Documents gathered so far, with a number for each distinct word."""

    def __init__(self):
        self.ids, self.places, self.size = [], [], 0
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def add(self, doc_id: int | None, text: bytes) -> None:
        words = split_words(text)
        self.ids.append(doc_id)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.size += len(text)

    def key(self, partition: int, index: int) -> int:
        """A name that only a chunk with the same words in the same place can have."""
        digest = xxhash.xxh64(f"{partition} {index}")
        for word in self.numbers:
            digest.update(word + b" ")
        return digest.intdigest() - 2 ** 63


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, _Chunk]]:
    """The documents of a task in chunks of about ``size`` bytes, each with its key."""
    from pyspark import TaskContext

    partition, index, chunk = TaskContext.get().partitionId(), 0, _Chunk()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True):
            chunk.add(doc_id.as_py(), text.as_py() or b"")
            if chunk.size >= size:
                yield chunk.key(partition, index), chunk
                index, chunk = index + 1, _Chunk()
    if chunk.ids:
        yield chunk.key(partition, index), chunk


def bucketed_words(documents: DataFrame) -> DataFrame:
    """The distinct words of each chunk by bucket: (chunk, bucket, gaps, words).

    ``words`` is a packed list in the order of the words' numbers, and ``gaps`` holds the
    differences between those.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunk in chunks(batches, CHUNK_BYTES):
            words = np.array([*chunk.numbers, None], object)[:-1]
            bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            lists = np.split(order, starts[1:]) if len(used) else []
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(np.full(len(used), key)), "bucket": pa.array(used),
                "gaps": pa.array([_packed(np.diff(numbers, prepend=0).astype(np.uint32)) for numbers in lists],
                                 pa.binary()),
                "words": pa.array([zstandard.compress(b" ".join(words[numbers])) for numbers in lists], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(run, "chunk long, bucket long, gaps binary, words binary")


def placed_documents(documents: DataFrame) -> DataFrame:
    """Documents as the numbers of their words, several in a row: (chunk, doc_ids, sizes, places).

    ``sizes`` counts the words of each document, whose numbers follow each other in ``places``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunk in chunks(batches, CHUNK_BYTES):
            sizes = np.array([len(places) for places in chunk.places])
            # A new row starts where the words so far pass a multiple of the limit.
            rows = np.flatnonzero(np.diff(np.cumsum(sizes) // WORDS_PER_ROW, prepend=-1))
            spans = list(zip(rows, [*rows[1:], len(sizes)], strict=True))
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(np.full(len(spans), key)),
                "doc_ids": pa.array([chunk.ids[a:b] for a, b in spans], pa.list_(pa.int64())),
                "sizes": pa.array([sizes[a:b] for a, b in spans], pa.list_(pa.int32())),
                "places": pa.array([_packed(np.concatenate(chunk.places[a:b])) for a, b in spans], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(
        run, "chunk long, doc_ids array<long>, sizes array<int>, places binary")


def encoded_words(words: DataFrame, definition: str) -> DataFrame:
    """``words`` with packed token ``ids``, and how many each word has in ``sizes``, instead of the words."""
    def run(bucket: pa.Table) -> pa.Table:
        # Spark runs a task on each core; threads of the tokenizer would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = checked_tokenizer(definition)
        kind = _id_type(tokenizer)
        width = np.dtype(kind).itemsize
        lists = [zstandard.decompress(packed.as_py()).split(b" ") for packed in bucket["words"]]
        known = dict.fromkeys(word for words in lists for word in words)
        distinct = list(known)
        for at in range(0, len(distinct), WORDS_AT_ONCE):
            part = distinct[at:at + WORDS_AT_ONCE]
            ids = _ids(tokenizer, [word.decode() for word in part])
            known.update(zip(part, (np.array(word, kind).tobytes() for word in ids), strict=True))
        found = [[known[word] for word in words] for words in lists]
        return pa.table({
            "chunk": bucket["chunk"], "gaps": bucket["gaps"],
            "sizes": pa.array([_packed(np.array([len(ids) for ids in row], np.uint32) // width) for row in found],
                              pa.binary()),
            "ids": pa.array([_packed(np.frombuffer(b"".join(row), kind)) for row in found], pa.binary())})

    return words.groupBy("bucket").applyInArrow(run, "chunk long, gaps binary, sizes binary, ids binary")


class _WordIds:
    """The token ids of a chunk's words, found by the words' numbers."""

    def __init__(self, words: pa.Table, kind: type):
        def column(name: str, kind: type = np.uint32) -> list[np.ndarray]:
            return [_unpacked(packed.as_py(), kind) for packed in words[name]]

        numbers = np.concatenate([np.cumsum(gaps, dtype=np.int64) for gaps in column("gaps")])
        sizes = np.concatenate(column("sizes")).astype(np.int64)
        self.ids = np.concatenate(column("ids", kind))
        self.sizes, self.starts = np.empty_like(sizes), np.empty_like(sizes)
        self.sizes[numbers], self.starts[numbers] = sizes, np.cumsum(sizes) - sizes

    def of(self, places: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, one word's after the other's."""
        sizes = self.sizes[places]
        shift = self.starts[places] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Token ids of each whole text: (doc_id, ids).

    ``documents`` has doc_id and text; other columns are ignored. ``definition`` is the
    tokenizer's JSON. A null or empty text, and one of white space only, has no ids.
    Special tokens written out in a text count as such, and none are added. Rows with the
    same doc_id stay separate rows.

    The documents are read again and must come in the same order each time, as those of a
    stored table do. Otherwise the job fails; it does not mix up words.
    """
    kind = _id_type(checked_tokenizer(definition))
    ship_package(documents.sparkSession)

    def fill(texts: pa.Table, words: pa.Table) -> pa.Table:
        sizes = texts["sizes"].combine_chunks().flatten().to_numpy()
        if not texts.num_rows or (words.num_rows > 0) != sizes.any():
            raise RuntimeError("documents came in another order when read again; store them first")
        filled = [np.empty(0, kind)] * len(sizes)
        if words.num_rows:
            known = _WordIds(words, kind)
            filled = [known.of(places) for row_sizes, packed in zip(texts["sizes"], texts["places"], strict=True)
                      for places in np.split(_unpacked(packed.as_py()), np.cumsum(row_sizes.as_py())[:-1])]
        ends = np.cumsum([0, *map(len, filled)]).astype(np.int32)
        return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(),
                         "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(filled).astype(np.int32)))})

    return (placed_documents(documents).groupBy("chunk")
            .cogroup(encoded_words(bucketed_words(documents), definition).groupBy("chunk"))
            .applyInArrow(fill, "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``, the pieces that its ``ids`` stand for, joined by spaces.

    Each id is joined with its piece in the tokenizer's vocabulary, which is broadcast: it is
    as large as the tokenizer's own file, whatever the corpus. Rows without ids decode to an
    empty text, and ids outside the vocabulary stand for nothing.
    """
    vocabulary = checked_tokenizer(definition).get_vocab(with_added_tokens=True)
    by_id = np.full(max(vocabulary.values()) + 1, None, object)
    by_id[list(vocabulary.values())] = list(vocabulary)
    pieces = encoded.sparkSession.sparkContext.broadcast(pa.array(by_id, pa.large_string()))

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = pc.fill_null(batch["ids"], [])
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces.value)))
        found = pieces.value.take(pc.if_else(known, flat, None))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        if found.null_count:
            kept = np.concatenate([[0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))])
            ends, found = kept[ends], found.drop_null()
        return [pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), found),
                               pa.scalar(" ", pa.large_string()))]

    return extend(encoded, "decoded string", decode, DOCUMENTS_AT_ONCE)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of their ids and of the text they decode to.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        definition = file.read()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), definition)
    return decode_documents(encoded, definition).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
