"""Exact duplicates of texts, found with a cuckoo-filter index of their digests.

The index is a table of live digests. An update deals it out in shards; in each,
a cuckoo filter answers most look-ups from two small buckets of fingerprints,
and only its hits are compared with the full digests kept in those buckets.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

INDEX_SCHEMA = "digest binary, copies bigint, last_id bigint"
SLOTS, MOST_KICKS = 4, 200
#: Partial counts of a digest that may reach its shard, however many copies there are.
PARTS = 16
#: Digests that a shard holds on average, at most.
SHARD_DIGESTS = 200_000


class CuckooIndex:
    """Live digests with a value each: fingerprints in a cuckoo filter, full keys in buckets."""

    def __init__(self, buckets: int = 256):
        self.buckets = 1 << max(2, (buckets - 1).bit_length())
        self.fingerprints: list[list[int]] = [[] for _ in range(self.buckets)]
        self.keys: list[dict[bytes, list]] = [{} for _ in range(self.buckets)]

    def _home(self, digest: bytes) -> tuple[int, int]:
        number = int.from_bytes(digest[:8], "big")
        return (number & 0xFFFF) + 1, (number >> 16) & (self.buckets - 1)

    def _other(self, fingerprint: int, bucket: int) -> int:
        return bucket ^ ((fingerprint * 0x5BD1E995) & (self.buckets - 1))

    def find(self, digest: bytes) -> list | None:
        """The value of a live digest; a fingerprint's hit is checked against the stored keys."""
        fingerprint, home = self._home(digest)
        if (fingerprint in self.fingerprints[home]
                or fingerprint in self.fingerprints[self._other(fingerprint, home)]):
            return self.keys[home].get(digest)
        return None

    def add(self, digest: bytes, value: list) -> None:
        """Insert a digest that is not live; when the filter overflows it doubles."""
        fingerprint, home = self._home(digest)
        self.keys[home][digest] = value
        if not self._insert(fingerprint, home):
            self._resize()

    def remove(self, digest: bytes) -> None:
        """Delete a digest; one that is not live is left alone."""
        if self.find(digest) is None:
            return
        fingerprint, home = self._home(digest)
        del self.keys[home][digest]
        for bucket in (home, self._other(fingerprint, home)):
            if fingerprint in self.fingerprints[bucket]:
                self.fingerprints[bucket].remove(fingerprint)
                return

    def items(self):
        return (item for bucket in self.keys for item in bucket.items())

    def _insert(self, fingerprint: int, home: int) -> bool:
        bucket = home
        for kick in range(MOST_KICKS):
            for place in (bucket, self._other(fingerprint, bucket)):
                if len(self.fingerprints[place]) < SLOTS:
                    self.fingerprints[place].append(fingerprint)
                    return True
            slot = random.Random(fingerprint + kick).randrange(SLOTS)
            held = self.fingerprints[place]
            fingerprint, held[slot] = held[slot], fingerprint
            bucket = place
        return False

    def _resize(self) -> None:
        """Rebuild from the stored keys with twice the buckets, until every key has a slot."""
        live, buckets = list(self.items()), self.buckets
        while True:
            buckets *= 2
            self.__init__(buckets)
            for digest, value in live:
                fingerprint, home = self._home(digest)
                self.keys[home][digest] = value
                if not self._insert(fingerprint, home):
                    break
            else:
                return


def empty_index(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INDEX_SCHEMA)


def text_digests(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, copies): how many rows hold a text under an id; null counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest"))
            .groupBy("digest", "doc_id").agg(F.count("*").alias("copies")))


def update_index(index: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None,
                 shards: int | None = None) -> DataFrame:
    """The index after inserting ``added`` and then deleting ``removed``.

    ``added`` is a stored table from ``text_digests``. Per digest the index keeps the
    number of rows and their largest doc_id (null below any). ``removed`` has a
    ``digest`` column; its texts go with all their copies. Copies are summed
    before they reach a shard, so a text that fills a third of the corpus costs no
    more than any other. A shard holds the digests dealt to it in memory. ``shards``
    defaults to the session's shuffle partitions, or more where the tables need more.
    """
    spark = index.sparkSession
    ship_package(spark)
    if not shards:
        held = index.count() + (added.count() if added is not None else 0)
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(held / SHARD_DIGESTS))
    steps = index.select(F.lit(0).alias("step"), "digest", "copies", "last_id")
    if added is not None:
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
        steps = steps.unionByName(
            added.groupBy("digest", part.alias("part"))
            .agg(F.sum("copies").alias("copies"), F.max("doc_id").alias("last_id"))
            .select(F.lit(1).alias("step"), "digest", "copies", "last_id"))
    if removed is not None:
        steps = steps.unionByName(removed.select("digest").distinct().select(
            F.lit(2).alias("step"), "digest", F.lit(0).cast("bigint").alias("copies"),
            F.lit(None).cast("bigint").alias("last_id")))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    return steps.groupBy(shard.alias("shard")).applyInArrow(_apply_steps, INDEX_SCHEMA)


def _apply_steps(table: pa.Table) -> pa.Table:
    live = CuckooIndex(table.num_rows // 2)
    columns = [table[name].to_pylist() for name in ("step", "digest", "copies", "last_id")]
    removals = []
    for step, digest, copies, last_id in zip(*columns, strict=True):
        if step == 2:
            removals.append(digest)
        elif found := live.find(digest):
            found[0] += copies
            found[1] = max((i for i in (found[1], last_id) if i is not None), default=None)
        else:
            live.add(digest, [copies, last_id])
    for digest in removals:
        live.remove(digest)
    rows = list(live.items())
    return pa.table({"digest": pa.array([d for d, _ in rows], pa.binary()),
                     "copies": pa.array([v[0] for _, v in rows], pa.int64()),
                     "last_id": pa.array([v[1] for _, v in rows], pa.int64())})


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical; null counts as empty. Of equal texts the row
    with the largest doc_id is kept, a null doc_id below any other. Of rows that
    repeat both text and doc_id exactly one is kept.
    """
    digests = stored(text_digests(docs), "text-digests")
    index = stored(update_index(empty_index(docs.sparkSession), digests), "digest-index")
    groups = index.select("digest", F.col("copies").alias("group_size"),
                          F.col("last_id").alias("keep_id"))
    return (digests.join(groups, "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``duplicate_report`` keeps, with their columns."""
    kept = (duplicate_report(docs).where("kept")
            .select(F.col("doc_id").alias("__id"), F.unhex("text_sha256").alias("__digest")))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    keyed = docs.withColumn("__own", digest)
    return (keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["__id"])
                       & (keyed["__own"] == kept["__digest"]))
            .dropDuplicates(["__id", "__digest"]).select(*docs.columns))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which copy stays."""
    return duplicate_report(read_table(spark, data_dir, "documents"))
