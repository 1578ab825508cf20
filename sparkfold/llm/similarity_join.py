"""Near-duplicate texts: an exact Jaccard join of word-shingle sets.

Two sets with a high enough similarity share at least m of the tokens in their
prefixes of length ``size - least overlap + m``, when tokens are ordered by how
many sets hold them. Each set picks its own m: the dearer its candidates look,
the longer its prefix and the more shared tokens a candidate must show before it
is verified. Only tokens that occur in two sets or more can bring candidates, so
most sets drop out as soon as frequencies are known.

Work is split as follows.

1. Sets are built in blocks of documents; a block sends each distinct token once
   to the bucket of its hash, where frequencies are summed, and gets back those
   tokens that other sets share. No token gathers its documents.
2. Candidates from short token lists are joined as pairs and verified.
3. Sets on long token lists form clusters that are compared as matrices, a
   pair of groups at a time; only edges that span the links found leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.components import connected_components
from sparkfold.llm.storage import stored
from sparkfold.llm.words import SLICE_BYTES, mix, shingle_sets, text_slices, word_hashes
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

SHINGLE_WORDS, LEAST_PERCENT = 5, 75
#: Text of a block of documents whose distinct tokens are counted once.
BLOCK_BYTES = 8 * SLICE_BYTES
#: Estimated candidates that a set may bring before its prefix grows, and the most it grows by.
CHEAP_CANDIDATES, MOST_MATCHES = 8, 8
#: Token lists up to this length are joined as pairs.
SHORT_LIST = 64
#: Sets in each of two groups that are compared as matrices.
GROUP_SETS = 512

SETS_SCHEMA = """doc_id bigint, n_shingles bigint, set_id bigint, matches int, prefix int,
                 tokens array<bigint>"""
PACKED_SCHEMA = "bucket bigint, block bigint, tokens binary, counts binary, doc_ids array<bigint>"


def prefix_length(size: np.ndarray, percent: int, matches) -> np.ndarray:
    """Tokens of a set's prefix that must hold ``matches`` tokens of any similar set."""
    return size - (size * percent + 99) // 100 + matches


def _to_planes(places: np.ndarray) -> bytes:
    """Sorted places byte by byte: first all lowest bytes, and so on; the higher ones repeat."""
    return np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _packed_blocks(docs: DataFrame, bits: int) -> DataFrame:
    """Per block of documents: a row per bucket with its distinct tokens, and a row for the block.

    The block's own row has a negative bucket and carries, in ``tokens``, the place
    of every set's tokens among the block's distinct ones, and in ``counts`` per
    document the size of its set, its id, and whether the set is new in the block.
    """
    shift = np.uint64(64 - bits)

    def pack(block: int, ids: list, sets: list):
        values = np.concatenate([s[0] for s in sets])
        sizes = np.concatenate([np.diff(s[1]) for s in sets])
        ends = np.cumsum(sizes)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values))))
        set_ids = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
        _, first = np.unique(set_ids, return_index=True)
        new = np.zeros(len(sizes), bool)
        new[first] = True
        new &= sizes > 0
        values = values[np.repeat(new, sizes)]
        distinct, place, counts = np.unique(values, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(new.sum()), sizes[new])
        place = np.sort(owner << 32 | place) & 0xFFFFFFFF
        cuts = np.searchsorted(distinct >> shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        rows = [(-1 - block, block, _to_planes(place),
                 np.stack((sizes.astype(np.uint64), set_ids, new.astype(np.uint64))).tobytes(), ids)]
        low = (distinct << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        for b in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[b], cuts[b + 1])
            rows.append((int(b), block, low[own].tobytes(), counts[own].astype(np.uint32).tobytes(), None))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["bucket", "block", "tokens", "counts", "doc_ids"])

    def build(batches):
        block, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            own = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                sets.append(shingle_sets(*word_hashes(texts), SHINGLE_WORDS))
                ids += own[first:first + len(texts)]
                held += texts.nbytes
                if held >= BLOCK_BYTES:
                    yield pack(block, ids, sets)
                    block, ids, sets, held = block + 1, [], [], 0
        if ids:
            yield pack(block, ids, sets)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        build, PACKED_SCHEMA)


def _shared_tokens(bucket: pa.Table) -> pa.Table:
    """For each block, the places of its tokens that two sets or more hold, and in how many."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket
    tokens = [np.frombuffer(t.as_py(), np.uint32) for t in bucket["tokens"]]
    counts = [np.frombuffer(c.as_py(), np.uint32) for c in bucket["counts"]]
    _, place = np.unique(np.concatenate(tokens), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts)).astype(np.uint32)[place]
    cuts = np.cumsum([len(t) for t in tokens])[:-1]
    packed = []
    for own, n in zip(tokens, np.split(total, cuts), strict=True):
        shared = np.flatnonzero(n > 1).astype(np.uint32)
        packed.append((np.stack((shared, own[shared], n[shared])).tobytes(),
                       np.array([len(own)], np.uint32).tobytes()))
    return (bucket.set_column(2, "tokens", pa.array([p[0] for p in packed], pa.binary()))
            .set_column(3, "counts", pa.array([p[1] for p in packed], pa.binary())))


def _choose_prefixes(percent: int):
    """Per block: the rows of SETS_SCHEMA, with tokens only for sets that can have candidates."""
    def choose(block: pa.Table) -> pa.Table:
        rows = sorted(zip(block["bucket"].to_pylist(), block["tokens"], block["counts"],
                          block["doc_ids"], strict=True), key=lambda row: row[0])
        _, place, about, ids = rows[0]
        sizes, set_ids, new = np.frombuffer(about.as_py(), np.uint64).reshape(3, -1)
        place, start, found = _from_planes(place.as_py()), 0, []
        for bucket, tokens, length, _ in rows[1:]:
            at, low, n = np.frombuffer(tokens.as_py(), np.uint32).reshape(3, -1).astype(np.int64)
            found.append((at + start, (bucket << 32) | low, n))
            start += int(np.frombuffer(length.as_py(), np.uint32)[0])
        frequency, token = np.ones(start, np.int64), np.zeros(start, np.int64)
        for at, name, n in found:
            frequency[at], token[at] = n, name
        ends = np.cumsum(np.where(new > 0, sizes, 0)).astype(np.int64)
        n = len(sizes)
        matches, prefix, kept = np.zeros(n, np.int64), np.zeros(n, np.int64), [None] * n
        for i in np.flatnonzero(new):
            size = int(sizes[i])
            own = place[ends[i] - size:ends[i]]
            own = own[frequency[own] > 1]
            alone = size - len(own)
            least = prefix_length(size, percent, 1)
            if least <= alone:
                continue
            own = own[np.lexsort((token[own], frequency[own]))]
            cost = int((frequency[own[:least - alone]] - 1).sum()) / CHEAP_CANDIDATES
            matches[i] = min(1 + int(math.log2(max(1, cost))), MOST_MATCHES, size - least + 1)
            length = prefix_length(size, percent, int(matches[i])) - alone
            if min(length, len(own)) >= matches[i]:
                prefix[i], kept[i] = length, token[own]
        return pa.table({"doc_id": ids.values.cast(pa.int64()), "n_shingles": sizes.astype(np.int64),
                         "set_id": set_ids.view(np.int64), "matches": matches.astype(np.int32),
                         "prefix": prefix.astype(np.int32),
                         "tokens": pa.array(kept, pa.list_(pa.int64()))})
    return choose


def shingle_table(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Every document's set, with prefix and shared tokens where it may have similar sets."""
    spark = docs.sparkSession
    ship_package(spark)
    bits = max(4, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    shared = (_packed_blocks(docs, bits).groupBy("bucket")
              .applyInArrow(_shared_tokens, PACKED_SCHEMA))
    return stored(shared.groupBy("block").applyInArrow(_choose_prefixes(percent), SETS_SCHEMA),
                  "shingle-sets")


def _linked(size_a, size_b, overlap, percent: int):
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _pair_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that share enough prefix tokens of short lists."""
    a = lists.select("token", *[F.col(c).alias(f"a_{c}") for c in ("set_id", "n_shingles", "matches")])
    b = lists.select("token", *[F.col(c).alias(f"b_{c}") for c in ("set_id", "n_shingles", "matches")])
    pairs = (a.join(b, "token").where("a_set_id < b_set_id")
             .where(100 * F.least("a_n_shingles", "b_n_shingles")
                    >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
             .groupBy(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))
             .agg(F.count("*").alias("n"), F.first(F.least("a_matches", "b_matches")).alias("least"))
             .where("n >= least").select("a", "b"))
    left = sets.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("a_n"),
                       F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("b_n"),
                        F.col("tokens").alias("b_tokens"))
    overlap = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_linked(F.col("a_n"), F.col("b_n"), overlap, percent)).select("a", "b"))


def _spanning_links(percent: int):
    """Compare two groups of a cluster; return edges that connect what is linked, not all links."""
    def compare(cell: pa.Table) -> pa.Table:
        size = np.asarray(cell["n_shingles"])
        tokens = cell["tokens"].combine_chunks()
        owner = np.repeat(np.arange(len(size)), np.diff(np.asarray(tokens.offsets)))
        _, name, many = np.unique(np.asarray(tokens.flatten()), return_inverse=True, return_counts=True)
        common = many[name] > 1
        owner, name = owner[common], np.unique(name[common], return_inverse=True)[1]
        overlap = np.zeros((len(size), len(size)), np.float32)
        order = np.argsort(name, kind="stable")
        owner, name = owner[order], name[order]
        for first in range(0, int(name.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(name, (first, first + 4096))
            held = np.zeros((len(size), 4096), np.float32)
            held[owner[a:b], name[a:b] - first] = 1
            overlap += held @ held.T
        linked = _linked(size[:, None], size[None, :], overlap, percent)
        np.fill_diagonal(linked, True)
        label = np.arange(len(size))
        while True:
            least = np.where(linked, label[None, :], len(size)).min(1)
            if (least == label).all():
                break
            label = least
        ids, far = np.asarray(cell["set_id"]), np.flatnonzero(label != np.arange(len(size)))
        return pa.table({"a": ids[far], "b": ids[label[far]]})
    return compare


def _cluster_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that long token lists connect, and the cluster of each such set."""
    token = F.concat(F.lit("t"), F.col("token").cast("string"))
    clusters = connected_components(lists.select(F.concat(F.lit("s"), F.col("set_id")).alias("a"),
                                                 token.alias("b")))
    members = stored(clusters.where("node like 's%'").select(
        F.expr("cast(substring(node, 2) as bigint)").alias("set_id"), F.col("root").alias("cluster")),
        "clusters")
    groups = members.groupBy("cluster").agg(F.ceil(F.count("*") / GROUP_SETS).alias("groups"))
    own = F.pmod(F.xxhash64("set_id"), F.col("groups"))
    cells = (members.join(groups, "cluster").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))
             .select("set_id", "cluster", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    return (cells.join(sets.select("set_id", "n_shingles", "tokens"), "set_id")
            .groupBy("cluster", "i", "j").applyInArrow(_spanning_links(percent), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Sets are the distinct runs of five words, A-Z lower-cased; a text of fewer words
    has its whole sequence as its one shingle, and a text without words, or null,
    has none and is linked with nothing. Two documents are linked when their sets
    overlap by ``percent`` of their union; component_id is the smallest doc_id
    that links lead to. Documents with equal sets count as linked. Rows with a null
    doc_id take part, and name their group only if no other row does.
    """
    table = shingle_table(docs, percent)
    sets = stored(table.where("tokens is not null").dropDuplicates(["set_id"]), "candidate-sets")
    prefixes = sets.select("set_id", "n_shingles", "matches",
                           F.explode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("token"))
    many = prefixes.groupBy("token").agg(F.count("*").alias("many")).where("many > 1")
    lists = stored(prefixes.join(many, "token"), "token-lists")
    long = F.col("many") > SHORT_LIST
    links = stored(_pair_links(lists.where(~long), sets, percent)
                   .unionByName(_cluster_links(lists.where(long), sets, percent)), "links")
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    grouped = stored(table.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left")
                     .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")),
                     "near-duplicates")
    first = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    alone = F.col("n_shingles") == 0
    return grouped.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first_id"))
        .alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with only the row of the smallest doc_id of each near-duplicate group.

    Rows without a doc_id stay. Rows that share a doc_id stay or go together.
    """
    copies = (near_duplicate_groups(docs, percent).where("doc_id != component_id")
              .select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
