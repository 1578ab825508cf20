"""Clusters of embedding vectors around centroids, found with a vantage-point tree.

Each round builds a tree over the centroids on the driver and broadcasts it. A tree
node splits its centroids by their distance to one of them, its vantage point; the
triangle inequality then tells how near the centroids of a branch can be at best. Each
vector searches the most promising branch first and skips those that cannot hold a
centroid as near as the best so far. Distances are squared and whole, so results are
exact and do not depend on how rows are split over tasks.

Vectors live in a stored table. A round sends one partial sum for each task and cluster;
only those sums, whose size the number of clusters bounds, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.batches import extend
from sparkfold.llm.storage import stored
from sparkfold.llm.vectors import matrix, scaled, usable
from sparkfold.session import ship_package
from sparkfold.sources.tables import read_table

LEAF_SIZE = 4
# Entries of the search frontier held for one block of vectors.
FRONTIER_CELLS = 2_000_000
NO_NODE = -1


class Tree(NamedTuple):
    """Nodes of a vantage-point tree; a leaf has no children and lists its centroids.

    ``near`` and ``far`` are the closest and farthest distance between a child's
    centroids and the parent's vantage point.
    """

    centroids: np.ndarray
    vantage: np.ndarray
    children: np.ndarray
    near: np.ndarray
    far: np.ndarray
    leaves: np.ndarray


def build_tree(centroids: np.ndarray, leaf_size: int = LEAF_SIZE) -> Tree:
    """A vantage-point tree over the rows of the whole-number matrix ``centroids``."""
    vantage, children, near, far, leaves = [], [], [], [], []

    def add(members: np.ndarray) -> int:
        node = len(vantage)
        vantage.append(NO_NODE)
        children.append([NO_NODE, NO_NODE])
        near.append([0.0, 0.0])
        far.append([0.0, 0.0])
        leaves.append(np.full(leaf_size, NO_NODE))
        if len(members) <= leaf_size:
            leaves[node][:len(members)] = members
            return node
        vantage[node], rest = members[0], members[1:]
        distance = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            near[node][side], far[node][side] = distance[part[0]], distance[part[-1]]
            children[node][side] = add(rest[part])
        return node

    add(np.arange(len(centroids)))
    return Tree(centroids, *(np.array(part) for part in (vantage, children, near, far, leaves)))


def nearest(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors``, its nearest centroid and the squared distance to it.

    Of equally near centroids the one with the smallest number is chosen.
    """
    rows = max(1, FRONTIER_CELLS // len(tree.vantage))
    parts = [_search(tree, vectors[i:i + rows]) for i in range(0, len(vectors), rows)]
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _search(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search for every row at once: each step opens one node for each row.

    A row's frontier holds the unopened nodes it has met, with the least distance at
    which each could hold a centroid.
    """
    n = len(vectors)
    best = np.full(n, np.iinfo(np.int64).max)
    chosen = np.full(n, len(tree.centroids))
    active = np.arange(n)
    nodes = np.zeros((n, 1), np.int64)
    bounds = np.zeros((n, 1))
    while len(active):
        slot = bounds.argmin(axis=1)
        each = np.arange(len(active))
        # A branch whose bound equals the best distance may hold a tie, so it is opened.
        # The margin covers rounding of square roots.
        going = bounds[each, slot] <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
        active, nodes, bounds, slot = active[going], nodes[going], bounds[going], slot[going]
        each = np.arange(len(active))
        node = nodes[each, slot]
        inner = tree.vantage[node] != NO_NODE

        for column in tree.leaves[node[~inner]].T:
            _offer(tree, vectors, active[~inner], column, best, chosen)
        distance = _offer(tree, vectors, active[inner], tree.vantage[node[inner]], best, chosen)

        away = np.sqrt(distance.astype(float))[:, None]
        lower = np.maximum(tree.near[node[inner]] - away, away - tree.far[node[inner]])
        lower = np.maximum(lower, bounds[each[inner], slot[inner]][:, None])
        # The first child takes the place of the opened node, the second a new one.
        bounds = np.column_stack([bounds, np.full(len(active), np.inf)])
        nodes = np.column_stack([nodes, np.zeros(len(active), np.int64)])
        bounds[each, slot] = np.inf
        bounds[each[inner], slot[inner]], bounds[inner, -1] = lower.T
        nodes[each[inner], slot[inner]], nodes[inner, -1] = tree.children[node[inner]].T
    return chosen, best


def _offer(tree: Tree, vectors: np.ndarray, rows: np.ndarray, centroid: np.ndarray,
           best: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Measure ``rows`` against one centroid each, keep improvements, return the distances."""
    there = centroid != NO_NODE
    rows, centroid = rows[there], centroid[there]
    distance = ((vectors[rows] - tree.centroids[centroid]) ** 2).sum(axis=1)
    better = (distance < best[rows]) | ((distance == best[rows]) & (centroid < chosen[rows]))
    best[rows[better]], chosen[rows[better]] = distance[better], centroid[better]
    return distance


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes with ``seed``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; centroids without vectors stay."""
    width = centroids.shape[1]
    tree = vectors.sparkSession.sparkContext.broadcast(build_tree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = matrix(batch["vector"], width)
            cluster, _ = nearest(tree.value, rows)
            np.add.at(total, cluster, rows)
            count += np.bincount(cluster, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": count[used],
                                          "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    partial = vectors.select("vector").mapInArrow(sums, "cluster int, n long, total array<long>")
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(F.sum("n").alias("n"), *[
            F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(width)]).collect():
        moved[row.cluster] = [row[f"total_{i}"] // row.n for i in range(width)]
    tree.unpersist()
    return moved


def with_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vectors`` with ``cluster`` and the squared ``distance`` to its centroid."""
    width = centroids.shape[1]
    tree = vectors.sparkSession.sparkContext.broadcast(build_tree(centroids))
    return extend(vectors, "cluster int, distance long", lambda batch: [
        pa.array(column) for column in nearest(tree.value, matrix(batch["vector"], width))])


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64,
                    scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector of ``embeddings`` (vec_id, embedding) to one of ``clusters`` centroids.

    Returns the rows (vec_id, cluster, distance) and the final centroids. Components are
    scaled and rounded down to whole numbers. Vectors that are null, of another length than
    ``width``, or hold nulls or non-finite numbers are left out; equal vectors share a
    cluster. With fewer vectors than ``clusters`` each starts a cluster of its own, and
    without any there are no rows and no centroids. Other columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    kept = stored(embeddings.where(usable(F.col("embedding")) & (F.size("embedding") == width))
                  .select("vec_id", scaled(F.col("embedding"), scale).alias("vector")), "vectors")
    centroids = first_centroids(kept, clusters, seed).reshape(-1, width)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    for _ in range(rounds):
        moved = moved_centroids(kept, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    return stored(with_clusters(kept, centroids).drop("vector"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable vector of ``embeddings`` with its cluster, the squared distance to that
    cluster's centroid, the sums of distances, and a digest of the centroid."""
    rows, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    # At most one row for each cluster.
    sums = {row.cluster: row.s for row in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    described = [(cluster, total, sum(sums.values()),
                  hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
                 for cluster, total in sums.items()]
    facts = spark.createDataFrame(
        described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
