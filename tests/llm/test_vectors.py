"""Clusters and codes of embedding vectors, against plain versions that measure everything."""

import hashlib

import numpy as np
import pytest

from sparkfold.llm.centroid_clusters import build_tree, cluster_vectors, embedding_clusters, nearest
from sparkfold.llm.vector_codes import displacements, embedding_codes, encode_vectors, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def embeddings(spark, rows):
    """Rows (id, vector, label), with a column whose name the operators use themselves."""
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)


def made_up_rows(n, width, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(0, 0.2, (n, width)).round(2).tolist()
    rows = [(i * 3, point, i % 4 or None) for i, point in enumerate(points)]
    copies = [(10_000 + i, points[0], 7) for i in range(n // 3)]
    odd = [(20_000, None, 1), (20_001, [0.1] * (width - 1) + [None], 1), (20_002, [], 2),
           (20_003, [float("nan")] * width, 1), (20_004, [float("-inf")] * width, None)]
    return rows + copies + odd


def plain_clusters(rows, clusters, rounds, width):
    kept = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows
            if v and len(v) == width and None not in v and np.isfinite(v).all()}
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    points, centroids = np.array([kept[i] for i in kept]), np.array([kept[i] for i in ids[:clusters]])
    for step in range(rounds + 1):
        distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        chosen = distance.argmin(axis=1)
        if step < rounds:
            for c in set(chosen.tolist()):
                members = points[chosen == c]
                centroids[c] = members.sum(axis=0) // len(members)
    return dict(zip(kept, zip(chosen.tolist(), distance.min(axis=1).tolist()))), centroids


def plain_codes(rows, parts, entries, rounds):
    kept = {i: np.floor(4096 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows
            if v and None not in v and np.isfinite(v).all()}
    points = np.array(list(kept.values())).reshape(len(kept), parts, -1)
    books = np.array([kept[i] for i in sorted(kept)[:entries]]).reshape(-1, parts, points.shape[2])
    for step in range(rounds + 1):
        distance = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        chosen = distance.argmin(axis=1)
        if step < rounds:
            for p in range(parts):
                for e in set(chosen[:, p].tolist()):
                    members = points[chosen[:, p] == e, p]
                    books[e, p] = members.sum(axis=0) // len(members)
    codes = dict(zip(kept, zip(chosen.tolist(), distance.min(axis=1).sum(axis=1).tolist())))
    return codes, books.transpose(1, 0, 2)


@pytest.mark.parametrize("clusters,width,size", [(1, 3, 2), (5, 2, 3), (40, 64, 100), (300, 4, 6)])
def test_tree_search_equals_measuring_all_centroids(clusters, width, size):
    rng = np.random.default_rng(clusters)
    centroids, vectors = (rng.integers(-size, size, (n, width)) for n in (clusters, 2000))
    distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    chosen, best = nearest(build_tree(centroids), vectors)
    assert (chosen == distance.argmin(axis=1)).all()
    assert (best == distance.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rows = made_up_rows(200, 6)
    got, centroids = cluster_vectors(embeddings(spark, rows), clusters=9, rounds=4, width=6)
    expected, plain = plain_clusters(rows, 9, 4, 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == expected
    assert (centroids == plain).all()


def test_few_or_no_vectors_cluster(spark):
    two = [(1, [0.5, 0.5], 1), (2, [0.1, 0.9], 1)]
    got, centroids = cluster_vectors(embeddings(spark, two), width=2)
    assert sorted(r.distance for r in got.collect()) == [0, 0] and len(centroids) == 2
    got, centroids = cluster_vectors(embeddings(spark, [(1, None, 1)]), width=2)
    assert got.count() == 0 and len(centroids) == 0


def test_clusters_of_a_table(spark, sf_dir):
    got = embedding_clusters(spark, sf_dir).collect()
    rows = [(r.vec_id, r.embedding, None) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    expected, centroids = plain_clusters(rows, 40, 5, 64)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    for r in got:
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        text = ",".join(str(x) for x in centroids[r.cluster])
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_rounds(spark):
    rows = made_up_rows(300, 8)
    got, books = encode_vectors(embeddings(spark, rows), parts=4, entries=6, rounds=5)
    expected, plain = plain_codes(rows, 4, 6, 5)
    assert {r.vec_id: (r.entry, r.error) for r in got.collect()} == expected
    assert (books == plain).all()


def test_bounds_save_measurements():
    rng = np.random.default_rng(5)
    middles = rng.integers(-1000, 1000, (8, 4))
    parts = middles[rng.integers(0, 8, 4000)] + rng.integers(-40, 40, (4000, 4))
    entry, stamp = np.zeros(4000, int), np.zeros(4000, int)
    bound = np.zeros(4000, np.float32)
    history, measured = [middles + rng.integers(-60, 60, (8, 4))], []
    for now in range(4):
        moved = displacements(np.array(history)[:, None])[:, 0]
        measured.append(reassign(parts, entry, bound, stamp, history[-1], moved, now)[1])
        distance = ((parts[:, None] - history[-1][None]) ** 2).sum(axis=2)
        assert (entry == distance.argmin(axis=1)).all()
        history.append(np.array([parts[entry == e].sum(axis=0) // max(1, (entry == e).sum()) for e in range(8)]))
    assert measured[0] == 4000 and max(measured[1:]) < 1000


def test_few_or_no_vectors_are_coded(spark):
    got, books = encode_vectors(embeddings(spark, [(5, [0.5, 0.25], 1), (6, [0.5, 0.25], 1)]), parts=2)
    assert [(r.entry, r.error) for r in got.collect()] == [([0, 0], 0)] * 2 and books.shape == (2, 2, 1)
    got, books = encode_vectors(embeddings(spark, [(5, None, 1)]), parts=2)
    assert got.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(embeddings(spark, [(5, [0.5, 0.25, 0.5], 1)]), parts=2)


def test_codes_of_a_table(spark, odd_dir):
    got = embedding_codes(spark, odd_dir).collect()
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    expected, books = plain_codes(rows, 8, 16, 6)
    labels = {i: label for i, _, label in rows}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert {r.vec_id: (r.code, r.error) for r in got} == {
        i: ("".join(f"{e:02x}" for e in entry), error) for i, (entry, error) in expected.items()}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])
        assert r.codebooks_sha256 == digest
