"""Exact kNN, votes and metrics against brute force on small hand-built inputs."""

import numpy as np
import pandas as pd

from sparkfold.operators import knn
from sparkfold.operators.knn import exact_knn, majority_vote


def frame(spark, rows):
    return spark.createDataFrame(rows, "image_id long, label int, features array<double>")


def test_vote_ties_follow_the_nearest_member(spark):
    train = frame(spark, [(0, 7, [1.0, 0.0]), (1, 3, [0.0, 2.0]), (2, 3, [3.0, 0.0]),
                          (3, 7, [0.0, 4.0])])
    cases = [([0.0, 0.0], 1, 7), ([0.0, 0.0], 3, 3), ([0.0, 0.0], 4, 7), ([2.0, 0.0], 1, 7)]
    for i, (vec, k, expected) in enumerate(cases):
        test = frame(spark, [(100 + i, 0, vec)])
        neighbors = exact_knn(test, train, k, dims=2)
        got = majority_vote(neighbors).collect()[0].prediction
        assert got == expected, (vec, k)
    near = exact_knn(frame(spark, [(200, 0, [2.0, 0.0])]), train, 2, dims=2).orderBy("rank")
    assert [r.neighbor_id for r in near.collect()] == [0, 2]


def test_blocked_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    train_x = rng.integers(0, 4, size=(300, 6)).astype(float)   # many exact ties
    test_x = rng.integers(0, 4, size=(40, 6)).astype(float)
    train = frame(spark, [(i, int(i % 10), train_x[i].tolist()) for i in range(300)])
    test = frame(spark, [(1000 + i, 0, test_x[i].tolist()) for i in range(40)])
    k = 7
    # A tiny cell budget forces many query and reference blocks.
    got = exact_knn(test, train, k, dims=6, cell_budget=64 * 6).collect()
    found = {}
    for r in got:
        found.setdefault(r.image_id, []).append((r.rank, r.neighbor_id, r.distance))
    for i in range(40):
        d = np.sqrt(((train_x - test_x[i]) ** 2).sum(axis=1))
        order = sorted(range(300), key=lambda j: (d[j], j))[:k]
        rows = sorted(found[1000 + i])
        assert [n for _, n, _ in rows] == order
        assert np.allclose([x for _, _, x in rows], d[order])


def test_tasks_of_short_vectors_compare_a_bounded_number_of_pairs(spark, monkeypatch):
    def sizes(_):
        return lambda q, r: pd.DataFrame({"_g": "", "qid": range(len(q)), "neighbor_id": range(len(q)),
                                          "neighbor_label": 0, "sqdist": float(len(q) * len(r)) ** 2})

    rows = spark.range(400).selectExpr("id image_id", "0 label", "array(double(id)) features")
    monkeypatch.setattr(knn, "MOST_ROWS", 50)
    exact = exact_knn(rows, rows, 2, dims=1).where("rank = 2 and distance = 1").count()
    monkeypatch.setattr(knn, "_score_block", sizes)
    assert exact == 400 and exact_knn(rows, rows, 9, dims=1).agg({"distance": "max"}).first()[0] < 100 * 100


def test_candidates_hold_every_nearest_row_and_few_others(monkeypatch):
    """Far from the origin single precision alone would mix up near rows."""
    monkeypatch.setattr(knn, "ROWS_AT_ONCE", 64)
    monkeypatch.setattr(knn, "FIRST_ROWS", 32)
    rng = np.random.default_rng(4)
    for spread, offset in ((1, 0), (3, 1e6), (1000, 1e6)):
        q, r = (rng.integers(0, spread + 1, (n, 5)) + offset for n in (30, 700))
        pairs = set(zip(*knn._nearest(q, r, 10), strict=True))
        distance = ((q[:, None] - r[None]) ** 2).sum(axis=2)
        nearest = distance <= np.sort(distance, axis=1)[:, 9:10]
        assert pairs >= set(zip(*np.nonzero(nearest), strict=True))
        assert len(pairs) <= 1.1 * nearest.sum()


def test_rows_far_from_a_query_are_not_compared(monkeypatch):
    """Rows in distinct clusters: most groups are ruled out by their centres, and no near row is lost."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(20, 8)) * 50
    q, r = (middles[rng.integers(0, 20, n)] + rng.normal(size=(n, 8)) for n in (200, 20_000))
    compared, reaching = [], knn._places_reaching

    def counted(block, least, marks):
        compared.append(block.size)
        return reaching(block, least, marks)

    monkeypatch.setattr(knn, "_places_reaching", counted)
    pairs = set(zip(*knn._nearest(q, r, 10), strict=True))
    distance = ((q[:, None] - r[None]) ** 2).sum(axis=2)
    assert pairs >= {(i, j) for i, near in enumerate(np.argsort(distance, axis=1)[:, :10]) for j in near}
    assert sum(compared) < 0.3 * distance.size


def test_ties_are_held_for_few_queries_at_once(monkeypatch):
    monkeypatch.setattr(knn, "PAIRS_AT_ONCE", 20_000)
    rows = np.zeros((3000, 4))
    sizes = [(len(set(own)), len(own)) for own, _ in knn._near_pairs(rows[:50], rows, 10)]
    assert sum(n for n, _ in sizes) == 50 and max(n for _, n in sizes) <= 20_000
