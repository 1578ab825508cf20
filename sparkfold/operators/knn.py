"""Exact k-nearest-neighbour search without materialising all pairs.

Both sides are split into hash blocks: a query row lands in one query block
and is copied to every reference block, a reference row lands in one
reference block and is copied to every query block.  Each (query block,
reference block) cell is one cogroup task that scores its rows with NumPy,
leaves out groups of reference rows that are too far away to matter, and
emits only the k best candidates per query row; a final per-query top-k over
those candidates gives the exact answer.  Block counts come from the row
counts, so every task holds a bounded number of rows however large either
side grows, and no side is ever broadcast.

With ``group_cols`` the same search runs independently inside each group (for
example, a hash bucket), with block counts computed per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.joins import join_lookup
from sparkfold.operators.ranking import top_k_per_group
from sparkfold.session import cut_lineage, ship_package

# Upper bound on rows x dimensions held per side of one scoring task.
DEFAULT_CELL_BUDGET = 8_000_000
# Upper bound on rows per side, since a task's time grows with the rows of one side times those of the other.
MOST_ROWS = 80_000
# Candidate pairs, query rows and reference rows that are held at once.
PAIRS_AT_ONCE = 16_000_000
QUERIES_AT_ONCE = 4096
ROWS_AT_ONCE = 2048
# Reference rows of one group of rows that lie close together, on average.
FIRST_ROWS = 512

_CANDIDATE_SCHEMA = ("_g string, qid long, neighbor_id long, neighbor_label int, "
                     "sqdist double")


def _places_reaching(block: np.ndarray, least: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where the rows of ``block`` reach their ``least``, counted row by row.

    ``marks`` is working memory: a mark for each value, and some more to fill the last eight.
    Few values reach it, so eight marks are looked at as one number.
    """
    marks = marks[:-(-block.size // 8) * 8]
    marks[block.size:] = False
    np.greater_equal(block, least[:, None], out=marks[:block.size].reshape(block.shape))
    eights = np.flatnonzero(marks.view(np.int64))
    own, bit = np.nonzero(marks.reshape(-1, 8)[eights])
    return eights[own] * 8 + bit


def _sq_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * (x @ centres.T)


def _centres(r: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Points around which the rows of ``r - middle`` lie, one for each ``FIRST_ROWS`` of them."""
    n = max(1, len(r) // FIRST_ROWS)
    some = r[::max(1, len(r) // (32 * n))] - middle
    centres = some[::max(1, len(some) // n)][:n]
    for _ in range(3 if n > 1 else 0):
        own = _sq_distances(some, centres).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        used, first, size = np.unique(own[order], return_index=True, return_counts=True)
        centres = np.add.reduceat(some[order], first) / size[:, None]
    return centres


class _Groups:
    """Reference rows in groups that lie close together, with what rules out a whole group.

    Seen along the line between two centres, every row of a group lies beyond some point. A query
    that lies further before that point than its k-th best distance needs none of these rows.
    """

    def __init__(self, r: np.ndarray, middle: np.ndarray):
        centres = _centres(r, middle)
        own = np.concatenate([_sq_distances(r[at:at + QUERIES_AT_ONCE] - middle, centres).argmin(axis=1)
                              for at in range(0, len(r), QUERIES_AT_ONCE)])
        self.order = np.argsort(own, kind="stable")
        ends = np.cumsum(np.bincount(own, minlength=len(centres)))
        # Crowded groups are cut, so that one product stays small.
        self.parts = [(at, min(at + ROWS_AT_ONCE, end)) for start, end in zip([0, *ends], ends, strict=False)
                      for at in range(start, end, ROWS_AT_ONCE)]
        self.centres = centres[own[self.order[[start for start, _ in self.parts]]]]
        # By how much the rows of a part (column) are nearer to its centre than to another (row), at least.
        self.nearer = np.empty((len(self.parts), len(self.parts)))
        for i, (start, end) in enumerate(self.parts):
            distance = _sq_distances(r[self.order[start:end]] - middle, self.centres)
            self.nearer[:, i] = (distance - distance[:, i:i + 1]).min(axis=0)
        self.between = np.maximum(_sq_distances(self.centres, self.centres), 0)

    def least_sq_distances(self, distance: np.ndarray, rounding: float) -> np.ndarray:
        """Bounds on the squared distances to each part's rows, given those to the centres."""
        near = distance.argmin(axis=1)
        ahead = self.nearer[near] + distance - distance[np.arange(len(distance)), near][:, None] - rounding
        return np.maximum(ahead, 0) ** 2 / np.maximum(4 * (self.between[near] + rounding), 1e-300)


def _norms(x: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return np.concatenate([np.sqrt(((x[at:at + QUERIES_AT_ONCE] - middle) ** 2).sum(axis=1))
                           for at in range(0, len(x), QUERIES_AT_ONCE)])


def _near_pairs(q: np.ndarray, r: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places (in ``q``, in ``r``) among which are the ``k`` nearest rows of ``r`` for each row of ``q``.

    All pairs of a query come at once. Rows are ranked by ``q * r - |r|^2 / 2``, which grows as the
    distance falls, in single precision. The bound on its rounding errors is allowed for, so no near
    row is lost. Groups of rows that are too far away are left out.
    """
    middle = r.mean(axis=0, dtype=np.float64)
    groups = _Groups(r, middle)
    q_norm, r_norm = _norms(q, middle), _norms(r, middle)
    longest = r_norm.max()
    kind = np.float32 if 1e-12 < longest and max(longest, q_norm.max()) < 1e15 else np.float64
    slack = 2 * (r.shape[1] + 8) * np.finfo(kind).eps * longest * (q_norm + longest)
    sorted_r = np.empty((len(r), r.shape[1] + 1), kind)
    for start, end in groups.parts:
        rows = groups.order[start:end]
        sorted_r[start:end, :-1] = r[rows] - middle
        sorted_r[start:end, -1] = r_norm[rows] ** 2 / 2
    marks = np.empty(QUERIES_AT_ONCE * ROWS_AT_ONCE + 8, bool)
    rounds = [(at, min(at + QUERIES_AT_ONCE, len(q))) for at in range(0, len(q), QUERIES_AT_ONCE)]
    while rounds:
        first, last = rounds.pop()
        own = q[first:last] - middle
        norm, allowed = q_norm[first:last], slack[first:last]
        distance = _sq_distances(own, groups.centres)
        rounding = 8 * (r.shape[1] + 8) * np.finfo(np.float64).eps * (norm.max() + longest) ** 2
        bounds = groups.least_sq_distances(distance, rounding)
        own = np.hstack((own, np.full((len(own), 1), -1.0))).astype(kind)
        least = np.full(len(own), -np.inf)
        row, place, score = np.empty(0, int), np.empty(0, int), np.empty(0, kind)
        seen = np.zeros(distance.shape, bool)
        # The nearest groups come first, since their rows bound what follows.
        for n_groups in (1, 4, len(groups.parts)):
            now = ~seen & (bounds <= (norm ** 2 - 2 * (least - allowed) + rounding)[:, None])
            if n_groups < len(groups.parts):
                now &= distance <= np.partition(distance, n_groups - 1, axis=1)[:, n_groups - 1:n_groups]
            seen |= now
            found, n_pairs = [(row, place, score)], len(row)
            for part in np.flatnonzero(now.any(axis=0)):
                start, end = groups.parts[part]
                asking = np.flatnonzero(now[:, part])
                block = own[asking] @ sorted_r[start:end].T
                if n_groups == 1 and end - start >= k:
                    kth = np.partition(block, end - start - k, axis=1)[:, -k]
                    least[asking] = np.maximum(least[asking], kth)
                hits = _places_reaching(block, (least - allowed)[asking].astype(kind), marks)
                new, column = np.divmod(hits, end - start)
                found.append((asking[new], column + start, block.ravel()[hits]))
                n_pairs += len(hits)
                if n_pairs > PAIRS_AT_ONCE and len(own) > 1:
                    break
            if n_pairs > PAIRS_AT_ONCE and len(own) > 1:
                # Ties can make every pair a candidate: fewer queries at once.
                rounds += [(first, (first + last) // 2), ((first + last) // 2, last)]
                break
            row, place, score = (np.concatenate(column) for column in zip(*found, strict=True))
            order = np.lexsort((-score, row))
            row, place, score = row[order], place[order], score[order]
            at = np.searchsorted(row, np.arange(len(own) + 1))
            full = at[:-1] + k <= at[1:]
            least[full] = score[at[:-1][full] + k - 1]
            near = score >= (least - allowed).astype(kind)[row]
            row, place, score = row[near], place[near], score[near]
        else:
            yield row + first, groups.order[place]


def _nearest(q: np.ndarray, r: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All of ``_near_pairs`` in one."""
    found_q, found_r = zip(*_near_pairs(q, r, k), strict=True)
    return np.concatenate(found_q), np.concatenate(found_r)


def _score_block(k: int):
    def score(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if q.empty or r.empty:
            return pd.DataFrame({c: [] for c in
                                 ("_g", "qid", "neighbor_id", "neighbor_label", "sqdist")})
        qv, rv = np.stack(q.pop("vec").to_numpy()), np.stack(r.pop("vec").to_numpy())
        rid = r["rid"].to_numpy(dtype=np.int64)
        pairs = max(1, 4_000_000 // rv.shape[1])
        picks = []
        for row, cand in _near_pairs(qv, rv, k):
            # The candidates' distances are computed by direct subtraction, so reported
            # values and tie order do not depend on rounding.
            exact = np.empty(len(row))
            for at in range(0, len(row), pairs):
                part = slice(at, at + pairs)
                exact[part] = ((rv[cand[part]].astype(np.float64) - qv[row[part]]) ** 2).sum(axis=1)
            order = np.lexsort((rid[cand], exact, row))
            row, cand, exact = row[order], cand[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            picks.append((row[best], cand[best], exact[best]))
        row, cand, exact = (np.concatenate(column) for column in zip(*picks, strict=True))
        return pd.DataFrame({
            "_g": q["_g"].iat[0],
            "qid": q["qid"].to_numpy(dtype=np.int64)[row],
            "neighbor_id": rid[cand],
            "neighbor_label": r["rlabel"].to_numpy()[cand].astype(np.int32),
            "sqdist": exact,
        })

    return score


def _blocks(counts: DataFrame, n_col: str, rows_per_block: int) -> DataFrame:
    return counts.withColumn(
        n_col, F.greatest(F.lit(1), F.ceil(F.col(n_col) / F.lit(rows_per_block))).cast("int"))


def exact_knn(queries: DataFrame, reference: DataFrame, k: int, *,
              query_id: str = "image_id", ref_id: str = "image_id",
              vector: str = "features", ref_label: str = "label",
              dims: int | None = None, group_cols: Sequence[str] = (),
              cell_budget: int = DEFAULT_CELL_BUDGET) -> DataFrame:
    """The k nearest reference rows of every query row by Euclidean distance.

    ``vector`` holds equal-length numeric arrays on both sides.  Distance ties
    go to the lower reference id.  Returns ``(<query_id>, rank, neighbor_id,
    neighbor_label, distance)`` (plus ``group_cols`` when given).
    """
    width = dims or 784
    rows_per_block = min(MOST_ROWS, max(64, cell_budget // max(1, width)))
    gkey = (F.concat_ws("\u0001", *[F.col(c).cast("string") for c in group_cols])
            if group_cols else F.lit(""))
    q = queries.select(gkey.alias("_g"), F.col(query_id).alias("qid"),
                       F.col(vector).alias("vec"))
    r = reference.select(gkey.alias("_g"), F.col(ref_id).alias("rid"),
                         F.col(ref_label).cast("int").alias("rlabel"),
                         F.col(vector).alias("vec"))
    nq = _blocks(q.groupBy("_g").agg(F.count(F.lit(1)).alias("_tq")), "_tq", rows_per_block)
    nr = _blocks(r.groupBy("_g").agg(F.count(F.lit(1)).alias("_tr")), "_tr", rows_per_block)
    spark = queries.sparkSession
    ship_package(spark)
    cores = spark.sparkContext.defaultParallelism
    # A single search gets at least one cell per core: the extra reference
    # blocks only copy query rows, the cheaper side to copy.  Grouped
    # searches already spread over their many groups.
    min_cells = 1 if group_cols else cores
    sizes = cut_lineage(nq.join(nr, "_g").withColumn(
        "_tr", F.greatest(F.col("_tr"), F.ceil(F.lit(min_cells) / F.col("_tq")).cast("int"))))
    n = F.col("_tq") * F.col("_tr")
    n_cells, n_large = (x or 0 for x in sizes.select(F.sum(n), F.sum(F.when(n > 1, n))).first())
    # An explicit partition count keeps adaptive execution from folding the
    # CPU-heavy cells of a small input back into one task. Cells of groups that had to be
    # split get a task of their own, mostly, so that no task grows with the number of cells:
    # there are many more tasks than cells, and those without one end at once.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = int(max(1, min(n_cells, max(cores, shuffle_partitions)), 8 * n_large))
    q_cells = (join_lookup(q, sizes, "_g")
               .withColumn("_qb", F.pmod(F.xxhash64("qid"), F.col("_tq")).cast("int"))
               .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_tr") - 1)))
               .drop("_tq", "_tr"))
    r_cells = (join_lookup(r, sizes, "_g")
               .withColumn("_rb", F.pmod(F.xxhash64("rid"), F.col("_tr")).cast("int"))
               .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_tq") - 1)))
               .drop("_tq", "_tr"))
    cell = ["_g", "_qb", "_rb"]
    q_cells = q_cells.repartition(n_parts, *cell)
    r_cells = r_cells.repartition(n_parts, *cell)
    candidates = (q_cells.groupBy(*cell)
                  .cogroup(r_cells.groupBy(*cell))
                  .applyInPandas(_score_block(k), _CANDIDATE_SCHEMA))
    ranked = top_k_per_group(candidates, ["_g", "qid"],
                             [F.col("sqdist"), F.col("neighbor_id")], k)
    out = ranked.select("_g", F.col("qid").alias(query_id), "rank", "neighbor_id",
                        "neighbor_label", F.sqrt("sqdist").alias("distance"))
    if group_cols:
        keyed = queries.select(*group_cols, gkey.alias("_g")).distinct()
        out = out.join(keyed, "_g")
        return out.select(*group_cols, query_id, "rank", "neighbor_id", "neighbor_label",
                          "distance")
    return out.drop("_g")


def majority_vote(neighbors: DataFrame, query_id: str = "image_id",
                  k: int | None = None) -> DataFrame:
    """Label held by most neighbours; a vote tie goes to the label whose best
    neighbour ranks first.  ``k`` restricts the vote to ranks ``<= k``."""
    rows = neighbors if k is None else neighbors.where(F.col("rank") <= k)
    votes = (rows.groupBy(query_id, "neighbor_label")
             .agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best")))
    return (votes.groupBy(query_id)
            .agg(F.max_by("neighbor_label", F.struct(F.col("votes"), -F.col("best")))
                 .alias("prediction")))
