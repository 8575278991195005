"""Find the nearest vectors by cosine with a forest of random-projection trees.

Every tree halves the vectors again and again at the median of their projections
on random directions. A query goes through all trees at once: one priority queue
holds the nodes still to visit, nearest first, whichever tree they belong to, and
is worked off until the leaves visited hold enough vectors. What those leaves
hold is compared with the query exactly.

The trees are fitted on a bounded sample, as is the share of vectors to visit: it
is the one at which the sample's own neighbours are found. All vectors are
indexed. A leaf is compared with its queries in tasks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 3
# Vectors that trees and effort are fitted on, and those of them whose neighbours are looked up for it.
SAMPLE_ROWS = 1 << 15
TRIAL_QUERIES = 200
# Share of the sample's neighbours that the search must find.
RECALL = 0.96
# Vectors in a leaf, while the sample still has LEAF_SAMPLE for each.
LEAF_ROWS = 1 << 10
LEAF_SAMPLE = 16
# Vectors, and queries, of a leaf that one task compares.
TASK_ROWS = 1 << 14
# Similarities computed at once.
BATCH_PAIRS = 1 << 22

FOUND_SQL = "query_id bigint, vec_id bigint, score double"
DEALT_SQL = "tree int, leaf int, left int, right int, query boolean, vec_id bigint, vector binary"


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, each times a power of two, so that no square overflows or vanishes."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])


@dataclass
class Forest:
    directions: np.ndarray  # trees by dimensions by levels
    medians: np.ndarray  # trees by inner nodes, level by level
    held: np.ndarray  # trees by leaves: the share of the sample in each
    effort: float = 1.0  # share of the vectors to visit, trees counted apart

    @property
    def depth(self) -> int:
        return self.directions.shape[2]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        unit = vectors / norms(vectors)[:, None]
        found = np.zeros((len(self.directions), len(vectors)), np.int64)
        for leaf, directions, medians in zip(found, self.directions, self.medians):
            projected = unit @ directions
            for level in range(self.depth):
                leaf[:] = 2 * leaf + (projected[:, level] > medians[2 ** level - 1 + leaf])
        return found

    def visits(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Tree and leaf of all leaves, in the order in which a query visits them."""
        projected = (vector / np.sqrt(vector @ vector)) @ self.directions
        inner = self.medians.shape[1]
        queue = [(0.0, tree, 0) for tree in range(len(self.directions))]
        while queue:
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                yield tree, node - inner
                continue
            margin = projected[tree, (node + 1).bit_length() - 1] - self.medians[tree, node]
            near = 2 * node + (2 if margin > 0 else 1)
            heapq.heappush(queue, (far, tree, near))
            heapq.heappush(queue, (far + margin * margin, tree, 4 * node + 3 - near))

    def search(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """The leaves that a query visits."""
        seen = 0.0
        for tree, leaf in self.visits(vector):
            yield tree, leaf
            seen += self.held[tree, leaf]
            if seen >= self.effort:
                return


def fit_forest(sample: np.ndarray, rows: int, k: int, seed: int = 0) -> Forest:
    """Trees over ``sample`` (vectors other than zero) for an index of ``rows``, searched for ``k`` neighbours."""
    rng = np.random.default_rng(seed)
    n, dimensions = sample.shape
    depth = max(0, min(dimensions, int(np.log2(max(1, rows / LEAF_ROWS))), int(np.log2(max(1, n / LEAF_SAMPLE)))))
    directions = np.stack([np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0][:, :depth] for _ in range(TREES)])
    medians = np.zeros((TREES, 2 ** depth - 1))
    unit = sample / norms(sample)[:, None]
    for tree in range(TREES):
        projected, node = unit @ directions[tree], np.zeros(n, np.int64)
        for level in range(depth):
            order = np.lexsort((projected[:, level], node))
            starts = np.searchsorted(node[order], np.arange(2 ** level + 1))
            middle = np.minimum((starts[:-1] + starts[1:]) // 2, n - 1)
            medians[tree, 2 ** level - 1:2 ** (level + 1) - 1] = projected[order[middle], level]
            node = 2 * node + (projected[:, level] > medians[tree, 2 ** level - 1 + node])
    forest = Forest(directions, medians, np.ones((TREES, 2 ** depth)))
    leaves = forest.leaves(sample)
    forest.held = np.stack([np.bincount(leaf, minlength=2 ** depth) / n for leaf in leaves])
    forest.effort = _effort(forest, sample, unit, leaves, k) if depth else TREES
    return forest


def _effort(forest: Forest, sample: np.ndarray, unit: np.ndarray, leaves: np.ndarray, k: int) -> float:
    """The share of the sample to visit until ``RECALL`` of its own neighbours are met."""
    needed = []
    for query in range(0, len(sample), -(-len(sample) // TRIAL_QUERIES)):
        near = unit @ unit[query]
        near[query] = -np.inf
        wanted = np.argpartition(-near, k)[:k] if k < len(near) else np.arange(len(near))
        seen, met = 0.0, np.full((len(forest.held), forest.held.shape[1]), np.inf)
        for tree, leaf in forest.visits(sample[query]):
            seen += forest.held[tree, leaf]
            met[tree, leaf] = seen
        needed += np.take_along_axis(met, leaves[:, wanted], 1).min(axis=0).tolist()
    return float(np.quantile(needed, RECALL))


def best(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the ``k`` nearest vectors, ties to the smaller id.

    Every cosine is summed in the same order, so equal vectors have equal ones.
    """
    scores = (vectors * query).sum(axis=1) / (norms(vectors) * np.sqrt((query * query).sum()))
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _compare(k: int, kind: str):
    def compare(table: pa.Table) -> pa.Table:
        asked = table["query"].to_numpy()
        ids = table["vec_id"].to_numpy()
        vectors = scaled(np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(len(ids), -1))
        queries, query_ids = vectors[asked], ids[asked]
        ids, first = np.unique(ids[~asked], return_index=True)
        vectors = vectors[~asked][first]
        found = []
        unit = vectors / norms(vectors)[:, None] if len(ids) else vectors
        step = max(1, BATCH_PAIRS // max(1, len(ids)))
        for at in range(0, len(queries) if len(ids) else 0, step):
            some = queries[at:at + step]
            near = (some / norms(some)[:, None]) @ unit.T
            near[query_ids[at:at + step, None] == ids] = -np.inf
            least = np.partition(near, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(some), -2.0)
            # The product rounds by place, so all within its error are compared again.
            for query, query_id, row, edge in zip(some, query_ids[at:at + step], near, least):
                close = np.flatnonzero((row >= edge - 1e-9) & (row > -np.inf))
                chosen, scores = best(query, vectors[close], ids[close], k)
                found.append((np.full(len(chosen), query_id), chosen, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return compare


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _dealt(forest: Forest, kind: str, tasks: dict[tuple[int, int], tuple[int, int]] | None):
    """Send every vector to its leaves, and every query to those it visits.

    A leaf with many vectors or queries is cut into parts of either, and all
    parts of the one meet all parts of the other. Without ``tasks``, only the
    places are told.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            ids, asked = batch.column("vec_id").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
            places = [(tree, leaf, row, False) for tree, found in enumerate(forest.leaves(scaled(vectors)))
                      for row, leaf in enumerate(found.tolist())]
            places += [(tree, leaf, row, True) for row in np.flatnonzero(asked).tolist()
                       for tree, leaf in forest.search(scaled(vectors[row:row + 1])[0])]
            if tasks is None:
                kinds, n = np.unique(np.array([(t, x, q) for t, x, _, q in places]).reshape(-1, 3), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*kinds.T, n)], ["tree", "leaf", "query", "n"])
                continue
            rows = []
            for tree, leaf, row, query in places:
                left, right = tasks[tree, leaf]
                own = int(ids[row]) * 0x9E3779B1 >> 8  # spreads ids that have a step in common
                rows += ([(tree, leaf, k, own % right, True, row) for k in range(left)] if query else
                         [(tree, leaf, own % left, k, False, row) for k in range(right)])
            data = [v.tobytes() for v in np.ascontiguousarray(vectors, kind)]
            for at in range(0, len(rows), 10_000):
                *parts, row = zip(*rows[at:at + 10_000])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(p, pa.int32()) for p in parts[:4]), pa.array(parts[4]), pa.array(ids[list(row)]),
                     pa.array([data[r] for r in row], pa.binary())],
                    ["tree", "leaf", "left", "right", "query", "vec_id", "vector"])
    return deal


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest vectors found for each query.

    ``vectors`` needs ``vec_id`` and the column ``vector``, an array of floats or
    doubles; ``queries`` tells which of its rows are queries. A query is no
    neighbour of its own. ``score`` is the cosine in double precision, and equal
    ones are ranked by ``vec_id``. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do those without an id or of another
    length than the longest. Rows that repeat an id count once.
    """
    inf = F.lit(float("inf"))
    vectors = (vectors.select("vec_id", F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
               .where("vec_id is not null")
               .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf)))
               .where(F.exists("vector", lambda x: x != 0)))
    rows, length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    vectors = vectors.where(F.size("vector") == (length or 0))
    kind = "<f4" if vectors.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"
    share = min(1.0, SAMPLE_ROWS / max(1, rows))
    sample = (vectors.where(F.xxhash64("vec_id") / 2.0 ** 64 + 0.5 <= share).limit(SAMPLE_ROWS)
              .select("vec_id", "vector").toArrow().combine_chunks().sort_by("vec_id"))
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = fit_forest(scaled(_matrix(sample["vector"].combine_chunks())), rows, k)

    counts = (vectors.mapInArrow(_dealt(forest, kind, None), "tree bigint, leaf bigint, query bigint, n bigint")
              .groupBy("tree", "leaf").agg(*[F.sum(F.when(F.col("query") == q, F.col("n")).otherwise(0)) for q in (0, 1)]))
    tasks = {(tree, leaf): (1 + held // TASK_ROWS, 1 + asked // TASK_ROWS) for tree, leaf, held, asked in counts.collect()}
    found = (vectors.mapInArrow(_dealt(forest, kind, tasks), DEALT_SQL).groupBy("tree", "leaf", "left", "right")
             .applyInArrow(_compare(k, kind), FOUND_SQL))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
