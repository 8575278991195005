"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from aerowatch.llm import neighbours, queries


def brute_force(ids: list[int], vectors: np.ndarray, asked: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for q in asked:
        own = vectors[ids.index(q)]
        scores = [(-float((own * v).sum() / np.sqrt((own * own).sum() * (v * v).sum())), i)
                  for i, v in zip(ids, vectors) if i != q]
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def found_by(rows) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("task_rows", [1 << 14, 50])
def test_most_neighbours_are_found_in_trees(spark, monkeypatch, task_rows):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 64)
    monkeypatch.setattr(neighbours, "TASK_ROWS", task_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:1300] = vectors[0]  # many copies of one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = found_by(neighbours.nearest_neighbours(table, table.vec_id % 50 == 0).collect())
    truth = brute_force(list(range(3000)), vectors.astype(float), list(range(0, 3000, 50)), 5)
    assert set(found) == set(truth)
    met = [len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth]
    assert sum(met) >= 0.9 * 5 * len(truth)
    assert [i for i, _ in found[0]] == [1000, 1001, 1002, 1003, 1004]  # of equal ones, the smallest ids
    for q, near in found.items():
        exact = dict(brute_force(list(range(3000)), vectors.astype(float), [q], 3000)[q]) if q < 200 else {}
        assert all(abs(exact.get(i, s) - s) < 1e-12 for i, s in near)
    visited = neighbours.fit_forest(neighbours.scaled(vectors), 3000, 5).effort
    assert visited < 1.5  # of three trees' worth


def test_leaves_are_visited_nearest_first():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(4000, 8))
    forest = neighbours.fit_forest(sample, 40_000, 3)
    assert forest.depth == 5 and np.allclose(forest.held.sum(axis=1), 1)
    for query in rng.normal(size=(20, 8)):
        order = list(forest.visits(query))
        assert len(set(order)) == len(order) == 3 * 32
        assert {(t, int(leaf[0])) for t, leaf in enumerate(forest.leaves(query[None]))} == set(order[:3])


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    vectors = {0: [1.0, 0.0], 1: [2.0, 0.0], 2: [0.0, 0.0], 3: None, 4: [1.0, None], 5: [nan, 1.0], 6: [inf, 1.0],
               7: [], 8: [1e-200, 1e-200], 9: [-1e200, 0.0], 50: [0.0, 3.0], 100: [0.0, 0.0], 10: [1.0]}
    rows = [*vectors.items(), (1, [2.0, 0.0]), (None, [1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = found_by(queries.neighbour_report(spark, str(tmp_path)).collect())
    half = pytest.approx(0.5 ** 0.5)
    assert found == {0: [(1, 1.0), (8, half), (50, 0.0), (9, -1.0)], 50: [(8, half), (0, 0.0), (1, 0.0), (9, 0.0)]}
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, empty.vec_id == 0).isEmpty()
