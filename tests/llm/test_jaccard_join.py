"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerowatch import session
from aerowatch.llm import components, jaccard_join
from aerowatch.llm.components import connected_components
from aerowatch.operators import joins

SPACES = " \t\n\x0b\x0c\r"


def brute_force(rows, width, threshold):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def made_up_texts(seed):
    """Generated word soup: bases, edited copies, exact copies, a passage many share, odd rows."""
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    texts = [None, "", " \n ", "One", "one", "a b", "A  b", "é è x y z", "x" * 50_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([9, 12, 25, 60, 150]))
        if rng.random() < 0.5:
            base[3:3] = passage
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice(SPACES).join(copy))
    return [(i * 7 + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width, threshold, tile", [(3, 90, 1 << 19), (5, 80, 1 << 19), (3, 90, 500)])
def test_groups_equal_brute_force(spark, monkeypatch, width, threshold, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    rows = made_up_texts(width + tile)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, size long")
    found = jaccard_join.near_duplicate_groups(docs, width, threshold).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(rows, width, threshold)


def test_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicate_groups(docs).count() == 0


@pytest.mark.parametrize("threshold", [80, 90])
def test_samples_of_linked_sets_agree(threshold):
    rng = random.Random(threshold)
    for _ in range(2000):
        a = rng.sample(range(10_000), rng.randrange(2, 60))
        b = a[rng.randrange(0, 1 + len(a) // 8):] + rng.sample(range(10_000), rng.randrange(3))
        both = len({*a} & {*b})
        if 100 * both >= threshold * len({*a, *b}):
            (la, lacking_a), (lb, lacking_b) = (jaccard_join.sample_sizes(len({*s}), threshold) for s in (a, b))
            common = len({*sorted({*a})[:la]} & {*sorted({*b})[:lb]})
            assert common >= max(la - lacking_a if len(a) <= len(b) else 1, 1)
            assert common >= min(la - lacking_a, lb - lacking_b)


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (None, 3)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


@pytest.mark.parametrize("threshold", [0, 50, 101])
def test_thresholds_that_could_lose_links_are_refused(spark, threshold):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    with pytest.raises(ValueError, match="above 50"):
        jaccard_join.near_duplicate_groups(docs, threshold=threshold)


def test_tables_beyond_the_bound_are_not_broadcast_however_small_their_files(spark, monkeypatch):
    ids = components.materialize(spark.range(50))
    joined = ids.join(joins.bounded_broadcast(ids, max_rows=10), "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()

    plans, store = [], components.materialize
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    monkeypatch.setattr(components, "materialize", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or store(df))
    found = connected_components(spark.createDataFrame([(k, k + 100) for k in range(50)], "a long, b long"))
    assert {(r["id"], r["component"]) for r in found.collect()} == {(k + 100, k) for k in range(50)}
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_python_gets_long_texts_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    with session.small_batches(spark):
        largest = docs.select(batch_bytes("text").alias("n")).agg(F.max("n"), F.count("*")).first()
    assert largest[0] <= 1.1 * session.BATCH_BYTES and largest[1] == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
