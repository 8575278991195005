"""Pivot, fills, split, scaling, logistic fit and the neuron, checked against
brute-force versions computed in plain Python on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerowatch.functions.neuron import linear_score, step_classify
from aerowatch.operators import features
from aerowatch.operators.model import fit_logistic, predict
from aerowatch.operators.scaling import fit_scaler, standardize
from aerowatch.operators.sequences import (
    balanced_day_chunks,
    day_chunk,
    fill_nulls,
    id_block_chunk,
    number_rows,
)
from aerowatch.operators.split import split_rows, holdout_size
from builders import labelled

CH = ("voltage", "rotor_speed_rpm", "thrust_newton", "temperature_celsius")


def test_pivot_averages_duplicates_and_drops_unlabelled(spark):
    rows = [(1, 0, "engine_1", "voltage", 10.0, 0), (2, 0, "engine_1", "voltage", 20.0, 1),
            (3, 0, "engine_1", "thrust_newton", float("nan"), 0),
            (4, 1, "engine_2", "voltage", 5.0, None), (5, 1, "engine_2", "vibration_mm_s", 1.0, 0)]
    snap = features.pivot_snapshots(labelled(spark, rows)).collect()
    assert [(r["engine_id"], r["voltage"], r["thrust_newton"], r["failure"]) for r in snap] == [
        ("engine_1", 15.0, None, 1)]
    by_reading = features.pivot_by_reading(labelled(spark, rows)).orderBy("id").collect()
    assert [(r["id"], r["voltage"]) for r in by_reading] == [(1, 10.0), (2, 20.0)]


def test_fills_stay_within_engine_but_parity_fill_crosses(spark):
    rows = [(1, 0, "A", "voltage", 7.0, 0), (2, 1, "B", "thrust_newton", 1.0, 0),
            (3, 2, "B", "voltage", 9.0, 0)]
    snaps = features.pivot_snapshots(labelled(spark, rows))
    filled = {(r["engine_id"], r["timestamp"].minute): r["voltage"]
              for r in features.fill_snapshots(snaps).collect()}
    assert filled == {("A", 0): 7.0, ("B", 1): 9.0, ("B", 2): 9.0}
    parity = {r["id"]: r["voltage"]
              for r in features.fill_by_id(features.pivot_by_reading(labelled(spark, rows))).collect()}
    assert parity == {1: 7.0, 2: 7.0, 3: 9.0}


def _brute_fill(rows, forward=True):
    out, last = {}, {}
    for key, order, value in sorted(rows, key=lambda r: (r[0], r[1]), reverse=not forward):
        if value is not None:
            last[key] = value
        out[(key, order)] = value if value is not None else last.get(key)
    return out


def _brute(rows, direction):
    if direction == "both":
        once = _brute_fill(rows, forward=True)
        return _brute_fill([(k, o, once[(k, o)]) for k, o, _ in rows], forward=False)
    return _brute_fill(rows, forward=direction == "forward")


@pytest.mark.parametrize("direction", ["forward", "backward", "both"])
def test_chunked_fill_equals_brute_force(spark, direction):
    rng = random.Random(7)
    rows = [(f"k{rng.randrange(4)}", i, rng.choice([None, None, None, float(i)])) for i in range(400)]
    rows += [("lead", i, None if i < 390 else 1.0) for i in range(380, 395)]
    df = spark.createDataFrame(rows, "k STRING, o BIGINT, v DOUBLE").repartition(5)
    out = fill_nulls(df, ["v"], ["k"], ["o"], id_block_chunk("o", 16), direction)
    got = {(r["k"], r["o"]): r["v"] for r in out.collect()}
    assert got == _brute(rows, direction)
    # Filling twice equals filling once.
    again = fill_nulls(out, ["v"], ["k"], ["o"], id_block_chunk("o", 16), direction)
    assert {(r["k"], r["o"]): r["v"] for r in again.collect()} == got


def test_chunked_numbering_equals_row_number(spark):
    rng = random.Random(3)
    rows = [(f"e{rng.randrange(3)}", rng.randrange(10_000_000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "e STRING, t BIGINT, id BIGINT").withColumn(
        "ts", F.timestamp_seconds("t").cast("timestamp_ntz"))
    out = number_rows(df, ["e"], ["ts", "id"], day_chunk("ts"), "n").collect()
    expected = {}
    for e in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == e), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i for i, r in enumerate(ordered, 1)})
    assert {r["id"]: r["n"] for r in out} == expected


def test_split_is_exact_and_ignores_partitioning(spark):
    df = spark.range(396).withColumn("engine_id", F.concat(F.lit("e"), (F.col("id") % 7).cast("string")))
    one = split_rows(df.coalesce(1), ["id"], 0.2, 42)
    seven = split_rows(df.repartition(7), ["id"], 0.2, 42)
    test_one = {r["id"] for r in one.where("split = 'test'").collect()}
    test_seven = {r["id"] for r in seven.where("split = 'test'").collect()}
    assert len(test_one) == holdout_size(396, 0.2) == 80
    assert test_one == test_seven
    assert one.count() == 396
    other_seed = {r["id"] for r in split_rows(df, ["id"], 0.2, 43).where("split = 'test'").collect()}
    assert other_seed != test_one


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    stats = fit_scaler(df, ["a", "b"])
    got = [(round(r["a"], 6), r["b"]) for r in standardize(df, stats).orderBy("a").collect()]
    assert got == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]


def _newton(x, y, c=1.0, iters=50):
    n, d = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(d + 1)
    penalty = np.diag([0.0] + [1.0] * d)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = penalty @ w + c * xb.T @ (p - y)
        hess = penalty + c * (xb.T * (p * (1 - p))) @ xb
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_fit_matches_newton_solution(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    y = (x @ np.array([1.5, -2.0, 0.5, 0.0]) + rng.normal(size=300) > 0.3).astype(int)
    rows = [tuple(float(v) for v in xi) + (int(yi),) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "voltage DOUBLE, rotor_speed_rpm DOUBLE, thrust_newton DOUBLE, "
                                     "temperature_celsius DOUBLE, failure INT")
    model = fit_logistic(df)
    expected = _newton(x, y)
    got = np.array([model.intercept, *model.coefficients])
    assert np.allclose(got, expected, rtol=1e-3, atol=1e-4), (got, expected)
    pred = predict(df, model).collect()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in pred)


def test_logistic_fit_rejects_one_class(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 0)] * 3, ", ".join(f"{c} DOUBLE" for c in CH) + ", failure INT")
    with pytest.raises(ValueError, match="one class"):
        fit_logistic(df)


def test_neuron_score_and_step(spark):
    rows = [([320.0, 3100.0, 111.8, 43.2],), ([320.0, 500.0, 70.0, 95.0],), ([1.0, 2.0, 3.0],),
            ([],), (None,), ([1.0, None, 1.0, 1.0],), ([float("nan"), 1.0, 1.0, 1.0],),
            ([0.05, 0.0, 0.0, 0.0],)]
    df = spark.createDataFrame(rows, "inputs ARRAY<DOUBLE>")
    w = F.array(*[F.lit(v) for v in (2.0, -0.5, -0.5, 1.0)])
    out = df.select(linear_score(F.col("inputs"), w, F.lit(0.1)).alias("s")) \
            .select("s", step_classify(F.col("s")).alias("h")).collect()
    scores = [r["s"] for r in out]
    assert scores[0] == pytest.approx(-922.6) and out[0]["h"] == 0
    assert scores[1] == pytest.approx(450.1) and out[1]["h"] == 1
    assert scores[2:6] == [None, None, None, None] and [r["h"] for r in out[2:6]] == [None] * 4
    assert math.isnan(scores[6]) and out[6]["h"] == 0
    # 2 * 0.05 + 0.1 rounds to exactly 0.2; a score of exactly 0 steps to 0.
    zero = df.limit(1).select(step_classify(F.lit(0.0)).alias("h"), step_classify(F.lit(-0.0)).alias("m"))
    assert zero.first()["h"] == 0 and zero.first()["m"] == 0


@pytest.mark.parametrize("direction", ["forward", "backward", "both"])
def test_fill_in_sliced_days_equals_brute_force(spark, direction):
    rng = random.Random(11)
    rows = [(f"k{rng.randrange(2)}", rng.randrange(3 * 86400), rng.choice([None, None, float(i)]))
            for i in range(300)]
    rows = list({(k, o): (k, o, v) for k, o, v in rows}.values())
    df = (spark.createDataFrame(rows, "k STRING, o BIGINT, v DOUBLE")
          .withColumn("ts", F.timestamp_seconds("o").cast("timestamp_ntz")))
    chunked = balanced_day_chunks(df, ["k"], "ts", target_rows=7)
    assert chunked.select("k", "_chunk").distinct().count() > 12
    out = fill_nulls(chunked, ["v"], ["k"], ["ts"], None, direction)
    assert {(r["k"], r["o"]): r["v"] for r in out.collect()} == _brute(rows, direction)
    numbered = number_rows(chunked, ["k"], ["ts"], None, "n").collect()
    expected = {}
    for key in {r[0] for r in rows}:
        expected.update({(key, o): i for i, (_, o, _) in
                         enumerate(sorted(r for r in rows if r[0] == key), 1)})
    assert {(r["k"], r["o"]): r["n"] for r in numbered} == expected


def test_an_outlying_id_does_not_crowd_the_others_into_one_chunk(spark):
    from aerowatch.operators.sequences import balanced_range_chunks

    # Made-up ids: a hundred close together and one very far away.
    ids = [*range(100), 10**15]
    rows = spark.createDataFrame([(i, float(i) if i % 10 == 0 else None) for i in ids], "id long, v double")
    chunked = balanced_range_chunks(rows, ("id",), target_rows=20)
    sizes = [r["count"] for r in chunked.groupBy("_chunk").count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 50
    filled = fill_nulls(chunked, ["v"], [], ["id"], None, "both", checkpoint_input=False)
    assert {r["id"]: r["v"] for r in filled.collect()} == {i: float(min(i, 10**15) // 10 * 10) for i in ids}
