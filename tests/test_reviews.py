"""Frozen sensors, derived limits, the worklist and validation on unseen engines, on small made-up rows."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import numpy as np

from aerowatch.operators import health, stuck, thresholds, validation
from aerowatch.operators.features import complete_snapshots
from aerowatch.schemas import FEATURE_CHANNELS
from builders import T0, labelled, readings, roster


def _longest_stretch(values: dict[int, set[float]]) -> tuple | None:
    """(value, first minute, last minute, times), found by walking over the times."""
    best = None
    for _, run in groupby(sorted(values.items()), key=lambda t: t[1] if len(t[1]) == 1 else object()):
        run = list(run)
        if len(run[0][1]) == 1 and (best is None or len(run) > best[3]):
            best = (min(run[0][1]), run[0][0], run[-1][0], len(run))
    return best


def test_stretches_cross_chunks_and_days(spark):
    rng = random.Random(3)
    rows, seen = [], {}
    for k in range(900):
        engine, minute = f"engine_{rng.randrange(3)}", rng.randrange(4000)
        value = float("nan") if rng.random() < 0.1 else float(minute // 400 % 3 if rng.random() < 0.9 else 9)
        rows.append((k, minute, engine, "voltage", value))
        if value == value:
            seen.setdefault(engine, {}).setdefault(minute, set()).add(value)
    for target_rows in (5, 40, 1_000_000):
        found = stuck.stuck_sensors(readings(spark, rows + rows[:50]), target_rows).collect()
        assert {r["engine_id"]: (r["value"], r["start_ts"], r["end_ts"], r["n_times"]) for r in found} == {
            e: (v, T0 + timedelta(minutes=a), T0 + timedelta(minutes=b), n)
            for e, (v, a, b, n) in ((e, _longest_stretch(s)) for e, s in seen.items())}


def test_a_time_with_two_values_is_no_stretch(spark):
    rows = [(0, 0, "engine_1", "voltage", 1.0), (1, 0, "engine_1", "voltage", 2.0)]
    assert stuck.stuck_sensors(readings(spark, rows)).count() == 0


def test_derived_limits_equal_a_search_over_all_values(spark):
    rng = random.Random(5)
    rows = [(k, k, "engine_1", channel, float(rng.randrange(12)) + 4 * failure * shift, failure)
            for channel, shift in (("up", 1), ("down", -1), ("same", 0))
            for k, failure in enumerate(rng.choices([0, 1], [3, 1], k=80))]
    rows += [(99, 1, "engine_1", "healthy only", 1.0, 0), (98, 1, "engine_1", "up", None, 1),
             (97, 1, "engine_1", "up", 500.0, None)]
    expected = {}
    for channel in ("up", "down", "same"):
        values = [(r[4], r[5]) for r in rows if r[3] == channel and r[4] is not None and r[5] is not None]
        failed = sum(f for _, f in values)
        for side, sign in (("low", 1), ("high", -1)):
            def gain(limit, sign=sign, values=values, failed=failed):
                caught = [f for v, f in values if sign * v <= sign * limit]
                return sum(caught) * (len(values) - failed) - (len(caught) - sum(caught)) * failed, -len(caught)
            best = max({v for v, _ in values}, key=gain)
            if gain(best)[0] > 0:
                expected[channel, side] = best
    found = thresholds.limits_from_failures(labelled(spark, rows)).collect()
    assert {(r["reading_type"], r["side"]): r["threshold"] for r in found} == expected


def test_worklist_names_the_reason(spark):
    status = spark.createDataFrame([("engine_1", "red"), ("engine_2", "red"), ("engine_3", "green"),
                                    ("engine_4", "yellow")], "engine_id string, status string")
    risk = spark.createDataFrame([("engine_1", 0.9), ("engine_3", 0.6), ("engine_4", 0.5), ("engine_9", 0.7)],
                                 "engine_id string, max_probability double")
    found = health.maintenance_worklist(status, risk, roster(spark, ["engine_1", "engine_2", "engine_3"])).collect()
    assert {r["engine_id"]: (r["aircraft_id"], r["status"], r["reason"]) for r in found} == {
        "engine_1": ("AC-0", "red", "both"), "engine_2": ("AC-0", "red", "limits"),
        "engine_3": ("AC-1", "green", "model"), "engine_9": (None, "no_data", "model")}


def _newton_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimum of half the squared weights plus the log-loss; the intercept comes first and is free."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty, w = np.diag([0.0] + [1.0] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_unseen_engines_are_scored_by_the_others(spark):
    rng = random.Random(7)
    rows = []
    for engine in range(7):
        for minute in range(12):
            failure = int(engine % 2 == 0 and minute > 6)
            rows += [(len(rows) + k, minute, f"engine_{engine}", channel, rng.gauss(10 * k + failure, 1.0), failure)
                     for k, channel in enumerate(FEATURE_CHANNELS)]
    snapshots = complete_snapshots(labelled(spark, rows))
    scored = validation.cross_validate(snapshots)
    table = scored.toPandas().merge(snapshots.drop("failure").toPandas(), on=["engine_id", "timestamp"])
    assert len(table) == 84 and table.groupby("engine_id")["fold"].nunique().max() == 1
    assert sorted(table.groupby("fold")["engine_id"].nunique()) == [1, 1, 1, 2, 2]
    for fold, held_out in table.groupby("fold"):
        others = table[table["fold"] != fold]
        x = others[list(FEATURE_CHANNELS)].to_numpy()
        w = _newton_fit((x - x.mean(0)) / x.std(0), others["failure"].to_numpy())
        z = (held_out[list(FEATURE_CHANNELS)].to_numpy() - x.mean(0)) / x.std(0)
        assert np.allclose(held_out["probability"], 1 / (1 + np.exp(-(w[0] + z @ w[1:]))), atol=1e-4)
    shares = validation.validation_shares(scored).first()
    assert shares["n_failed"] == 20 and shares["n_healthy"] == 64
    flagged = table["probability"] > 0.5
    assert abs(shares["found_share"] - flagged[table["failure"] == 1].mean()) < 1e-12


def test_folds_without_both_labels_give_no_probability(spark):
    rows = [(4 * e + k, 0, f"engine_{e}", channel, 1.0 + e, int(e == 0))
            for e in range(2) for k, channel in enumerate(FEATURE_CHANNELS)]
    scored = validation.cross_validate(complete_snapshots(labelled(spark, rows))).collect()
    assert [r["probability"] for r in scored] == [None, None]
    assert validation.cross_validate(complete_snapshots(labelled(spark, []))).count() == 0
