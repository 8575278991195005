"""Runs of breaching and failing times, exact medians and periods, on small made-up rows."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest

from aerowatch.operators import episodes, stats
from aerowatch.plans import monitoring
from aerowatch.operators.sequences import balanced_range_chunks
from builders import T0, default_limits, labelled, readings


def test_only_a_calm_time_ends_an_episode(spark):
    # Temperature minutes apart; the pause of two days and the null value end nothing, the calm reading does.
    values = [(0, 500.0), (1, 600.0), (2, None), (2880, 550.0), (2881, 40.0), (2882, 700.0)]
    rows = [(k, minute, "engine_1", "temperature_celsius", v) for k, (minute, v) in enumerate(values)]
    found = episodes.breach_episodes(readings(spark, rows + rows[:2]), default_limits(spark)).collect()
    assert sorted((r["side"], r["start_ts"], r["end_ts"], r["n_times"], r["peak"]) for r in found) == [
        ("high", T0, T0 + timedelta(minutes=2880), 3, 600.0),
        ("high", T0 + timedelta(minutes=2882), T0 + timedelta(minutes=2882), 1, 700.0)]


def test_detection_counts_from_the_onset(spark):
    rows = [(0, 0, "engine_1", "temperature_celsius", 900.0, 0),  # a breach before the onset
            (1, 1, "engine_1", "temperature_celsius", None, 1), (2, 3, "engine_1", "temperature_celsius", 900.0, 1),
            (3, 4, "engine_1", "temperature_celsius", 50.0, 0), (4, 5, "engine_1", "temperature_celsius", 50.0, 1),
            (5, 6, "engine_1", "temperature_celsius", 900.0, None)]
    found = episodes.failure_detection_delay(labelled(spark, rows), default_limits(spark)).collect()
    assert sorted((r["failure_start"], r["failure_end"], r["delay_seconds"]) for r in found) == [
        (T0 + timedelta(minutes=1), T0 + timedelta(minutes=3), 120),
        (T0 + timedelta(minutes=5), T0 + timedelta(minutes=5), None)]


def test_only_keys_too_large_for_a_task_are_cut_into_ranges(spark, monkeypatch):
    ranged = []
    monkeypatch.setattr(stats, "balanced_range_chunks", lambda df, by: ranged.append(df.count()) or balanced_range_chunks(df, by))
    rows = [("hot", float(k % 7), k) for k in range(40)] + [("cold", float(k), k) for k in range(4)]
    found = stats.exact_medians(spark.createDataFrame(rows, "k string, v double, id long"), ("k",), "v", "median", target_rows=30)
    assert {r["k"]: r["median"] for r in found.collect()} == {"hot": 3.0, "cold": 1.5}
    assert ranged == [40]


def test_medians_are_exact_across_ranges(spark):
    rng = random.Random(0)
    values = {"hot": [float(rng.choice([1, 1, 1, rng.randrange(50)])) for _ in range(501)], "pair": [1.0, 4.0], "one": [7.0]}
    rows = [(k, v, i) for k, vs in values.items() for i, v in enumerate(vs)]
    found = stats.exact_medians(spark.createDataFrame(rows, "k string, v double, id long"), ("k",), "v", "median")
    assert {r["k"]: r["median"] for r in found.collect()} == {k: statistics.median(v) for k, v in values.items()}


def test_a_malformed_end_fails_the_job(spark):
    with pytest.raises(ValueError):
        monitoring.fleet_health_window_report(spark, "unread", end="2024-03-14")
