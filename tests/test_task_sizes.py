"""Jobs over readings take more tasks for more rows, so that no task grows with the table."""

from __future__ import annotations

import pytest

from aerowatch.operators import episodes, readings as rows_of, series, stuck
from aerowatch.plans import readings_table
from aerowatch.session import fresh_folder
from builders import default_limits, readings


@pytest.fixture
def dealt(monkeypatch):
    """The numbers of tasks to which a job deals its rows, at ten rows a task."""
    tasks, spread_by = [], rows_of.spread_by

    def noted(*args, **kwargs):
        df = spread_by(*args, **kwargs)
        tasks.append(df.rdd.getNumPartitions())
        return df

    monkeypatch.setattr(rows_of, "ROWS_PER_TASK", 10)
    for module in (series, stuck, episodes, readings_table):
        if hasattr(module, "spread_by"):
            monkeypatch.setattr(module, "spread_by", noted)
    return tasks


def _rows(spark):
    return readings(spark, [(k, k, "engine_1", "voltage", 900.0) for k in range(100)])


def test_sample_times(spark, dealt):
    assert series.sample_times(_rows(spark)).count() == 100
    assert dealt == [10]


def test_stuck_sensors(spark, dealt):
    assert [r["n_times"] for r in stuck.stuck_sensors(_rows(spark)).collect()] == [100]
    assert dealt[:2] == [10, 10]


def test_breach_episodes(spark, dealt):
    assert [r["n_times"] for r in episodes.breach_episodes(_rows(spark), default_limits(spark)).collect()] == [100]
    assert dealt == [10]


def test_readings_table(spark, dealt):
    table = fresh_folder(spark, "test-table")
    readings_table.add_delivery(_rows(spark), table, "first")
    assert readings_table.current_readings(spark, table).count() == 100
    assert dealt == [10]
