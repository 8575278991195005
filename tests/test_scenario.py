"""A generated flight: 10 engines x 11 minutes x 4 channels, one engine
failing. All readings are made up for the test; the expected results are
derived by hand from the colour rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from aerowatch import schemas
from aerowatch.operators import features, health
from builders import default_limits

START = datetime(2024, 2, 9, 8, 0, 0)
CHANNELS = ("voltage", "rotor_speed_rpm", "thrust_newton", "temperature_celsius")


def _value(engine: int, minute: int, channel: str) -> float:
    if engine == 3:
        return {"voltage": 320.0 + minute % 6,
                "rotor_speed_rpm": 3850.0 - 385.0 * minute,
                "thrust_newton": 114.5 - 10.35 * minute if minute < 10 else 11.0,
                "temperature_celsius": 46.2 + 5.8 * minute if minute < 10 else 105.0}[channel]
    return {"voltage": 316.0 + (minute + engine) % 13,
            "rotor_speed_rpm": 2630.0 + 137.0 * ((minute * engine) % 11),
            "thrust_newton": 110.1 + ((minute + 2 * engine) % 10) * 0.9,
            "temperature_celsius": 43.2 + ((minute + engine) % 5) * 0.9}[channel]


def _rows():
    for engine in range(1, 11):
        for minute in range(11):
            for order, channel in enumerate(CHANNELS, 1):
                rid = 40 * minute + 4 * (engine - 1) + order
                label = None if engine == 10 else int(engine == 3 and minute >= 2)
                yield (rid, START + timedelta(minutes=minute), f"engine_{engine}", channel,
                       _value(engine, minute, channel), label)


@pytest.fixture(scope="module")
def flight(spark):
    labelled = spark.createDataFrame(list(_rows()), schemas.LABELLED_READINGS)
    readings = labelled.drop("failure").withColumns({
        "source_file": labelled["engine_id"], "received_at": labelled["timestamp"]})
    return readings, labelled


def test_three_alerts_and_colour_counts(spark, flight):
    readings, _ = flight
    limits = default_limits(spark)
    alerts = health.fleet_alerts(readings, limits, since=START).collect()
    assert sorted((a["engine_id"], a["reading_type"], a["side"], a["value"]) for a in alerts) == [
        ("engine_3", "rotor_speed_rpm", "low", 0.0),
        ("engine_3", "temperature_celsius", "high", 105.0),
        ("engine_3", "thrust_newton", "low", 11.0),
    ]
    colours = [r["status"] for r in health.channel_status(readings, limits, since=START).collect()]
    assert (colours.count("red"), colours.count("yellow"), colours.count("green")) == (3, 10, 27)
    last = {r["engine_id"]: r["status"]
            for r in health.fleet_health(readings, limits, None, START, policy="last").collect()}
    worst = {r["engine_id"]: r["status"]
             for r in health.fleet_health(readings, limits, None, START, policy="worst").collect()}
    assert last["engine_3"] == worst["engine_3"] == "red"
    assert {e: s for e, s in last.items() if e != "engine_3"} == \
        {f"engine_{i}": "green" for i in range(1, 11) if i != 3}
    assert {e: s for e, s in worst.items() if e != "engine_3"} == \
        {f"engine_{i}": "yellow" for i in range(1, 11) if i != 3}


def test_pivot_sizes_at_both_grains(flight):
    _, labelled = flight
    by_reading = features.pivot_by_reading(labelled)
    assert by_reading.count() == 396 and by_reading.where("failure = 1").count() == 36
    snapshots = features.pivot_snapshots(labelled)
    assert snapshots.count() == 99 and snapshots.where("failure = 1").count() == 9
