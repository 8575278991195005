"""Colour, alert and status rules on small made-up fleets."""

from __future__ import annotations

import pytest

from aerowatch.operators import health
from aerowatch.operators.thresholds import typed_limits, warning_bands
from aerowatch.sources.tables import limits_from_rows
from builders import T0, default_limits, readings, roster


def _status(df, key="engine_id"):
    return {r[key]: r["status"] for r in df.collect()}


def test_every_comparison_is_inclusive(spark):
    temps = [8.0, 8.8, 8.81, 80.99, 81.0, 90.0]
    rows = [(i, 0, f"engine_{i}", "temperature_celsius", t) for i, t in enumerate(temps, 1)]
    out = health.channel_status(readings(spark, rows), default_limits(spark), since=T0)
    got = [_status(out)[f"engine_{i}"] for i in range(1, 7)]
    assert got == ["red", "yellow", "green", "green", "yellow", "red"]


def test_last_channel_decides_only_under_parity_policy(spark):
    rows = [(1, 0, "engine_1", "rotor_speed_rpm", 0.0), (2, 0, "engine_1", "temperature_celsius", 45.0)]
    df, limits = readings(spark, rows), default_limits(spark)
    assert _status(health.fleet_health(df, limits, None, T0, policy="last")) == {"engine_1": "green"}
    assert _status(health.fleet_health(df, limits, None, T0, policy="worst")) == {"engine_1": "red"}
    alerts = health.threshold_alerts(health.channel_extremes(df, limits, since=T0)).collect()
    assert [(a["reading_type"], a["side"], a["value"]) for a in alerts] == [
        ("rotor_speed_rpm", "low", 0.0)]


def test_voltage_can_never_be_green(spark):
    bands = {r["reading_type"]: r for r in warning_bands(default_limits(spark)).collect()}
    assert bands["voltage"]["green_possible"] is False
    assert bands["thrust_newton"]["warn_low"] == 50 * 1.1 == 55.00000000000001
    rows = [(i, 0, f"engine_{i}", "voltage", v) for i, v in enumerate([300.0, 317.0, 340.0], 1)]
    out = _status(health.channel_status(readings(spark, rows), default_limits(spark), since=T0))
    assert set(out.values()) == {"yellow"}


def test_alerts_are_per_extreme_with_messages(spark):
    rows = [(i, i, "engine_7", "temperature_celsius", v) for i, v in enumerate([5.0, 6.0, 95.0, 99.0])]
    alerts = health.fleet_alerts(readings(spark, rows), default_limits(spark), since=T0).collect()
    got = sorted((a["side"], a["value"], a["threshold"], a["message"]) for a in alerts)
    assert got == [
        ("high", 99.0, 90.0, "Alert for ENGINE_7: TEMPERATURE_CELSIUS readings HIGHER than threshold: 99.0"),
        ("low", 5.0, 8.0, "Alert for ENGINE_7: TEMPERATURE_CELSIUS readings LOWER than threshold: 5.0"),
    ]


def test_missing_channels_and_rostered_engines_without_data(spark):
    rows = [(1, 0, "engine_1", "voltage", 320.0), (2, 0, "engine_1", "rotor_speed_rpm", 3000.0),
            (3, 0, "engine_1", "thrust_newton", 110.0), (4, 0, "engine_1", "temperature_celsius", None),
            (5, 0, "engine_3", "vibration_mm_s", 4.0)]
    out = health.fleet_health(readings(spark, rows), default_limits(spark),
                              roster(spark, ["engine_1", "engine_2", "engine_3"]), T0).collect()
    got = {r["engine_id"]: (r["status"], r["channels_seen"]) for r in out}
    assert got == {"engine_1": ("yellow", 3), "engine_2": ("no_data", 0), "engine_3": ("no_data", 0)}
    assert [r["engine_id"] for r in out] == ["engine_1", "engine_2", "engine_3"]


def test_nan_readings_are_ignored(spark):
    nan = float("nan")
    rows = [(1, 0, "engine_1", "temperature_celsius", 45.0), (2, 1, "engine_1", "temperature_celsius", nan),
            (3, 0, "engine_2", "temperature_celsius", 95.0), (4, 1, "engine_2", "temperature_celsius", nan)]
    limits = default_limits(spark)
    out = _status(health.channel_status(readings(spark, rows), limits, since=T0))
    assert out == {"engine_1": "green", "engine_2": "red"}
    alerts = health.threshold_alerts(health.channel_extremes(readings(spark, rows), limits, since=T0))
    assert [(a["engine_id"], a["value"]) for a in alerts.collect()] == [("engine_2", 95.0)]


def test_start_time_is_inclusive_and_names_are_exact(spark):
    rows = [(1, 0, "engine_1", "temperature_celsius", 95.0),
            (2, -1, "engine_2", "temperature_celsius", 95.0),
            (3, 5, "ENGINE_1", "temperature_celsius", 99.0),
            (4, 5, "engine_1 ", "temperature_celsius", 99.0)]
    out = health.engine_health(readings(spark, rows), default_limits(spark), "engine_1",
                               since="2024-03-08 00:00:00").collect()
    assert [(r["engine_id"], r["max_value"], r["high_alert"]) for r in out] == [("engine_1", 95.0, True)]
    with pytest.raises(ValueError):
        health.engine_health(readings(spark, rows), default_limits(spark), "engine_1",
                             since="2024-03-08T00:00")


def test_unpadded_start_time_is_accepted(spark):
    rows = [(1, 0, "engine_1", "temperature_celsius", 45.0)]
    out = health.channel_status(readings(spark, rows), default_limits(spark), since="2024-3-8 0:0:0")
    assert out.count() == 1


def test_limit_text_must_be_decimal(spark):
    bad = typed_limits(limits_from_rows(spark, [("voltage", "29O", "350", 1)]))
    with pytest.raises(Exception, match="not a decimal number"):
        bad.collect()


def test_worst_is_never_milder_than_last(spark):
    rows = [(i, i % 7, f"engine_{i % 5}", ch, v) for i, (ch, v) in enumerate(
        [("voltage", 300.0), ("rotor_speed_rpm", 500.0), ("thrust_newton", 120.0),
         ("temperature_celsius", 45.0), ("voltage", 349.0), ("temperature_celsius", 85.0)] * 5)]
    df, limits = readings(spark, rows), default_limits(spark)
    sev = {"no_data": -1, "green": 0, "yellow": 1, "red": 2}
    worst = _status(health.fleet_health(df, limits, None, T0, policy="worst"))
    last = _status(health.fleet_health(df, limits, None, T0, policy="last"))
    assert worst.keys() == last.keys()
    assert all(sev[worst[e]] >= sev[last[e]] for e in worst)


def test_aircraft_roll_up_ranks_no_data_lowest(spark):
    rows = [(1, 0, "engine_0", "temperature_celsius", 95.0)]
    fleet = roster(spark, ["engine_0", "engine_1", "engine_2", "engine_3"])
    status = health.fleet_status(readings(spark, rows), default_limits(spark), fleet, T0)
    out = {r["aircraft_id"]: r for r in health.aircraft_health(status, fleet).collect()}
    assert out["AC-0"]["status"] == "red" and out["AC-0"]["n_no_data"] == 1
    assert out["AC-1"]["status"] == "no_data" and out["AC-1"]["n_engines"] == 2


def test_limits_can_come_from_another_table(spark, data_root):
    from aerowatch.plans import monitoring
    from aerowatch.session import fresh_folder

    data_dir = str(data_root / "sf0.001")
    # Made-up limits so wide that every channel is green.
    wide = limits_from_rows(spark, [("voltage", "-1000", "100000", 1),
                                    ("rotor_speed_rpm", "-1000", "100000", 2),
                                    ("thrust_newton", "-1000", "100000", 3),
                                    ("temperature_celsius", "-1000", "100000", 4)])
    path = fresh_folder(spark, "test-limits")
    wide.write.parquet(path)
    status = monitoring.fleet_health_report(spark, data_dir, limits_path=path).collect()
    assert {r["status"] for r in status} <= {"green", "no_data"}
    assert {r["status"] for r in monitoring.fleet_health_report(spark, data_dir).collect()} != \
        {r["status"] for r in status}


def test_first_breach_takes_the_most_extreme_value_at_the_first_time(spark):
    rows = [(1, 5, "engine_1", "temperature_celsius", 5.0), (2, 5, "engine_1", "temperature_celsius", 3.0),
            (3, 9, "engine_1", "temperature_celsius", 1.0), (4, 7, "engine_1", "temperature_celsius", 95.0),
            (5, 7, "engine_1", "temperature_celsius", 99.0), (6, 8, "engine_1", "temperature_celsius", 120.0)]
    breaches = health.breaching_readings(readings(spark, rows), default_limits(spark))
    got = {r["side"]: (r["first_ts"].minute, r["first_value"], r["n_breaches"])
           for r in health.first_breach(breaches).collect()}
    assert got == {"low": (5, 3.0, 3), "high": (7, 99.0, 3)}
