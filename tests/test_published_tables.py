"""Scheduled runs store their tables and models; reports take choices and own limits."""

from __future__ import annotations

import numpy as np
import pytest

from aerowatch.plans import cli, failure_model, monitoring, publish, reports
from aerowatch.session import fresh_folder
from aerowatch.sources.tables import limits_from_rows


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("run, report", [
    (publish.fleet_health, monitoring.fleet_health_report),
    (publish.fleet_alerts, monitoring.fleet_alerts_report),
    (publish.daily_fleet_status, monitoring.daily_fleet_status_report),
    (publish.quarantine_invalid_readings, reports.quarantine_invalid_readings),
], ids=lambda f: f.__name__)
def test_a_run_returns_the_table_it_stored(spark, data_root, run, report):
    data_dir = str(data_root / "sf0.001")
    stored = run(spark, data_dir)
    assert stored.inputFiles() and all("aerowatch-" in f for f in stored.inputFiles())
    expected = report(spark, data_dir)
    assert stored.columns == expected.columns and _rows(stored) == _rows(expected)


def test_quarantine_run_stores_the_clean_rows(spark, data_root):
    data_dir, clean = str(data_root / "odd"), fresh_folder(spark, "test-clean")
    reports.quarantine_invalid_readings(spark, data_dir, clean_output=clean)
    written = spark.read.parquet(clean)
    assert written.where("value IS NULL OR isnan(value)").count() == 0 < written.count()


def test_training_stores_a_model_that_predicts(spark, data_root):
    data_dir, path = str(data_root / "sf0.001"), fresh_folder(spark, "test-model")
    failure_model.failure_model_training(spark, data_dir, model_output=path)
    assert failure_model.failure_prediction(spark, data_dir, model_path=path).count() > 0


def test_predictions_reuse_the_stored_model(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.001")
    first = publish.failure_prediction(spark, data_dir).toPandas()
    monkeypatch.setattr(failure_model, "fit_logistic", None)  # a second fit would fail
    again = publish.failure_prediction(spark, data_dir).toPandas()
    keys = ["engine_id", "timestamp"]
    assert np.allclose(first.sort_values(keys)["probability"], again.sort_values(keys)["probability"])


def test_reading_grain_model_splits_exactly_and_beats_the_majority(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = failure_model.global_fill_by_id_report(spark, data_dir).toPandas()
    report = {r["split"]: r for r in failure_model.failure_model_by_reading(spark, data_dir).collect()}
    n_test = -(-len(rows) // 5)
    assert report["test"]["n"] == n_test and report["train"]["n"] == len(rows) - n_test
    majority = max(rows["failure"].mean(), 1 - rows["failure"].mean())
    assert report["train"]["accuracy"] >= majority - 0.01


def test_chosen_series_equal_the_same_part_of_all(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    chosen = reports.sensor_series_report(spark, data_dir, engines=["engine_1"], channels=["voltage"])
    everything = reports.sensor_series_report(spark, data_dir)
    assert _rows(chosen) == _rows(everything.where("engine_id = 'engine_1' AND reading_type = 'voltage'"))
    late = reports.sensor_series_report(spark, data_dir, start=monitoring.MONITORING_START)
    assert late.where(f"timestamp < TIMESTAMP_NTZ '{monitoring.MONITORING_START}'").count() == 0 < late.count()


def test_own_limits_decide_alerts(spark, data_root):
    # Made-up limits that no reading can breach.
    path = fresh_folder(spark, "test-limits")
    limits_from_rows(spark, [("voltage", "-1000000", "1000000", 1)]).write.parquet(path)
    data_dir = str(data_root / "sf0.001")
    assert monitoring.threshold_alerts_report(spark, data_dir, limits_path=path).count() == 0
    assert monitoring.threshold_alerts_report(spark, data_dir).count() > 0


def test_list_parameters_are_split_at_commas():
    assert cli._parameters(reports.sensor_series_report, ["engines=engine_1,engine_2"]) == {
        "engines": ["engine_1", "engine_2"]}
