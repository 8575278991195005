"""Plan shape: fleet status reads the readings once, nothing evaluates Python
per row, and filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from aerowatch.operators import health
from aerowatch.plans import failure_model, monitoring, reports, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


def test_fleet_status_scans_readings_once(spark, data_root):
    df = monitoring.fleet_health_report(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert _scans(plan, "readings") == 1
    assert "BroadcastHashJoin" in plan


def test_start_time_and_engine_reach_the_scan(spark, data_root):
    df = monitoring.engine_health_report(spark, str(data_root / "sf0.001"))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(timestamp" in p and "EqualTo(engine_id,engine_1)" in p
               for p in pushed), pushed


JOBS = [monitoring.fleet_health_report, monitoring.fleet_alerts_report,
        monitoring.alert_messages_report, reports.readings_profile_report,
        reports.sensor_series_report, reports.channel_stats_report,
        failure_model.backward_fill_report, scoring.neuron_scoring, scoring.linear_scores]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_a_channel_is_red_exactly_when_it_alerts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    readings, limits = monitoring.load_readings(spark, data_dir), monitoring.load_limits(spark, data_dir)
    red = {(r["engine_id"], r["reading_type"])
           for r in health.channel_status(readings, limits).where("status = 'red'").collect()}
    alerting = {(r["engine_id"], r["reading_type"])
                for r in health.threshold_alerts(health.channel_extremes(readings, limits)).collect()}
    assert red == alerting and red


def test_day_partitioned_readings_prune_earlier_days(spark, data_root):
    from pyspark.sql import functions as F

    from aerowatch.session import fresh_folder
    from aerowatch.sources.tables import read_readings

    data_dir = str(data_root / "sf0.001")
    flat = monitoring.load_readings(spark, data_dir)
    path = fresh_folder(spark, "test-by-day")
    flat.withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(path)
    by_day = read_readings(spark, path, day_partitions=True)
    limits = monitoring.load_limits(spark, data_dir)
    since = monitoring.MONITORING_START
    got = health.fleet_health(by_day, limits, None, since).collect()
    assert got == health.fleet_health(flat, limits, None, since).collect()
    plan = _plan(health.fleet_health(by_day, limits, None, since))
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)


@pytest.mark.parametrize("job", [reports.sensor_series_report, failure_model.backward_fill_report,
                                 reports.channel_stats_report, monitoring.fleet_alerts_report,
                                 reports.late_arrivals_report],
                         ids=lambda j: j.__name__)
def test_no_single_task_stage_over_rows(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert "SinglePartition" not in plan
