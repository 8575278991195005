"""Scheduled runs: jobs that store what they produce and return the stored rows.

Each run writes to a new folder below the shared checkpoint folder, so a
repeated run never touches the tables of an earlier one. To publish to a
location of your own, pass ``output`` to the report of the same name.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from aerowatch.operators.model import FailureModel
from aerowatch.plans import failure_model, monitoring, reports
from aerowatch.session import fresh_folder


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fleet status table."""
    return monitoring.fleet_health_report(spark, data_dir,
                                          output=fresh_folder(spark, "fleet-health"))


def fleet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert table."""
    return monitoring.fleet_alerts_report(spark, data_dir,
                                          output=fresh_folder(spark, "fleet-alerts"))


def daily_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history, partitioned by day."""
    return monitoring.daily_fleet_status_report(spark, data_dir,
                                                output=fresh_folder(spark, "status-history"))


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean readings and the quarantine; returns the quarantine."""
    return reports.quarantine_invalid_readings(
        spark, data_dir, clean_output=fresh_folder(spark, "clean-readings"),
        quarantine_output=fresh_folder(spark, "quarantined-readings"))


def failure_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the failure model, store it and report its accuracy."""
    return failure_model.failure_model_training(spark, data_dir,
                                                model_output=fresh_folder(spark, "failure-model"))


@functools.lru_cache(maxsize=32)
def stored_failure_model(spark: SparkSession, data_dir: str) -> str:
    """Where this session keeps the model of all labelled snapshots; fitted on first use."""
    path = fresh_folder(spark, "failure-model")
    failure_model.fit_on_all(spark, data_dir).save(spark, path)
    return path


def failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the monitoring snapshots with the stored model."""
    return failure_model.failure_prediction(spark, data_dir,
                                            model_path=stored_failure_model(spark, data_dir))


def maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the engines that need an inspection, by their limits and the stored model."""
    model = FailureModel.load(spark, stored_failure_model(spark, data_dir))
    return failure_model.maintenance_worklist(spark, data_dir, model)


def failure_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the failure model on unseen engines; writes the scores and their summary."""
    return failure_model.failure_model_validation(
        spark, data_dir, output=fresh_folder(spark, "validation-scores"),
        shares_output=fresh_folder(spark, "validation-shares"))
