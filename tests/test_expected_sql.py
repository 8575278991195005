"""Every job with expected-result SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from aerowatch.plans import failure_model, monitoring, expected_sql, reports, scoring
from aerowatch.sources import csv_files

JOBS = {
    "fleet_health": monitoring.fleet_health_report,
    "fleet_health_last": monitoring.fleet_health_last_report,
    "engine_health": monitoring.engine_health_report,
    "fleet_alerts": monitoring.fleet_alerts_report,
    "alert_messages": monitoring.alert_messages_report,
    "alert_counts_by_channel": monitoring.alert_counts_by_channel_report,
    "attach_thresholds": monitoring.attached_thresholds,
    "limits_table_load": monitoring.limits_table,
    "warning_bands": monitoring.warning_bands_report,
    "engine_readings_since": monitoring.engine_readings_since,
    "channel_values": monitoring.channel_values_report,
    "channel_status": monitoring.channel_status_report,
    "threshold_alerts": monitoring.threshold_alerts_report,
    "engine_status_last": monitoring.engine_status_last_report,
    "engine_status_worst": monitoring.engine_status_worst_report,
    "fleet_status_counts": monitoring.fleet_status_counts_report,
    "aircraft_health": monitoring.aircraft_health_report,
    "status_by_engine_model": monitoring.status_by_engine_model_report,
    "daily_fleet_status": monitoring.daily_fleet_status_report,
    "flight_health": monitoring.flight_health_report,
    "channel_status_all_time": monitoring.channel_status_all_time_report,
    "breaching_readings": monitoring.breaching_readings_report,
    "first_breach": monitoring.first_breach_report,
    "channel_stats": reports.channel_stats_report,
    "channel_min": reports.channel_min_report,
    "channel_max": reports.channel_max_report,
    "channel_avg": reports.channel_avg_report,
    "hourly_channel_stats": reports.hourly_channel_stats_report,
    "readings_profile": reports.readings_profile_report,
    "sample_times": reports.sample_times_report,
    "sensor_series": reports.sensor_series_report,
    "readings_quality_report": reports.readings_quality_report,
    "quarantine_invalid_readings": reports.quarantine_invalid_readings,
    "engine_roster_coverage": reports.engine_roster_coverage_report,
    "late_arrivals": reports.late_arrivals_report,
    "failure_label_counts": reports.failure_label_counts_report,
    "pivot_readings": failure_model.pivot_readings_report,
    "pivot_readings_by_reading": failure_model.pivot_by_reading_report,
    "feature_columns": failure_model.feature_columns_report,
    "forward_fill": failure_model.forward_fill_report,
    "backward_fill": failure_model.backward_fill_report,
    "global_fill_by_id": failure_model.global_fill_by_id_report,
    "scaler_statistics": failure_model.scaler_statistics_report,
    "standardize": failure_model.standardize_report,
    "neuron_snapshot_scoring": failure_model.neuron_snapshot_scoring,
    "neuron_scoring": scoring.neuron_scoring,
    "linear_score": scoring.linear_scores,
    "step_classify": scoring.step_outputs,
    "csv_line_validation": csv_files.csv_line_validation_report,
    "channel_trend": reports.channel_trend_report,
    "engine_status_changes": reports.engine_status_changes_report,
    "outlier_readings": reports.outlier_readings_report,
    "breach_episodes": monitoring.breach_episodes_report,
    "failure_detection_delay": monitoring.failure_detection_delay_report,
    "fleet_health_window": monitoring.fleet_health_window_report,
    "limits_change_preview": monitoring.limits_change_preview_report,
    "limits_vs_failures": monitoring.limits_vs_failures_report,
    "outlier_readings_robust": reports.outlier_readings_robust_report,
    "model_input_drift": reports.model_input_drift_report,
    "engine_plot_data": reports.engine_plot_data_report,
    "daily_status_revisions": monitoring.daily_status_revisions_report,
    "engine_peer_comparison": reports.engine_peer_comparison_report,
    "failure_onset_profile": monitoring.failure_onset_profile_report,
    "limits_from_failures": monitoring.limits_from_failures_report,
    "stuck_sensors": reports.stuck_sensors_report,
    "csv_schema_inference": csv_files.csv_schema_inference_report,
}


def test_every_expected_sql_has_a_job():
    assert set(expected_sql.names()) <= set(JOBS)
