"""Command-line runner for the batch jobs.

    python -m aerowatch.plans.cli fleet_health --data /data/fleet --output /data/out/fleet_health
    python -m aerowatch.plans.cli engine_health --data /data/fleet --set engine=engine_7 --show 20

``--set name=value`` passes a job parameter (start time, engine, margin ...);
lists such as ``engines`` are separated by commas.
With ``--output`` the result is written as Parquet to that new location; with
``--show`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import inspect

from aerowatch.plans import failure_model, monitoring, reports, scoring
from aerowatch.session import build_session
from aerowatch.sources import csv_files

JOBS = {
    "fleet_health": monitoring.fleet_health_report,
    "fleet_health_last": monitoring.fleet_health_last_report,
    "engine_health": monitoring.engine_health_report,
    "fleet_alerts": monitoring.fleet_alerts_report,
    "alert_messages": monitoring.alert_messages_report,
    "channel_status": monitoring.channel_status_report,
    "warning_bands": monitoring.warning_bands_report,
    "limits": monitoring.limits_table,
    "daily_fleet_status": monitoring.daily_fleet_status_report,
    "flight_health": monitoring.flight_health_report,
    "aircraft_health": monitoring.aircraft_health_report,
    "status_by_engine_model": monitoring.status_by_engine_model_report,
    "fleet_status_counts": monitoring.fleet_status_counts_report,
    "breaching_readings": monitoring.breaching_readings_report,
    "first_breach": monitoring.first_breach_report,
    "channel_stats": reports.channel_stats_report,
    "hourly_channel_stats": reports.hourly_channel_stats_report,
    "readings_profile": reports.readings_profile_report,
    "sensor_series": reports.sensor_series_report,
    "readings_quality_report": reports.readings_quality_report,
    "quarantine_invalid_readings": reports.quarantine_invalid_readings,
    "engine_roster_coverage": reports.engine_roster_coverage_report,
    "late_arrivals": reports.late_arrivals_report,
    "channel_trend": reports.channel_trend_report,
    "engine_status_changes": reports.engine_status_changes_report,
    "outlier_readings": reports.outlier_readings_report,
    "breach_episodes": monitoring.breach_episodes_report,
    "failure_detection_delay": monitoring.failure_detection_delay_report,
    "fleet_health_window": monitoring.fleet_health_window_report,
    "limits_vs_failures": monitoring.limits_vs_failures_report,
    "outlier_readings_robust": reports.outlier_readings_robust_report,
    "model_input_drift": reports.model_input_drift_report,
    "engine_plot_data": reports.engine_plot_data_report,
    "csv_schema_inference": csv_files.csv_schema_inference_report,
    "csv_line_validation": csv_files.csv_line_validation_report,
    "failure_model_training": failure_model.failure_model_training,
    "failure_prediction": failure_model.failure_prediction,
    "neuron_scoring": scoring.neuron_scoring,
}


def _parameters(job, pairs: list[str]) -> dict:
    accepted = inspect.signature(job).parameters
    params = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in accepted:
            raise SystemExit(f"unknown parameter {name!r}; accepted: {', '.join(accepted)}")
        if "Iterable" in str(accepted[name].annotation):
            params[name] = value.split(",")
        else:
            params[name] = float(value) if isinstance(accepted[name].default, float) else value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a telemetry job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", help="new Parquet location for the result")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(f"aerowatch-{args.job}", master=args.master)
    job = JOBS[args.job]
    result = job(spark, args.data, **_parameters(job, args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
