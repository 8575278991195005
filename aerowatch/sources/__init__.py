"""Typed readers for the telemetry tables and the delivered CSV files."""
