"""Statistics, series and data quality jobs over a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from aerowatch.functions.columns import parse_start_time
from aerowatch.operators import health, quality, series, stats, stuck, trends
from aerowatch.plans.monitoring import (
    MONITORING_START,
    load_engines,
    load_limits,
    load_readings,
    write_result,
)
from aerowatch.schemas import FEATURE_CHANNELS
from aerowatch.sources.tables import read_labelled_readings, table_path


def channel_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes and mean per engine and channel over the whole table."""
    return stats.channel_stats(load_readings(spark, data_dir))


def channel_min_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest usable reading per engine and channel."""
    return stats.channel_min(load_readings(spark, data_dir))


def channel_max_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest usable reading per engine and channel."""
    return stats.channel_max(load_readings(spark, data_dir))


def channel_avg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable reading per engine and channel."""
    return stats.channel_avg(load_readings(spark, data_dir))


def hourly_channel_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend table per engine, channel and hour."""
    return stats.hourly_channel_stats(load_readings(spark, data_dir))


def readings_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary profile of the readings table."""
    return stats.readings_profile(load_readings(spark, data_dir))


def approx_value_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 per channel, to help set limits."""
    return stats.approx_value_quantiles(load_readings(spark, data_dir))


def approx_active_engines_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of engines reporting per day."""
    return stats.approx_active_engines_daily(load_readings(spark, data_dir))


def sample_times_report(spark: SparkSession, data_dir: str,
                        start: str = MONITORING_START) -> DataFrame:
    """Distinct times each engine reported since ``start``."""
    return series.sample_times(load_readings(spark, data_dir), parse_start_time(start))


def sensor_series_report(spark: SparkSession, data_dir: str,
                         engines: Iterable[str] | None = None, start: str | None = None,
                         channels: Iterable[str] | None = None) -> DataFrame:
    """Time-ordered, numbered series per engine and channel, of all readings or the chosen ones."""
    return series.sensor_series(load_readings(spark, data_dir), engines,
                                parse_start_time(start) if start else None, channels)


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per delivery file."""
    return quality.readings_quality_report(load_readings(spark, data_dir),
                                           load_limits(spark, data_dir),
                                           load_engines(spark, data_dir))


def quarantine_invalid_readings(spark: SparkSession, data_dir: str,
                                clean_output: str | None = None,
                                quarantine_output: str | None = None) -> DataFrame:
    """Quarantine of readings no health check can use, with the reason.

    With output paths, the clean rows and the quarantine are written as two
    tables; the quarantine is returned.
    """
    clean, quarantined = quality.split_quarantine(load_readings(spark, data_dir),
                                                  load_engines(spark, data_dir))
    write_result(clean, clean_output)
    return write_result(quarantined, quarantine_output)


def engine_roster_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable data per rostered engine."""
    return quality.engine_roster_coverage(load_engines(spark, data_dir),
                                          load_readings(spark, data_dir),
                                          load_limits(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings per engine and day."""
    return quality.late_arrivals(load_readings(spark, data_dir))


def failure_label_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the labelled readings."""
    labelled = read_labelled_readings(spark, table_path(data_dir, "labelled_readings"))
    return quality.failure_label_counts(labelled)


def channel_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine, channel and day: readings, mean and slope per hour."""
    return trends.channel_trend(load_readings(spark, data_dir))


def engine_status_changes_report(spark: SparkSession, data_dir: str,
                                 margin: float = 0.1,
                                 limits_path: str | None = None) -> DataFrame:
    """Days on which an engine's daily colour changed."""
    daily = health.daily_fleet_status(load_readings(spark, data_dir),
                                      load_limits(spark, data_dir, limits_path), margin)
    return trends.status_changes(daily)


def outlier_readings_report(spark: SparkSession, data_dir: str,
                            threshold: float = 4.0) -> DataFrame:
    """Readings far from their engine and channel's own mean."""
    return trends.outlier_readings(load_readings(spark, data_dir), threshold)


def outlier_readings_robust_report(spark: SparkSession, data_dir: str,
                                   threshold: float = 4.0) -> DataFrame:
    """Readings far from their engine and channel's median."""
    return trends.outlier_readings_robust(load_readings(spark, data_dir), threshold)


def model_input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has moved since the labelled flights."""
    labelled = read_labelled_readings(spark, table_path(data_dir, "labelled_readings"))
    return trends.model_input_drift(labelled, load_readings(spark, data_dir), FEATURE_CHANNELS)


def engine_plot_data_report(spark: SparkSession, data_dir: str, engine: str = "engine_1",
                            start: str = MONITORING_START) -> DataFrame:
    """The points behind one engine's trend plots since ``start``."""
    return series.engine_plot_data(load_readings(spark, data_dir), engine, parse_start_time(start))


def engine_peer_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's mean readings against those of all engines of its type."""
    return trends.engine_peer_comparison(load_readings(spark, data_dir), load_engines(spark, data_dir))


def stuck_sensors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest stretch of one unchanging value per engine and channel."""
    return stuck.stuck_sensors(load_readings(spark, data_dir))
