"""Monitoring jobs over a data folder: fleet status, alerts and reports.

Each job takes the session and the folder holding the telemetry tables
(``readings``, ``limits``, ``engines`` ...), plus its parameters, and returns
the result DataFrame. Passing ``output`` also writes the result as Parquet to
that new location, which is how a scheduled run publishes its tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.functions.columns import ntz_literal, parse_start_time
from aerowatch.operators import episodes, health
from aerowatch.operators.readings import channel_values, select_readings
from aerowatch.operators.thresholds import (
    attach_thresholds,
    limits_from_failures,
    typed_limits,
    warning_bands,
)
from aerowatch.sources.tables import (
    read_engines,
    read_labelled_readings,
    read_limits_text,
    read_readings,
    table_path,
)

# Default analysis window start: the second week of the March 2024 deliveries.
MONITORING_START = "2024-03-08 00:00:00"
# Warning edges lie this share inside each limit.
DEFAULT_MARGIN = 0.1
# Wider limits under discussion, as (low, high), to preview against the current ones.
PROPOSED_LIMITS = {
    "voltage": (280, 375),
    "rotor_speed_rpm": (1000, 9000),
    "thrust_newton": (50, 200),
    "temperature_celsius": (8, 85),
}


def load_limits(spark: SparkSession, data_dir: str, limits_path: str | None = None) -> DataFrame:
    """The limits with numeric edges; bad decimal text fails the job.

    ``limits_path`` names another limits table (same columns) to judge the
    readings against; by default the folder's own ``limits`` table is used.
    """
    return typed_limits(read_limits_text(spark, limits_path or table_path(data_dir, "limits")))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "readings"))


def load_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_engines(spark, table_path(data_dir, "engines"))


def write_result(df: DataFrame, output: str | None, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet location, if one is given, and return what was written."""
    if output:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(output)
        return df.sparkSession.read.schema(df.schema).parquet(output).select(*df.columns)
    return df


def fleet_health_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                        margin: float = DEFAULT_MARGIN, output: str | None = None,
                        limits_path: str | None = None) -> DataFrame:
    """Every rostered or reporting engine rated green, yellow, red or no_data.

    An engine's colour is its worst channel since ``start``; rostered engines
    without a usable reading are ``no_data``. Engines are listed in the order
    of the number after ``engine_``.
    """
    since = parse_start_time(start)
    limits = load_limits(spark, data_dir, limits_path)
    result = health.fleet_health(load_readings(spark, data_dir), limits,
                                 load_engines(spark, data_dir), since, margin, "worst")
    return write_result(result, output)


def fleet_health_window_report(spark: SparkSession, data_dir: str, start: str = "2024-03-12 18:00:00",
                               end: str = "2024-03-14 06:00:00", margin: float = DEFAULT_MARGIN,
                               limits_path: str | None = None) -> DataFrame:
    """Fleet status from the readings taken between ``start`` and ``end``, both included."""
    since, until = parse_start_time(start), parse_start_time(end)
    readings = load_readings(spark, data_dir).where(F.col("timestamp") <= ntz_literal(until))
    return health.fleet_health(readings, load_limits(spark, data_dir, limits_path),
                               load_engines(spark, data_dir), since, margin)


def limits_change_preview_report(spark: SparkSession, data_dir: str,
                                 proposed: Mapping[str, tuple[float, float]] = PROPOSED_LIMITS,
                                 start: str = MONITORING_START, margin: float = DEFAULT_MARGIN,
                                 limits_path: str | None = None) -> DataFrame:
    """Every engine's colour under the current limits and under ``proposed`` (channel: low, high)."""
    rows = [(channel, float(low), float(high)) for channel, (low, high) in proposed.items()]
    return health.compare_limits(
        load_readings(spark, data_dir), load_limits(spark, data_dir, limits_path),
        spark.createDataFrame(rows, "reading_type string, low double, high double"),
        parse_start_time(start), margin)


def limits_vs_failures_report(spark: SparkSession, data_dir: str, margin: float = DEFAULT_MARGIN,
                              limits_path: str | None = None) -> DataFrame:
    """Labelled snapshots by failure label and colour: missed failures and false alarms."""
    labelled = read_labelled_readings(spark, table_path(data_dir, "labelled_readings"))
    return health.limits_vs_failures(labelled, load_limits(spark, data_dir, limits_path), margin)


def breach_episodes_report(spark: SparkSession, data_dir: str,
                           limits_path: str | None = None) -> DataFrame:
    """Incident log: stretches in which an engine's channel stayed on or beyond a limit."""
    return episodes.breach_episodes(load_readings(spark, data_dir),
                                    load_limits(spark, data_dir, limits_path))


def failure_detection_delay_report(spark: SparkSession, data_dir: str,
                                   limits_path: str | None = None) -> DataFrame:
    """Whether the limits caught each labelled failure, and how long after its onset."""
    labelled = read_labelled_readings(spark, table_path(data_dir, "labelled_readings"))
    return episodes.failure_detection_delay(labelled, load_limits(spark, data_dir, limits_path))


def failure_onset_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel minute by minute in the hour before and after failures begin."""
    return episodes.failure_onset_profile(
        read_labelled_readings(spark, table_path(data_dir, "labelled_readings")))


def limits_from_failures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limits that best separate failed from healthy labelled readings."""
    return limits_from_failures(read_labelled_readings(spark, table_path(data_dir, "labelled_readings")))


def fleet_health_last_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                             margin: float = DEFAULT_MARGIN,
                             limits_path: str | None = None) -> DataFrame:
    """Fleet status where the channel checked last decides each engine's colour."""
    since = parse_start_time(start)
    limits = load_limits(spark, data_dir, limits_path)
    return health.fleet_health(load_readings(spark, data_dir), limits, None, since, margin, "last")


def engine_health_report(spark: SparkSession, data_dir: str, engine: str = "engine_1",
                         start: str = MONITORING_START,
                         margin: float = DEFAULT_MARGIN,
                         limits_path: str | None = None) -> DataFrame:
    """One engine's limited channels: extremes, colour and breached sides."""
    limits = load_limits(spark, data_dir, limits_path)
    return health.engine_health(load_readings(spark, data_dir), limits, engine,
                                parse_start_time(start), margin)


def fleet_alerts_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                        output: str | None = None,
                        limits_path: str | None = None) -> DataFrame:
    """Alert table with readable messages, one row per breached limit side."""
    limits = load_limits(spark, data_dir, limits_path)
    result = health.fleet_alerts(load_readings(spark, data_dir), limits, parse_start_time(start))
    return write_result(result, output)


def channel_status_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                          margin: float = DEFAULT_MARGIN,
                          limits_path: str | None = None) -> DataFrame:
    """Colour of every engine's limited channel since ``start``."""
    limits = load_limits(spark, data_dir, limits_path)
    return health.channel_status(load_readings(spark, data_dir), limits, parse_start_time(start),
                                 margin)


def threshold_alerts_report(spark: SparkSession, data_dir: str,
                            start: str = MONITORING_START,
                            limits_path: str | None = None) -> DataFrame:
    """Breached limit sides per engine and channel, with extreme value and limit."""
    ext = health.channel_extremes(load_readings(spark, data_dir),
                                  load_limits(spark, data_dir, limits_path),
                                  since=parse_start_time(start))
    return health.threshold_alerts(ext)


def alert_messages_report(spark: SparkSession, data_dir: str,
                          limits_path: str | None = None) -> DataFrame:
    """Alert text for every breached limit side over the whole time span."""
    alerts = health.fleet_alerts(load_readings(spark, data_dir),
                                 load_limits(spark, data_dir, limits_path))
    return alerts.select("engine_id", "reading_type", "side", "value", "message")


def engine_status_last_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                              margin: float = DEFAULT_MARGIN,
                              limits_path: str | None = None) -> DataFrame:
    """Engine colour decided by its usable channel with the highest check order."""
    channels = health.channel_status(load_readings(spark, data_dir),
                                     load_limits(spark, data_dir, limits_path),
                                     parse_start_time(start), margin)
    return health.engine_status(channels, policy="last").select("engine_id", "status")


def engine_status_worst_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                               margin: float = DEFAULT_MARGIN,
                               limits_path: str | None = None) -> DataFrame:
    """Engine colour as the worst of its channels."""
    channels = health.channel_status(load_readings(spark, data_dir),
                                     load_limits(spark, data_dir, limits_path),
                                     parse_start_time(start), margin)
    return health.engine_status(channels, policy="worst").select("engine_id", "status")


def limits_table(spark: SparkSession, data_dir: str,
                 limits_path: str | None = None) -> DataFrame:
    """The typed limits table."""
    return load_limits(spark, data_dir, limits_path)


def warning_bands_report(spark: SparkSession, data_dir: str,
                         margin: float = DEFAULT_MARGIN,
                         limits_path: str | None = None) -> DataFrame:
    """Warning edges per channel and whether a green reading is possible."""
    return warning_bands(load_limits(spark, data_dir, limits_path), margin)


def attached_thresholds(spark: SparkSession, data_dir: str,
                        limits_path: str | None = None) -> DataFrame:
    """Every reading of a limited channel with its limits."""
    readings = load_readings(spark, data_dir).select(
        "id", "engine_id", "reading_type", "timestamp", "value")
    return attach_thresholds(readings, load_limits(spark, data_dir, limits_path)).select(
        "id", "engine_id", "reading_type", "timestamp", "value", "low", "high", "check_order")


def engine_readings_since(spark: SparkSession, data_dir: str,
                          engines: Iterable[str] = ("engine_1", "engine_2"),
                          start: str = MONITORING_START) -> DataFrame:
    """Stored readings of the chosen engines taken at or after ``start``."""
    return select_readings(load_readings(spark, data_dir), engines=engines,
                           since=parse_start_time(start))


def channel_values_report(spark: SparkSession, data_dir: str,
                          channel: str = "temperature_celsius") -> DataFrame:
    """One channel's readings with their keys."""
    return channel_values(load_readings(spark, data_dir), channel)


def fleet_status_counts_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                               margin: float = DEFAULT_MARGIN,
                               limits_path: str | None = None) -> DataFrame:
    """How many engines are red, yellow, green or without data."""
    status = health.fleet_status(load_readings(spark, data_dir),
                                 load_limits(spark, data_dir, limits_path),
                                 load_engines(spark, data_dir), parse_start_time(start), margin)
    return health.fleet_status_counts(status)


def aircraft_health_report(spark: SparkSession, data_dir: str, start: str = MONITORING_START,
                           margin: float = DEFAULT_MARGIN,
                           limits_path: str | None = None) -> DataFrame:
    """Each aircraft's colour: the worst among its engines."""
    roster = load_engines(spark, data_dir)
    status = health.fleet_status(load_readings(spark, data_dir),
                                 load_limits(spark, data_dir, limits_path),
                                 roster, parse_start_time(start), margin)
    return health.aircraft_health(status, roster)


def status_by_engine_model_report(spark: SparkSession, data_dir: str,
                                  start: str = MONITORING_START,
                                  margin: float = DEFAULT_MARGIN,
                                  limits_path: str | None = None) -> DataFrame:
    """Fleet colours per engine type, with shares."""
    roster = load_engines(spark, data_dir)
    status = health.fleet_status(load_readings(spark, data_dir),
                                 load_limits(spark, data_dir, limits_path),
                                 roster, parse_start_time(start), margin)
    return health.status_by_engine_model(status, roster)


def daily_fleet_status_report(spark: SparkSession, data_dir: str, margin: float = DEFAULT_MARGIN,
                              output: str | None = None,
                              limits_path: str | None = None) -> DataFrame:
    """Status history: each engine's colour per day from that day's readings."""
    result = health.daily_fleet_status(load_readings(spark, data_dir),
                                       load_limits(spark, data_dir, limits_path), margin)
    return write_result(result, output, partition_by=("day",))


def daily_status_revisions_report(spark: SparkSession, data_dir: str, margin: float = DEFAULT_MARGIN,
                                  limits_path: str | None = None) -> DataFrame:
    """How late deliveries changed the status history."""
    return health.daily_status_revisions(load_readings(spark, data_dir),
                                         load_limits(spark, data_dir, limits_path), margin)


def flight_health_report(spark: SparkSession, data_dir: str,
                         margin: float = DEFAULT_MARGIN,
                         limits_path: str | None = None) -> DataFrame:
    """Each engine's colour within each delivered flight file."""
    return health.flight_health(load_readings(spark, data_dir),
                                load_limits(spark, data_dir, limits_path),
                                margin)


def channel_status_all_time_report(spark: SparkSession, data_dir: str,
                                   margin: float = DEFAULT_MARGIN,
                                   limits_path: str | None = None) -> DataFrame:
    """Channel colours over the whole span with the share of breaching readings."""
    return health.channel_status_all_time(load_readings(spark, data_dir),
                                          load_limits(spark, data_dir, limits_path), margin)


def breaching_readings_report(spark: SparkSession, data_dir: str,
                              limits_path: str | None = None) -> DataFrame:
    """Every distinct reading on or beyond its channel's limits."""
    return health.breaching_readings(load_readings(spark, data_dir),
                                     load_limits(spark, data_dir, limits_path))


def first_breach_report(spark: SparkSession, data_dir: str,
                        limits_path: str | None = None) -> DataFrame:
    """First crossing of each channel limit per engine, and the number of crossings."""
    return health.first_breach(breaching_readings_report(spark, data_dir, limits_path))


def alert_counts_by_channel_report(spark: SparkSession, data_dir: str,
                                   start: str = MONITORING_START,
                                   limits_path: str | None = None) -> DataFrame:
    """Engines alerting per channel and side since ``start``."""
    alerts = threshold_alerts_report(spark, data_dir, start, limits_path)
    return health.alert_counts_by_channel(alerts)
