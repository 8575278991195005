"""Trends and deviations: the slope of each channel per day, colour changes
from one day to the next, and readings far from their channel's own level.

All three work on per-engine aggregates or on rows joined with a small
per-(engine, channel) statistics table, so no window spans an engine's whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.functions.columns import usable_value
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.operators.readings import latest_copy, select_readings, usable_readings
from aerowatch.operators.stats import CHANNEL_KEYS, distinct_usable, exact_medians
from aerowatch.session import materialize

# Median absolute deviations of normally distributed values, times this, are standard deviations.
MAD_SCALE = 1.4826


def channel_trend(readings: DataFrame) -> DataFrame:
    """Least-squares slope of value per hour for every engine, channel and day.

    Each distinct usable reading counts once. ``slope_per_hour`` is null when a
    day has fewer than two distinct times.
    Output: engine_id, reading_type, day, n, mean_value, slope_per_hour.
    """
    rows = distinct_usable(readings, ("engine_id", "reading_type", "timestamp", "value"))
    day = F.to_date("timestamp")
    seconds = F.timestamp_diff("SECOND", day.cast("timestamp_ntz"), F.col("timestamp"))
    hours = seconds / F.lit(3600.0)
    return rows.groupBy("engine_id", "reading_type", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.regr_slope(F.col("value"), hours).alias("slope_per_hour"),
    )


def status_changes(daily_status: DataFrame) -> DataFrame:
    """Days on which an engine's colour differs from its previous reporting day.

    Input: engine_id, day, status (one row per engine and day). The window
    runs over one row per engine and day, not over readings.
    Output: engine_id, day, previous_status, status.
    """
    previous = F.lag("status").over(Window.partitionBy("engine_id").orderBy("day"))
    return (daily_status.select("engine_id", "day", previous.alias("previous_status"), "status")
            .where(F.col("previous_status").isNotNull()
                   & (F.col("previous_status") != F.col("status"))))


def outlier_readings(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings at least ``threshold`` population deviations from their engine
    and channel's mean over the whole span (each distinct id once).

    Output: id, engine_id, reading_type, timestamp, value, mean_value, z_score.
    """
    rows = distinct_usable(readings, ("engine_id", "reading_type", "timestamp", "value"))
    # Stored, so that the readings are not de-duplicated again to count the statistics.
    stats = materialize(rows.groupBy("engine_id", "reading_type").agg(
        F.avg("value").alias("mean_value"), F.stddev_pop("value").alias("_sd")))
    # One statistics row per engine and channel: broadcast while they are few,
    # so a busy engine's readings are not gathered on its key.
    joined = rows.join(bounded_broadcast(stats), ["engine_id", "reading_type"], "inner")
    z = (F.col("value") - F.col("mean_value")) / F.col("_sd")
    return (joined.where(F.col("_sd") > 0).withColumn("z_score", z)
            .where(F.abs(F.col("z_score")) >= F.lit(threshold))
            .select("id", "engine_id", "reading_type", "timestamp", "value", "mean_value",
                    "z_score"))


def outlier_readings_robust(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings far from their engine and channel's median, which a few extremes cannot drag.

    The distance is at least ``threshold`` times the scaled median absolute
    deviation; where that is 0, every value off the median is an outlier. Each
    id's latest copy counts, if its value is usable. Medians are exact.
    Output: id, engine_id, reading_type, timestamp, value, median, mad.
    """
    rows = materialize(latest_copy(readings.select("id", *CHANNEL_KEYS, "timestamp", "value", "received_at"))
                       .where(usable_value()).drop("received_at"))
    medians = materialize(exact_medians(rows, CHANNEL_KEYS, "value", "median"))
    apart = materialize(rows.join(bounded_broadcast(medians), list(CHANNEL_KEYS))
                        .withColumn("distance", F.abs(F.col("value") - F.col("median"))))
    deviations = materialize(exact_medians(apart, CHANNEL_KEYS, "distance", "mad"))
    return (apart.join(bounded_broadcast(deviations), list(CHANNEL_KEYS))
            .where((F.col("value") != F.col("median"))
                   & (F.col("distance") >= F.lit(threshold * MAD_SCALE) * F.col("mad")))
            .select("id", *CHANNEL_KEYS, "timestamp", "value", "median", "mad"))


def model_input_drift(labelled: DataFrame, readings: DataFrame, channels: tuple[str, ...]) -> DataFrame:
    """Level and spread of each model feature in the labelled and in the monitoring readings.

    ``shift`` is the change of the mean in old standard deviations, null when
    all old values are equal. Identical copies of a monitoring reading count
    once.
    Output: reading_type, old_n, old_mean, old_stddev, new_n, new_mean, new_stddev, shift.
    """
    def summary(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("reading_type").agg(
            F.count("value").alias(f"{prefix}_n"), F.avg("value").alias(f"{prefix}_mean"),
            F.stddev_pop("value").alias(f"{prefix}_stddev"),
            (F.min("value") < F.max("value")).alias(f"{prefix}_varies"))

    def usable(rows: DataFrame) -> DataFrame:
        return usable_readings(select_readings(rows, channels=channels))

    old = summary(usable(labelled).where("failure is not null"), "old")
    new = summary(usable(readings).select("id", "engine_id", "timestamp", "reading_type", "value").distinct(), "new")
    shift = F.when(F.col("old_varies"), (F.col("new_mean") - F.col("old_mean")) / F.col("old_stddev"))
    return old.join(new, "reading_type").withColumn("shift", shift).drop("old_varies", "new_varies")


def engine_peer_comparison(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """How far each engine's mean reading lies from those of all engines of its type.

    Each id's latest copy counts, if its value is usable, and each engine weighs
    the same. ``deviation`` is in standard deviations of the engines' means, null
    when these are all equal. Engines outside the roster are left out.
    Output: engine_id, reading_type, engine_model, avg_value, n_engines,
    model_avg, model_stddev, deviation.
    """
    rows = latest_copy(readings.select("id", *CHANNEL_KEYS, "value", "received_at")).where(usable_value())
    engines = roster.select("engine_id", "engine_model").dropDuplicates(["engine_id"])
    means = materialize(rows.groupBy(*CHANNEL_KEYS).agg(F.avg("value").alias("avg_value"))
                        .join(engines, "engine_id"))
    group = ["engine_model", "reading_type"]
    peers = means.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_engines"), F.avg("avg_value").alias("model_avg"),
        F.stddev_pop("avg_value").alias("model_stddev"),
        (F.min("avg_value") < F.max("avg_value")).alias("differ"))
    deviation = F.when(F.col("differ"), (F.col("avg_value") - F.col("model_avg")) / F.col("model_stddev"))
    return means.join(bounded_broadcast(peers), group).select(
        *CHANNEL_KEYS, "engine_model", "avg_value", "n_engines", "model_avg", "model_stddev",
        deviation.alias("deviation"))
