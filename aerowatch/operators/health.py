"""Engine health: channel colours, engine and fleet status, alerts.

The plan for a whole fleet is one scan of the readings: usable rows are
filtered in the scan, joined map-side with the broadcast limits, reduced to
one (min, max) pair per engine and channel by a partial aggregate before the
shuffle, rated with Column expressions and rolled up per engine. A hot
engine holding a large share of the rows costs nothing extra, because the
partial aggregate collapses it to one row per task before anything moves.

Colour rules (all comparisons inclusive): a channel is red when its lowest
usable value is at or below the low limit or its highest at or above the
high limit; yellow when it reaches a warning edge 10% inside a limit;
green otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.functions.columns import (
    engine_number,
    severity,
    status_name,
    with_decimal_text,
)
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.operators.readings import latest_copy, select_readings, usable_readings
from aerowatch.operators.thresholds import with_warning_edges

ENGINE_KEYS = ("engine_id",)


def channel_extremes(readings: DataFrame, limits: DataFrame,
                     keys: Sequence[str] = ENGINE_KEYS,
                     since: str | datetime | None = None,
                     engines: Iterable[str] | None = None,
                     with_times: bool = False) -> DataFrame:
    """Lowest and highest usable value per ``keys`` and limited channel.

    Usable: value neither null nor NaN, taken at or after ``since`` (when
    given), channel present in ``limits``. Copies of a reading change
    nothing, since extremes ignore repeats. Output: keys, reading_type,
    check_order, low, high, min_value, max_value (and first_ts, last_ts with
    ``with_times``).
    """
    rows = usable_readings(select_readings(readings, engines=engines), since=since)
    wanted = list(keys) + ["reading_type", "value"] + (["timestamp"] if with_times else [])
    joined = rows.select(*wanted).join(bounded_broadcast(limits), "reading_type", "inner")
    aggs = [F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    if with_times:
        aggs += [F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")]
    return joined.groupBy(*keys, "reading_type", "check_order", "low", "high").agg(*aggs)


def rate_channels(extremes: DataFrame, margin: float = 0.1) -> DataFrame:
    """Adds ``warn_low``, ``warn_high``, ``severity`` (0, 1, 2) and ``status``."""
    rated = with_warning_edges(extremes, margin)
    sev = severity(F.col("min_value"), F.col("max_value"), F.col("low"), F.col("high"),
                   F.col("warn_low"), F.col("warn_high"))
    return rated.withColumn("severity", sev).withColumn("status", status_name(F.col("severity")))


def channel_status(readings: DataFrame, limits: DataFrame, since=None, margin: float = 0.1,
                   keys: Sequence[str] = ENGINE_KEYS, engines=None) -> DataFrame:
    """Colour of every engine's limited channel from its extremes since ``since``.

    Output: keys, reading_type, check_order, min_value, max_value, severity, status.
    """
    rated = rate_channels(channel_extremes(readings, limits, keys, since, engines), margin)
    return rated.select(*keys, "reading_type", "check_order", "min_value", "max_value",
                        F.col("severity").cast("int").alias("severity"), "status")


def engine_status(channels: DataFrame, keys: Sequence[str] = ENGINE_KEYS,
                  policy: str = "worst") -> DataFrame:
    """Roll channel colours up to one colour per ``keys``.

    ``policy='worst'``: red over yellow over green, any channel can raise it.
    ``policy='last'``: the channel with the highest check order decides,
    whatever the other channels show, as a sequential check in which every
    channel overwrites the engine's colour would leave it.
    Output: keys, severity, status, channels_seen.
    """
    if policy == "worst":
        sev = F.max("severity")
    elif policy == "last":
        sev = F.max_by("severity", "check_order")
    else:
        raise ValueError(f"unknown policy {policy!r}; use 'worst' or 'last'")
    return (channels.groupBy(*keys)
            .agg(sev.cast("int").alias("severity"),
                 F.count(F.lit(1)).cast("int").alias("channels_seen"))
            .withColumn("status", status_name(F.col("severity"))))


def roster_ids(roster: DataFrame) -> DataFrame:
    """Distinct engine ids of the roster."""
    return roster.select("engine_id").where(F.col("engine_id").isNotNull()).dropDuplicates()


def fleet_status(readings: DataFrame, limits: DataFrame, roster: DataFrame | None = None,
                 since=None, margin: float = 0.1, policy: str = "worst") -> DataFrame:
    """Every engine's colour; rostered engines without usable data are ``no_data``.

    One row per engine that is in the roster or has a usable reading.
    Output: engine_id, severity (-1 for no_data), status, channels_seen.
    """
    status = engine_status(channel_status(readings, limits, since, margin), policy=policy)
    if roster is not None:
        status = roster_ids(roster).join(status, "engine_id", "full_outer")
    return status.select(
        "engine_id",
        F.coalesce(F.col("severity"), F.lit(-1)).alias("severity"),
        status_name(F.col("severity")).alias("status"),
        F.coalesce(F.col("channels_seen"), F.lit(0)).cast("int").alias("channels_seen"),
    )


def order_by_engine_number(df: DataFrame) -> DataFrame:
    """Sort engines by the number after ``engine_``; other names last, by name."""
    return df.orderBy(engine_number(F.col("engine_id")).asc_nulls_last(), F.col("engine_id"))


def fleet_health(readings: DataFrame, limits: DataFrame, roster: DataFrame | None = None,
                 since=None, margin: float = 0.1, policy: str = "worst") -> DataFrame:
    """Fleet status table ``engine_id, status, channels_seen`` in engine-number order."""
    status = fleet_status(readings, limits, roster, since, margin, policy)
    return order_by_engine_number(status.select("engine_id", "status", "channels_seen"))


def engine_health(readings: DataFrame, limits: DataFrame, engine: str, since=None,
                  margin: float = 0.1) -> DataFrame:
    """Every limited channel of one engine: extremes, colour and breached sides."""
    rated = rate_channels(channel_extremes(readings, limits, since=since, engines=[engine]), margin)
    return rated.select(
        "engine_id", "reading_type", "check_order", "min_value", "max_value", "status",
        (F.col("min_value") <= F.col("low")).alias("low_alert"),
        (F.col("max_value") >= F.col("high")).alias("high_alert"),
    ).orderBy("check_order", "reading_type")


def threshold_alerts(extremes: DataFrame, keys: Sequence[str] = ENGINE_KEYS) -> DataFrame:
    """One row per breached limit side of each channel.

    Side ``low`` carries the minimum and the low limit, side ``high`` the
    maximum and the high limit; a channel alerts exactly when it is red.
    Output: keys, reading_type, side, value, threshold.
    """
    sides = F.array(
        F.struct(F.lit("low").alias("side"), F.col("min_value").alias("value"),
                 F.col("low").alias("threshold"),
                 (F.col("min_value") <= F.col("low")).alias("breached")),
        F.struct(F.lit("high").alias("side"), F.col("max_value").alias("value"),
                 F.col("high").alias("threshold"),
                 (F.col("max_value") >= F.col("high")).alias("breached")),
    )
    return (extremes.select(*keys, "reading_type", F.inline(sides))
            .where("breached").drop("breached"))


def alert_message(engine_id: F.Column, reading_type: F.Column, side: F.Column,
                  value_text: F.Column) -> F.Column:
    """``Alert for ENGINE: CHANNEL readings LOWER|HIGHER than threshold: value``."""
    direction = F.when(side == "low", F.lit(" readings LOWER than threshold: ")) \
                 .otherwise(F.lit(" readings HIGHER than threshold: "))
    return F.concat(F.lit("Alert for "), F.upper(engine_id), F.lit(": "),
                    F.upper(reading_type), direction, value_text)


def with_alert_messages(alerts: DataFrame) -> DataFrame:
    """Adds the readable ``message`` column to an alert table."""
    texts = with_decimal_text(alerts, "value", "_value_text")
    return texts.withColumn("message", alert_message(
        F.col("engine_id"), F.col("reading_type"), F.col("side"), F.col("_value_text"))) \
        .drop("_value_text")


def fleet_alerts(readings: DataFrame, limits: DataFrame, since=None) -> DataFrame:
    """Alert table with messages: engine_id, reading_type, side, value, threshold, message."""
    alerts = threshold_alerts(channel_extremes(readings, limits, since=since))
    return with_alert_messages(alerts)


def alert_counts_by_channel(alerts: DataFrame) -> DataFrame:
    """Engines alerting per channel and side, with the most extreme alert value."""
    return alerts.groupBy("reading_type", "side").agg(
        F.count(F.lit(1)).alias("n_engines"),
        F.when(F.col("side") == "low", F.min("value")).otherwise(F.max("value"))
        .alias("worst_value"),
    )


def breaching_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Every distinct reading on or beyond its channel's limits, with its time.

    Copies of an id count once (the latest copy). A value at or below the low
    limit is side ``low``; at or above the high limit side ``high``.
    """
    rows = latest_copy(usable_readings(readings).select(
        "id", "engine_id", "reading_type", "timestamp", "value", "received_at"))
    joined = rows.join(bounded_broadcast(limits), "reading_type", "inner")
    side = F.when(F.col("value") <= F.col("low"), F.lit("low")) \
            .when(F.col("value") >= F.col("high"), F.lit("high"))
    return (joined.withColumn("side", side).where(F.col("side").isNotNull())
            .select("id", "engine_id", "reading_type", "timestamp", "value", "side",
                    F.when(F.col("side") == "low", F.col("low")).otherwise(F.col("high"))
                    .alias("threshold")))


def first_breach(breaches: DataFrame) -> DataFrame:
    """First time each engine crossed each channel limit, and how often it did.

    When several breaches share the first time, the most extreme value wins:
    the lowest for side low, the highest for side high.
    """
    signed = F.when(F.col("side") == "low", F.col("value")).otherwise(-F.col("value"))
    first = F.min(F.struct(F.col("timestamp").alias("ts"), signed.alias("signed")))
    out = breaches.groupBy("engine_id", "reading_type", "side").agg(
        first.alias("first"), F.count(F.lit(1)).alias("n_breaches"))
    return out.select(
        "engine_id", "reading_type", "side",
        F.col("first.ts").alias("first_ts"),
        F.when(F.col("side") == "low", F.col("first.signed"))
        .otherwise(-F.col("first.signed")).alias("first_value"),
        "n_breaches",
    )


def channel_status_all_time(readings: DataFrame, limits: DataFrame,
                            margin: float = 0.1) -> DataFrame:
    """Channel colours over the whole span with the share of breaching readings.

    Copies of an id count once. Output: engine_id, reading_type, min_value,
    max_value, status, n, breach_share.
    """
    rows = latest_copy(usable_readings(readings).select(
        "id", "engine_id", "reading_type", "value", "received_at"))
    joined = rows.join(bounded_broadcast(limits), "reading_type", "inner")
    breach = ((F.col("value") <= F.col("low")) | (F.col("value") >= F.col("high"))).cast("long")
    ext = joined.groupBy("engine_id", "reading_type", "check_order", "low", "high").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n"), F.sum(breach).alias("n_breach"))
    rated = rate_channels(ext, margin)
    return rated.select("engine_id", "reading_type", "min_value", "max_value", "status", "n",
                        (F.col("n_breach") / F.col("n")).alias("breach_share"))


def daily_fleet_status(readings: DataFrame, limits: DataFrame, margin: float = 0.1) -> DataFrame:
    """Each engine's colour per calendar day, judged from that day's readings only."""
    days = readings.withColumn("day", F.to_date("timestamp"))
    channels = channel_status(days, limits, since=None, margin=margin, keys=("engine_id", "day"))
    return engine_status(channels, keys=("engine_id", "day")).select(
        "engine_id", "day", "status", "channels_seen")


def daily_status_revisions(readings: DataFrame, limits: DataFrame, margin: float = 0.1) -> DataFrame:
    """Each day's colour as it stood at midnight, its final colour, and when that was reached.

    A day's colour can only get worse as late readings arrive, so the earliest
    arrival of each severity tells the colour at any moment.
    Output: engine_id, day, midnight_status, status, settled_at.
    """
    rows = (usable_readings(readings)
            .select("engine_id", F.to_date("timestamp").alias("day"), "reading_type", "received_at",
                    F.col("value").alias("min_value"), F.col("value").alias("max_value"))
            .join(bounded_broadcast(limits), "reading_type"))
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    days = rate_channels(rows, margin).groupBy("engine_id", "day").agg(
        F.max("severity").alias("severity"),
        F.max(F.when(F.col("received_at") < midnight, F.col("severity"))).alias("at_midnight"),
        *[F.min(F.when(F.col("severity") == k, F.col("received_at"))).alias(f"first_{k}") for k in range(3)])
    settled = F.coalesce(*[F.when(F.col("severity") == k, F.col(f"first_{k}")) for k in range(3)])
    return days.select("engine_id", "day", status_name(F.col("at_midnight")).alias("midnight_status"),
                       status_name(F.col("severity")).alias("status"), settled.alias("settled_at"))


def flight_health(readings: DataFrame, limits: DataFrame, margin: float = 0.1) -> DataFrame:
    """Each engine's colour within each delivered flight file, from that file alone."""
    keys = ("source_file", "engine_id")
    ext = rate_channels(channel_extremes(readings, limits, keys=keys, with_times=True), margin)
    return ext.groupBy(*keys).agg(
        F.max("severity").alias("severity"),
        F.count(F.lit(1)).cast("int").alias("channels_seen"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    ).select("source_file", "engine_id", status_name(F.col("severity")).alias("status"),
             "channels_seen", "first_ts", "last_ts")


def fleet_status_counts(status: DataFrame) -> DataFrame:
    """Engines per colour among red, yellow, green and no_data."""
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("n_engines"))


def compare_limits(readings: DataFrame, limits: DataFrame, proposed: DataFrame, since=None,
                   margin: float = 0.1) -> DataFrame:
    """Every engine's worst colour under the current limits and under proposed ones.

    Extremes do not depend on limits, so the readings are reduced once and the
    few extremes are rated under both sets. An engine with usable readings in
    one set only is ``no_data`` in the other.
    Output: engine_id, status, proposed_status.
    """
    columns = ("reading_type", "low", "high")
    both = (limits.select(*columns, F.lit(False).alias("proposed"))
            .union(proposed.select(*columns, F.lit(True))))
    extremes = (usable_readings(readings, since)
                .join(bounded_broadcast(both.select("reading_type").distinct()), "reading_type", "left_semi")
                .groupBy("engine_id", "reading_type")
                .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    rated = rate_channels(extremes.join(bounded_broadcast(both), "reading_type"), margin)
    return rated.groupBy("engine_id").agg(
        status_name(F.max(F.when(~F.col("proposed"), F.col("severity")))).alias("status"),
        status_name(F.max(F.when(F.col("proposed"), F.col("severity")))).alias("proposed_status"))


def limits_vs_failures(labelled: DataFrame, limits: DataFrame, margin: float = 0.1) -> DataFrame:
    """Labelled snapshots counted by failure label and by the worst colour of their own values.

    A snapshot is an engine and time with a labelled, usable reading of a
    limited channel; its label is the highest among them.
    Output: failure, status, n_snapshots.
    """
    rows = (usable_readings(labelled).where("failure is not null")
            .select("engine_id", "timestamp", "reading_type", "failure",
                    F.col("value").alias("min_value"), F.col("value").alias("max_value"))
            .join(bounded_broadcast(limits), "reading_type"))
    snapshots = rate_channels(rows, margin).groupBy("engine_id", "timestamp").agg(
        F.max("failure").alias("failure"), F.max("severity").alias("severity"))
    return snapshots.groupBy("failure", status_name(F.col("severity")).alias("status")).agg(
        F.count(F.lit(1)).alias("n_snapshots"))


def aircraft_health(status: DataFrame, roster: DataFrame) -> DataFrame:
    """Roll engine colours up to aircraft: the worst colour among its engines.

    Ranked red > yellow > green > no_data, so an aircraft is no_data only when
    every engine is. Engines outside the roster are ignored.
    """
    engines = roster.select("engine_id", "aircraft_id").dropDuplicates(["engine_id"])
    joined = engines.join(status.select("engine_id", "severity"), "engine_id", "left") \
                    .withColumn("severity", F.coalesce(F.col("severity"), F.lit(-1)))

    def count_of(level: int) -> F.Column:
        return F.sum((F.col("severity") == level).cast("long"))

    return joined.groupBy("aircraft_id").agg(
        F.max("severity").alias("severity"),
        F.count(F.lit(1)).alias("n_engines"),
        count_of(2).alias("n_red"), count_of(1).alias("n_yellow"),
        count_of(0).alias("n_green"), count_of(-1).alias("n_no_data"),
    ).select("aircraft_id", status_name(F.col("severity")).alias("status"), "n_engines",
             "n_red", "n_yellow", "n_green", "n_no_data")


def status_by_engine_model(status: DataFrame, roster: DataFrame) -> DataFrame:
    """Fleet colours per engine type, with each colour's share of that type."""
    engines = roster.select("engine_id", "engine_model").dropDuplicates(["engine_id"])
    joined = engines.join(status.select("engine_id", "status"), "engine_id", "left") \
                    .withColumn("status", F.coalesce(F.col("status"), F.lit("no_data")))
    counts = joined.groupBy("engine_model", "status").agg(F.count(F.lit(1)).alias("n_engines"))
    # The counts table has one row per model and colour, so this window is small.
    per_model = Window.partitionBy("engine_model")
    return counts.select(
        "engine_model", "status", "n_engines",
        (F.col("n_engines") / F.sum("n_engines").over(per_model)).alias("share"))


def maintenance_worklist(status: DataFrame, risk: DataFrame, roster: DataFrame) -> DataFrame:
    """Engines to inspect: those that are red, and those whose failure the model predicts.

    ``risk`` has each engine's highest failure probability. ``reason`` is
    ``limits``, ``model`` or ``both``. Engines missing from the roster stay, without
    a place.
    Output: engine_id, aircraft_id, position, engine_model, status, max_probability, reason.
    """
    red, likely = F.col("status") == "red", F.coalesce(F.col("max_probability") > 0.5, F.lit(False))
    listed = (status.select("engine_id", "status").join(risk, "engine_id", "full_outer")
              .withColumn("status", F.coalesce(F.col("status"), status_name(F.lit(None))))
              .withColumn("reason", F.when(red & likely, "both").when(red, "limits").when(likely, "model"))
              .where("reason is not null"))
    places = roster.select("engine_id", "aircraft_id", "position", "engine_model").dropDuplicates(["engine_id"])
    return listed.join(places, "engine_id", "left").select(
        "engine_id", "aircraft_id", "position", "engine_model", "status", "max_probability", "reason")
