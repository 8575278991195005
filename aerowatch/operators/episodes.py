"""Episodes: unbroken runs of times at which an engine was in some state.

A run is named by the last time before it at which the state did not hold.
Carrying that time forward is a gap fill, which works in balanced chunks, so a
busy engine's timeline is never ordered by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowatch.functions.columns import usable_value
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.operators.readings import spread_by, usable_readings
from aerowatch.operators.sequences import fill_in_balanced_chunks
from aerowatch.session import materialize


def with_run_names(times: DataFrame, states: dict[str, Column], keys: Sequence[str]) -> DataFrame:
    """Adds a column for each state: the latest time up to the row's at which it did not hold.

    ``times`` has one row per ``keys`` and ``timestamp``. Rows of one key in
    which a state holds belong to the same run exactly when its column agrees;
    it is null for a run that starts with the key's first time.
    """
    named = times.withColumns({name: F.when(~state, F.col("timestamp")) for name, state in states.items()})
    return fill_in_balanced_chunks(named, list(states), keys, direction="forward")


def breach_episodes(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Every unbroken stretch in which an engine's channel stayed on or beyond a limit.

    Only a time with usable readings of the channel that do not breach the same
    side ends an episode; a pause does not. Readings without an engine or a
    time belong to no episode.
    Output: engine_id, reading_type, side, start_ts, end_ts, n_times, peak.
    """
    keys = ("engine_id", "reading_type")
    limits = bounded_broadcast(limits)
    usable = (usable_readings(readings).where("engine_id is not null and timestamp is not null")
              .join(limits, "reading_type", "left_semi").select(*keys, "timestamp", "value"))
    lowest, highest = F.min("value"), F.max("value")
    # Only the peaks of breaches go on, so most rows are little more than their time.
    times = (spread_by(usable, [*keys, "timestamp"]).join(limits, "reading_type")
             .groupBy(*keys, "timestamp", "low", "high")
             .agg(F.when(lowest <= F.col("low"), lowest).alias("low_peak"),
                  F.when(highest >= F.col("high"), highest).alias("high_peak"))
             .drop("low", "high"))
    named = with_run_names(times, {f"{side}_run": F.col(f"{side}_peak").isNotNull() for side in ("low", "high")}, keys)
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_run").alias("run"),
                               F.col(f"{side}_peak").alias("peak")) for side in ("low", "high")])
    return (named.select(*keys, "timestamp", F.inline(sides)).where("peak is not null")
            .groupBy(*keys, "side", "run")
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                 F.count(F.lit(1)).alias("n_times"),
                 F.when(F.col("side") == "low", F.min("peak")).otherwise(F.max("peak")).alias("peak"))
            .drop("run"))


def failure_detection_delay(labelled: DataFrame, limits: DataFrame) -> DataFrame:
    """For every labelled failure, when a limit was first breached during it.

    A failure is a run of an engine's times labelled 1 on any row; rows without
    a label are ignored, rows without a usable value still count as times.
    Breaches before the onset do not count; without a breach, ``alert_ts`` and
    ``delay_seconds`` are null.
    Output: engine_id, failure_start, failure_end, alert_ts, delay_seconds.
    """
    breach = usable_value() & ((F.col("value") <= F.col("low")) | (F.col("value") >= F.col("high")))
    times = (labelled.where("failure is not null and engine_id is not null and timestamp is not null")
             .join(bounded_broadcast(limits), "reading_type", "left")
             .groupBy("engine_id", "timestamp")
             .agg((F.max("failure") == 1).alias("failed"),
                  F.max(F.coalesce(breach, F.lit(False))).alias("breached")))
    found = (with_run_names(times, {"run": F.col("failed")}, ("engine_id",)).where("failed")
             .groupBy("engine_id", "run")
             .agg(F.min("timestamp").alias("failure_start"), F.max("timestamp").alias("failure_end"),
                  F.min(F.when(F.col("breached"), F.col("timestamp"))).alias("alert_ts")))
    return found.select("engine_id", "failure_start", "failure_end", "alert_ts",
                        F.timestamp_diff("SECOND", "failure_start", "alert_ts").alias("delay_seconds"))


def failure_onset_profile(labelled: DataFrame, minutes: int = 60) -> DataFrame:
    """Level of every channel in each minute before and after a failure begins.

    A failure begins at a time labelled 1 on any row whose engine's previous
    time is not, or has none. Rows without a label are ignored. A reading near
    several onsets counts once for each; minutes are rounded down, so 30 seconds
    before the onset is minute -1.
    Output: reading_type, minute, n_onsets, avg_value, min_value, max_value.
    """
    rows = labelled.where("failure is not null and engine_id is not null and timestamp is not null")
    times = rows.groupBy("engine_id", "timestamp").agg((F.max("failure") == 1).alias("failed"))
    onsets = (with_run_names(times, {"run": F.col("failed")}, ("engine_id",)).where("failed")
              .groupBy("engine_id", "run").agg(F.min("timestamp").alias("onset")))

    def span(moment: str) -> Column:
        """Number of the stretch of ``minutes`` minutes that holds ``moment``."""
        start = F.lit("1970-01-01").cast("timestamp_ntz")
        return F.floor(F.timestamp_diff("SECOND", start, F.col(moment)) / (60 * minutes))

    # Readings within reach lie in the onset's stretch or one beside it, so the join has equal keys.
    near = materialize(onsets.select("engine_id", "onset", F.explode(F.array(
        *[span("onset") + k for k in (-1, 0, 1)])).alias("span")))
    apart = F.timestamp_diff("MICROSECOND", F.col("onset"), F.col("timestamp"))
    matched = (rows.where(usable_value()).withColumn("span", span("timestamp"))
               .join(bounded_broadcast(near), ["engine_id", "span"])
               .where(F.abs(apart) <= minutes * 60_000_000)
               .withColumn("minute", F.floor(apart / 60_000_000).cast("int")))
    return (matched.groupBy("reading_type", "minute", "engine_id", "onset")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .groupBy("reading_type", "minute")
            .agg(F.count(F.lit(1)).alias("n_onsets"), (F.sum("total") / F.sum("n")).alias("avg_value"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")))
