"""Frozen sensors: the longest stretch in which a channel kept reporting one value.

Times are ordered in balanced chunks. A chunk hands on only its best inner
stretch and the two at its edges, which may go on in the next chunk, so no
task orders a busy engine's whole timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerowatch.operators.readings import spread_by, usable_readings
from aerowatch.operators.sequences import CHUNK_TARGET_ROWS, balanced_day_chunks
from aerowatch.operators.stats import CHANNEL_KEYS
from aerowatch.session import materialize


def _goes_on(order: WindowSpec) -> F.Column:
    """Whether a row continues the stretch of the row before it."""
    before = [F.lag(c).over(order) == F.col("low") for c in ("low", "high")]
    return F.coalesce((F.col("low") == F.col("high")) & before[0] & before[1], F.lit(False))


def stuck_sensors(readings: DataFrame, target_rows: int = CHUNK_TARGET_ROWS) -> DataFrame:
    """Per engine and channel, the longest run of times with one and the same usable value.

    A time with differing values ends a run and belongs to none; pauses and
    readings without a usable value end nothing. Of equally long runs the
    earliest is given. Readings without an engine, channel or time are left out.
    Output: engine_id, reading_type, value, start_ts, end_ts, n_times.
    """
    keys = list(CHANNEL_KEYS)
    usable = usable_readings(readings).select(*keys, "timestamp", "value")
    times = materialize(spread_by(usable, [*keys, "timestamp"]).groupBy(*keys, "timestamp").agg(
        F.min("value").alias("low"), F.max("value").alias("high")))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("timestamp")
    chunked = balanced_day_chunks(times, keys, target_rows=target_rows)
    runs = (spread_by(chunked, [*keys, "_chunk"], counted=times)
            .withColumn("starts", (~_goes_on(in_chunk)).cast("int"))
            .withColumn("run", F.sum("starts").over(in_chunk))
            .groupBy(*keys, "_chunk", "run")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("timestamp").alias("start_ts"),
                 F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("n_times"))
            .withColumn("last_run", F.max("run").over(Window.partitionBy(*keys, "_chunk"))))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    # The longest first, then the earliest.
    rank = F.struct((-F.col("n_times")).alias("length"), "start_ts", "end_ts", F.col("low").alias("value"))
    # One row per chunk for its inner runs, and one for each run at its edges.
    kept = materialize(
        runs.groupBy(*keys, "_chunk", F.when(at_edge, F.col("run")).alias("edge"))
        .agg(F.min(F.when(F.col("low") == F.col("high"), rank)).alias("best"),
             F.min("low").alias("low"), F.max("high").alias("high"), F.min("start_ts").alias("start_ts"),
             F.max("end_ts").alias("end_ts"), F.sum("n_times").alias("n_times")))
    over_chunks = Window.partitionBy(*keys).orderBy("start_ts")
    joined = _goes_on(over_chunks) & (F.lag("_chunk").over(over_chunks) != F.col("_chunk"))
    edges = (spread_by(kept.where("edge is not null"), keys)
             .withColumn("starts", (~joined).cast("int"))
             .withColumn("run", F.sum("starts").over(over_chunks))
             .groupBy(*keys, "run")
             .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("start_ts").alias("start_ts"),
                  F.max("end_ts").alias("end_ts"), F.sum("n_times").alias("n_times"))
             .where("low = high").select(*keys, rank.alias("best")))
    inner = kept.where("edge is null and best is not null").select(*keys, "best")
    return edges.unionByName(inner).groupBy(*keys).agg(F.min("best").alias("best")).select(
        *keys, "best.value", "best.start_ts", "best.end_ts", (-F.col("best.length")).alias("n_times"))
