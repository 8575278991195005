"""Structured Streaming versions of the health jobs.

Readings arrive as a stream (files landing in a folder, or any other
streaming source with the readings schema). For status and alerts the stateful
part is a small table: one (min, max) row per engine and channel, kept in
the checkpointed state store. Each micro-batch emits that table in complete
mode to a ``foreachBatch`` function, which rates the channels, rolls them up
and writes the current result as a new write-once epoch of the output table
(see ``epochs``), so a restart never double counts and readers take the
newest committed epoch.

Extremes only grow outward as rows arrive, so a status never improves and
an alert's value only moves further past its limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowatch import schemas
from aerowatch.functions.columns import ntz_literal, usable_value
from aerowatch.operators import health
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import state_on_disk
from aerowatch.streaming.epochs import read_appended, read_latest, write_epoch

__all__ = ["read_appended", "read_latest", "write_epoch"]



def landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Readings Parquet files landing in ``folder``, oldest first, as a stream."""
    return (spark.readStream.schema(schemas.READINGS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _limited(stream: DataFrame, limits: DataFrame, since) -> DataFrame:
    rows = stream.where(usable_value("value"))
    if since is not None:
        rows = rows.where(F.col("timestamp") >= ntz_literal(since))
    # Stream-static join with the limits table, map-side once its size is checked.
    return rows.join(bounded_broadcast(limits), "reading_type", "inner")


def channel_extremes_stream(stream: DataFrame, limits: DataFrame, since=None) -> DataFrame:
    """Running min and max per engine and limited channel (a stateful aggregate)."""
    return _limited(stream, limits, since).groupBy(
        "engine_id", "reading_type", "check_order", "low", "high").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def _start(extremes: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, mode: str = "complete") -> StreamingQuery:
    writer = (extremes.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


FLEET_STATUS_SCHEMA = "engine_id STRING, status STRING, channels_seen INT"
ALERTS_SCHEMA = ("engine_id STRING, reading_type STRING, side STRING, value DOUBLE, "
                 "threshold DOUBLE")


def start_fleet_status(stream: DataFrame, limits: DataFrame, output: str, checkpoint: str,
                       since=None, margin: float = 0.1,
                       available_now: bool = False) -> StreamingQuery:
    """Keep every engine's worst-channel colour current in ``output``."""
    def on_batch(channels: DataFrame, epoch_id: int) -> None:
        rated = health.rate_channels(channels, margin)
        status = health.engine_status(rated, policy="worst").select(
            "engine_id", "status", "channels_seen")
        write_epoch(status, output, epoch_id)

    return _start(channel_extremes_stream(stream, limits, since), on_batch, checkpoint,
                  available_now)


def start_alerts(stream: DataFrame, limits: DataFrame, output: str, checkpoint: str,
                 since=None, available_now: bool = False) -> StreamingQuery:
    """Keep the alert table (one row per breached side) current in ``output``."""
    def on_batch(channels: DataFrame, epoch_id: int) -> None:
        write_epoch(health.threshold_alerts(channels), output, epoch_id)

    return _start(channel_extremes_stream(stream, limits, since), on_batch, checkpoint,
                  available_now)


EXTREMES_SCHEMA = ("engine_id STRING, reading_type STRING, n BIGINT, min_value DOUBLE, "
                   "max_value DOUBLE")


def start_channel_extremes(stream: DataFrame, output: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Running count, min and max per engine and channel; only an id's first arrival counts.

    The state store keeps every id (no lateness cut-off) with its earliest copy
    by ``received_at`` and the time of the micro-batch that brought it, so a
    re-sent reading is dropped however late it comes, and also when it shares a
    micro-batch with the first. An id whose first copy has no usable value never
    counts. The extremes of a micro-batch's new ids are added to the table of
    the epoch before it. The ids are kept on local disk, so a micro-batch costs
    what it brings, and not a copy of all ids seen before.
    """
    batch_time = F.current_timestamp()  # one value per micro-batch, kept when it is replayed
    ids = stream.withColumn("batch", batch_time).groupBy("id").agg(
        F.min(F.struct("received_at", "engine_id", "reading_type", "value")).alias("first"),
        F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))

    def on_batch(changed: DataFrame, epoch_id: int) -> None:
        new = (changed.where("first_batch = last_batch").select("first.*").where(usable_value())
               .select("engine_id", "reading_type", F.lit(1).cast("bigint").alias("n"),
                       F.col("value").alias("min_value"), F.col("value").alias("max_value")))
        known = read_latest(changed.sparkSession, output, EXTREMES_SCHEMA, before=epoch_id)
        write_epoch(known.unionByName(new).groupBy("engine_id", "reading_type").agg(
            F.sum("n").alias("n"), F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value")), output, epoch_id)

    with state_on_disk(stream.sparkSession):
        return _start(ids, on_batch, checkpoint, available_now, mode="update")


HOURLY_EXTREMES_SCHEMA = ("engine_id STRING, hour TIMESTAMP_NTZ, reading_type STRING, check_order INT, "
                          "low DOUBLE, high DOUBLE, min_value DOUBLE, max_value DOUBLE")


def start_windowed_status(stream: DataFrame, limits: DataFrame, output: str, checkpoint: str,
                          lateness: str = "2 hours", available_now: bool = False) -> StreamingQuery:
    """Hourly channel extremes with an event-time watermark; ``read_windowed_status`` rates them.

    Readings are grouped into one-hour event-time windows. Every micro-batch
    writes the extremes of the hours it changed, so an hour can be read while
    it is still open. A reading that arrives more than ``lateness`` after the
    end of its hour (by ``received_at``) is dropped. Spark's watermark alone
    only promises to keep data within the delay; this row rule makes the cut
    exact, and for a stream in arrival order the watermark never passes an
    hour before every reading the rule keeps has arrived.
    """
    hour_end = F.window("timestamp", "1 hour").end
    on_time = F.col("received_at") <= hour_end + F.expr(f"INTERVAL '{lateness}'")
    # Watermarks need a zoned event time. The zone-less wall-clock time is
    # mapped to the instant with the same UTC wall clock (through seconds
    # since 1970), so hours line up whatever the session time zone is.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, F.col("timestamp"))
    timed = stream.where(on_time).withColumn("_event_time", F.timestamp_seconds(seconds))
    windows = (_limited(timed.withWatermark("_event_time", lateness), limits, None)
               .groupBy(F.window("_event_time", "1 hour").alias("w"), "engine_id", "reading_type",
                        "check_order", "low", "high")
               .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value")))

    def on_batch(channels: DataFrame, epoch_id: int) -> None:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        hour = F.timestamp_add("SECOND", F.unix_seconds(F.col("w.start")), epoch)
        write_epoch(channels.withColumn("hour", hour).drop("w"), output, epoch_id)

    writer = (windows.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_windowed_status(spark: SparkSession, output: str, margin: float = 0.1) -> DataFrame:
    """Colour of every engine and hour so far: engine_id, hour, status, channels_seen."""
    changes = read_appended(spark, output, HOURLY_EXTREMES_SCHEMA)
    channels = changes.groupBy("engine_id", "hour", "reading_type", "check_order", "low", "high").agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    return health.engine_status(health.rate_channels(channels, margin), keys=("engine_id", "hour")).select(
        "engine_id", "hour", "status", "channels_seen")
