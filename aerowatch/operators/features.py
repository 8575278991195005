"""Feature preparation: pivot long readings to wide snapshots, fill gaps, pick features.

A snapshot is one engine at one time. The pivot is a single conditional
aggregate keyed by (engine_id, timestamp): no pivot-value discovery pass and
no per-channel join. The channel list is a parameter, so the wide schema is
known before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowatch.functions.columns import usable_value
from aerowatch.operators.readings import latest_copy
from aerowatch.operators.sequences import (
    balanced_range_chunks,
    fill_in_balanced_chunks,
    fill_nulls,
)
from aerowatch.schemas import FEATURE_CHANNELS

SNAPSHOT_KEYS = ("engine_id", "timestamp")


def usable_labelled(labelled: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                    require_label: bool = True) -> DataFrame:
    """Rows that can feed the model: a numeric value of a feature channel (and a label)."""
    rows = labelled.where(usable_value("value") & F.col("reading_type").isin(list(channels)))
    if require_label:
        rows = rows.where(F.col("failure").isNotNull())
    return rows


def pivot_snapshots(labelled: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                    require_label: bool = True) -> DataFrame:
    """One wide row per engine and time, each channel the mean of its values there.

    ``failure`` is the highest label among the snapshot's rows. A channel
    without a value at that time is null.
    Output: engine_id, timestamp, failure, one column per channel.
    """
    rows = usable_labelled(labelled, channels, require_label)
    means = [F.avg(F.when(F.col("reading_type") == c, F.col("value"))).alias(c) for c in channels]
    return rows.groupBy(*SNAPSHOT_KEYS).agg(F.max("failure").cast("int").alias("failure"), *means)


def pivot_by_reading(labelled: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """Reading-grain pivot: one row per usable labelled reading, only its channel filled."""
    rows = usable_labelled(labelled, channels, require_label=True)
    return rows.select(
        "id", "engine_id", "timestamp", "failure",
        *[F.when(F.col("reading_type") == c, F.col("value")).alias(c) for c in channels])


def feature_columns(snapshots: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """Row keys, the features in fixed channel order, then the label."""
    return snapshots.select(*SNAPSHOT_KEYS, *channels, "failure")


def fill_snapshots(snapshots: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                   direction: str = "both") -> DataFrame:
    """Per-engine gap fill in time order: forward, backward, or forward then backward."""
    return fill_in_balanced_chunks(snapshots, channels, ("engine_id",), "timestamp", direction)


def fill_by_id(rows: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """Ungrouped fill over all rows in id order: forward, then backward.

    Values cross from one engine to the next, as in a fill over one frame
    sorted by id. The id order is cut into ranges of about equal row counts;
    only one summary row per range is carried across them.
    """
    chunked = balanced_range_chunks(rows, ("id",))
    return fill_nulls(chunked, channels, (), ("id",), None, "both",
                      checkpoint_input=False).drop("_chunk")


def complete_snapshots(labelled: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                       require_label: bool = True) -> DataFrame:
    """Pivoted, filled snapshots with every feature present."""
    filled = fill_snapshots(pivot_snapshots(labelled, channels, require_label), channels)
    complete = F.lit(True)
    for c in channels:
        complete = complete & F.col(c).isNotNull()
    return filled.where(complete)


def monitoring_snapshots(readings: DataFrame,
                         channels: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """Complete, filled snapshots of monitoring readings, each reading id once."""
    usable = readings.where(usable_value("value") & F.col("reading_type").isin(list(channels)))
    rows = latest_copy(usable.select("id", "timestamp", "engine_id", "reading_type", "value",
                                     "received_at"))
    rows = rows.withColumn("failure", F.lit(None).cast("int"))
    return complete_snapshots(rows, channels, require_label=False)
