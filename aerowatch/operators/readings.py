"""Row-level selection over readings: filters, projections and de-duplication.

Filters are written on bare columns so Catalyst pushes them into the Parquet
scan (engine list, start time and channel become ``PushedFilters``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.functions.columns import ntz_literal, parse_start_time, usable_value

# Rows that ``spread_by`` gives to one task.
ROWS_PER_TASK = 500_000


def spread_by(df: DataFrame, columns: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out by ``columns`` to as many tasks as its rows need.

    Grouping or ordering by these columns, or by more, then takes no other
    shuffle, and the memory of a task does not grow with the table. ``counted``
    is a table of about as many rows that is cheaper to count.
    """
    n_rows = (df if counted is None else counted).count()
    return df.repartition(max(1, math.ceil(n_rows / ROWS_PER_TASK)), *columns)


def select_readings(readings: DataFrame, engines: Iterable[str] | None = None,
                    since: str | datetime | None = None,
                    channels: Iterable[str] | None = None) -> DataFrame:
    """Readings of the given engines and channels taken at or after ``since``.

    Names match exactly (case and white space count); there is no end bound.
    This is a pure filter: copies, null and NaN values are kept as stored.
    """
    out = readings
    if engines is not None:
        out = out.where(F.col("engine_id").isin(list(engines)))
    if since is not None:
        out = out.where(F.col("timestamp") >= ntz_literal(since))
        if "day" in readings.columns:
            # Readings stored by day: skip the folders of earlier days.
            out = out.where(F.col("day") >= F.lit(parse_start_time(since).date()))
    if channels is not None:
        out = out.where(F.col("reading_type").isin(list(channels)))
    return out


def channel_values(readings: DataFrame, channel: str) -> DataFrame:
    """One channel's readings projected to id, engine_id, timestamp, value."""
    return readings.where(F.col("reading_type") == channel).select(
        "id", "engine_id", "timestamp", "value")


def usable_readings(readings: DataFrame, since: str | datetime | None = None) -> DataFrame:
    """Readings whose value is a number, optionally from ``since`` on."""
    out = readings.where(usable_value("value"))
    if since is not None:
        out = select_readings(out, since=since)
    return out


def latest_copy(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy with the latest ``order`` value.

    Re-sent readings arrive again with a later arrival time; the latest copy
    is the reading's current version. Ties are broken on the remaining
    columns so the choice is the same on every run. The shuffle is on the
    reading id, which has no hot values, and the rank-1 filter lets Spark
    drop superseded copies before the exchange.
    """
    others = [c for c in df.columns if c not in (key, order)]
    if order in df.columns:
        ordering = [F.col(order).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    else:
        ordering = [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(key).orderBy(*ordering)
    return (df.withColumn("_copy_rank", F.row_number().over(w))
              .where(F.col("_copy_rank") == 1)
              .drop("_copy_rank"))


def first_arrival(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy that arrived first."""
    others = [c for c in df.columns if c not in (key, order)]
    ordering = [F.col(order).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    w = Window.partitionBy(key).orderBy(*ordering)
    return (df.withColumn("_copy_rank", F.row_number().over(w))
              .where(F.col("_copy_rank") == 1)
              .drop("_copy_rank"))
