"""Time series per engine: sample times and the ordered points behind trend plots.

Every value keeps its own timestamp; series are ordered explicitly instead of
being paired by position, so missing or shuffled readings cannot move a value
to another time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowatch.operators.readings import select_readings, spread_by, usable_readings
from aerowatch.operators.sequences import number_in_balanced_chunks
from aerowatch.operators.stats import distinct_usable

# Channels with a trend plot, in panel order, and their names in its title.
PLOT_NAMES = {
    "voltage": "Voltage",
    "rotor_speed_rpm": "Rotor Speed (RPM)",
    "thrust_newton": "Thrust (Newton)",
    "temperature_celsius": "Temperature (Celsius)",
}


def sample_times(readings: DataFrame, since=None) -> DataFrame:
    """Distinct times each engine reported anything, with the ids reported then.

    Any channel and any value (null and NaN included) counts.
    Output: engine_id, timestamp, n_rows (distinct ids).
    """
    rows = select_readings(readings, since=since).select("engine_id", "timestamp", "id")
    return spread_by(rows, ["engine_id", "timestamp"]).groupBy("engine_id", "timestamp").agg(F.count_distinct("id").alias("n_rows"))


def sensor_series(readings: DataFrame, engines: Iterable[str] | None = None, since=None,
                  channels: Iterable[str] | None = None) -> DataFrame:
    """Time-ordered points per engine and channel, numbered from 1.

    One point per distinct usable reading id (its latest copy), ordered by
    timestamp then id. Numbering is chunked by day (busy days cut into time
    slices) so a busy engine's series is numbered by many tasks in parallel.
    ``engines``, ``since`` (inclusive) and ``channels`` choose the readings
    before anything is de-duplicated or numbered, so they reach the scan.
    Output: engine_id, reading_type, point_no, timestamp, id, value.
    """
    chosen = select_readings(readings, engines, since, channels)
    points = distinct_usable(chosen, ("engine_id", "reading_type", "timestamp", "value"))
    keys = ("engine_id", "reading_type")
    numbered = number_in_balanced_chunks(points, keys, ("timestamp", "id"), "timestamp",
                                         name="point_no")
    return numbered.select("engine_id", "reading_type", "point_no", "timestamp", "id", "value")


def engine_plot_data(readings: DataFrame, engine: str, since=None) -> DataFrame:
    """The points of one engine's trend plots, by panel and then in time order.

    Repeated rows give one point; different values at one time give one each.
    Output: panel (from 1), title, timestamp, value.
    """
    points = usable_readings(select_readings(readings, [engine], since, PLOT_NAMES))
    channel = F.col("reading_type")
    panel, label = F.lit(None).cast("int"), F.lit(None).cast("string")
    for number, (name, words) in enumerate(PLOT_NAMES.items(), start=1):
        panel, label = F.when(channel == name, number).otherwise(panel), F.when(channel == name, words).otherwise(label)
    title = F.concat(label, F.lit(" Readings : "), F.upper("engine_id"))
    return (points.select(panel.alias("panel"), title.alias("title"), "timestamp", "value")
            .distinct().orderBy("panel", "timestamp", "value"))
