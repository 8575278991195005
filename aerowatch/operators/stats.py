"""Reading statistics: per-channel extremes and means, trends, profile, sketches.

Statistics that count readings treat copies of a reading id once: the
latest copy stands for the reading. The de-duplication shuffles on the id,
which has no hot values, and every later aggregate runs a partial
(map-side) step first, so an engine holding a large share of the rows does
not create a straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.functions.columns import usable_value, with_decimal_text
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.operators.readings import latest_copy, spread_by, usable_readings
from aerowatch.operators.sequences import CHUNK_TARGET_ROWS, balanced_range_chunks, number_rows
from aerowatch.session import materialize

CHANNEL_KEYS = ("engine_id", "reading_type")


def distinct_usable(readings: DataFrame,
                    columns=("engine_id", "reading_type", "value")) -> DataFrame:
    """Usable readings, one row per id (the latest copy), with ``columns``."""
    wanted = ["id", *[c for c in columns if c != "id"], "received_at"]
    return latest_copy(usable_readings(readings).select(*wanted))


def exact_medians(rows: DataFrame, keys: tuple[str, ...], value: str, name: str,
                  target_rows: int = CHUNK_TARGET_ROWS) -> DataFrame:
    """The exact median of ``value`` per ``keys``, as column ``name``.

    A key's values are numbered in order, and only the middle one or two are
    kept. Keys of more than ``target_rows`` rows, which one task should not
    order, are range-partitioned by value and numbered across the ranges.
    ``rows`` is read several times and needs an ``id``, which spreads rows of
    equal value. Rows without a key are left out.
    """
    middle = F.col("rank").between(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)

    def medians(numbered: DataFrame) -> DataFrame:
        return numbered.where(middle).groupBy(*keys).agg(F.avg(value).alias(name))

    rows = rows.select(*keys, value, "id").dropna(subset=list(keys))
    sizes = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > target_rows))
    busy = bounded_broadcast(sizes)
    by_key = Window.partitionBy(*keys)
    found = medians(spread_by(rows.join(busy, list(keys), "left_anti").drop("id"), keys, counted=rows)
                    .withColumn("rank", F.row_number().over(by_key.orderBy(value)))
                    .withColumn("n", F.count(F.lit(1)).over(by_key)))
    if sizes.isEmpty():
        return found
    chunked = balanced_range_chunks(rows.join(busy, list(keys), "left_semi"), [*keys, value, "id"])
    numbered = number_rows(chunked, keys, [value], None, name="rank", checkpoint_input=False)
    return found.unionByName(medians(numbered.join(busy, list(keys))))


def channel_stats(readings: DataFrame) -> DataFrame:
    """Count, lowest, highest and mean usable value per engine and channel."""
    return distinct_usable(readings).groupBy(*CHANNEL_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def channel_min(readings: DataFrame) -> DataFrame:
    """Lowest usable value per engine and channel; repeats change nothing."""
    return usable_readings(readings).groupBy(*CHANNEL_KEYS).agg(F.min("value").alias("min_value"))


def channel_max(readings: DataFrame) -> DataFrame:
    """Highest usable value per engine and channel; NaN never wins."""
    return usable_readings(readings).groupBy(*CHANNEL_KEYS).agg(F.max("value").alias("max_value"))


def channel_avg(readings: DataFrame) -> DataFrame:
    """Mean usable value per engine and channel, each reading id once."""
    return distinct_usable(readings).groupBy(*CHANNEL_KEYS).agg(F.avg("value").alias("avg_value"))


def hour_of(column: str = "timestamp") -> F.Column:
    """Start of the hour as a zone-less timestamp (a tumbling one-hour window)."""
    return F.window(column, "1 hour").start


def hourly_channel_stats(readings: DataFrame) -> DataFrame:
    """Trend table: count, extremes and mean per engine, channel and hour."""
    rows = distinct_usable(readings, ("engine_id", "reading_type", "value", "timestamp"))
    return rows.withColumn("hour", hour_of()).groupBy(*CHANNEL_KEYS, "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


PROFILE_TEXT = ("engine_id", "reading_type", "source_file")


def readings_profile(readings: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and extremes per column, channels pooled.

    One aggregate pass over every stored row. ``n`` counts entries that are
    neither null nor NaN; text columns get extremes by code-point order and
    no mean. Extremes are text: ids in plain digits, values as their shortest
    round-trip decimal.
    """
    value = F.when(usable_value("value"), F.col("value"))
    aggs = [
        F.count("id").alias("id_n"), F.avg("id").alias("id_mean"),
        F.stddev_samp("id").alias("id_sd"),
        F.min("id").alias("id_min"), F.max("id").alias("id_max"),
        F.count(value).alias("value_n"), F.avg(value).alias("value_mean"),
        F.stddev_samp(value).alias("value_sd"), F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
    ]
    for c in PROFILE_TEXT:
        aggs += [F.count(c).alias(f"{c}_n"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    one = with_decimal_text(with_decimal_text(readings.agg(*aggs), "value_min", "value_min_text"),
                            "value_max", "value_max_text")
    null_double = F.lit(None).cast("double")

    def numeric(name: str, min_text: F.Column, max_text: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_n").alias("n"),
                        F.col(f"{name}_mean").alias("mean"), F.col(f"{name}_sd").alias("stddev"),
                        min_text.alias("min_value"), max_text.alias("max_value"))

    def text(name: str) -> F.Column:
        return F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_n").alias("n"),
                        null_double.alias("mean"), null_double.alias("stddev"),
                        F.col(f"{name}_min").alias("min_value"),
                        F.col(f"{name}_max").alias("max_value"))

    rows = [
        numeric("id", F.col("id_min").cast("string"), F.col("id_max").cast("string")),
        text("engine_id"),
        text("reading_type"),
        numeric("value", F.col("value_min_text"), F.col("value_max_text")),
        text("source_file"),
    ]
    return one.select(F.inline(F.array(*rows)))


def approx_value_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each channel's values.

    ``percentile_approx`` keeps a mergeable sketch per channel, so the cost is
    one partial aggregate per task plus a merge; the rank error is at most
    ``1 / accuracy`` (0.01% by default). ``n`` is exact.
    """
    rows = distinct_usable(readings, ("reading_type", "value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("reading_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "reading_type", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def approx_active_engines_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct engines reporting per day (HyperLogLog++), exact row counts."""
    return readings.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("engine_id", rsd).alias("n_engines"),
        F.count(F.lit(1)).alias("n_rows"),
    )
