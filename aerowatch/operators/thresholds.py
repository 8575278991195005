"""Per-channel limits: loading, warning bands and attaching them to readings.

Limits arrive as decimal text. They are validated and cast to doubles once;
a value that is not a plain decimal number fails the job instead of turning
into a null limit that would silently rate every reading green.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.functions.columns import usable_value
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.operators.sequences import balanced_range_chunks

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _strict_double(column: str) -> F.Column:
    text = F.col(column)
    return F.when(
        text.rlike(DECIMAL_TEXT), text.cast("double")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"limit {column} is not a decimal number: "),
                               F.coalesce(text, F.lit("null"))))
    ).cast("double")


def typed_limits(limits_text: DataFrame) -> DataFrame:
    """Limits with ``low`` and ``high`` as doubles; bad text fails the job.

    Output: reading_type, low, high, check_order. ``reading_type`` is kept
    verbatim, so matching against readings is exact (case and spaces count).
    """
    return limits_text.select(
        "reading_type",
        _strict_double("low").alias("low"),
        _strict_double("high").alias("high"),
        F.col("check_order").cast("int").alias("check_order"),
    )


def warning_bands(limits: DataFrame, margin: float = 0.1) -> DataFrame:
    """Warning edges ``margin`` inside each limit, and whether green is possible.

    ``warn_low = low * (1 + margin)`` and ``warn_high = high * (1 - margin)``
    are double products, so a low limit of 50 gives 55.00000000000001. Green
    needs a value strictly above ``warn_low`` and strictly below ``warn_high``;
    with overlapping bands (voltage under the default limits) it never occurs.
    """
    low_factor, high_factor = 1.0 + margin, 1.0 - margin
    return limits.select(
        "reading_type", "low", "high",
        (F.col("low") * F.lit(low_factor)).alias("warn_low"),
        (F.col("high") * F.lit(high_factor)).alias("warn_high"),
    ).withColumn("green_possible", F.col("warn_low") < F.col("warn_high"))


def with_warning_edges(limits: DataFrame, margin: float = 0.1) -> DataFrame:
    """Limits plus ``warn_low`` and ``warn_high``, keeping ``check_order``."""
    low_factor, high_factor = 1.0 + margin, 1.0 - margin
    return limits.withColumns({
        "warn_low": F.col("low") * F.lit(low_factor),
        "warn_high": F.col("high") * F.lit(high_factor),
    })


def attach_thresholds(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Each reading with its channel's low, high and check order.

    An inner join on the exact channel name: readings of channels without
    limits drop out, everything else (copies, null and NaN values) is kept.
    The limits side is broadcast after a size check, so the readings are
    never shuffled for this join.
    """
    return readings.join(bounded_broadcast(limits), "reading_type", "inner")


def limits_from_failures(labelled: DataFrame) -> DataFrame:
    """Per channel and side, the limit that best separates failed from healthy readings.

    Every usable value of a channel is tried as its limit. The best one has the
    largest difference between the share of failed readings it catches and the
    share of healthy ones, compared in whole numbers; of equal ones, that which
    catches the fewest readings. Sides on which no limit tells them apart, and
    channels without failed or without healthy readings, are left out.
    Output: reading_type, side, threshold, caught_share, false_alarm_share.
    """
    counts = (labelled.where(usable_value() & F.col("failure").isin(0, 1) & F.col("reading_type").isNotNull())
              .groupBy("reading_type", "value")
              .agg(F.sum("failure").alias("failed"), F.sum(1 - F.col("failure")).alias("healthy")))
    # Running totals in value order: within ranges of values, then across the few ranges.
    ranged = balanced_range_chunks(counts, ["reading_type", "value"])
    sums = [F.sum(c).alias(f"range_{c}") for c in ("failed", "healthy")]
    ranges = ranged.groupBy("reading_type", "_chunk").agg(*sums)
    earlier = Window.partitionBy("reading_type").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("reading_type")
    offsets = ranges.select("reading_type", "_chunk", *[
        column for c in ("failed", "healthy") for column in (
            F.coalesce(F.sum(f"range_{c}").over(earlier), F.lit(0)).alias(f"{c}_before"),
            F.sum(f"range_{c}").over(whole).alias(f"all_{c}"))])
    upward = Window.partitionBy("reading_type", "_chunk").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    up_to = ranged.withColumns({f"{c}_to": F.sum(c).over(upward) for c in ("failed", "healthy")}) \
        .join(bounded_broadcast(offsets), ["reading_type", "_chunk"]) \
        .where("all_failed > 0 and all_healthy > 0")
    caught = {"low": [F.col(f"{c}_before") + F.col(f"{c}_to") for c in ("failed", "healthy")],
              "high": [F.col(f"all_{c}") - F.col(f"{c}_before") - F.col(f"{c}_to") + F.col(c)
                       for c in ("failed", "healthy")]}
    sides = F.array(*[F.struct(F.lit(side).alias("side"), failed.alias("caught"), healthy.alias("alarms"))
                      for side, (failed, healthy) in caught.items()])
    exact = "decimal(19,0)"
    gain = (F.col("caught").cast(exact) * F.col("all_healthy").cast(exact)
            - F.col("alarms").cast(exact) * F.col("all_failed").cast(exact))
    best = (up_to.select("reading_type", "value", "all_failed", "all_healthy", F.inline(sides))
            .withColumn("gain", gain).where("gain > 0")
            .groupBy("reading_type", "side")
            .agg(F.max(F.struct("gain", (-F.col("caught") - F.col("alarms")).alias("fewest"), "value",
                                (F.col("caught") / F.col("all_failed")).alias("caught_share"),
                                (F.col("alarms") / F.col("all_healthy")).alias("false_alarm_share"))).alias("best")))
    return best.select("reading_type", "side", F.col("best.value").alias("threshold"),
                       "best.caught_share", "best.false_alarm_share")
