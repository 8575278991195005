"""Z-score scaling with population statistics.

Fitting is one aggregate pass; the fitted statistics (two numbers per
feature) are the only thing brought to the driver, and applying them is
plain Column arithmetic with literals, so scaling never joins or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.schemas import FEATURE_CHANNELS


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and population standard deviation, with the row count."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    n: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.n, m, s) for f, m, s in zip(self.features, self.means, self.stddevs)]
        return spark.createDataFrame(rows, "feature STRING, n BIGINT, mean DOUBLE, stddev DOUBLE")


def scaler_statistics(df: DataFrame, features: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """One row per feature: n, mean and population standard deviation (divide by n)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col("n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"))
            for c in features]
    return one.select(F.inline(F.array(*rows)))


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURE_CHANNELS) -> ScalerStats:
    """Fit the scaler: one aggregate, one row back to the driver."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    return ScalerStats(tuple(features),
                       tuple(row[f"{c}__mean"] for c in features),
                       tuple(row[f"{c}__sd"] for c in features),
                       int(row["n"]))


def standardize(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace each feature by ``(x - mean) / stddev``; a zero deviation gives 0."""
    scaled = {}
    for c, mean, sd in zip(stats.features, stats.means, stats.stddevs):
        if sd is None or sd == 0.0:
            scaled[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled[c] = (F.col(c) - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(scaled)
