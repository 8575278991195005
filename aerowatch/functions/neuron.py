"""Fixed-weight neuron: weighted sum plus bias, then a step activation.

Both steps are native array expressions (``zip_with`` and ``aggregate``),
evaluated inside generated code for every row. Output 1 means healthy; it
is the opposite polarity of the failure label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowatch.operators.joins import bounded_broadcast


def linear_score(inputs: Column, weights: Column, bias: Column) -> Column:
    """``sum(inputs[i] * weights[i]) + bias`` in double arithmetic.

    Null when the inputs are null or empty, when the lengths differ or when
    an element is null. A NaN element makes the score NaN.
    """
    valid = (inputs.isNotNull() & (F.size(inputs) > 0) & (F.size(inputs) == F.size(weights))
             & ~F.exists(inputs, lambda x: x.isNull()))
    dot = F.aggregate(F.zip_with(inputs, weights, lambda x, w: x * w), F.lit(0.0),
                      lambda acc, v: acc + v)
    return F.when(valid, dot + bias)


def step_classify(score: Column) -> Column:
    """1 when the score is strictly positive, 0 when not (NaN included), null stays null."""
    return (F.when(score.isNull(), F.lit(None))
            .when((score > 0) & ~F.isnan(score), F.lit(1))
            .otherwise(F.lit(0))).cast("int")


def weight_set_rows(weight_sets: DataFrame, names: Sequence[str]) -> list:
    """The named weight sets as (name, weights, bias) tuples."""
    found = (weight_sets.where(F.col("weight_set").isin(list(names)))
             .select("weight_set", "weights", "bias").collect())
    missing = set(names) - {r["weight_set"] for r in found}
    if missing:
        raise ValueError(f"unknown weight sets: {sorted(missing)}")
    return [(r["weight_set"], list(r["weights"]), float(r["bias"])) for r in found]


def _array_literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def score_with(df: DataFrame, inputs: str, weights: Sequence[float], bias: float) -> DataFrame:
    """Adds ``score`` for one weight vector."""
    return df.withColumn("score", linear_score(F.col(inputs), _array_literal(weights),
                                               F.lit(float(bias))))


def score_all_sets(df: DataFrame, inputs: str, weight_sets: DataFrame) -> DataFrame:
    """One output row per input row and weight set, with ``weight_set`` and ``score``.

    Every vector meets every set. A weight-set table of proven size is
    broadcast, so the pairs are made where the vectors are read.
    """
    sets = weight_sets.select("weight_set", F.col("weights").alias("_weights"), F.col("bias").alias("_bias"))
    others = [c for c in df.columns if c != inputs]
    return df.crossJoin(bounded_broadcast(sets)).select(
        *others, "weight_set", linear_score(F.col(inputs), F.col("_weights"), F.col("_bias")).alias("score"))
