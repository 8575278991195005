"""Logistic failure model: fit with MLlib, score with Column expressions.

The objective is the L2-penalised logistic loss
``0.5 * |w|^2 + C * sum(log-loss)`` with an unpenalised intercept. MLlib
minimises ``mean(log-loss) + regParam / 2 * |w|^2``, which has the same
minimiser for ``regParam = 1 / (C * n)``; its optimiser aggregates gradients
across executors, so fitting scales with the data. Scoring uses the five
fitted numbers as literals: no vector columns and no Python in the hot path.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.operators.scaling import ScalerStats, standardize
from aerowatch.schemas import FEATURE_CHANNELS


@dataclass(frozen=True)
class LogisticModel:
    """Fitted intercept and per-feature coefficients."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def score(self) -> F.Column:
        """Linear score ``b + w . x``; positive means failure is more likely."""
        total = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coefficients):
            total = total + F.col(c) * F.lit(float(w))
        return total

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))]
        rows += [(c, float(w)) for c, w in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def check_two_classes(df: DataFrame, label: str = "failure") -> int:
    """Number of rows; fails when the labels do not contain both classes."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("lo"),
                 F.max(label).alias("hi")).first()
    if row["n"] == 0 or row["lo"] == row["hi"]:
        raise ValueError("logistic fit needs rows of both classes; the input has one class")
    return int(row["n"])


def fit_logistic(df: DataFrame, features: Sequence[str] = FEATURE_CHANNELS,
                 label: str = "failure", c: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-10) -> LogisticModel:
    """Fit binary logistic regression minimising ``0.5 |w|^2 + C * total log-loss``."""
    n = check_two_classes(df, label)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(*features, F.col(label).cast("double").alias("_label")))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="binomial",
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    fitted = lr.fit(assembled)
    return LogisticModel(tuple(features), float(fitted.intercept),
                         tuple(float(w) for w in fitted.coefficients.toArray()))


def predict(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Adds ``probability`` of failure and ``prediction`` (1 when above 0.5)."""
    score = model.score()
    return df.withColumns({
        "probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-score)),
        "prediction": (score > 0).cast("int"),
    })


def accuracy(predictions: DataFrame, by: str | None = None, label: str = "failure") -> DataFrame:
    """Share of predictions equal to the label: per ``by`` group, or one row ``all``."""
    correct = (F.col("prediction") == F.col(label)).cast("double")
    if by is None:
        return predictions.agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy")) \
                          .select(F.lit("all").alias("split"), "n", "accuracy")
    return predictions.groupBy(F.col(by).alias("split")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"))


@dataclass(frozen=True)
class FailureModel:
    """A fitted scaler and classifier, ready to score new snapshots."""

    scaler: ScalerStats
    model: LogisticModel

    def transform(self, snapshots: DataFrame) -> DataFrame:
        """Standardise with the stored statistics and predict; no refit."""
        return predict(standardize(snapshots, self.scaler), self.model)

    def to_json(self) -> str:
        return json.dumps({
            "features": list(self.scaler.features), "means": list(self.scaler.means),
            "stddevs": list(self.scaler.stddevs), "n": self.scaler.n,
            "intercept": self.model.intercept, "coefficients": list(self.model.coefficients),
        })

    @staticmethod
    def from_json(text: str) -> FailureModel:
        d = json.loads(text)
        features = tuple(d["features"])
        return FailureModel(ScalerStats(features, tuple(d["means"]), tuple(d["stddevs"]), d["n"]),
                            LogisticModel(features, d["intercept"], tuple(d["coefficients"])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a one-row JSON table at a new ``path``."""
        spark.createDataFrame([(self.to_json(),)], "model STRING").coalesce(1) \
             .write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> FailureModel:
        return FailureModel.from_json(spark.read.schema("model STRING").json(path).first()["model"])
