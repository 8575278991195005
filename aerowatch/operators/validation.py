"""Cross-validation of the failure model on engines that it has never seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowatch.operators.joins import bounded_broadcast
from aerowatch.operators.model import FailureModel, fit_logistic
from aerowatch.operators.scaling import fit_scaler, standardize
from aerowatch.operators.sequences import number_rows
from aerowatch.session import materialize


def with_engine_folds(snapshots: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold``, 1 to ``folds``: all of an engine's rows in one, engines dealt evenly.

    Engines are dealt in the order of a hash of the seed and their name, so the
    folds depend on nothing else.
    """
    hashed = snapshots.select("engine_id").distinct().withColumn(
        "hash", F.xxhash64(F.lit(seed), F.col("engine_id")))
    dealt = number_rows(hashed, (), ("hash", "engine_id"), F.shiftright("hash", 48), name="place")
    fold = ((F.col("place") - 1) % folds + 1).cast("int")
    return snapshots.join(bounded_broadcast(dealt.select("engine_id", fold.alias("fold"))), "engine_id")


def cross_validate(snapshots: DataFrame, folds: int = 5, seed: int = 42, c: float = 1.0) -> DataFrame:
    """Failure probability of every labelled snapshot by a model of the other folds' engines.

    Scaling and fit see the other folds only. Where these hold one label alone,
    no model can be fitted and ``probability`` is null.
    Output: engine_id, timestamp, fold, failure, probability.
    """
    folded = materialize(with_engine_folds(snapshots, folds, seed))
    labels = {r["fold"]: {r["lowest"], r["highest"]} for r in folded.groupBy("fold").agg(
        F.min("failure").alias("lowest"), F.max("failure").alias("highest")).collect()}

    def scored(fold: int) -> DataFrame:
        held_out, others = folded.where(F.col("fold") == fold), folded.where(F.col("fold") != fold)
        if len(set().union(*[seen for k, seen in labels.items() if k != fold])) < 2:
            return held_out.withColumn("probability", F.lit(None).cast("double"))
        scaler = fit_scaler(others)
        return FailureModel(scaler, fit_logistic(standardize(others, scaler), c=c)).transform(held_out)

    parts = [scored(fold) for fold in sorted(labels)] or [
        folded.withColumn("probability", F.lit(None).cast("double"))]
    columns = ("engine_id", "timestamp", "fold", "failure", "probability")
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])


def validation_shares(scored: DataFrame) -> DataFrame:
    """Share of failed snapshots found and of healthy ones falsely flagged, in one row.

    Output: n_failed, found_share, n_healthy, false_alarm_share.
    """
    flagged = (F.col("probability") > 0.5).cast("double")
    failed, healthy = F.col("failure") == 1, F.col("failure") == 0
    return scored.where("probability is not null").agg(
        F.count_if(failed).alias("n_failed"), F.avg(F.when(failed, flagged)).alias("found_share"),
        F.count_if(healthy).alias("n_healthy"), F.avg(F.when(healthy, flagged)).alias("false_alarm_share"))
