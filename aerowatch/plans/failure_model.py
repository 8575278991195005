"""Failure model jobs: features, scaling, split, fit, accuracy and prediction.

The training input is the labelled readings, pivoted to one snapshot per
engine and time, gap-filled per engine and reduced to complete snapshots.
The snapshots are checkpointed once into the shared checkpoint folder,
since counting, scaling, splitting and the optimiser's passes all read them;
a lost executor then re-reads them instead of recomputing the pivot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.functions.columns import ntz_literal, parse_start_time
from aerowatch.functions.neuron import score_with, step_classify, weight_set_rows
from aerowatch.operators import features, health
from aerowatch.operators.model import FailureModel, accuracy, fit_logistic, predict
from aerowatch.operators.readings import latest_copy
from aerowatch.operators.scaling import fit_scaler, scaler_statistics, standardize
from aerowatch.operators.split import split_rows
from aerowatch.operators.validation import cross_validate, validation_shares
from aerowatch.plans.monitoring import (
    DEFAULT_MARGIN,
    MONITORING_START,
    load_engines,
    load_limits,
    load_readings,
    write_result,
)
from aerowatch.schemas import FEATURE_CHANNELS
from aerowatch.session import materialize
from aerowatch.sources.tables import read_labelled_readings, read_weight_sets, table_path

SPLIT_SEED = 42
TEST_FRACTION = 0.2
C = 1.0


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_readings(spark, table_path(data_dir, "labelled_readings"))


def labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled snapshots, checkpointed for repeated use."""
    return materialize(features.complete_snapshots(load_labelled(spark, data_dir)))


def pivot_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per engine and time, channel means, highest label."""
    return features.pivot_snapshots(load_labelled(spark, data_dir))


def pivot_by_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per usable labelled reading, only its own channel filled."""
    return features.pivot_by_reading(load_labelled(spark, data_dir))


def feature_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, the four features in fixed order, then the label."""
    return features.feature_columns(features.pivot_snapshots(load_labelled(spark, data_dir)))


def forward_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with gaps filled from the engine's nearest earlier value."""
    return features.fill_snapshots(features.pivot_snapshots(load_labelled(spark, data_dir)),
                                   direction="forward")


def backward_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots forward-filled, then remaining gaps filled from the nearest later value."""
    return features.fill_snapshots(features.pivot_snapshots(load_labelled(spark, data_dir)),
                                   direction="both")


def global_fill_by_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading-grain rows filled forward then backward in id order across engines."""
    return features.fill_by_id(features.pivot_by_reading(load_labelled(spark, data_dir)))


def scaler_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over the complete snapshots."""
    return scaler_statistics(features.complete_snapshots(load_labelled(spark, data_dir)))


def standardize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete snapshots z-scored by the statistics of all of them."""
    snaps = labelled_snapshots(spark, data_dir)
    return standardize(snaps, fit_scaler(snaps)).select(
        "engine_id", "timestamp", "failure", *FEATURE_CHANNELS)


def train_test_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the complete snapshots with an exact test size."""
    snaps = labelled_snapshots(spark, data_dir)
    return split_rows(snaps, ("engine_id", "timestamp"), TEST_FRACTION, SPLIT_SEED) \
        .select("engine_id", "timestamp", "failure", "split")


def standardize_on_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots z-scored with statistics fitted on the training split only."""
    snaps = labelled_snapshots(spark, data_dir)
    split = materialize(split_rows(snaps, ("engine_id", "timestamp"), TEST_FRACTION, SPLIT_SEED))
    stats = fit_scaler(split.where(F.col("split") == "train"))
    return standardize(split, stats).select(
        "engine_id", "timestamp", "split", "failure", *FEATURE_CHANNELS)


def _fit_all(spark: SparkSession, data_dir: str) -> tuple[FailureModel, DataFrame, DataFrame]:
    snaps = labelled_snapshots(spark, data_dir)
    stats = fit_scaler(snaps)
    scaled = standardize(snaps, stats)
    return FailureModel(stats, fit_logistic(scaled, c=C)), snaps, scaled


def fit_on_all(spark: SparkSession, data_dir: str) -> FailureModel:
    """Scaler and model fitted on all complete snapshots (no split)."""
    fitted, _, _ = _fit_all(spark, data_dir)
    return fitted


def logistic_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the model fitted on all standardised complete snapshots."""
    return fit_on_all(spark, data_dir).model.to_frame(spark)


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of that model on the snapshots it was fitted on."""
    fitted, _, scaled = _fit_all(spark, data_dir)
    return accuracy(predict(scaled, fitted.model))


def train_failure_model(snapshots: DataFrame, keys=("engine_id", "timestamp"),
                        scale_on: str = "train", seed: int = SPLIT_SEED,
                        test_fraction: float = TEST_FRACTION, c: float = C):
    """Split, scale, fit and evaluate; returns (model, accuracy per split).

    ``scale_on='train'`` fits the scaler on the training rows only;
    ``'all'`` fits it on every row before the split, so the test rows shape the scaling too.
    """
    if scale_on == "all":
        stats = fit_scaler(snapshots)
    split = materialize(split_rows(snapshots, keys, test_fraction, seed))
    train = split.where(F.col("split") == "train")
    if scale_on == "train":
        stats = fit_scaler(train)
    elif scale_on != "all":
        raise ValueError("scale_on must be 'train' or 'all'")
    model = fit_logistic(standardize(train, stats), c=c)
    fitted = FailureModel(stats, model)
    report = accuracy(fitted.transform(split), by="split")
    return fitted, report


def failure_model_training(spark: SparkSession, data_dir: str,
                           model_output: str | None = None) -> DataFrame:
    """Train the failure classifier and report train and test accuracy.

    With ``model_output`` the scaler statistics and coefficients are stored
    there for later scoring.
    """
    fitted, report = train_failure_model(labelled_snapshots(spark, data_dir))
    if model_output:
        fitted.save(spark, model_output)
    return report


def failure_model_by_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading-grain variant of the model: one row per labelled reading,
    fills across all rows in id order, scaling on all rows, split keyed by id."""
    rows = features.fill_by_id(features.pivot_by_reading(load_labelled(spark, data_dir)))
    _, report = train_failure_model(materialize(rows), keys=("id",), scale_on="all")
    return report


def failure_prediction(spark: SparkSession, data_dir: str,
                       model: FailureModel | None = None,
                       model_path: str | None = None) -> DataFrame:
    """Failure probability and class for every complete monitoring snapshot.

    The model (given, loaded from ``model_path``, or else fitted on all
    labelled snapshots) is applied with its stored statistics; the new rows
    are never used for fitting.
    """
    if model is None and model_path:
        model = FailureModel.load(spark, model_path)
    if model is None:
        model = fit_on_all(spark, data_dir)
    snaps = features.monitoring_snapshots(load_readings(spark, data_dir))
    return model.transform(snaps).select("engine_id", "timestamp", "probability", "prediction")


def maintenance_worklist(spark: SparkSession, data_dir: str, model: FailureModel,
                         start: str = MONITORING_START, margin: float = DEFAULT_MARGIN,
                         limits_path: str | None = None) -> DataFrame:
    """Engines that crossed a limit since ``start`` or whose failure ``model`` predicts.

    Gaps in the snapshots are filled from an engine's whole series; only
    snapshots since ``start`` count.
    """
    since, readings, roster = parse_start_time(start), load_readings(spark, data_dir), load_engines(spark, data_dir)
    snapshots = features.monitoring_snapshots(latest_copy(readings)).where(F.col("timestamp") >= ntz_literal(since))
    risk = model.transform(snapshots).groupBy("engine_id").agg(F.max("probability").alias("max_probability"))
    status = health.fleet_status(readings, load_limits(spark, data_dir, limits_path), roster, since, margin)
    return health.maintenance_worklist(status, risk, roster)


def failure_model_validation(spark: SparkSession, data_dir: str, output: str | None = None,
                             shares_output: str | None = None) -> DataFrame:
    """Every labelled snapshot scored by a model trained on other engines only.

    With ``shares_output``, the shares of failures found and of false alarms are
    stored there, as one row.
    """
    scored = write_result(cross_validate(labelled_snapshots(spark, data_dir), seed=SPLIT_SEED, c=C), output)
    write_result(validation_shares(scored), shares_output)
    return scored


def neuron_snapshot_scoring(spark: SparkSession, data_dir: str,
                            weight_set: str = "w_guard") -> DataFrame:
    """Neuron output for every complete, unscaled labelled snapshot, beside its label."""
    [(_, weights, bias)] = weight_set_rows(
        read_weight_sets(spark, table_path(data_dir, "weight_sets")), [weight_set])
    snaps = features.complete_snapshots(load_labelled(spark, data_dir)) \
        .withColumn("_inputs", F.array(*[F.col(c) for c in FEATURE_CHANNELS]))
    scored = score_with(snaps, "_inputs", weights, bias)
    return scored.select("engine_id", "timestamp", "failure", "score",
                         step_classify(F.col("score")).alias("healthy"))
