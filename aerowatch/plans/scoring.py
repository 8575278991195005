"""Neuron scoring jobs over the stored input vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.functions.neuron import score_all_sets, score_with, step_classify, weight_set_rows
from aerowatch.sources.tables import read_input_vectors, read_weight_sets, table_path

DEFAULT_WEIGHT_SET = "w_guard"


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_vectors(spark, table_path(data_dir, "input_vectors"))


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weight_sets(spark, table_path(data_dir, "weight_sets"))


def neuron_scoring(spark: SparkSession, data_dir: str,
                   weight_set: str = DEFAULT_WEIGHT_SET) -> DataFrame:
    """Score and step output (1 = healthy) of every vector under one weight set."""
    [(_, weights, bias)] = weight_set_rows(_sets(spark, data_dir), [weight_set])
    scored = score_with(_vectors(spark, data_dir), "inputs", weights, bias)
    return scored.select("vector_id", "engine_id", "score",
                         step_classify(F.col("score")).alias("healthy"))


def linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every vector under every weight set."""
    vectors = _vectors(spark, data_dir).select("vector_id", "inputs")
    return score_all_sets(vectors, "inputs", _sets(spark, data_dir))


def step_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step output of every vector under every weight set."""
    return linear_scores(spark, data_dir).select(
        "vector_id", "weight_set", step_classify(F.col("score")).alias("healthy"))
