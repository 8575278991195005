"""Typed readers for the telemetry tables.

Every reader passes an explicit schema, so Spark reads only the footer
metadata it needs and prunes columns and row groups from the filters the
operators add later. Paths are always arguments: a table is either a path to
a Parquet file or folder, or a data folder plus a table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowatch import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_readings(spark: SparkSession, path: str, day_partitions: bool = False) -> DataFrame:
    """Monitoring readings: id, timestamp, engine, channel, value, delivery file, arrival.

    With ``day_partitions`` the table is stored in ``day=YYYY-MM-DD`` folders
    (the calendar day of ``timestamp``); the ``day`` column is then read too,
    and start-time filters also prune whole folders.
    """
    if day_partitions:
        return _read(spark, path, schemas.READINGS + ", day DATE")
    return _read(spark, path, schemas.READINGS)


def read_labelled_readings(spark: SparkSession, path: str) -> DataFrame:
    """Earlier readings with a failure label (null where the engine is unlabelled)."""
    return _read(spark, path, schemas.LABELLED_READINGS)


def read_engines(spark: SparkSession, path: str) -> DataFrame:
    """The fleet roster, one row per engine."""
    return _read(spark, path, schemas.ENGINES)


def read_limits_text(spark: SparkSession, path: str) -> DataFrame:
    """Per-channel limits as delivered, with low and high as decimal text."""
    return _read(spark, path, schemas.LIMITS_TEXT)


def read_input_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Feature vectors to score with the fixed-weight neuron."""
    return _read(spark, path, schemas.INPUT_VECTORS)


def read_weight_sets(spark: SparkSession, path: str) -> DataFrame:
    """Named neuron weight vectors with their bias."""
    return _read(spark, path, schemas.WEIGHT_SETS)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivered CSV text, one row per physical line."""
    return _read(spark, path, schemas.CSV_LINES)


def limits_from_rows(spark: SparkSession, rows=schemas.DEFAULT_LIMITS) -> DataFrame:
    """A limits table (decimal text) from literal rows, by default the standard limits."""
    return spark.createDataFrame(list(rows), schemas.LIMITS_TEXT)
