"""A readings table keyed by id, maintained from deliveries over time.

Each delivery is stored as it came, as plain Parquet in a folder of its own:

    <table>/delivery=<name>/...

The current table holds, for each id, its copy with the latest arrival, so a
reading that was sent again never counts twice. That also makes every step
safe to repeat: a delivery whose write completed is skipped, and one that was
cut short is written again in full, where its repeated rows change nothing.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from aerowatch import schemas
from aerowatch.operators.readings import latest_copy, spread_by
from aerowatch.plans.monitoring import write_result
from aerowatch.streaming.epochs import folders, is_committed

READING_COLUMNS = ("id", "timestamp", "engine_id", "reading_type", "value", "source_file",
                   "received_at")


def add_delivery(rows: DataFrame, table: str, delivery: str) -> bool:
    """Store one delivery below ``table``; returns False when it was already stored."""
    folder = f"{table.rstrip('/')}/delivery={quote(delivery, safe='')}"
    if is_committed(rows.sparkSession, folder):
        return False
    rows.select(*READING_COLUMNS).write.mode("append").parquet(folder)
    return True


def current_readings(spark: SparkSession, table: str, output: str | None = None) -> DataFrame:
    """One row per id, its copy with the latest arrival, over all deliveries.

    With ``output`` the rows are stored as a snapshot at that new location.
    """
    if not folders(spark, table):
        return spark.createDataFrame([], schemas.READINGS)
    stored = spark.read.schema(schemas.READINGS).parquet(table).select(*READING_COLUMNS)
    return write_result(latest_copy(spread_by(stored, ["id"])), output)
