"""Results ignore row order and partitioning; the split size is exact for any N."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from aerowatch.operators import health
from aerowatch.operators.split import split_rows
from aerowatch.plans import monitoring


@pytest.mark.parametrize("n", [1, 2, 5, 15, 99, 396, 1001])
def test_split_has_exact_test_size(spark, n):
    df = spark.range(n).withColumn("k", F.col("id") * 7)
    out = split_rows(df, ["k"], 0.2, 42)
    assert out.where("split = 'test'").count() == math.ceil(0.2 * n)
    assert out.count() == n


def test_fleet_status_ignores_row_order_and_partitioning(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    readings = monitoring.load_readings(spark, data_dir)
    limits = monitoring.load_limits(spark, data_dir)
    roster = monitoring.load_engines(spark, data_dir)
    shuffled = readings.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(6))
    since = monitoring.MONITORING_START
    assert health.fleet_health(shuffled, limits, roster, since).collect() == \
        health.fleet_health(readings.coalesce(1), limits, roster, since).collect()
