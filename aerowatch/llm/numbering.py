"""Number the rows of a table in a total order, however many share a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.session import materialize

# Rows numbered by one task.
RUN_ROWS = 1 << 18


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 within each ``tree`` by ``order``, and ``total``, the rows of the tree."""
    runs = materialize(rows.repartitionByRange(1 + rows.count() // RUN_ROWS, "tree", *order)
                       .withColumn("run", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (runs.groupBy("tree", "run").agg(F.count("*").alias("n"))
               .select("tree", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                       F.sum("n").over(Window.partitionBy("tree")).alias("total")))
    within = Window.partitionBy("tree", "run").orderBy(*order)
    return (runs.withColumn("number", F.row_number().over(within)).join(offsets, ["tree", "run"])
            .withColumn("place", F.col("offset") + F.col("number") - 1).drop("run", "number", "offset"))
