"""Seeded train/test split with an exact test size.

Each row gets a 64-bit hash of the seed and its key, and the rows with the
smallest hashes form the test set. The global rank is computed without a
single-task sort: rows are bucketed by the top 16 bits of the hash (which
keeps the hash order), bucket sizes give each bucket's starting rank, and
rows are ranked inside their bucket in parallel. The bucket table has at
most 65,536 rows, so broadcasting it is safe at any data size.

The result depends only on the seed and the row keys: not on partitioning,
row order or the number of executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST, TRAIN = "test", "train"


def holdout_size(n: int, test_fraction: float) -> int:
    """Number of test rows: ``ceil(test_fraction * n)``."""
    return int(math.ceil(test_fraction * n))


def split_rows(df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2,
               seed: int = 42, n: int | None = None) -> DataFrame:
    """Adds ``split`` ('test' or 'train'); exactly ``ceil(test_fraction * n)`` rows are test."""
    n = df.count() if n is None else n
    k = holdout_size(n, test_fraction)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])) \
               .withColumn("_bucket", F.shiftright(F.col("_h"), 48))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most 2^16 buckets: this window and the broadcast below are bounded.
    starts = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", *keys)
    ranked = hashed.withColumn("_rank", F.row_number().over(in_bucket)) \
                   .join(F.broadcast(starts), "_bucket", "inner")
    in_test = F.col("_start") + F.col("_rank") <= F.lit(k)
    split = F.when(in_test, F.lit(TEST)).otherwise(F.lit(TRAIN))
    return ranked.withColumn("split", split).drop("_h", "_bucket", "_rank", "_start")
