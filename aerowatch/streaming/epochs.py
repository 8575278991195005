"""Write-once output folders for micro-batch results.

Each micro-batch writes its result to a new folder
``<output>/epoch=<batch id>/attempt=<random id>``; nothing is ever
overwritten or deleted. Spark's file commit makes a folder visible only when
the write completed (it then holds ``_SUCCESS``), so an attempt cut short by
a failure is invisible, and a batch replayed after a restart simply adds
another complete attempt with the same content. Readers pick one committed
attempt per epoch by listing folders, which costs metadata calls only; the
reader of a table that every micro-batch rewrites looks at the newest
epochs first and stops at the first committed one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

EPOCH = "epoch"


def write_epoch(df: DataFrame, output: str, epoch_id: int) -> str:
    """Write ``df`` as a new attempt of epoch ``epoch_id``; returns its folder."""
    path = f"{output.rstrip('/')}/{EPOCH}={epoch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none when it does not exist; one listing call."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path) if f.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write to folder ``path`` completed."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _newest_first(spark: SparkSession, output: str) -> Iterator[tuple[int, str]]:
    """Committed epochs from the newest back, each looked up only when asked for."""
    root = output.rstrip("/")
    epochs = sorted((int(name.split("=", 1)[1]) for name in folders(spark, root)
                     if name.startswith(f"{EPOCH}=")), reverse=True)
    for epoch in epochs:
        path = f"{root}/{EPOCH}={epoch}"
        for attempt in sorted(folders(spark, path), reverse=True):
            if is_committed(spark, f"{path}/{attempt}"):
                yield epoch, f"{path}/{attempt}"
                break


def committed_epochs(spark: SparkSession, output: str) -> dict[int, str]:
    """Epoch number to the folder of one committed attempt."""
    return dict(_newest_first(spark, output))


def read_latest(spark: SparkSession, output: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed epoch of a table rewritten whole by every micro-batch.

    With ``before``, the newest one below that epoch number: what a micro-batch
    builds on, the same also when it is replayed.
    """
    newest = next((found for found in _newest_first(spark, output)
                   if before is None or found[0] < before), None)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest[1])


def read_appended(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All committed epochs of a table that every micro-batch appends to."""
    epochs = committed_epochs(spark, output)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[epochs[e] for e in sorted(epochs)])
