"""Session helpers: a tuned session for command-line runs and shared folders.

Jobs never create a session at import time. ``build_session`` is for the
command-line entry points; inside a notebook or a cluster job pass the
existing session to the operators instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Bytes of a batch that Python gets at once.
BATCH_BYTES = 4 << 20


def build_session(app_name: str = "aerowatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    Adaptive query execution re-plans joins and shuffles at run time: it
    coalesces small shuffle partitions, splits skewed ones and turns a join
    into a broadcast join when one side turns out small.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints of chunked inputs are removed once no DataFrame uses them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming de-duplication keeps every reading id; RocksDB keeps that
        # state on local disk instead of the executor heap.
        .config(STATE_STORE, ROCKSDB)
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Jobs started within run with the ``wanted`` settings; the session's own come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started within keep their state in RocksDB, with bounded memory, whatever the session's default."""
    return _settings(spark, {STATE_STORE: ROCKSDB, "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
                             "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"})


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs started within hand texts to Python a few megabytes at a time.

    By default a batch has 10,000 rows however long they are, and both the
    executor and its Python workers hold several copies of it.
    """
    return _settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so the
    folder must be visible to every executor (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the checkpoint root, for one run."""
    return f"{checkpoint_root(spark)}/aerowatch-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Operators that read their input in two branches (a per-chunk summary and
    a join back to the rows) use this so the input is computed once, and the
    lineage is cut: a lost executor re-reads the files instead of recomputing
    the upstream shuffles. Each later read takes only the columns it needs.
    """
    folder = fresh_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
