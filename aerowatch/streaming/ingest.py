"""Continuous ingest of CSV delivery files landing in a folder.

The file stream source records in its checkpoint which files it has
handed out, so every file is processed once, even across restarts. Each
micro-batch only names the new files; they are then read by the batch
reader, which numbers lines per file and validates every field, and the
valid rows and the quarantine are written as that micro-batch's write-once
epoch of the two output tables (see ``epochs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerowatch.sources import csv_files
from aerowatch.streaming.epochs import write_epoch

VALID_SCHEMA = ("file_name STRING, line_no BIGINT, id BIGINT, timestamp TIMESTAMP_NTZ, "
                "engine_id STRING, reading_type STRING, value DOUBLE")
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

# Most files handed to one micro-batch; their paths are the only thing the
# batch function brings to the driver. Deliveries are small, so a backlog of
# many takes few micro-batches, each of which has a fixed cost.
FILES_PER_BATCH = 4096


def start_csv_ingest(spark: SparkSession, landing: str, output: str, quarantine: str,
                     checkpoint: str, labelled: bool = False,
                     files_per_batch: int = FILES_PER_BATCH,
                     available_now: bool = False) -> StreamingQuery:
    """Watch ``landing`` and ingest every new delivery file once."""
    # Only the paths are selected, so the files' contents are not read here.
    arrivals = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).load(landing).select("path"))

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        paths = [r["path"] for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        lines = csv_files.read_delivery_lines(batch.sparkSession, paths)
        valid, bad = csv_files.ingest_lines(lines, labelled)
        write_epoch(valid, output, epoch_id)
        write_epoch(bad, quarantine, epoch_id)

    writer = (arrivals.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
