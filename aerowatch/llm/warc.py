"""Write web pages to WARC archives and read archives as a Spark data source.

``read_warc`` plans one partition a file. Filters on record headers are pushed
down to the reader, which parses a record's headers first and jumps over the
payload of any record that they rule out, or of all records when payloads are
not wanted. ``write_warc`` stores each payload once: later pages with an equal
payload become revisit records that refer to the first.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from aerowatch.llm.files import list_files, locate, new_file
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize

DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20

# Columns and the record header each comes from.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])
SCHEMA_SQL = ", ".join([*(f"{c} string" for c in HEADERS), "payload_length bigint", "payload binary"])


def record(page: dict) -> bytes:
    """One WARC record: the HTTP head and, unless it is a revisit, the payload."""
    payload = (page["html"] or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["first"] is not None
    copy = f":{page['copy']}" if page["copy"] > 1 else ""
    block = head if revisit else head + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}{copy}>",
              "WARC-Date": DATE, "WARC-Target-URI": " ".join((page["url"] or "").split()),
              "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}"}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['first']}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> int:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns their number.

    Of equal payloads of at least ``least_bytes``, the one with the smallest
    ``page_id`` is stored and the others refer to it; of rows that repeat a
    ``page_id``, one counts as the smallest. A null payload is empty. An empty
    table leaves no file.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    large = F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes
    first = bounded_broadcast(materialize(
        pages.where(large).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")))
    # Only rows that repeat a page_id have to be numbered; all others are written where they are read.
    repeated = bounded_broadcast(materialize(
        pages.groupBy("page_id").count().where("count > 1").select(F.col("page_id").alias("repeated"))))
    repeats = F.col("page_id").eqNullSafe(F.col("repeated"))
    by_page = Window.partitionBy("page_id").orderBy("sha1", "url")
    by_payload = Window.partitionBy("page_id", "sha1").orderBy("url")
    numbered = (pages.join(repeated, repeats, "left_anti").withColumns({"copy": F.lit(1), "of_payload": F.lit(1)})
                .unionByName(pages.join(repeated, repeats, "left_semi").withColumns(
                    {"copy": F.row_number().over(by_page), "of_payload": F.row_number().over(by_payload)})))
    stored = F.col("first").isNull() | ((F.col("first") == F.col("page_id")) & (F.col("of_payload") == 1))
    rows = (numbered.join(first, "sha1", "left")
            .select("page_id", "copy", "url", "html", "sha1", F.when(~stored, F.col("first")).alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, written = next(batches, None), 0
        if head is None:
            return
        with new_file(folder, f"part-{TaskContext.get().partitionId():08}.warc") as out:
            for batch in chain([head], batches):
                for at in range(0, len(batch), 100):
                    some = batch.slice(at, 100).to_pylist()
                    out.write(b"".join(map(record, some)))
                    written += len(some)
        yield pa.RecordBatch.from_pydict({"written": [written]})

    return rows.mapInArrow(write, "written bigint").agg(F.sum("written")).first()[0] or 0


class FilePartition(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    """Reads the ``.warc`` and ``.warc.gz`` files below ``path``; ``payload=false`` leaves payloads null."""

    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [FilePartition(p) for end in (".warc", ".warc.gz") for p in list_files(self.folder, end)]

    def read(self, partition: FilePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # there are no archives
            return
        system, _ = locate(self.folder)
        with system.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            if partition.path.endswith(".gz"):
                stream = gzip.open(stream)
            rows, held = [], 0
            for row in self.records(stream):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def records(self, stream) -> Iterator[dict]:
        """The wanted records of an archive; others are passed over unread."""
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            fields = read_fields(stream)
            length = int(fields.get("content-length", 0))
            row = {column: fields.get(name) for column, name in HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
            if any(row[column] not in values for column, values in self.wanted):
                stream.seek(length, io.SEEK_CUR)
                continue
            row["payload_length"], row["payload"] = length, None
            if fields.get("content-type", "").startswith("application/http") and length:
                start = stream.tell()
                stream.readline()
                http = read_fields(stream)
                length -= stream.tell() - start
                row["payload_length"] = int(http.get("content-length", length))
            if self.with_payload and row["record_type"] != "revisit":
                row["payload"] = stream.read(length)
            else:
                stream.seek(length, io.SEEK_CUR)
            yield row


def read_fields(stream) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case; folded lines are joined."""
    fields, name = {}, ""
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA_SQL

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of the archives below ``folder``, with their headers as columns.

    ``payload_length`` is that of the full payload, also for revisit records,
    whose ``payload`` is null. Switches on filter pushdown for Python sources in
    the session. A folder without archives gives no rows.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def page_of(record_id: Column) -> Column:
    """The ``page_id`` in a record id made by ``write_warc``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)", 1).try_cast("bigint")
