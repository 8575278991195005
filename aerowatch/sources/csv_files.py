"""Delivered CSV files: read lines with their numbers, validate, type, quarantine.

Delivery files are plain comma-separated text without quoting. Their rows
can be short (labelled files omit the failure field for unlabelled
engines), carry unpadded or foreign timestamps, ``n/a`` values, stray
carriage returns or blank lines. The CSV reader's permissive mode would turn
such rows into nulls without saying which rule they broke, so files are read
as text lines with a fixed one-column schema and every field is checked and
cast with Column expressions. Each invalid line keeps its file name, line
number, raw text and the first rule it breaks.

Line numbers come from the scan itself: every split of a file is a block
with a known start offset, lines within a block keep their order, and a
small table of per-block line counts shifts each block's numbering. No file
is ever read by a single task unless it is a single block. The files are read
once; numbering, checks and both outputs work on stored copies of the lines.

A delivery is a file named as delivered, or a folder ``file_name=<name>`` that
holds its lines in one file, which is how Spark writes many deliveries at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize
from aerowatch.sources.tables import read_csv_lines, table_path

LABELLED_SUFFIX = "_labelled.csv"

# \z is the end of the text; $ would also match before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# year-month-day hour:minute:second; every field but the year may be unpadded.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Per-block line counts up to this many blocks are broadcast back to the lines.
BLOCK_TABLE_BROADCAST_ROWS = 1_000_000

VALID, HEADER, BLANK = "valid", "header", "blank"


def plain_path(path: Column) -> Column:
    """A path as it is on storage; Spark reports file names URL-encoded, but for the plus sign."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def delivery_name(path: Column) -> Column:
    """The delivered file's name: that of its ``file_name=`` folder, or else its own."""
    plain = plain_path(path)
    folder = F.regexp_extract(plain, r"/file_name=([^/]+)/[^/]+\z", 1)
    return (F.when(folder != "", plain_path(folder))
            .otherwise(F.regexp_extract(plain, r"([^/]+)\z", 1)))


def read_delivery_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of delivered text files: file_name, line_no (from 1), line.

    Lines are split on ``\\n`` only, so a trailing carriage return stays in
    the line for the validation to strip.
    """
    raw = spark.read.schema("value STRING").option("lineSep", "\n").text(paths)
    # Stored once, so that both uses below see the same blocks and numbers.
    located = materialize(raw.select(
        delivery_name(F.input_file_name()).alias("_path_name"),
        F.input_file_name().alias("_path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    ))
    blocks = located.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_lines"))
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_path", "_block", "_first_seq",
        F.coalesce(F.sum("_lines").over(per_file), F.lit(0)).alias("_before"))
    numbered = located.join(bounded_broadcast(materialize(blocks), BLOCK_TABLE_BROADCAST_ROWS),
                            ["_path", "_block"], "inner")
    return numbered.select(
        F.col("_path_name").alias("file_name"),
        (F.col("_before") + F.col("_seq") - F.col("_first_seq") + 1).cast("bigint")
        .alias("line_no"),
        "line",
    )


def is_labelled_file(file_name: Column) -> Column:
    return file_name.endswith(LABELLED_SUFFIX)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def delivered_time(text: Column) -> Column:
    """The time a field states, or null if it is malformed or no real date and time."""
    year, month, day, hour, minute, second = (
        F.regexp_extract(text, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7))
    return F.when(text.rlike(TIMESTAMP_TEXT) & (hour <= 23) & (minute <= 59) & (second <= 59),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (header, blank, valid or the first broken rule) and typed fields.

    Rules, in order, after stripping one trailing carriage return: line 1 is
    the header; an empty line is blank; ``field_count`` when a readings file
    line does not have exactly 5 fields or a labelled file line 5 or 6;
    ``bad_id`` when the id is not a base-10 integer; ``bad_timestamp`` when
    the time is not ``year-month-day hour:minute:second`` (unpadded fields
    allowed) or no real date and time; ``bad_value`` when the value is not a
    decimal number; ``bad_failure`` when a sixth field is not 0, 1 or empty.
    Fields are taken as written, without trimming.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, ",", -1)
    n = F.size(fields)
    labelled = is_labelled_file(F.col("file_name"))
    id_text, ts_text, value_text, failure_text = (_field(fields, 0), _field(fields, 1),
                                                 _field(fields, 4), _field(fields, 5))
    timestamp = delivered_time(ts_text)
    id_value = F.when(id_text.rlike(INTEGER_TEXT), id_text.try_cast("bigint"))
    value = F.when(value_text.rlike(DECIMAL_TEXT), value_text.try_cast("double"))
    field_count_ok = F.when(labelled, n.isin(5, 6)).otherwise(n == 5)
    failure_ok = (n < 6) | failure_text.isin("0", "1", "")
    kind = (F.when(F.col("line_no") == 1, F.lit(HEADER))
            .when(text == "", F.lit(BLANK))
            .when(~field_count_ok, F.lit("field_count"))
            .when(id_value.isNull(), F.lit("bad_id"))
            .when(timestamp.isNull(), F.lit("bad_timestamp"))
            .when(value.isNull(), F.lit("bad_value"))
            .when(~failure_ok, F.lit("bad_failure"))
            .otherwise(F.lit(VALID)))
    return lines.withColumns({
        "kind": kind,
        "id": id_value,
        "timestamp": timestamp,
        "engine_id": _field(fields, 2),
        "reading_type": _field(fields, 3),
        "value": value,
        "failure": F.when((n == 6) & failure_text.isin("0", "1"), failure_text.cast("int")),
    })


def split_valid(classified: DataFrame, labelled: bool) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantine of invalid data lines with raw text and reason)."""
    columns = ["file_name", "line_no", "id", "timestamp", "engine_id", "reading_type", "value"]
    if labelled:
        columns.append("failure")
    valid = classified.where(F.col("kind") == VALID).select(*columns)
    quarantine = classified.where(~F.col("kind").isin(VALID, HEADER, BLANK)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason"))
    return valid, quarantine


def ingest_lines(lines: DataFrame, labelled: bool) -> tuple[DataFrame, DataFrame]:
    """Validate and type delivered lines of one kind of file (readings or labelled).

    The classified lines are stored once; the valid rows and the quarantine read them there.
    """
    wanted = is_labelled_file(F.col("file_name"))
    chosen = lines.where(wanted if labelled else ~wanted)
    return split_valid(materialize(classify_lines(chosen)), labelled)


def ingest_delivery_files(spark: SparkSession, paths: str | list[str], labelled: bool = False,
                          output: str | None = None,
                          quarantine_output: str | None = None) -> DataFrame:
    """Read delivered files, write valid rows and the quarantine, return valid rows.

    With ``labelled`` only files ending in ``_labelled.csv`` are taken and a
    missing or empty sixth field gives a null label; otherwise only the other
    files are taken.
    """
    valid, quarantine = ingest_lines(read_delivery_lines(spark, paths), labelled)
    if quarantine_output:
        quarantine.write.mode("errorifexists").parquet(quarantine_output)
    if output:
        valid.write.mode("errorifexists").parquet(output)
        return spark.read.schema(valid.schema).parquet(output)
    return valid


def csv_line_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every stored delivery line: header, blank, valid or the broken rule.

    Reads the ``csv_lines`` table (file_name, line_no, line); repeated copies
    of a line count once.
    """
    lines = read_csv_lines(spark, table_path(data_dir, "csv_lines")).dropDuplicates(
        ["file_name", "line_no"])
    return classify_lines(lines).select("file_name", "line_no", "kind")


def infer_columns(lines: DataFrame) -> DataFrame:
    """Type of every column of every delivered file, from all its values.

    ``inferred_type`` is the first of integer, decimal, timestamp and text that
    every value fits; a column without values is text. ``n_missing`` counts the
    lines in which the field is absent or empty. Fields beyond the header's are
    ignored, blank lines are skipped, and a file without a header gives no rows.
    Output: file_name, position (from 1), column_name, inferred_type, n_missing.
    """
    fields = (lines.withColumn("text", F.regexp_replace("line", r"\r\z", "")).where("text != ''")
              .select("file_name", "line_no", F.posexplode(F.split("text", ",", -1)).alias("at", "field")))
    value = F.nullif(F.col("field"), F.lit(""))
    found = fields.where("line_no != 1").groupBy("file_name", "at").agg(
        F.count(F.lit(1)).alias("n_fields"), F.count(value).alias("n_values"),
        F.every(value.rlike(INTEGER_TEXT)).alias("integer"),
        F.every(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")).alias("decimal"),
        F.every(F.when(value.isNotNull(), delivered_time(value).isNotNull())).alias("timestamp"))
    kind = F.lit("text")
    for name in ("timestamp", "decimal", "integer"):
        kind = F.when(F.col(name), name).otherwise(kind)
    # Every line has a first field, so the fullest column tells a file's lines.
    n_lines = F.max("n_fields").over(Window.partitionBy("file_name"))
    return (fields.where("line_no = 1").join(found, ["file_name", "at"], "left")
            .select("file_name", (F.col("at") + 1).alias("position"), F.col("field").alias("column_name"),
                    kind.alias("inferred_type"),
                    (F.coalesce(n_lines, F.lit(0)) - F.coalesce("n_values", F.lit(0))).alias("n_missing")))


def csv_schema_inference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of every stored delivery file, to see which depart from the expected schema."""
    lines = read_csv_lines(spark, table_path(data_dir, "csv_lines")).dropDuplicates(
        ["file_name", "line_no"])
    return infer_columns(lines)


def read_csv_readings(spark: SparkSession, paths: str | list[str], labelled: bool = False,
                      infer_schema: bool = False) -> DataFrame:
    """Delivered CSV files through Spark's own CSV reader, header skipped.

    The fast path for clean deliveries. By default the schema is explicit;
    ``infer_schema`` lets Spark guess the types at the cost of an extra pass.
    Permissive mode keeps every line: a short labelled row gets a null label,
    a field that does not parse becomes null and the raw line is kept in
    ``bad_line``. Timestamps may have unpadded fields. Adds ``file_name``.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("timestampNTZFormat", "yyyy-M-d H:m:s"))
    if infer_schema:
        reader = reader.option("inferSchema", True)
    else:
        columns = ("id BIGINT, timestamp TIMESTAMP_NTZ, engine_id STRING, reading_type STRING, "
                   "value DOUBLE")
        if labelled:
            columns += ", failure INT"
        reader = reader.schema(columns + ", bad_line STRING") \
                       .option("columnNameOfCorruptRecord", "bad_line")
    rows = reader.csv(paths)
    return rows.withColumn("file_name", delivery_name(F.input_file_name()))
