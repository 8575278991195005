"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so rules stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Colour names by severity: 0 green, 1 yellow, 2 red. -1 marks an engine
# without usable data.
GREEN, YELLOW, RED, NO_DATA = "green", "yellow", "red", "no_data"

_START_PATTERN = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


def parse_start_time(text: str | datetime) -> datetime:
    """Parse ``year-month-day hour:minute:second``; unpadded fields are allowed.

    Malformed text raises ``ValueError`` so a job with a bad start time fails
    before it reads anything.
    """
    if isinstance(text, datetime):
        return text.replace(tzinfo=None)
    match = _START_PATTERN.match(text or "")
    if not match:
        raise ValueError(f"malformed start time {text!r}; expected yyyy-M-d H:m:s")
    return datetime(*(int(g) for g in match.groups()))


def ntz_literal(moment: str | datetime) -> Column:
    """A zone-less timestamp literal, comparable with TIMESTAMP_NTZ columns.

    Being a typed literal it folds into the Parquet scan as a pushed filter.
    """
    moment = parse_start_time(moment)
    return F.expr(f"TIMESTAMP_NTZ '{moment.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def usable_value(column: str = "value") -> Column:
    """True when the reading carries a number: neither null nor NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c)


def severity(min_value: Column, max_value: Column, low: Column, high: Column,
             warn_low: Column, warn_high: Column) -> Column:
    """Channel severity from its extremes: 2 red, 1 yellow, 0 green.

    Every comparison is inclusive, so a value exactly on a limit is red and
    one exactly on a warning edge is yellow.
    """
    return (
        F.when((min_value <= low) | (max_value >= high), F.lit(2))
        .when((min_value <= warn_low) | (max_value >= warn_high), F.lit(1))
        .otherwise(F.lit(0))
    )


def status_name(severity_col: Column) -> Column:
    """Colour name of a severity; null severity gives ``no_data``."""
    return (
        F.when(severity_col == 2, F.lit(RED))
        .when(severity_col == 1, F.lit(YELLOW))
        .when(severity_col == 0, F.lit(GREEN))
        .otherwise(F.lit(NO_DATA))
    )


def engine_number(engine_id: Column) -> Column:
    """The number after ``engine_``, or null for names of another form."""
    digits = F.regexp_extract(engine_id, r"^engine_(\d{1,18})$", 1)
    return F.when(digits != "", digits.cast("bigint"))


def with_decimal_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Adds ``target``: plain decimal text of the double ``source``, the
    shortest digits that read back as the same value, with at least one digit
    after the point (``0.0``, ``105.0``, ``11.5``, ``10000000.0``).

    Candidates with 1 to 17 significant digits are formatted in scientific
    notation and the first that casts back to the same double is kept; its
    digits are then laid out without an exponent. Whole numbers from 2^53 to
    2^63 are rounded exactly as integers instead. Beyond 2^63 the text always
    reads back, but where two candidates of the same length read back either
    may be chosen. The steps are separate projections so each intermediate is
    computed once per row; it is meant for small result tables.
    """
    c = F.col(source)
    size = F.abs(c)
    candidates = [F.format_string(f"%.{digits - 1}e", size) for digits in range(1, 18)]
    layout = r"^([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"
    whole = F.when((size >= F.lit(2.0 ** 53)) & (size < F.lit(2.0 ** 63)),
                   size.cast("bigint").cast("decimal(20,0)"))
    step1 = df.withColumns({
        "_dt_scientific": F.coalesce(*[F.when(t.try_cast("double") == size, t)
                                       for t in candidates]),
        "_dt_whole": whole,
    })
    step2 = step1.withColumns({
        "_dt_digits": F.concat(F.regexp_extract("_dt_scientific", layout, 1),
                               F.regexp_extract("_dt_scientific", layout, 2)),
        "_dt_point": F.regexp_extract("_dt_scientific", layout, 3).try_cast("int") + 1,
        # The coarsest power of ten whose nearest multiple reads back wins.
        "_dt_exact": F.coalesce(*[F.when(F.round("_dt_whole", -k).cast("double") == size,
                                         F.round("_dt_whole", -k).cast("string"))
                                  for k in range(19, -1, -1)]),
    })
    digits, point = F.col("_dt_digits"), F.col("_dt_point")
    n = F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
             .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                                 F.substr(digits, point + 1, n - point))))
    body = F.when(F.col("_dt_whole").isNotNull(), F.concat(F.col("_dt_exact"), F.lit(".0"))) \
            .otherwise(plain)
    sign = F.when(c.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    text = (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
            .when(c == F.lit(float("inf")), F.lit("Infinity"))
            .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(size == 0, F.concat(sign, F.lit("0.0")))
            .otherwise(F.concat(sign, body)))
    return step2.withColumn(target, text).drop(
        "_dt_scientific", "_dt_whole", "_dt_digits", "_dt_point", "_dt_exact")
