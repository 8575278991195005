"""Small hand-built tables for rule tests. All rows here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from aerowatch import schemas
from aerowatch.operators.thresholds import typed_limits
from aerowatch.sources.tables import limits_from_rows

T0 = datetime(2024, 3, 8, 0, 0, 0)


def readings(spark, rows):
    """rows: (id, minutes after T0, engine, channel, value[, source_file[, arrival delay min]])."""
    out = []
    for r in rows:
        rid, minute, engine, channel, value = r[:5]
        source = r[5] if len(r) > 5 else "flt1_sensors.csv"
        delay = r[6] if len(r) > 6 else 1
        ts = T0 + timedelta(minutes=minute)
        out.append((rid, ts, engine, channel, value, source, ts + timedelta(minutes=delay)))
    return spark.createDataFrame(out, schemas.READINGS)


def labelled(spark, rows):
    """rows: (id, minutes after T0, engine, channel, value, failure)."""
    out = [(rid, T0 + timedelta(minutes=m), e, c, v, f) for rid, m, e, c, v, f in rows]
    return spark.createDataFrame(out, schemas.LABELLED_READINGS)


def default_limits(spark):
    return typed_limits(limits_from_rows(spark))


def roster(spark, engines):
    rows = [(e, f"AC-{i // 2}", i % 2 + 1, "RX-900", T0, None) for i, e in enumerate(engines)]
    return spark.createDataFrame(rows, schemas.ENGINES)
